"""Read and write CSV files on shared storage, as typed datasets or as raw uploads staged line by line."""

import logging
from collections.abc import Sequence

from pyspark.sql import (
    Column,
    DataFrame,
    GroupedData,
    Observation,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    element_at,
    expr,
    lit,
    ltrim,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    spark_partition_id,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType

from hearthcast.operators.csv_lines import FILE_KEY
from hearthcast.operators.frames import create_small_df
from hearthcast.operators.lookup import Lookup
from hearthcast.operators.ordering import number_rows
from hearthcast.storage import Files, cached, materialize

log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_BYTE_ORDER_MARK = "\ufeff"
_STAGED_SCHEMA = "folder string, file_id long, n_lines long, n_bytes long, first_line string, last_line string"


def _is_staged(spark: SparkSession, location: str) -> bool:
    return Files(spark).count_children(location, "folder=*") > 0


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    header: bool = True,
) -> DataFrame:
    """Read well-formed CSV. If ``schema`` is omitted, it is inferred with an extra pass over the data."""
    if _is_staged(spark, path):
        raise ValueError(
            f"{path} holds staged uploads, whose parts have no headers of their own."
        )
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema=schema, header=header, inferSchema=schema is None
    )


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as CSV with a header, verify the row count and return the stored data."""
    observation = Observation()
    df.observe(observation, count("*").alias("n")).write.options(**_CSV_OPTIONS).csv(
        path, mode="overwrite", header=True
    )
    stored_df = read_csv(df.sparkSession, path, df.schema)
    expected_count = observation.get["n"]
    actual_count = stored_df.count()
    if actual_count != expected_count:
        raise OSError(f"{path} holds {actual_count} rows instead of {expected_count}.")
    log.info("Staged %d rows at %s", actual_count, path)
    return stored_df


def stage_lines(lines: DataFrame, root: str) -> DataFrame:
    """Stage uploaded files under ``root``, verify them and return a summary of each staged file.

    Each file is written to the partition ``folder=F/file_id=N``, whose part files concatenate in order
    to its exact bytes, so many tasks can write a large file in parallel. Existing partitions for these
    files are overwritten; other partitions are neither modified nor read. A single sort is reused for
    the write and the expected checksums.
    """
    spark = lines.sparkSession
    if lines.isEmpty():
        return create_small_df(spark, [], _STAGED_SCHEMA)
    Files(spark).make_folder(root)
    with cached(_sort_in_file_order(lines).select(*FILE_KEY, "line")) as sorted_df:
        sorted_df.write.partitionBy(*FILE_KEY).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).text(root)
        expected_df = materialize(_summarize_source_files(sorted_df))
    # Collecting one hash per written partition is safe: Spark's commit already listed them on the driver.
    partition_hashes = ", ".join(
        f"{row[0]}L"
        for row in expected_df.selectExpr("xxhash64(folder, bigint(file_id))").collect()
    )
    staged_df = _scan_staged(
        spark,
        root,
        expr(f"xxhash64(coalesce(folder, ''), file_id) IN ({partition_hashes})"),
    )
    comparison_df = materialize(
        expected_df.join(_summarize_staged_files(staged_df), FILE_KEY, "left")
    )
    matches_source = col("sent").eqNullSafe(struct("n_lines", "n_bytes", "checksum"))
    corrupt_files = comparison_df.filter(~matches_source).select(*FILE_KEY).take(5)
    if corrupt_files:
        raise OSError(
            f"Files under {root} are incomplete or altered, such as {[tuple(row) for row in corrupt_files]}."
        )
    return comparison_df.drop("sent", "checksum")


def _sort_in_file_order(lines: DataFrame) -> DataFrame:
    sort_cols = [*FILE_KEY, "line_no"]
    return lines.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def _line_metrics() -> dict[str, Column]:
    return {
        "line_hash": F.hash(ltrim("line", lit(_BYTE_ORDER_MARK))),
        "line_bytes": octet_length("line") + 1,
    }


def _block_totals(
    blocks: GroupedData, sort_cols: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_lines``, ``n_bytes`` and ``checksum`` per block of consecutive lines, to be summed per file.

    The checksum is the sum of each line's hash weighted by its position in the file, so it detects
    reordered lines and is independent of block boundaries. ``sort_cols`` orders the blocks within a file.
    """
    line_hash = col("line_hash").cast("decimal(10, 0)")
    totals_df = blocks.agg(
        count("*").alias("n_lines"),
        F.sum("line_bytes").alias("n_bytes"),
        F.min("_row").alias("first_row"),
        F.sum(line_hash).alias("hashes"),
        F.sum(line_hash * col("_row")).alias("weighted"),
        *extra_aggs,
    )
    return totals_df.withColumn(
        "checksum", col("weighted") + col("hashes") * _block_position_offset(sort_cols)
    )


def _block_position_offset(sort_cols: Sequence[Column | str]) -> Column:
    """Return the per-block offset that converts ``_row`` to a 1-based line number within the file."""
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy(*FILE_KEY).orderBy(*sort_cols)
    )
    return cumulative_lines - col("n_lines") - col("first_row") + 1


def _summarize_source_files(sorted_df: DataFrame) -> DataFrame:
    metrics_df = sorted_df.withColumns(_line_metrics())
    indexed_df = metrics_df.withColumns(
        {"block": spark_partition_id(), "_row": monotonically_increasing_id()}
    )
    blocks_df = _block_totals(indexed_df.groupBy(*FILE_KEY, "block"), ["block"])
    return blocks_df.groupBy(*FILE_KEY).agg(
        struct(F.sum("n_lines"), F.sum("n_bytes"), F.sum("checksum")).alias("sent")
    )


def _with_read_position(text: DataFrame, *columns: Column | str) -> DataFrame:
    """Select lines with their source file metadata and a ``_row`` ID that is consecutive within each ``block``."""
    return text.select(
        *columns,
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_size").alias("size"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("_row"),
        col("value").alias("line"),
    )


def _scan_staged(
    spark: SparkSession, root: str, files: Column | None = None
) -> DataFrame:
    """Read staged lines, optionally filtered by ``files``, a predicate on ``folder`` and ``file_id``."""
    text_df = spark.read.schema("value string, folder string, file_id long").text(
        root, lineSep="\n"
    )
    text_df = text_df if files is None else text_df.filter(files)
    return _with_read_position(
        text_df, coalesce("folder", lit("")).alias("folder"), "file_id"
    )


def _part_number() -> Column:
    """Return a numeric sort key for part files. Sorting by name breaks once a number exceeds its zero padding."""
    numbers = [
        regexp_extract("path", r"/part-(\d+)-[^/]*\.c(\d+)[^/]*\z", group)
        for group in (1, 2)
    ]
    return array(*[number.try_cast("int") for number in numbers])


def _summarize_staged_files(staged_df: DataFrame) -> DataFrame:
    line_with_position = struct("block", "_row", "line")
    by_block = staged_df.withColumns(_line_metrics()).groupBy(
        "size", *FILE_KEY, "path", "block"
    )
    boundary_aggs = F.min(line_with_position).alias("first"), F.max(
        line_with_position
    ).alias("last")
    blocks_df = _block_totals(by_block, [_part_number(), "block"], *boundary_aggs)
    parts_df = blocks_df.groupBy("size", *FILE_KEY, "path").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_bytes").alias("bytes_read"),
        F.sum("checksum").alias("checksum"),
        F.min("first")["line"].alias("first"),
        F.max("last")["line"].alias("last"),
    )
    # Spark strips a leading byte order mark from each part file. Detect it by comparing file size to bytes read.
    stripped_bom = when(col("size") > col("bytes_read"), _BYTE_ORDER_MARK).otherwise("")
    first_line = concat(stripped_bom, "first")
    last_line = when(col("n_lines") == 1, first_line).otherwise(col("last"))
    return parts_df.groupBy(*FILE_KEY).agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("size").alias("n_bytes"),
        min_by(first_line, _part_number()).alias("first_line"),
        max_by(last_line, _part_number()).alias("last_line"),
        F.sum("checksum").alias("checksum"),
    )


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read CSV files into a DataFrame with one row per line.

    ``location`` can be a staging root, a Parquet table of lines, or any CSV file, directory or glob
    pattern. Plain CSV files are assigned a ``file_id`` in path order.
    """
    if location.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(location)
    is_staged = _is_staged(spark, location)
    if is_staged:
        text_df = materialize(_scan_staged(spark, location))
    else:
        text_df = materialize(
            _with_read_position(spark.read.text(location, recursiveFileLookup=True))
        )
    partition_cols = FILE_KEY if is_staged else []
    blocks_df = text_df.groupBy(*partition_cols, "path", "block").agg(
        count("*").alias("n_lines"), F.min("_row").alias("first_row")
    )
    if not is_staged:
        file_ids_df = number_rows(
            blocks_df.select("path").distinct(), ["path"], "file_id"
        )
        blocks_df = blocks_df.join(file_ids_df, "path").withColumn(
            "folder", element_at(split("path", "/"), -2)
        )
    offset = _block_position_offset([_part_number(), "block"])
    offset_lookup = Lookup(
        blocks_df.select("path", "block", *FILE_KEY, offset.alias("shift")),
        ["path", "block"],
    )
    joined_df = offset_lookup.attach(text_df.drop(*partition_cols), spread_by="_row")
    return joined_df.select(
        "file_id", "folder", (col("_row") + col("shift")).alias("line_no"), "line"
    )
