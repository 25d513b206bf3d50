"""Staging and profiling uploaded CSV files before training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    element_at,
    get,
    lower,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from hearthcast.functions import csv_cells
from hearthcast.functions.names import clean_name_column
from hearthcast.operators import csv_lines
from hearthcast.operators.columns import LABEL_NAME
from hearthcast.operators.csv_lines import FILE_KEY, LINE_KEY
from hearthcast.profiles import HOUSE
from hearthcast.sources.csv_files import stage_lines
from hearthcast.sources.tables import read_uploaded_lines
from hearthcast.storage import resolve_job_dir

# Folders containing house data, and the subset whose files have no header row.
HOUSE_FOLDERS = ("train", "stream", "legacy")
HEADERLESS_FOLDERS = ("legacy",)


def stage_csv_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy every uploaded file to shared storage unchanged, and return a summary of the staged files."""
    return stage_lines(
        read_uploaded_lines(spark, data_dir),
        f"{resolve_job_dir(spark, out_dir)}/uploads",
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all of its lines."""
    return csv_lines.profile_file_columns(read_uploaded_lines(spark, data_dir)).select(
        *FILE_KEY,
        (col("place") + 1).alias("position"),
        col("name").alias("header_name"),
        csv_cells.resolve_type_name(col("kinds")).alias("inferred_type"),
        (col("n_cells") - col("n_empty")).alias("n_values"),
        col("n_empty").alias("n_missing"),
    )


def csv_scan_houses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the house files against their declared schema, and assign each line a status.

    The output table is partitioned by status: ``ok`` holds typed rows, and the other partitions
    quarantine rejected lines with their raw text.
    """
    column_names = [*HOUSE.features, HOUSE.label]
    parsed = csv_lines.parse_by_position(
        read_uploaded_lines(spark, data_dir, *HOUSE_FOLDERS),
        column_names,
        HEADERLESS_FOLDERS,
    )
    output = parsed.withColumn("line", when(col("status") != "ok", col("line")))
    path = f"{resolve_job_dir(spark, out_dir)}/houses"
    output.write.partitionBy("status").parquet(path, mode="overwrite")
    return (
        spark.read.schema(output.schema)
        .parquet(path)
        .select(*LINE_KEY, "status", *column_names)
    )


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize column names as training does, and flag case-insensitive collisions within each file."""
    headers = csv_lines.extract_file_headers(read_uploaded_lines(spark, data_dir)).rows
    normalized = headers.withColumn("names", transform("header", clean_name_column))
    columns = normalized.select(
        *FILE_KEY, "header", "names", posexplode("names").alias("place", "clean_name")
    )
    matching_names = F.filter("names", lambda name: lower(name) == lower("clean_name"))
    return columns.select(
        *FILE_KEY,
        (col("place") + 1).alias("position"),
        get("header", "place").alias("raw_name"),
        "clean_name",
        (size(matching_names) > 1).alias("clash"),
    )


def resolve_label_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and feature columns that training would select for each file."""
    column_info = struct(
        (col("place") + 1).alias("position"),
        clean_name_column("name").alias("name"),
        csv_cells.is_numeric(col("kinds")).alias("numeric"),
    )
    columns = csv_lines.profile_file_columns(read_uploaded_lines(spark, data_dir))
    file_schemas = columns.groupBy(*FILE_KEY).agg(
        sort_array(collect_list(column_info)).alias("columns")
    )
    named_label = get(
        F.filter("columns", lambda column: column["name"] == LABEL_NAME), 0
    )
    with_label = file_schemas.withColumn(
        "label", coalesce(named_label, element_at("columns", -1))
    )
    features = F.filter(
        "columns",
        lambda column: column["numeric"]
        & (column["position"] != col("label.position")),
    )
    return with_label.select(
        *FILE_KEY,
        col("label.name").alias("label_source"),
        col("label.position").alias("label_position"),
        col("label.numeric").alias("label_numeric"),
        array_join(features["name"], ",").alias("features"),
        size(features).alias("n_features"),
    )
