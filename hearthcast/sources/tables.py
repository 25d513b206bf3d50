"""Readers for the service's tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from hearthcast.storage import Files

ENVELOPE_SCHEMA = "message_id long, topic_partition long, topic_offset long, record_ts timestamp, sender_id long, payload string"
TOPICS = (
    "house_requests",
    "house_predictions",
    "district_requests",
    "district_results",
)

# Schemas of the tables written by the service. Other tables' schemas are inferred from their files.
SCHEMAS = dict.fromkeys(TOPICS, ENVELOPE_SCHEMA) | {
    "saved_models": (
        "model_id long, model_path string, saved_at timestamp, has_metadata boolean, feature_names array<string>"
    ),
    "forest_trees": (
        "tree_id long, model_id long, nodes array<struct<"
        "feature_index int, threshold double, left_child int, right_child int, mean_price double, row_count long>>"
    ),
}

# Parsing or scoring a row costs far more than reading it, so repartitioning can be worth the shuffle. It is not
# for tiny tables, or for tables large enough that each core already has many input splits to process.
TINY_BYTES = 256 * 1024
SMALL_BYTES_PER_CORE = 1024 * 1024
LARGE_BYTES_PER_CORE = 512 * 1024 * 1024

# A scan is skewed if one task reads at least this multiple of the average row count per core.
SKEW_FACTOR = 2


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.load(table_path(data_dir, name), "parquet", SCHEMAS.get(name))


def read_uploaded_lines(spark: SparkSession, data_dir: str, *folders: str) -> DataFrame:
    """Read the lines of the uploaded CSV files, optionally filtered to ``folders``."""
    lines_df = read_table(spark, data_dir, "csv_lines")
    return lines_df.filter(col("folder").isin(*folders)) if folders else lines_df


def read_balanced(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row processing, repartitioning across all cores if the scan is skewed."""
    df = read_table(spark, data_dir, name)
    return (
        repartition_to_default_parallelism(df)
        if is_skewed(df, table_path(data_dir, name))
        else df
    )


def is_skewed(df: DataFrame, path: str) -> bool:
    """Return whether scanning ``df`` from ``path`` would leave most cores idle while a few tasks run.

    Scans are split by byte size and row group. Small tables produce too few splits, and duplicate rows
    compress so well that millions fit in one split. Counting rows per split only reads the file footers.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    size_bytes = Files(spark).size(path)
    if not TINY_BYTES <= size_bytes < n_cores * LARGE_BYTES_PER_CORE:
        return False
    if size_bytes < n_cores * SMALL_BYTES_PER_CORE:
        return True
    max_rows, total_rows = (
        df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    return bool(total_rows) and max_rows * n_cores >= SKEW_FACTOR * total_rows


def repartition_to_default_parallelism(df: DataFrame) -> DataFrame:
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
