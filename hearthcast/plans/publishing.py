"""Producer jobs that publish table rows to a topic as scoring requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthcast.operators.csv_lines import LINE_KEY, parse_by_position, parse_by_header
from hearthcast.operators.messages import decode, encode_request_payload
from hearthcast.operators.ordering import number_rows
from hearthcast.profiles import DISTRICT, HOUSE
from hearthcast.sources.tables import read_balanced, read_table, read_uploaded_lines
from hearthcast.sources.topics import FolderTopic
from hearthcast.storage import resolve_job_dir

DEFAULT_RECORD_LIMIT = 1_000

# Limits up to this size are applied with a top-k, which holds all k rows in a single task.
_TOP_K_LIMIT = 100_000


def _with_sequential_id(
    df: DataFrame, order_by: Sequence[str], limit: int | None
) -> DataFrame:
    """Add a zero-based ``id`` ordered by ``order_by`` and keep the first ``limit`` rows (all if 0 or None)."""
    if limit is not None and limit < 0:
        raise ValueError(f"A record limit cannot be negative, but is {limit}.")
    candidates = (
        df.orderBy(*order_by).limit(limit) if limit and limit <= _TOP_K_LIMIT else df
    )
    numbered = number_rows(candidates, order_by, "id", start=0)
    return numbered.filter(col("id") < limit) if limit else numbered


def build_numbered_requests(
    df: DataFrame, order_by: Sequence[str], limit: int | None = None
) -> DataFrame:
    """Build labelled requests with a zero-based ``id`` and a ``payload`` from district rows with wire field names."""
    payload_fields = {name: name for name in DISTRICT.wire_fields} | {
        "actual_price": DISTRICT.label
    }
    return _with_sequential_id(df, order_by, limit).withColumn(
        "payload", encode_request_payload(payload_fields, col("id"))
    )


def requests_from_district_csv(lines: DataFrame, limit: int | None = None) -> DataFrame:
    """Build one labelled request per data line of the district CSV files, numbered in file order."""
    return build_numbered_requests(
        parse_by_header(lines, [*DISTRICT.wire_fields, DISTRICT.label]), LINE_KEY, limit
    )


def requests_from_districts(
    districts: DataFrame, limit: int | None = None
) -> DataFrame:
    """Build one labelled request per district, numbered in order of district id, which is kept as ``source_id``."""
    df = districts.select(
        col(DISTRICT.key).alias("source_id"), *DISTRICT.as_wire_fields(), DISTRICT.label
    )
    return build_numbered_requests(df, ["source_id"], limit)


def requests_from_houses(houses: DataFrame) -> DataFrame:
    """Build one request per house. The payload excludes the house's id and price."""
    return houses.select(
        col(HOUSE.key).alias("source_id"),
        encode_request_payload(HOUSE.columns).alias("payload"),
    )


def requests_from_house_csv(lines: DataFrame, limit: int | None = None) -> DataFrame:
    """Build one request per well-formed data line of the house CSV files, with an ``id`` in file order."""
    parsed_lines = parse_by_position(lines, [*HOUSE.features, HOUSE.label])
    valid_lines = parsed_lines.filter(col("status") == "ok").select(
        *LINE_KEY, *HOUSE.features
    )
    return _with_sequential_id(valid_lines, LINE_KEY, limit).withColumn(
        "payload", encode_request_payload(HOUSE.columns)
    )


def _publish(
    requests: DataFrame,
    topic_name: str,
    out_dir: str | None,
    sequence: str | None = None,
) -> DataFrame:
    """Append ``requests`` to the job's topic and read back only the appended messages."""
    spark = requests.sparkSession
    topic = FolderTopic(spark, f"{resolve_job_dir(spark, out_dir)}/{topic_name}")
    topic.append(requests, sequence)
    return topic.read_traced(own_only=True)


def publish_districts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the files uploaded to ``census`` as numbered, labelled requests."""
    requests = requests_from_district_csv(
        read_uploaded_lines(spark, data_dir, "census")
    )
    published = _publish(requests, "district_requests", out_dir, "id")
    decoded = decode(published, [*DISTRICT.wire_fields, "actual_price"], ["id"])
    return decoded.select("id", *DISTRICT.as_features(), "actual_price", "payload")


def publish_first_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: int | None = DEFAULT_RECORD_LIMIT,
) -> DataFrame:
    """Publish only the first ``limit`` districts, as a smoke test before publishing the full table."""
    requests = requests_from_districts(
        read_table(spark, data_dir, DISTRICT.table), limit
    )
    decoded = decode(
        _publish(requests, "district_requests", out_dir, "id"), ["actual_price"], ["id"]
    )
    return decoded.select("id", col("source_id").alias(DISTRICT.key), "actual_price")


def publish_houses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every house as a request, using the model's wire field names."""
    published = _publish(
        requests_from_houses(read_balanced(spark, data_dir, HOUSE.table)),
        "house_requests",
        out_dir,
    )
    decoded = decode(published, HOUSE.wire_fields)
    return decoded.select(
        col("source_id").alias(HOUSE.key), *HOUSE.wire_fields, "payload"
    )


def publish_house_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the files uploaded to ``stream`` as house requests, in file order, skipping malformed lines."""
    requests = requests_from_house_csv(read_uploaded_lines(spark, data_dir, "stream"))
    published = _publish(
        requests.withColumn("source_id", col("id")), "house_requests", out_dir, "id"
    )
    return decode(published, HOUSE.wire_fields).select(
        col("source_id").alias("position"), *HOUSE.wire_fields
    )
