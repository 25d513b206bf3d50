"""Batch jobs that rebuild the dashboard's feed and summary from the full prediction topic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    lit,
    percentile_approx,
    posexplode,
)

from hearthcast.functions import formats
from hearthcast.functions.times import utc_day, utc_hour
from hearthcast.operators import monitoring
from hearthcast.operators.frames import literal_array
from hearthcast.operators.messages import (
    filter_complete_requests,
    decode_dashboard_messages,
)
from hearthcast.operators.ordering import (
    with_trailing_window,
    number_rows,
    running_total,
)
from hearthcast.operators.recent import MESSAGE_ORDER, RECENT_MESSAGES, summarize_recent
from hearthcast.sources.tables import read_balanced

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def _read_predictions(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = ("prediction",)
) -> DataFrame:
    messages = read_balanced(spark, data_dir, "house_predictions")
    return decode_dashboard_messages(messages, fields).select(*MESSAGE_ORDER, *fields)


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every prediction as a feed record, numbered from 1 across all partitions."""
    numbered = number_rows(
        _read_predictions(spark, data_dir, monitoring.FEED_FIELDS), MESSAGE_ORDER, "id"
    )
    return numbered.select(monitoring.feed_columns())


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current dashboard feed: the latest 50 records, newest first."""
    messages = _read_predictions(spark, data_dir, monitoring.FEED_FIELDS)
    return monitoring.feed(
        summarize_recent(messages, monitoring.FEED_FIELDS, monitoring.FEED_LENGTH)
    )


def recent_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current dashboard summary: the total prediction count and price statistics for the latest 100."""
    summary = summarize_recent(_read_predictions(spark, data_dir), ["prediction"])
    return summary.select(monitoring.price_stats())


def _with_recent_stats(messages: DataFrame) -> DataFrame:
    def build_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rowsBetween(1 - RECENT_MESSAGES, 0)
        aggregates = {"avg_price": avg, "max_price": F.max, "min_price": F.min}
        return {
            name: aggregate("prediction").over(trailing_window)
            for name, aggregate in aggregates.items()
        }

    return with_trailing_window(
        messages, MESSAGE_ORDER, RECENT_MESSAGES - 1, build_rolling_stats
    )


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard summary as of each message."""
    stats = _with_recent_stats(_read_predictions(spark, data_dir))
    return stats.select(
        "message_id",
        col("position").alias("total"),
        "avg_price",
        "max_price",
        "min_price",
    )


def dashboard_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard summary as of the end of each hour with traffic.

    Only the last 100 messages of an hour can appear in a snapshot, so each task drops the rest early.
    """
    messages = _read_predictions(spark, data_dir).withColumn(
        "hour_start", utc_hour("record_ts")
    )
    hourly = summarize_recent(
        messages, ["prediction"], by=["hour_start"]
    ).withColumnRenamed("total", "n_new")
    cumulative = running_total(hourly, ["hour_start"], "n_new", "total")
    entries = cumulative.select(
        "hour_start", "n_new", "total", posexplode("recent").alias("age", "entry")
    )
    stats = _with_recent_stats(entries.select("*", "entry.*").drop("entry"))
    return stats.filter("age = 0").select(
        "hour_start", "n_new", "total", "avg_price", "max_price", "min_price"
    )


def dashboard_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the display text for each prediction card: price, living area, year built and UTC time of day."""
    price, area, year = fields = ("prediction", "f_4012", "f_2016")
    return _read_predictions(spark, data_dir, fields).select(
        "message_id",
        formats.whole_dollars(col(price)).alias("price_text"),
        concat(formats.format_integer(col(area)), lit(" sq ft")).alias("area_text"),
        concat(lit("Built "), formats.format_integer(col(year), grouped=False)).alias(
            "built_text"
        ),
        formats.format_time_of_day(col("record_ts")).alias("time_text"),
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the predicted price per day and overall, using mergeable sketches."""
    predictions = filter_complete_requests(
        read_balanced(spark, data_dir, "house_predictions"), ["prediction"]
    )
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    periods = (
        predictions.withColumn("day", utc_day("record_ts"))
        .rollup("day")
        .agg(
            count("*").alias("n_prices"),
            percentile_approx("prediction", probabilities, 2_000).alias("prices"),
        )
    )
    return periods.select(
        "day", "n_prices", posexplode("prices").alias("place", "price")
    ).select(
        coalesce(col("day").cast("string"), lit("all")).alias("period"),
        literal_array(PERCENTILES, "int")[col("place")].alias("percentile"),
        "n_prices",
        "price",
    )
