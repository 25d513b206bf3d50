"""Dashboard and error monitor views over a summary of recent messages.

Batch and streaming jobs build the same summaries (see :mod:`hearthcast.operators.recent`),
so they share these views.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    posexplode,
    reverse,
    size,
    sqrt,
    transform,
    unix_millis,
)

from hearthcast.functions.numbers import zero_if_null
from hearthcast.operators.recent import array_mean
from hearthcast.profiles import FEED_NAMES, THOUSANDS_PER_UNIT

FEED_LENGTH = 50

FEED_FIELDS = ["prediction", *FEED_NAMES]
SERIES_FIELDS = ["id", "actual_price", "predicted_price", "error"]


def price_stats() -> list[Column]:
    """Return ``total`` and the average, maximum and minimum recent price. All are 0 if there are no messages."""
    prices = col("recent.prediction")
    return [
        coalesce("total", lit(0)).alias("total"),
        zero_if_null(array_mean(prices)).alias("avg_price"),
        zero_if_null(array_max(prices)).alias("max_price"),
        zero_if_null(array_min(prices)).alias("min_price"),
    ]


def feed_columns() -> list[Column]:
    """Return the feed record columns for a numbered prediction, with human-readable feature names."""
    features = [col(wire_name).alias(name) for wire_name, name in FEED_NAMES.items()]
    timestamp = unix_millis("record_ts").alias("timestamp_ms")
    return [col("id"), col("message_id"), col("prediction"), *features, timestamp]


def feed(summary: DataFrame, limit: int = FEED_LENGTH) -> DataFrame:
    """Return the latest feed records, newest first. ``id`` is the one-based position among all messages."""
    entries = summary.select(
        "total", posexplode(F.slice("recent", 1, limit)).alias("age", "entry")
    )
    return entries.select((col("total") - col("age")).alias("id"), "entry.*").select(
        feed_columns()
    )


def in_thousands(error: Column) -> Column:
    """Return the absolute error in thousands of dollars."""
    return F.abs(error) * THOUSANDS_PER_UNIT


def error_metrics() -> list[Column]:
    """Return ``samples``, ``mae_k`` and ``rmse_k`` for the recent results. MAE and RMSE are null if there are none."""
    abs_errors = transform("recent.error", in_thousands)
    return [
        size("recent").cast("long").alias("samples"),
        array_mean(abs_errors).alias("mae_k"),
        sqrt(array_mean(transform(abs_errors, lambda error: error * error))).alias(
            "rmse_k"
        ),
    ]


def error_series(summary: DataFrame) -> DataFrame:
    """Return the data points for the error monitor's charts, oldest first, in thousands of dollars."""
    entries = summary.select(
        posexplode(reverse("recent")).alias("sample_index", "entry")
    )
    return entries.select(
        "sample_index",
        "entry.message_id",
        "entry.id",
        (col("entry.actual_price") * THOUSANDS_PER_UNIT).alias("actual_k"),
        (col("entry.predicted_price") * THOUSANDS_PER_UNIT).alias("predicted_k"),
        in_thousands(col("entry.error")).alias("abs_error_k"),
    )
