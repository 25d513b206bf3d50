"""Mergeable summaries of the latest messages in a topic, overall or per key.

A summary contains ``total``, the message count, and ``recent``, the latest messages, newest first.
Merging partial summaries gives the summary of the whole topic, so the result does not depend on
partitioning, micro-batch boundaries or late arrival.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    desc,
    flatten,
    lit,
    row_number,
    sort_array,
    struct,
    try_divide,
)

# Messages are ordered by producer timestamp, then by position in the topic.
MESSAGE_ORDER = ("record_ts", "message_id")

RECENT_MESSAGES = 100


def summarize_recent(
    messages: DataFrame,
    value_cols: Sequence[str],
    size: int = RECENT_MESSAGES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one summary per key in ``by``, or exactly one if ``by`` is empty. Scans ``messages`` twice.

    Each task emits at most ``size`` messages per key, regardless of its input size.
    """
    newest_first = [desc(name) for name in MESSAGE_ORDER]
    if by:
        rank = row_number().over(Window.partitionBy(*by).orderBy(*newest_first))
        latest = messages.withColumn("_rank", rank).filter(col("_rank") <= size)
    else:
        latest = messages.orderBy(*newest_first).limit(size)
    entries = latest.select(*by, struct(*MESSAGE_ORDER, *value_cols).alias("entry"))
    totals = messages.groupBy(*by).agg(count("*").alias("total"))
    return (
        totals.unionByName(entries, allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            F.sum("total").alias("total"),
            sort_array(collect_list("entry"), asc=False).alias("recent"),
        )
    )


def collect_latest_messages(
    messages: DataFrame, value_cols: Sequence[str], size: int = RECENT_MESSAGES
) -> DataFrame:
    """Compute only the ``recent`` column of a summary, in a single pass."""
    latest = messages.orderBy(*[desc(name) for name in MESSAGE_ORDER]).limit(size)
    return latest.agg(
        sort_array(collect_list(struct(*MESSAGE_ORDER, *value_cols)), asc=False).alias(
            "recent"
        )
    )


def merge_latest_entries(recent_arrays: Column, size: int) -> Column:
    """Merge an array of ``recent`` arrays, keeping the latest ``size`` entries."""
    return F.slice(sort_array(flatten(recent_arrays), asc=False), 1, size)


def array_mean(values: Column) -> Column:
    """Return the mean of an array of doubles, or null if it is empty."""
    return try_divide(
        aggregate(values, lit(0.0), lambda acc, x: acc + x), F.size(values)
    )
