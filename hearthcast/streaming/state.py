"""Track a stream's latest messages, and counts of all the others, in Spark's state store.

:func:`compact_rows` keeps the latest valid messages per key as individual rows and aggregates the rest into
one counter row per topic partition and outcome. Compacting subsets and then their union is equivalent to
compacting all rows at once. Each task therefore pre-aggregates its partition of a micro-batch before the
shuffle, and a key's state receives only a few rows per task regardless of volume. Late data is never dropped.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hearthcast.operators.messages import REJECT_REASONS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Topic-wide state is salted across this many keys to avoid shuffling all rows to a single task.
NUM_SALTS = 4

# The ``outcome`` column is an index into this tuple.
OUTCOMES = ("usable", *REJECT_REASONS)

# Limit the number of retained state versions. Cleanup runs on each commit, because a short run would end
# before background maintenance starts.
STATE_RETENTION_CONFIG = {
    "spark.sql.streaming.minBatchesToRetain": 3,
    "spark.sql.streaming.stateStore.minDeltasForSnapshot": 2,
    "spark.sql.streaming.stateStore.unloadOnCommit": True,
}

_KEY_COLUMNS = ["has_key", "key"]
_COUNTER_KEY_COLUMNS = [*_KEY_COLUMNS, "topic_partition", "outcome"]
_COUNTER_AGGREGATIONS = {
    "n": "sum",
    "n_new": "sum",
    "first_offset": "min",
    "next_offset": "max",
}


def compact_rows(pdfs: Sequence[pd.DataFrame], size: int) -> pd.DataFrame:
    """Keep the latest ``size`` ``is_recent`` rows per key, newest first, and aggregate the rest into counter rows."""
    pdf = pd.concat(pdfs, ignore_index=True).sort_values(
        ["micros", "message_id"], ascending=False
    )
    keep_mask = pdf["is_recent"] & (
        pdf.groupby([*_KEY_COLUMNS, "is_recent"], sort=False).cumcount() < size
    )
    counters = (
        pdf[~keep_mask & (pdf["n"] > 0)]
        .groupby(_COUNTER_KEY_COLUMNS, as_index=False)
        .agg(_COUNTER_AGGREGATIONS)
    )
    return pd.concat(
        [pdf[keep_mask], _align_to_schema(counters, pdf)], ignore_index=True
    )


def _align_to_schema(pdf: pd.DataFrame, reference_pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.reindex(columns=reference_pdf.columns, fill_value=0).astype(
        reference_pdf.dtypes
    )


def _compact_partition(
    batches: Iterator[pd.DataFrame], size: int, salts: int
) -> Iterator[pd.DataFrame]:
    """Pre-aggregate one partition, flushing early when key cardinality is high.

    A zero-count row is added for each salt so that every salted key emits its state.
    """
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        if buffer and len(buffer[0]) > len(batch):
            yield buffer.pop()
        buffer = [compact_rows([*buffer, batch], size)]
    for remaining_pdf in buffer:
        yield remaining_pdf
        yield _align_to_schema(pd.DataFrame({"key": range(salts)}), remaining_pdf)


def _update_state(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, size: int
) -> Iterator[pd.DataFrame]:
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        if state.exists and not buffer:
            buffer = [
                pd.DataFrame(dict(zip(batch.columns, state.get)))
                .assign(n_new=0)
                .astype(batch.dtypes)
            ]
        buffer = [compact_rows([*buffer, batch], size)]
    state.update(tuple(values.tolist() for _, values in buffer[0].items()))
    yield buffer[0]


def track_recent_state(
    decoded_df: DataFrame, fields: Sequence[str], size: int, by: str | None = None
) -> DataFrame:
    """Return a stream of the cumulative compacted state for each value of ``by`` present in a micro-batch.

    Without ``by``, the state covers the whole topic, salted across ``NUM_SALTS`` keys. ``n`` counts the messages
    a row represents, and ``n_new`` those from the current micro-batch. ``fields`` must be numeric and present
    in every valid message.
    """
    key = col(by) if by else lit(None)
    outcome = coalesce(
        array_position(lit(list(REJECT_REASONS)), col("reject_reason")), lit(0)
    )
    initial_count = lit(1).cast("long")
    # Keep every column non-null, or pandas would convert longs to doubles.
    rows_df = decoded_df.select(
        key.isNotNull().alias("has_key"),
        (coalesce(key, lit(0)) if by else spark_partition_id() % NUM_SALTS)
        .cast("long")
        .alias("key"),
        (lit(0).cast("long") if by else col("topic_partition")).alias(
            "topic_partition"
        ),
        outcome.alias("outcome"),
        (outcome == 0).alias("is_recent"),
        initial_count.alias("n"),
        initial_count.alias("n_new"),
        col("topic_offset").alias("first_offset"),
        (col("topic_offset") + 1).alias("next_offset"),
        unix_micros("record_ts").alias("micros"),
        "message_id",
        *(coalesce(name, lit(0)).alias(name) for name in fields),
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in rows_df.dtypes)
    state_schema = ", ".join(f"{name} array<{dtype}>" for name, dtype in rows_df.dtypes)
    compacted_df = rows_df.mapInPandas(
        partial(_compact_partition, size=size, salts=0 if by else NUM_SALTS), schema
    )
    return compacted_df.groupBy(_KEY_COLUMNS).applyInPandasWithState(
        partial(_update_state, size=size),
        schema,
        state_schema,
        "update",
        GroupStateTimeout.NoTimeout,
    )


def state_key() -> Column:
    """Return the original, nullable ``by`` value of a compacted row."""
    return when(col("has_key"), col("key"))


def summary_columns(fields: Sequence[str]) -> list[Column]:
    """Return aggregate expressions that summarize compacted rows as in :mod:`hearthcast.operators.recent`."""
    entry = struct(timestamp_micros("micros").alias("record_ts"), "message_id", *fields)
    return [
        F.sum(when(col("outcome") == 0, col("n"))).alias("total"),
        sort_array(collect_list(when(col("is_recent"), entry)), asc=False).alias(
            "recent"
        ),
    ]
