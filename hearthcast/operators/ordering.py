"""Global row numbers, rolling windows and exact quantiles without a single-partition window.

Each operator starts with a distributed sort. The sorted partitions (identified by ``_run``) are
materialized so that task retries cannot change them, and only one total per partition is collected.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from hearthcast.functions.numbers import is_finite
from hearthcast.operators.frames import unpivot_features, literal_array
from hearthcast.operators.lookup import with_count_below
from hearthcast.storage import cached, materialize

# Target rows per block for rolling windows. Blocks are enlarged if their number would exceed MAX_BLOCKS.
BLOCK_ROWS = 8192
MAX_BLOCKS = 20_000

# Number of low bits in which monotonically_increasing_id stores the row index within a partition.
_ROW_INDEX_BITS = 33


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id().bitwiseAND((1 << _ROW_INDEX_BITS) - 1)


def _materialize_partitions(df: DataFrame) -> DataFrame:
    return materialize(
        df.withColumns(
            {"_run": spark_partition_id(), "_place": row_index_in_partition()}
        )
    )


def _materialize_sorted_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    # Cache the input because range partitioning takes an extra pass to sample the boundaries.
    with cached(df) as cached_df:
        return _materialize_partitions(
            cached_df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        )


def _partition_prefix_sum(totals: Mapping[int, int]) -> Column:
    """Return the sum of ``totals`` over all partitions before the current row's partition."""
    ordered_totals = (
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    )
    return literal_array(list(accumulate(ordered_totals, initial=0)), "long")[
        col("_run")
    ]


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Add column ``name`` with consecutive row numbers from ``start``, ordered by ``order_by``.

    ``order_by`` must be a unique sort key, which also lets the sort split a skewed value across partitions.
    If it is empty, rows are numbered in their existing order without a shuffle.
    """
    partitioned = (
        _materialize_sorted_partitions(df, order_by)
        if order_by
        else _materialize_partitions(df)
    )
    sizes = dict(partitioned.groupBy("_run").count().collect())
    return partitioned.withColumn(
        name, _partition_prefix_sum(sizes) + col("_place") + start
    ).drop("_run", "_place")


def running_total(
    df: DataFrame, order_by: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add column ``name`` with the inclusive cumulative sum of the long column ``value``, ordered by ``order_by``."""
    partitioned = _materialize_sorted_partitions(df, order_by)
    totals = dict(partitioned.groupBy("_run").agg(F.sum(value)).collect())
    local_cumsum = F.sum(value).over(Window.partitionBy("_run").orderBy("_place"))
    return partitioned.withColumn(
        name, _partition_prefix_sum(totals) + local_cumsum
    ).drop("_run", "_place")


def _with_range_bucket(
    df: DataFrame, order_by: Sequence[str], bucket_size: int
) -> DataFrame:
    """Add ``_run``, a bucket ID increasing with ``order_by``. Bounds are hash-sampled at about 1 in ``bucket_size``."""
    keyed = df.withColumn("_key", struct(*order_by))
    sampled = keyed.filter(pmod(xxhash64("_key"), lit(bucket_size)) == 0).select(
        to_json("_key")
    )
    keys = [json.loads(row[0]) for row in sampled.collect()]
    bounds = sort_array(
        literal_array(keys, keyed.schema["_key"].dataType.simpleString())
    )
    return with_count_below(
        keyed.withColumn("_ends", bounds), "_run", "_ends", "_key", len(keys)
    ).drop("_ends", "_key")


def with_trailing_window(
    df: DataFrame,
    order_by: Sequence[str],
    lookback: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add a one-based ``position`` and window ``columns`` that use up to ``lookback`` preceding rows.

    ``columns`` receives a logically global window ordered by the unique key ``order_by`` and sets its frame.
    Rows are shuffled once into range buckets, and the window is evaluated per bucket. This is correct except
    for each bucket's first ``lookback`` rows, so only those and the ``lookback`` rows before them are reshuffled.
    """
    with cached(df) as cached_df:
        block_rows = max(BLOCK_ROWS, 8 * lookback, cached_df.count() // MAX_BLOCKS)
        bucket_window = Window.partitionBy("_run").orderBy(*order_by)
        window_cols = {
            "_place": row_number().over(bucket_window),
            **columns(bucket_window),
        }
        bucketed = materialize(
            _with_range_bucket(cached_df, order_by, block_rows).withColumns(window_cols)
        )
    sizes = dict(bucketed.groupBy("_run").count().collect())
    size = literal_array(
        [sizes.get(bucket, 0) for bucket in range(max(sizes, default=0) + 1)], "long"
    )[col("_run")]
    numbered = bucketed.withColumn(
        "position", _partition_prefix_sum(sizes) + col("_place")
    )

    is_head = col("_place") <= lookback
    current_block = expr(f"(position - 1) div {block_rows}")
    last_block = expr(f"(position - 1 + {lookback}) div {block_rows}")
    edge_rows = numbered.filter(is_head | (col("_place") > size - lookback)).select(
        *df.columns, "_place", "position"
    )
    blocks = edge_rows.withColumn(
        "_block", explode(sequence(current_block, last_block))
    )
    recomputed = blocks.withColumns(
        dict(columns(Window.partitionBy("_block").orderBy("position")))
    )
    head_rows = recomputed.filter(is_head & (col("_block") == current_block)).drop(
        "_block"
    )
    return head_rows.unionByName(numbered.filter(~is_head).drop("_run")).drop("_place")


def exact_quantiles(
    table: DataFrame, features: Sequence[str], n_bins: int
) -> dict[str, list[float]]:
    """Return the ``n_bins - 1`` quantiles that split each feature's finite values into equal-frequency bins.

    For n values, quantile k is the value at rank ``ceil(k * n / n_bins)``. Features with no finite values
    are omitted. Only distinct values are sorted, so a frequent value takes just one row.
    """
    values = table.select(unpivot_features(features)).filter(is_finite("value"))
    partitioned = _materialize_sorted_partitions(
        values.groupBy("feature", "value").count(), ["feature", "value"]
    )
    totals: dict[str, dict[int, int]] = {}
    for feature, partition_id, count in (
        partitioned.groupBy("feature", "_run").agg(F.sum("count")).collect()
    ):
        totals.setdefault(feature, {})[partition_id] = count
    if not totals:
        return {}

    def apply_per_feature(build_expr: Callable[[dict[int, int]], Column]) -> Column:
        return coalesce(
            *[
                when(col("feature") == name, build_expr(counts))
                for name, counts in totals.items()
            ]
        )

    local_cumsum = F.sum("count").over(
        Window.partitionBy("feature", "_run").orderBy("value")
    )
    ranked = partitioned.withColumns(
        {
            "rank": apply_per_feature(_partition_prefix_sum) + local_cumsum,
            "n": apply_per_feature(
                lambda counts: lit(sum(counts.values())).cast("long")
            ),
        }
    )
    # Quantile k is the smallest value whose rank is at least k * n / n_bins.
    bin_minima = ranked.groupBy(
        "feature", expr(f"rank * {n_bins} div n").alias("reached")
    ).agg(F.min("value"))
    quantiles: dict[str, list[float]] = {
        name: [] for name in features if name in totals
    }
    for feature, bin_index, value in sorted(bin_minima.collect()):
        quantiles[feature] += [value] * (
            min(bin_index, n_bins - 1) - len(quantiles[feature])
        )
    return quantiles
