"""Plain Parquet tables written incrementally by a stream. There is no watermark, so late data is never dropped.

Each micro-batch overwrites its own partition, which makes replays idempotent. Readers merge the
partitions with a regular aggregation: summing partial counts, or taking the latest row per key.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import batched, chain, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, max_by, struct

from hearthcast.functions.times import DAY_MS
from hearthcast.operators.frames import create_small_df
from hearthcast.storage import Files

# Maximum number of time ranges used to cover the timestamps affected by a micro-batch.
MAX_TIME_RANGES = 32

TimeRanges = Sequence[tuple[int, int]]


class BatchTable:
    """A table partitioned by ``batch_id``, or by ``day`` and ``batch_id`` if ``time`` names a millisecond column."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, time: str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = f"{schema}, {'day long, ' if time else ''}batch_id long"
        self.time = time

    def write(self, batch_id: int, df: DataFrame) -> None:
        if not self.time:
            df.write.parquet(f"{self.path}/batch_id={batch_id}", mode="overwrite")
            return
        output_df = df.withColumns(
            {"day": floor(col(self.time) / DAY_MS), "batch_id": lit(batch_id)}
        )
        writer = output_df.sortWithinPartitions(
            "day", "batch_id", self.time
        ).write.partitionBy("day", "batch_id")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def read(self, time_ranges: TimeRanges | None = None) -> DataFrame:
        """Read rows with their ``batch_id``, optionally filtered to ``time_ranges``.

        Day partitions outside the ranges are pruned without listing their files.
        """
        partitions = Files(self.spark).children(self.path)
        if time_ranges is not None:
            days = {name: int(name.removeprefix("day=")) for name in partitions}
            partitions = [
                name
                for name in partitions
                if any(
                    lo // DAY_MS <= days[name] <= hi // DAY_MS for lo, hi in time_ranges
                )
            ]
        if not partitions:
            return create_small_df(self.spark, [], self.schema).drop("day")
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        if time_ranges is None:
            return reader.parquet(self.path).drop("day")
        df = reader.parquet(*(f"{self.path}/{name}" for name in partitions))
        return df.filter(in_time_ranges(time_ranges, col(self.time))).drop("day")


def merge_by(
    keys: Sequence[str], **aggregates: Callable[[str], Column]
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that groups by ``keys`` and applies the given aggregate function to each named column."""
    return lambda df: df.groupBy(*keys).agg(
        *[agg_fn(name).alias(name) for name, agg_fn in aggregates.items()]
    )


def get_latest_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``batch_id``."""
    values = struct(*(name for name in df.columns if name not in (*keys, "batch_id")))
    return (
        df.groupBy(*keys)
        .agg(max_by(values, "batch_id").alias("latest"))
        .select(*keys, "latest.*")
    )


def get_affected_time_ranges(
    df: DataFrame, timestamp_ms: Column, period_ms: int, margin_ms: int = 0
) -> TimeRanges:
    """Return up to ``MAX_TIME_RANGES`` inclusive millisecond ranges covering the periods in ``df`` plus a margin."""
    periods = sorted(
        row[0]
        for row in df.select(floor(timestamp_ms / period_ms)).distinct().collect()
    )
    gaps = [
        (curr - prev, prev, curr) for prev, curr in pairwise(periods) if curr - prev > 1
    ]
    largest_gaps = sorted(
        gap[1:] for gap in sorted(gaps, reverse=True)[: MAX_TIME_RANGES - 1]
    )
    bounds = [*periods[:1], *chain.from_iterable(largest_gaps), *periods[-1:]]
    return [
        (first * period_ms - margin_ms, (last + 1) * period_ms - 1 + margin_ms)
        for first, last in batched(bounds, 2)
    ]


def in_time_ranges(time_ranges: TimeRanges, timestamp_ms: Column) -> Column:
    """Return a predicate for timestamps within ``time_ranges`` that can be pushed down to the scan."""
    return reduce(
        or_,
        (timestamp_ms.between(start_ms, end_ms) for start_ms, end_ms in time_ranges),
        lit(False),
    )
