"""Streaming jobs whose output can be revised by late data: deduplication, latency tracking and alerts.

Each job keeps a compact log of its input. A micro-batch appends to the log, then recomputes and writes only
the output rows its messages can affect; readers take the latest row per key. All writes are append-only,
only the day partitions affected by a micro-batch are read, and the result does not depend on how messages
are batched.
"""

import logging
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    floor,
    lag,
    last,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    timestamp_millis,
    unhex,
    unix_millis,
    when,
)

from hearthcast.functions.times import HOUR_MS, MINUTE_MS
from hearthcast.operators.messages import (
    filter_messages_with_id,
    decode_monitor_results,
)
from hearthcast.operators.monitoring import in_thousands
from hearthcast.operators.ordering import with_trailing_window
from hearthcast.operators.recent import RECENT_MESSAGES
from hearthcast.storage import Files
from hearthcast.streaming.runs import StreamJob
from hearthcast.streaming.tables import (
    BatchTable,
    TimeRanges,
    get_latest_rows,
    merge_by,
    get_affected_time_ranges,
    in_time_ranges,
)

log = logging.getLogger(__name__)


def _record_ts_millis() -> Column:
    return unix_millis("record_ts").alias("ms")


def _filter_nearby_slots(
    df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    slot: Column,
    offsets: range,
) -> DataFrame:
    """Return rows of ``df`` that match a ``batch_df`` row on ``keys``, with ``slot`` shifted by one of ``offsets``.

    The join key is a struct, whose null fields compare as equal, so null senders still match.
    """
    nearby_slot = explode(sequence(slot + offsets[0], slot + offsets[-1])).alias("slot")
    join_keys_df = (
        batch_df.select(*keys, nearby_slot)
        .select(struct(*keys, "slot").alias("wanted"))
        .distinct()
    )
    return df.join(
        join_keys_df, struct(*keys, slot.alias("slot")) == col("wanted"), "left_semi"
    )


class Deduplicator(StreamJob):
    """Drops duplicate messages that follow one with the same sender and payload within ``horizon_ms``.

    Within a ``horizon_ms`` time slot, only the first occurrence can be an original and only the last can
    affect the next slot. Duplicates are therefore pre-aggregated to one row per slot before the shuffle.
    Payloads are compared by SHA-256 hash and stored once, in the slot's row.
    """

    _KEYS = ("sender_id", "digest")

    def __init__(self, spark: SparkSession, folder: str, horizon_ms: int = HOUR_MS):
        super().__init__(spark, folder)
        self.horizon_ms = horizon_ms
        slot_schema = "slot_ms long, sender_id long, digest binary, first struct<ms long, message_id long>"
        self.slots = BatchTable(
            spark,
            f"{folder}/slots",
            f"{slot_schema}, last_ms long, payload string",
            time="slot_ms",
        )
        self.answers = BatchTable(
            spark, f"{folder}/originals", f"{slot_schema}, is_resend boolean"
        )

    def transform(self, messages_df: DataFrame) -> DataFrame:
        timestamped_df = messages_df.filter(col("payload").isNotNull()).withColumn(
            "ms", _record_ts_millis()
        )
        return timestamped_df.select(
            (col("ms") - pmod("ms", lit(self.horizon_ms))).alias("slot_ms"),
            "sender_id",
            unhex(sha2("payload", 256)).alias("digest"),
            struct("ms", "message_id").alias("first"),
            col("ms").alias("last_ms"),
            "payload",
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = self._KEYS
        slot = floor(col("slot_ms") / self.horizon_ms)
        self.slots.write(
            batch_id,
            merge_by(["slot_ms", *keys], first=F.min, last_ms=F.max, payload=first)(
                batch_df
            ),
        )
        nearby_df = self.slots.read(
            get_affected_time_ranges(
                batch_df, col("slot_ms"), self.horizon_ms, self.horizon_ms
            )
        )
        # A message affects its own slot and the next; recomputing its own slot also requires the previous one.
        slots_df = merge_by(["slot_ms", *keys], first=F.min, last_ms=F.max)(
            _filter_nearby_slots(nearby_df, batch_df, keys, slot, range(-1, 2))
        )
        previous_ms = lag("last_ms").over(Window.partitionBy(*keys).orderBy("slot_ms"))
        flagged_df = slots_df.withColumn(
            "is_resend",
            coalesce(col("first.ms") - previous_ms <= self.horizon_ms, lit(False)),
        )
        self.answers.write(
            batch_id,
            _filter_nearby_slots(flagged_df, batch_df, keys, slot, range(2)).drop(
                "last_ms"
            ),
        )

    def originals(self) -> DataFrame:
        """Return the deduplicated messages without their payloads."""
        originals_df = get_latest_rows(
            self.answers.read(), "slot_ms", *self._KEYS
        ).filter("NOT is_resend")
        return originals_df.select(
            "first.message_id",
            "sender_id",
            timestamp_millis("first.ms").alias("record_ts"),
        )

    def kept(self) -> DataFrame:
        """Return the deduplicated messages with their payloads."""
        return self.originals().join(
            self.slots.read().select("first.message_id", "payload"), "message_id"
        )


class LatencyTracker(StreamJob):
    """Matches each request to the first result with the same sender and id that follows within ``wait_ms``."""

    def __init__(self, spark: SparkSession, folder: str, wait_ms: int = 10 * MINUTE_MS):
        super().__init__(spark, folder)
        self.wait_ms = wait_ms
        event_schema = (
            "is_request boolean, message_id long, sender_id long, id long, ms long"
        )
        self.seen = BatchTable(spark, f"{folder}/seen", event_schema, time="ms")
        latency_schema = (
            "message_id long, id long, result_message_id long, latency_ms long"
        )
        self.answers = BatchTable(spark, f"{folder}/latencies", latency_schema)

    def transform(self, requests_df: DataFrame, results_df: DataFrame) -> DataFrame:
        tagged_requests_df = requests_df.withColumn("is_request", lit(True))
        tagged_results_df = results_df.withColumn("is_request", lit(False))
        return filter_messages_with_id(
            tagged_requests_df.unionByName(tagged_results_df)
        ).select("is_request", "message_id", "sender_id", "id", _record_ts_millis())

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.seen.write(batch_id, batch_df)
        keys = ["sender_id", "id"]
        slot = floor(col("ms") / self.wait_ms)
        nearby_df = self.seen.read(
            get_affected_time_ranges(batch_df, col("ms"), self.wait_ms, self.wait_ms)
        )
        # A message can change matches in its own slot and the previous one, each of which looks one slot ahead.
        matches_df = match_first_results(
            _filter_nearby_slots(nearby_df, batch_df, keys, slot, range(-1, 2)),
            self.wait_ms,
        )
        self.answers.write(
            batch_id,
            _filter_nearby_slots(matches_df, batch_df, keys, slot, range(-1, 1)).drop(
                "sender_id", "ms"
            ),
        )

    def latencies(self) -> DataFrame:
        return get_latest_rows(self.answers.read(), "message_id")


def match_first_results(events_df: DataFrame, wait_ms: int) -> DataFrame:
    """As-of join each request in ``events_df`` to the first result with the same key, 0 to ``wait_ms`` later.

    To avoid a many-to-many join, messages are aggregated to one row per key and millisecond. Each
    ``wait_ms`` slot is then scanned once in reverse time order, with the next slot's results replicated into it.
    This bounds the size of each window partition even when keys are heavily skewed.
    """
    keys = ["sender_id", "id"]
    aggregated_df = events_df.groupBy(*keys, "ms").agg(
        F.min(when(~col("is_request"), col("message_id"))).alias("result"),
        bool_or("is_request").alias("asked"),
    )
    event_slot = floor(col("ms") / wait_ms)
    target_slots = sequence(
        event_slot - col("result").isNotNull().cast("long"), event_slot
    )
    descending_window = Window.partitionBy(*keys, "slot").orderBy(desc("ms"))
    result = when(col("result").isNotNull(), struct("ms", "result"))
    latency = col("next.ms") - col("ms")
    matches_df = (
        aggregated_df.withColumn("slot", explode(target_slots))
        .withColumn("next", last(result, ignorenulls=True).over(descending_window))
        .filter(col("asked") & (col("slot") == event_slot) & (latency <= wait_ms))
        .select(
            struct(*keys, "ms").alias("moment"),
            col("next.result").alias("result_message_id"),
            latency.alias("latency_ms"),
        )
    )
    # Null struct fields compare as equal, so null senders still match. Many requests may share a join
    # key, but each key has at most one match, so adaptive query execution can split skewed partitions.
    requests_df = events_df.filter("is_request").withColumn(
        "moment", struct(*keys, "ms")
    )
    joined_df = requests_df.join(matches_df.hint("merge"), "moment", "left")
    return joined_df.select(
        "message_id", "sender_id", "id", "result_message_id", "latency_ms", "ms"
    )


class ErrorAlerts(StreamJob):
    """Records transitions between ``alert`` and ``normal`` based on the rolling MAE of the last ``size`` results.

    The latest transition is published as ``alert.json``. Results are counted per ``period_ms``, which sets
    the granularity at which a micro-batch locates the ``size`` results before and after its own.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limit_k: float = 35.0,
        size: int = RECENT_MESSAGES,
        period_ms: int = MINUTE_MS,
    ):
        super().__init__(spark, folder)
        self.limit_k = limit_k
        self.size = size
        self.period_ms = period_ms
        key_schema = "ms long, message_id long"
        self.errors = BatchTable(
            spark, f"{folder}/errors", f"{key_schema}, error_k double", time="ms"
        )
        self.counts = BatchTable(spark, f"{folder}/periods", "start_ms long, n long")
        self.answers = BatchTable(
            spark, f"{folder}/states", f"{key_schema}, state string, mae_k double"
        )

    def transform(self, results_df: DataFrame) -> DataFrame:
        error = in_thousands(col("error")).alias("error_k")
        return decode_monitor_results(results_df, ["error"]).select(
            _record_ts_millis(), "message_id", error
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.errors.write(batch_id, batch_df)
        period_start = col("ms") - pmod("ms", lit(self.period_ms))
        self.counts.write(
            batch_id,
            batch_df.groupBy(period_start.alias("start_ms")).agg(count("*").alias("n")),
        )
        if batch_ranges := get_affected_time_ranges(
            batch_df, col("ms"), self.period_ms
        ):
            # A result affects the next `size` results, each of which depends on the preceding `size` results.
            read_ranges = self._widened(batch_ranges)
            is_stale = in_time_ranges(
                [
                    (first_ms, last_ms)
                    for (first_ms, _), (_, last_ms) in zip(batch_ranges, read_ranges)
                ],
                col("ms"),
            )
            recomputed_df = self._state_changes(
                self.errors.read(read_ranges).drop("batch_id")
            ).filter(is_stale)
            previous_df = self._current(
                self.answers.read().filter(is_stale & (col("batch_id") < batch_id))
            )
            previous_mae_df = previous_df.select(
                "ms", "message_id", col("mae_k").alias("was")
            )
            revised_df = recomputed_df.join(
                previous_mae_df, ["ms", "message_id"], "full"
            ).filter(~col("mae_k").eqNullSafe(col("was")))
            self.answers.write(batch_id, revised_df.drop("was"))
        self._publish()

    @staticmethod
    def _current(transitions_df: DataFrame) -> DataFrame:
        """Return the latest version of each transition, dropping those retracted by a tombstone (null state)."""
        return get_latest_rows(transitions_df, "ms", "message_id").filter(
            col("state").isNotNull()
        )

    def _widened(self, time_ranges: TimeRanges) -> TimeRanges:
        """Expand each time range to cover the periods containing the ``size`` results before and after it."""
        counts_df = merge_by(["start_ms"], n=F.sum)(self.counts.read())
        period_start = col("start_ms")
        preceding_df = (
            counts_df.filter(period_start < time_ranges[0][0])
            .orderBy(period_start.desc())
            .limit(self.size)
        )
        following_df = (
            counts_df.filter(period_start > time_ranges[-1][1])
            .orderBy(period_start)
            .limit(self.size)
        )
        starts, counts = zip(
            *sorted(
                counts_df.filter(
                    period_start.between(time_ranges[0][0], time_ranges[-1][1])
                )
                .union(preceding_df)
                .union(following_df)
                .collect()
            )
        )
        prefix_sums = list(accumulate(counts, initial=0))

        def expand_range(first_ms: int, last_ms: int) -> tuple[int, int]:
            start_index = (
                bisect_right(
                    prefix_sums, prefix_sums[bisect_left(starts, first_ms)] - self.size
                )
                - 1
            )
            end_index = bisect_left(
                prefix_sums, prefix_sums[bisect_right(starts, last_ms)] + self.size
            )
            return (
                starts[max(start_index, 0)],
                starts[min(end_index, len(starts)) - 1] + self.period_ms - 1,
            )

        return [expand_range(*time_range) for time_range in time_ranges]

    def _state_changes(self, errors_df: DataFrame) -> DataFrame:
        def build_mae_columns(window: WindowSpec) -> dict[str, Column]:
            return {
                "mae_k": avg("error_k").over(window.rowsBetween(1 - self.size, 0)),
                "mae_before": avg("error_k").over(window.rowsBetween(-self.size, -1)),
            }

        is_alert = col("mae_k") > self.limit_k
        has_changed = is_alert != (col("mae_before") > self.limit_k)
        position = col("position")
        transitions_df = with_trailing_window(
            errors_df, ["ms", "message_id"], self.size, build_mae_columns
        ).filter((position == self.size) | ((position > self.size) & has_changed))
        state = when(is_alert, "alert").otherwise("normal")
        return transitions_df.select("ms", "message_id", state.alias("state"), "mae_k")

    def changes(self) -> DataFrame:
        """Return the state at the first full window of ``size`` results, and every later transition."""
        transitions_df = self._current(self.answers.read())
        return transitions_df.select(
            "message_id", timestamp_millis("ms").alias("record_ts"), "state", "mae_k"
        )

    def _publish(self) -> None:
        latest = (
            self._current(self.answers.read())
            .orderBy(desc("ms"), desc("message_id"))
            .first()
        )
        if latest:
            Files(self.spark).publish_json(f"{self.folder}/alert.json", latest.asDict())
            log.log(
                logging.WARNING if latest.state == "alert" else logging.INFO,
                "Error state: %s",
                latest,
            )
