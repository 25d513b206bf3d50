"""Resume a monitor from an existing consumer group's committed offsets."""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    struct,
    timestamp_millis,
    unix_millis,
)

from hearthcast.operators.frames import create_small_df
from hearthcast.sources.topics import (
    EARLIEST,
    Topic,
    filter_from_offsets,
    persist_start_offsets,
)
from hearthcast.storage import Files
from hearthcast.streaming.monitors import Monitor
from hearthcast.streaming.runs import UNTIL_DRAINED, Schedule, StreamJob
from hearthcast.streaming.state import OUTCOMES
from hearthcast.streaming.tables import BatchTable

# Sort key for commits. The latest commit takes precedence, even if it rewinds the offset.
COMMIT_ORDER = ("committed_at", "commit_id")

_COMMIT_SCHEMA = (
    "commit_id long, group_name string, topic_name string, topic_partition long, next_offset long, "
    "committed_at timestamp"
)
_DELIVERED_SCHEMA = "topic_partition long, first_offset long, next_offset long, n_delivered long, n_objects long"
_NON_OBJECT_OUTCOMES = [OUTCOMES.index("empty"), OUTCOMES.index("not_object")]


class ConsumerGroup(StreamJob):
    """Streams ``topic`` into ``monitor`` and commits the consumed offsets for each partition."""

    output_mode = Monitor.output_mode
    settings = Monitor.settings
    rereads_batch = False

    def __init__(
        self,
        monitor: Monitor,
        topic: Topic,
        commits: DataFrame,
        name: str,
        topic_name: str,
        auto_offset_reset: str = EARLIEST,
    ):
        """``commits`` covers all groups and is read-only. Partitions with no commit use ``auto_offset_reset``."""
        super().__init__(monitor.spark, monitor.folder)
        self.monitor = monitor
        self.topic = topic
        self.name = name
        self.topic_name = topic_name
        self.given = commits.filter(
            (col("group_name") == name) & (col("topic_name") == topic_name)
        )
        self.committed = BatchTable(
            self.spark, f"{self.folder}/commits", _COMMIT_SCHEMA
        )
        last_id, last_ms = self.given.agg(
            F.max("commit_id"), F.max(unix_millis("committed_at"))
        ).first()
        self._last_given = (last_id or 0, last_ms or 0)
        committed_offsets = self.given.groupBy("topic_partition").agg(
            max_by("next_offset", struct(*COMMIT_ORDER)).alias("committed")
        )
        start = coalesce(
            "committed",
            "first_offset" if auto_offset_reset == EARLIEST else "end_offset",
        )
        offsets = topic.offset_ranges().join(
            committed_offsets, "topic_partition", "left"
        )
        self.starts = persist_start_offsets(
            offsets.select("topic_partition", start.alias("start_offset")), self.folder
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return self.monitor.transform(filter_from_offsets(messages, self.starts))

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Update the monitor and commit offsets derived from its state, so the two always stay consistent."""
        state = self.monitor.merged(batch)
        self.monitor.show(state)
        if not len(state):
            return
        counts = state.assign(
            n_delivered=state["n"],
            n_objects=state["n"] * ~state["outcome"].isin(_NON_OBJECT_OUTCOMES),
        )
        aggregations = {
            "first_offset": "min",
            "next_offset": "max",
            "n_delivered": "sum",
            "n_objects": "sum",
        }
        positions = counts.groupby("topic_partition", as_index=False).agg(aggregations)
        Files(self.spark).publish_json(
            f"{self.folder}/positions.json", positions.to_dict("records")
        )
        last_id, last_ms = self._last_given
        commits = self._delivered().select(
            lit(last_id + 1 + batch_id).cast("long").alias("commit_id"),
            lit(self.name).alias("group_name"),
            lit(self.topic_name).alias("topic_name"),
            "topic_partition",
            "next_offset",
            timestamp_millis(lit(max(last_ms, round(time.time() * 1000)))).alias(
                "committed_at"
            ),
        )
        self.committed.write(batch_id, commits)

    def _delivered(self) -> DataFrame:
        rows = Files(self.spark).read_published(f"{self.folder}/positions.json", [])
        return create_small_df(self.spark, rows, _DELIVERED_SCHEMA)

    def resume(self, schedule: Schedule = UNTIL_DRAINED) -> None:
        self.run(self.topic, schedule=schedule)

    def commits(self) -> DataFrame:
        """Return the group's working commit log: the initial commits plus one per partition per micro-batch."""
        return self.committed.read().drop("batch_id").unionByName(self.given)

    def positions(self) -> DataFrame:
        """Return the group's start offset, delivered message counts and next offset for each partition."""
        return self.starts.join(self._delivered(), "topic_partition", "full").select(
            "topic_partition",
            coalesce("start_offset", "first_offset").alias("start_offset"),
            coalesce("n_delivered", lit(0)).alias("n_delivered"),
            coalesce("n_objects", lit(0)).alias("n_objects"),
            coalesce("next_offset", "start_offset").alias("next_offset"),
        )
