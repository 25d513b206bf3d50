"""A file-backed topic with time-based retention that can be applied while streams are reading.

Expiration takes effect atomically by publishing each partition's new start offset. The topic path and message
offsets never change, so a lagging reader simply resumes from the new start. Storage is reclaimed afterwards:
fully expired files are deleted, and only files that span a partition's new start offset are rewritten.
An interruption at any point never loses a retained message.

Only loads written by the current run are cleaned up. Expired messages from earlier runs are hidden from all
readers, and :meth:`RetainedTopic.expired_files` lists their files for the storage owner.
"""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_extract,
    unix_millis,
    when,
)

from hearthcast.functions.times import DAY_MS
from hearthcast.operators.frames import create_small_df
from hearthcast.operators.lookup import Lookup
from hearthcast.sources.offset_source import LOAD_PREFIX, RETENTION_FILE
from hearthcast.sources.topics import (
    FolderTopic,
    Topic,
    filter_from_offsets,
    is_expired,
    collect_by_partition,
    with_first_offset,
)
from hearthcast.storage import temporary_folders

log = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "topic_partition long, first_offset long, n_expired long, n_kept long, n_lost long"
)


def first_retained_offsets(messages_df: DataFrame, retention_ms: int) -> dict[int, int]:
    """Return each partition's first offset within ``retention_ms`` of the topic's latest message.

    Falls back to the partition's end offset if all of its messages are older.
    """
    offset = col("topic_offset")
    timestamp_ms = unix_millis("record_ts")
    cutoff_ms = (messages_df.agg(F.max(timestamp_ms)).first()[0] or 0) - retention_ms
    first_offset = coalesce(
        F.min(when(timestamp_ms >= cutoff_ms, offset)), F.max(offset) + 1
    )
    offsets_by_partition = collect_by_partition(
        messages_df.groupBy("topic_partition").agg(first_offset)
    )
    return {partition: values[0] for partition, values in offsets_by_partition.items()}


class RetainedTopic(FolderTopic):
    """A Parquet topic with time-based retention.

    If ``origin`` is set, this is a working copy of that topic: the first ``expire`` copies its retained messages.
    """

    def __init__(self, spark: SparkSession, path: str, origin: Topic | None = None):
        super().__init__(spark, path)
        self.origin = origin

    def read_from(self, positions_df: DataFrame) -> DataFrame:
        """Read each partition from its ``next_offset``, or from the first retained offset if that has expired."""
        lagging_df = positions_df.join(self.offset_ranges(), "topic_partition").filter(
            "next_offset < first_offset"
        )
        n_partitions, n_lost = lagging_df.agg(
            count("*"), F.sum(col("first_offset") - col("next_offset"))
        ).first()
        if n_partitions:
            log.warning(
                "%d offsets in %d partitions of %s expired unread",
                n_lost,
                n_partitions,
                self.path,
            )
        return filter_from_offsets(
            self.read(), positions_df.withColumnRenamed("next_offset", "start_offset")
        )

    def expire(
        self, positions_df: DataFrame | None = None, retention_ms: int = DAY_MS
    ) -> DataFrame:
        """Expire messages before each partition's first offset within ``retention_ms`` of the topic's latest message.

        Returns ``first_offset``, ``n_expired``, ``n_kept`` and ``n_lost`` for each partition that had messages.
        ``n_lost`` counts expired messages at or after the reader's ``next_offset`` in ``positions_df``, and is
        null if the reader has no offset for the partition.
        """
        needs_copy = self.origin is not None and not self.n_loads()
        messages_df = self.origin.read() if needs_copy else self._kept(self._stored())
        first_offsets = first_retained_offsets(messages_df, retention_ms)
        annotated_df = with_first_offset(messages_df, first_offsets)
        with temporary_folders(self.spark):
            loss_counts = self._count_losses(annotated_df, positions_df)
            self._files.publish_json(
                f"{self.path}/{RETENTION_FILE}", self.first_offsets() | first_offsets
            )
            if needs_copy:
                empty_ranges = {
                    partition: (first, first, 0)
                    for partition, first in first_offsets.items()
                }
                self._add_load(
                    self._in_blocks(annotated_df.filter(~is_expired())),
                    self._ledger() | {"extents": empty_ranges},
                )
            elif self._own_loads:
                self._free_own_loads()
        retained_counts = collect_by_partition(
            self._kept(self._stored()).groupBy("topic_partition").count()
        )
        report_rows = [
            (
                partition,
                first_offsets[partition],
                n_expired,
                retained_counts.get(partition, [0])[0],
                n_lost,
            )
            for partition, (n_expired, n_lost) in loss_counts.items()
        ]
        column_names = [field.split()[0] for field in _REPORT_SCHEMA.split(", ")]
        return create_small_df(
            self.spark,
            [dict(zip(column_names, row)) for row in report_rows],
            _REPORT_SCHEMA,
        )

    def _count_losses(
        self, messages_df: DataFrame, positions_df: DataFrame | None
    ) -> dict[int, list]:
        if positions_df is None:
            joined_df = messages_df.withColumn("next_offset", lit(None))
        else:
            joined_df = Lookup(positions_df, ["topic_partition"]).attach(
                messages_df, spread_by="topic_offset", how="left"
            )
        n_lost = F.sum(
            (col("topic_offset") >= col("next_offset")).cast("long")
            * is_expired().cast("long")
        )
        return collect_by_partition(
            joined_df.groupBy("topic_partition").agg(count_if(is_expired()), n_lost)
        )

    def _by_file(self, *paths: str) -> DataFrame:
        """Return stored messages, including expired ones, with ``first_offset`` and a topic-relative ``file`` path."""
        relative_path = regexp_extract(
            "_metadata.file_path", rf"({LOAD_PREFIX}\d+/messages/[^/]+/)?[^/]+\z", 0
        )
        stored_df = (
            self._stored(*paths)
            .withColumn("file", relative_path)
            .filter(~self._is_rejected())
        )
        return with_first_offset(stored_df, self.first_offsets())

    def expired_files(self) -> DataFrame:
        """Return each ``file`` still in storage that contains only expired messages."""
        files_df = (
            self._by_file()
            .groupBy("file")
            .agg(bool_and(is_expired()).alias("is_spent"))
        )
        return files_df.filter("is_spent").select("file")

    def _free_own_loads(self) -> None:
        by_file = self._by_file(*self._own_loads).groupBy("file")
        files_df = by_file.agg(
            bool_or(is_expired()).alias("has_expired"),
            bool_and(is_expired()).alias("is_spent"),
        )
        partially_expired_files = []
        for file, _, is_fully_expired in files_df.filter(
            "has_expired"
        ).toLocalIterator():
            if is_fully_expired:
                self._files.remove_own(f"{self.path}/{file}")
            else:
                partially_expired_files.append(file)
        if partially_expired_files:
            self._trim(partially_expired_files)
        self._drop_empty_loads()

    def _trim(self, files: list[str]) -> None:
        """Rewrite files without their expired messages. File names are reused so duplicates never appear."""
        file_parts = [{"file": file, "part": part} for part, file in enumerate(files)]
        part_lookup = Lookup(
            create_small_df(self.spark, file_parts, "file string, part long"), ["file"]
        )
        retained_df = self._by_file(*(f"{self.path}/{file}" for file in files)).filter(
            ~is_expired()
        )
        staging_dir = f"{self.path}/_staged-{uuid.uuid4().hex}"
        try:
            self._write_sorted(
                part_lookup.attach(retained_df, spread_by="topic_offset").drop(
                    "file", "first_offset"
                ),
                staging_dir,
            )
            for part, file in enumerate(files):
                (trimmed_file,) = self._files.children(f"{staging_dir}/part={part}")
                self._files.replace(
                    f"{staging_dir}/part={part}/{trimmed_file}", f"{self.path}/{file}"
                )
        finally:
            self._files.remove_own(staging_dir)

    def _drop_empty_loads(self) -> None:
        """Delete this run's empty loads, except the latest, whose ledger records the partitions' end offsets."""
        for load in self._own_loads[:-1]:
            parts = self._files.children(f"{load}/messages")
            if not any(
                self._files.count_children(f"{load}/messages/{part}") for part in parts
            ):
                self._files.remove_own(load)
                self._own_loads.remove(load)
