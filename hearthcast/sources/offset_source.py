"""A Spark streaming data source that reads a file-backed topic by offset range, like the Kafka connector.

Spark's file source reads whole files and tracks each file name. This source instead checkpoints one
offset per partition. As a result, a micro-batch can end mid-file, the checkpointed position does not
grow with the topic's history, and files can expire while a query is running.

Planning only needs the Parquet footers. Tasks read their row groups with Arrow.
"""

import json
import math
import re
import sys
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Storage layout of topics written by this library. Each append creates a load directory whose ledger records
# the partitions' end offsets at that point. The topic's retention file records their start offsets.
LOAD_PREFIX = "load-"
LEDGER_FILE = "_ledger.json"
RETENTION_FILE = "_retention.json"
REJECTS_PART = -1

# Target bounds on the number of messages per task.
MIN_TASK_MESSAGES = 4_000
MAX_TASK_MESSAGES = 1_000_000

_READ_BATCH_ROWS = 10_000
_LEAST, _GREATEST = -(2**63), 2**63 - 1
_POSITION_COLUMNS = ["topic_partition", "topic_offset"]
_ENVELOPE_ARROW_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["message_id", *_POSITION_COLUMNS], pa.int64()),
        "record_ts": pa.timestamp("us", "UTC"),
        "sender_id": pa.int64(),
        "payload": pa.string(),
    }
)


class OffsetRange(NamedTuple):
    """The ``count`` messages written to a partition, from offset ``first`` (inclusive) to ``end`` (exclusive)."""

    first: int
    end: int
    count: int

    def count_from(self, offset: int) -> int:
        """Return the number of messages at or after ``offset``. This is an estimate if the offsets have gaps."""
        return -(
            -self.count
            * max(0, self.end - max(offset, self.first))
            // max(1, self.end - self.first)
        )


def merge_offset_ranges(*range_maps: dict) -> dict[int, OffsetRange]:
    """Merge offset ranges into one range per partition. Also accepts mappings parsed directly from JSON."""
    merged: dict[int, OffsetRange] = {}
    for range_map in range_maps:
        for partition, (first, end, count) in range_map.items():
            prev = merged.get(int(partition), OffsetRange(first, end, 0))
            merged[int(partition)] = OffsetRange(
                min(prev.first, first), max(prev.end, end), prev.count + count
            )
    return dict(sorted(merged.items()))


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def can_open(uri: str) -> bool:
    """Return whether Arrow can access ``uri``. False if it is missing or only Hadoop has a driver or credentials."""
    try:
        filesystem, path = resolve_arrow_path(uri)
        return filesystem.get_file_info(path).type != fs.FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


class _RowGroup(NamedTuple):
    """A Parquet row group with min/max statistics for its partition and offset columns."""

    path: str
    group: int
    partitions: tuple[int, int]
    offsets: tuple[int, int]


def _blocks(path: str, footer: pq.FileMetaData) -> Iterator[_RowGroup]:
    column_indices = [footer.schema.names.index(name) for name in _POSITION_COLUMNS]
    for group in range(footer.num_row_groups):
        if footer.row_group(group).num_rows:
            stats = (
                footer.row_group(group).column(index).statistics
                for index in column_indices
            )
            bounds = (
                (
                    (stat.min, stat.max)
                    if stat and stat.has_min_max
                    else (_LEAST, _GREATEST)
                )
                for stat in stats
            )
            yield _RowGroup(path, group, *bounds)


class TopicFiles:
    """Arrow-based access to a topic directory, which may contain both loads and files from external writers."""

    def __init__(self, uri: str):
        self.system, self.path = resolve_arrow_path(uri)

    def _children(self, path: str) -> list[fs.FileInfo]:
        infos = self.system.get_file_info(fs.FileSelector(path, allow_not_found=True))
        return [
            info
            for info in infos
            if info.base_name[0] not in "_."
            and info.base_name != f"part={REJECTS_PART}"
        ]

    def files_under(self, entry: fs.FileInfo) -> list[fs.FileInfo]:
        if entry.is_file:
            return [entry]
        return [
            file
            for child in self._children(entry.path)
            for file in self.files_under(child)
        ]

    def listing(self) -> tuple[list[fs.FileInfo], dict[str, list]]:
        """Return the sorted loads and a mapping from each external file to its arrival sort key: mtime and name."""
        root = self.system.get_file_info(self.path)
        entries = sorted(
            [root] if root.is_file else self._children(self.path),
            key=lambda entry: entry.path,
        )
        loads, external_files = [], {}
        for entry in entries:
            if not entry.is_file and entry.base_name.startswith(LOAD_PREFIX):
                loads.append(entry)
            else:
                external_files |= {
                    file.path: [file.mtime_ns, file.base_name]
                    for file in self.files_under(entry)
                }
        return loads, external_files

    def document(self, path: str) -> dict:
        try:
            with self.system.open_input_stream(path) as stream:
                return json.loads(stream.read())
        except (FileNotFoundError, NotADirectoryError):
            return {}

    def first_offsets(self) -> dict[int, int]:
        return {
            int(partition): first
            for partition, first in self.document(
                f"{self.path}/{RETENTION_FILE}"
            ).items()
        }

    def open(self, path: str) -> pq.ParquetFile:
        return pq.ParquetFile(
            path,
            filesystem=self.system,
            coerce_int96_timestamp_unit="us",
            buffer_size=1 << 20,
        )

    def blocks(self, path: str) -> list[_RowGroup]:
        try:
            with self.open(path) as file:
                return list(_blocks(path, file.metadata))
        except FileNotFoundError:
            return []

    def extents(self, path: str) -> Iterator[dict]:
        """Yield per-partition offset ranges for each batch of a file. Only used for files added while a query runs."""
        with self.open(path) as file:
            for batch in file.iter_batches(
                MAX_TASK_MESSAGES, columns=_POSITION_COLUMNS
            ):
                aggregations = [
                    ("topic_offset", name) for name in ("min", "max", "count")
                ]
                stats = (
                    pa.table(batch)
                    .group_by("topic_partition")
                    .aggregate(aggregations)
                    .to_pydict()
                    .values()
                )
                yield {
                    partition: (first, last + 1, count)
                    for partition, first, last, count in zip(*stats)
                }


class _TopicSplit(NamedTuple):
    """The input split for one task: messages in ``ranges`` where ``offset % stripes == stripe``.

    Each row of ``ranges`` is (partition, start, end). The start offset is ignored for row groups flagged as new.
    """

    blocks: list[tuple[_RowGroup, bool]]
    ranges: np.ndarray
    stripe: int
    stripes: int


def _may_contain_unread(block: _RowGroup, is_new: bool, ranges: np.ndarray) -> bool:
    partition, start, end = ranges.T
    (min_partition, max_partition), (min_offset, max_offset) = (
        block.partitions,
        block.offsets,
    )
    is_unread = is_new | ((start < end) & (start <= max_offset))
    return bool(
        (
            (min_partition <= partition)
            & (partition <= max_partition)
            & (min_offset < end)
            & is_unread
        ).any()
    )


class _TopicReader(DataSourceStreamReader):
    """A stream reader whose position tracks each partition's ``next`` offset and offset count ``lost`` to retention.

    The position also tracks the ``arrival`` key of the latest external file. A late-arriving file may contain
    offsets that the reader has already passed; those messages are emitted as soon as the file is discovered.
    """

    def __init__(self, settings: dict):
        self._settings = settings
        self._topic = TopicFiles(settings["topic"])
        self._position = self.initialOffset()
        self._extents = merge_offset_ranges(settings["extents"])
        self._first_offsets: dict[int, int] = {}
        self._dropped: dict[str, list] | None = None
        self._blocks: dict[str, list[_RowGroup]] = {}

    def initialOffset(self) -> dict:
        return {
            "topic": self._settings["topic"],
            "next": {},
            "lost": {},
            "arrival": [0, ""],
        }

    def _look_for_messages(self) -> None:
        """Refresh cached metadata. Spark already computed offset ranges for files up to arrival key ``measured``."""
        if self._dropped is not None and not self._settings["follow"]:
            return
        loads, external_files = self._topic.listing()
        for path, arrival in external_files.items():
            if (
                arrival > self._settings["measured"]
                if self._dropped is None
                else path not in self._dropped
            ):
                self._extents = merge_offset_ranges(
                    self._extents, *self._topic.extents(path)
                )
        if loads:
            self._extents |= merge_offset_ranges(
                self._topic.document(f"{loads[-1].path}/{LEDGER_FILE}").get(
                    "extents", {}
                )
            )
        uncached = {path: [path] for path in external_files if path not in self._blocks}
        for load in (load for load in loads if load.path not in self._blocks):
            uncached[load.path] = [file.path for file in self._topic.files_under(load)]
        with ThreadPoolExecutor(16) as pool:
            footers = {
                entry: pool.map(self._topic.blocks, paths)
                for entry, paths in uncached.items()
            }
            self._blocks |= {
                entry: [block for blocks in results for block in blocks]
                for entry, results in footers.items()
            }
        self._blocks = {
            entry: self._blocks[entry]
            for entry in (*external_files, *(load.path for load in loads))
        }
        self._dropped, self._first_offsets = external_files, self._topic.first_offsets()

    def latestOffset(self) -> dict:
        """Return the end position of the next micro-batch. It does not advance while the ``hold`` file exists."""
        if self._settings["hold"] and can_open(self._settings["hold"]):
            return self._position
        self._look_for_messages()
        prev_offsets = self._position["next"]
        lost = dict(self._position["lost"])
        starts = {}
        for partition, offset_range in self._extents.items():
            key = str(partition)
            first_retained = self._first_offsets.get(partition, _LEAST)
            if prev_offsets.get(key, _GREATEST) < first_retained:
                lost[key] = lost.get(key, 0) + first_retained - prev_offsets[key]
            starts[partition] = max(
                prev_offsets.get(key, _LEAST), offset_range.first, first_retained
            )
        backlog = sum(
            offset_range.count_from(starts[partition])
            for partition, offset_range in self._extents.items()
        )
        batch_size = min(backlog, self._settings["max_messages"] or backlog)
        # Advance each partition in proportion to its backlog.
        ends = {
            str(partition): start
            - (
                -max(0, self._extents[partition].end - start)
                * batch_size
                // max(backlog, 1)
            )
            for partition, start in starts.items()
        }
        arrival = max([self._position["arrival"], *self._dropped.values()])
        self._position = self._position | {
            "next": prev_offsets | ends,
            "lost": lost,
            "arrival": arrival,
        }
        return self._position

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        if self._dropped is None:
            # After a restart, Spark first replans its last micro-batch, so restore the position from its end.
            self._position = end
            self._look_for_messages()
        rows = sorted(
            (int(key), start["next"].get(key, _LEAST), stop)
            for key, stop in end["next"].items()
        )
        rows = [
            (partition, max(low, self._first_offsets.get(partition, low)), stop)
            for partition, low, stop in rows
        ]
        ranges = np.array(rows, np.int64).reshape(-1, 3)
        blocks = []
        for entry, entry_blocks in self._blocks.items():
            arrival = self._dropped.get(entry, start["arrival"])
            if arrival <= end["arrival"]:
                is_new = arrival > start["arrival"]
                blocks += [
                    (block, is_new)
                    for block in entry_blocks
                    if _may_contain_unread(block, is_new, ranges)
                ]
        n_messages = sum(
            offset_range.count_from(low) - offset_range.count_from(stop)
            for partition, low, stop in rows
            if (offset_range := self._extents.get(partition))
        )
        n_tasks = max(
            1,
            min(n_messages // MIN_TASK_MESSAGES, self._settings["cores"]),
            n_messages // MAX_TASK_MESSAGES,
        )
        n_buckets = min(n_tasks, len(blocks))
        n_stripes = math.ceil(n_tasks / max(n_buckets, 1))
        return [
            InputPartition(
                _TopicSplit(blocks[bucket::n_buckets], ranges, stripe, n_stripes)
            )
            for bucket in range(n_buckets)
            for stripe in range(n_stripes)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        split = partition.value
        for block, is_new in split.blocks:
            try:
                file = self._topic.open(block.path)
            except FileNotFoundError:
                if (
                    self._topic.first_offsets().get(block.partitions[0], _LEAST)
                    <= block.offsets[1]
                ):
                    raise
                continue
            with file:
                for group in self._groups_of(block, file):
                    batches = file.iter_batches(
                        _READ_BATCH_ROWS, [group], _POSITION_COLUMNS, use_threads=False
                    )
                    row_mask = np.concatenate(
                        [
                            _build_row_mask(batch, split, block, is_new)
                            for batch in batches
                        ]
                    )
                    yield from _read_selected_rows(file, group, row_mask)

    def _groups_of(self, block: _RowGroup, file: pq.ParquetFile) -> list[int]:
        """Return the current row group indices for ``block``.

        Retention may have trimmed the start of a load's file. Load files are sorted, so match by offset range.
        """
        if not re.match(rf"/{LOAD_PREFIX}\d+/", block.path[len(self._topic.path) :]):
            return [block.group]
        min_offset, max_offset = block.offsets
        row_groups = _blocks(block.path, file.metadata)
        return [
            rg.group
            for rg in row_groups
            if rg.offsets[0] <= max_offset and min_offset <= rg.offsets[1]
        ]


def _build_row_mask(
    places: pa.RecordBatch, split: _TopicSplit, block: _RowGroup, is_new: bool
) -> np.ndarray:
    """Return a boolean mask of the rows that belong to ``split``.

    Processes one batch at a time because the intermediate arrays are about 60 times the size of the result.
    """
    partitions, offsets = (
        places[name].to_numpy(zero_copy_only=False) for name in _POSITION_COLUMNS
    )
    partition, start, end = split.ranges.take(
        np.searchsorted(split.ranges[:, 0], partitions), axis=0, mode="clip"
    ).T
    in_range = (
        (partitions == partition) & (is_new | (start <= offsets)) & (offsets < end)
    )
    in_block = (block.offsets[0] <= offsets) & (offsets <= block.offsets[1])
    return in_range & in_block & (offsets % split.stripes == split.stripe)


def _read_selected_rows(
    file: pq.ParquetFile, group: int, row_mask: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a row group's selected rows in the envelope schema, skipping all batches after the last match."""
    stored_names = [
        name for name in _ENVELOPE_ARROW_SCHEMA.names if name in file.schema_arrow.names
    ]
    batches = file.iter_batches(
        _READ_BATCH_ROWS, [group], stored_names, use_threads=False
    )
    while row_mask.any():
        batch = next(batches)
        selected, row_mask = (
            batch.filter(row_mask[: len(batch)]),
            row_mask[len(batch) :],
        )
        if len(selected):
            columns = [
                selected[name] if name in stored_names else pa.nulls(len(selected))
                for name in _ENVELOPE_ARROW_SCHEMA.names
            ]
            yield pa.record_batch(columns, _ENVELOPE_ARROW_SCHEMA.names).cast(
                _ENVELOPE_ARROW_SCHEMA
            )


class TopicSource(DataSource):
    """A streaming data source for file-backed topics.

    Its only option, ``settings``, is the JSON built by :meth:`hearthcast.sources.topics.FolderTopic.stream`.
    """

    @classmethod
    def name(cls) -> str:
        return "hearthcast_topic"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _TopicReader(json.loads(self.options["settings"]))
