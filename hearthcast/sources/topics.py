"""JSON message topics backed by Kafka or a directory of Parquet files.

Both backends use the same envelope schema, so every job runs on either. A stream that writes to a
topic may set a ``reject_reason`` on messages, which routes them to the topic's dead-letter output.
"""

import json
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from urllib.parse import parse_qsl, urlsplit
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count_if,
    current_timestamp,
    expr,
    get,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from hearthcast.operators.frames import literal_array, create_small_df
from hearthcast.operators.lookup import Lookup
from hearthcast.operators.ordering import number_rows
from hearthcast.sources.offset_source import (
    LEDGER_FILE,
    LOAD_PREFIX,
    REJECTS_PART,
    RETENTION_FILE,
    OffsetRange,
    TopicFiles,
    TopicSource,
    can_open,
    merge_offset_ranges,
)
from hearthcast.sources.tables import (
    ENVELOPE_SCHEMA,
    is_skewed,
    repartition_to_default_parallelism,
    table_path,
)
from hearthcast.storage import Files, cached, temporary_folders, write_table

ENVELOPE_COLUMNS = [field.split()[0] for field in ENVELOPE_SCHEMA.split(", ")]

EARLIEST, LATEST = "earliest", "latest"

DEFAULT_PARTITIONS = 3
MAX_PARTITIONS = 100_000

# Message IDs are ordered by partition, then offset, with this many offsets reserved per partition.
OFFSETS_PER_PARTITION = 10**12

# Maximum messages per file. Each file belongs to one partition, and retention rewrites one file per partition.
FILE_MESSAGES = 2_000_000

# Estimated size of a stored message, for sources that limit a micro-batch by bytes.
MESSAGE_BYTES = 64

# Metadata key on the ``topic_offset`` column of an offset-based stream. Its value is the path of a marker
# file that, while present, prevents the stream from starting another micro-batch.
HOLD_KEY = "hold"

_SETTINGS_FILE = "_topic.json"

_sessions_with_source: WeakSet[SparkSession] = WeakSet()


def _message_id(partition: Column, offset: Column) -> Column:
    return partition * OFFSETS_PER_PARTITION + offset


def _aggregate_offset_ranges(messages: DataFrame, *extra_aggs: Column) -> DataFrame:
    bounds = F.min("topic_offset").alias("first_offset"), (
        F.max("topic_offset") + 1
    ).alias("end_offset")
    return messages.groupBy("topic_partition").agg(*bounds, *extra_aggs)


def collect_by_partition(df: DataFrame) -> dict[int, list]:
    """Collect a DataFrame with one row per topic partition, keyed by the partition number in its first column."""
    rows = df.limit(MAX_PARTITIONS + 1).collect()
    if len(rows) > MAX_PARTITIONS:
        raise ValueError(f"A topic can have {MAX_PARTITIONS} partitions at most.")
    return {partition: values for partition, *values in rows}


def compute_offset_ranges(messages: DataFrame) -> dict[int, OffsetRange]:
    return merge_offset_ranges(
        collect_by_partition(_aggregate_offset_ranges(messages, F.count("*")))
    )


class Topic(ABC):
    spark: SparkSession

    def offset_ranges(self) -> DataFrame:
        """Return each partition's ``first_offset`` (inclusive) and ``end_offset`` (exclusive)."""
        return _aggregate_offset_ranges(self.read())

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    @abstractmethod
    def stream(
        self,
        start: str = EARLIEST,
        progress_dir: str | None = None,
        max_messages: int | None = None,
        follow: bool = True,
    ) -> DataFrame:
        """Read the topic as a stream, starting at the ``earliest`` message or after the ``latest``.

        ``start`` applies to a query's first run; later runs resume from its checkpoint.
        ``progress_dir`` is the directory where the query stores its progress. ``max_messages`` is an
        approximate limit per micro-batch. If ``follow`` is false, the stream need not poll for new messages.
        """

    @abstractmethod
    def append(self, messages: DataFrame, sequence: str | None = None) -> None:
        """Append each row's ``payload`` without a key. ``sequence`` may name a zero-based row number column."""

    @abstractmethod
    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer for a stream of envelopes with a ``reject_reason`` column."""


class FolderTopic(Topic):
    """A topic stored as Parquet files and populated in one of three ways.

    - By appends, and by streams once it has been created. Messages are assigned to partitions round-robin and
      get contiguous offsets. Each append or micro-batch is a load: a directory committed atomically by a rename.
    - By a single stream, without being created first. Spark's file sink stores each reply with the envelope
      of its request.
    - By external programs, which add complete files of envelopes and never modify them afterwards.

    Streaming writes are exactly-once. ``options`` may set ``maxOffsetsPerTrigger``; any other
    option, such as ``maxFilesPerTrigger``, selects Spark's file source and is passed through to it.
    """

    _STORED_SCHEMA = f"{ENVELOPE_SCHEMA}, source_id long, sequence_no long, reject_reason string, outcome string"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        options: Mapping[str, object] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.options = dict(options or {})
        self._files = Files(spark)
        self._own_loads: list[str] = []

    def create(self, partitions: int = DEFAULT_PARTITIONS) -> bool:
        """Create the topic with the given partition count. If it already exists, do nothing and return False."""
        if not 1 <= partitions <= MAX_PARTITIONS:
            raise ValueError(
                f"A topic has 1 to {MAX_PARTITIONS} partitions, not {partitions}."
            )
        if self.exists():
            return False
        self._files.publish_json(
            f"{self.path}/{_SETTINGS_FILE}", {"partitions": partitions}
        )
        return True

    def exists(self) -> bool:
        has_data = (
            self._files.is_file(self.path) or self._files.count_children(self.path) > 0
        )
        return has_data or self._is_file_sink() or self._declared_partitions() > 0

    def _declared_partitions(self) -> int:
        return self._document(_SETTINGS_FILE).get("partitions", 0)

    def _document(self, name: str) -> dict:
        return self._files.read_published(f"{self.path}/{name}", {})

    def _is_file_sink(self) -> bool:
        return self._files.exists(f"{self.path}/_spark_metadata")

    def n_loads(self) -> int:
        """Return the number of appends and micro-batches committed to the topic."""
        latest_load = self._files.last_child(self.path, f"{LOAD_PREFIX}{'[0-9]' * 10}")
        return int(latest_load.removeprefix(LOAD_PREFIX)) if latest_load else 0

    def _load_path(self, number: int) -> str:
        return f"{self.path}/{LOAD_PREFIX}{number:010d}"

    def _ledger(self) -> dict:
        """Return the topic's state from the latest load's ledger, scanning the data only if there are no loads."""
        if number := self.n_loads():
            return self._files.read_json(f"{self._load_path(number)}/{LEDGER_FILE}")
        has_data = self._files.is_file(self.path) or self._files.count_children(
            self.path
        )
        offset_ranges = compute_offset_ranges(self._stored()) if has_data else {}
        return {
            "load": 0,
            "extents": offset_ranges,
            "n_appended": 0,
            "last_batches": {},
        }

    def n_appended(self) -> int:
        """Return the total number of messages ever appended, which is also the next ``sequence_no``."""
        return self._ledger()["n_appended"]

    def first_offsets(self) -> dict[int, int]:
        """Return each partition's first offset as set by retention."""
        return {
            int(partition): offset
            for partition, offset in self._document(RETENTION_FILE).items()
        }

    def _extents(self, ledger: dict) -> dict[int, OffsetRange]:
        return dict.fromkeys(
            range(self._declared_partitions()), OffsetRange(0, 0, 0)
        ) | merge_offset_ranges(ledger["extents"])

    def end_offsets(self) -> dict[int, int]:
        """Return the next offset to be assigned in each partition."""
        return {
            partition: offsets.end
            for partition, offsets in self._extents(self._ledger()).items()
        }

    def offset_ranges(self) -> DataFrame:
        """See :meth:`Topic.offset_ranges`. An emptied partition keeps its offsets, and appends continue from them."""
        first_offsets = self.first_offsets()
        rows = [
            {
                "topic_partition": partition,
                "first_offset": first_offsets.get(partition, first),
                "end_offset": end,
            }
            for partition, (first, end, _) in self._extents(self._ledger()).items()
        ]
        return create_small_df(
            self.spark, rows, "topic_partition long, first_offset long, end_offset long"
        )

    def _stored(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(self._STORED_SCHEMA).option(
            "recursiveFileLookup", not self._is_file_sink()
        )
        return reader.parquet(*(paths or [self.path]))

    @staticmethod
    def _is_rejected() -> Column:
        return col("outcome").eqNullSafe("rejected")

    def _kept(self, stored: DataFrame) -> DataFrame:
        messages = stored.filter(~self._is_rejected())
        offsets = self.first_offsets()
        return (
            with_first_offset(messages, offsets)
            .filter(~is_expired())
            .select(stored.columns)
            if offsets
            else messages
        )

    def read(self) -> DataFrame:
        stored = self._stored()
        messages = self._kept(stored).select(ENVELOPE_COLUMNS)
        return (
            repartition_to_default_parallelism(messages)
            if is_skewed(stored, self.path)
            else messages
        )

    def count(self) -> int:
        return self._kept(self._stored()).count()

    def read_rejects(self) -> DataFrame:
        """Read the messages rejected by the writing stream, with their payloads and reject reasons."""
        return (
            self._stored()
            .filter(self._is_rejected())
            .select(*ENVELOPE_COLUMNS, "reject_reason")
        )

    def outcomes(self) -> tuple[int, int]:
        """Return the writing stream's accepted and rejected message counts."""
        return tuple(
            self._stored()
            .agg(count_if(~self._is_rejected()), count_if(self._is_rejected()))
            .first()
        )

    def read_traced(self, own_only: bool = False) -> DataFrame:
        """Read messages with their lineage: the ``source_id`` given on append and the topic-wide ``sequence_no``.

        ``own_only`` restricts the read to loads written by this instance.
        """
        stored = self._stored(*self._own_loads) if own_only else self._stored()
        return self._kept(stored).select(*ENVELOPE_COLUMNS, "source_id", "sequence_no")

    def stream(
        self,
        start: str = EARLIEST,
        progress_dir: str | None = None,
        max_messages: int | None = None,
        follow: bool = True,
    ) -> DataFrame:
        """See :meth:`Topic.stream`. Micro-batches are offset ranges, and progress is one offset per partition.

        Falls back to Spark's file source, which reads whole files, if the topic is written by Spark's file
        sink, if Arrow cannot open its storage, or if the query was originally started with the file source.
        """
        if start not in (EARLIEST, LATEST):
            raise ValueError(
                f"A stream starts at {EARLIEST!r} or {LATEST!r}, not at {start!r}."
            )
        options = dict(self.options)
        max_messages = int(options.pop("maxOffsetsPerTrigger", 0)) or max_messages
        if progress_dir is None and start == LATEST:
            raise ValueError(
                "Starting at the latest offset needs a folder to remember that offset in."
            )
        uri = self._files.qualified(self.path)
        checkpoint_offsets = _read_checkpoint_offsets(self._files, progress_dir)
        used_offset_source = any(
            entry.get("topic") == uri for entry in checkpoint_offsets
        )
        used_file_source = any("logOffset" in entry for entry in checkpoint_offsets)
        if not used_offset_source and (
            options or used_file_source or self._is_file_sink() or not can_open(uri)
        ):
            messages = self._stream_files(options, max_messages)
        elif checkpoint_offsets and not used_offset_source:
            raise ValueError(
                f"{progress_dir} holds the progress of a stream that does not read {self.path}."
            )
        else:
            messages = self._stream_offsets(uri, progress_dir, max_messages, follow)
        if start == EARLIEST:
            return messages
        start_offsets = self.offset_ranges().select(
            "topic_partition", col("end_offset").alias("start_offset")
        )
        return filter_from_offsets(
            messages, persist_start_offsets(start_offsets, progress_dir)
        )

    def _stream_offsets(
        self, uri: str, progress_dir: str | None, max_messages: int | None, follow: bool
    ) -> DataFrame:
        marker = ""
        if progress_dir:
            self._files.make_folder(progress_dir)
            if can_open(progress_uri := self._files.qualified(progress_dir)):
                marker = f"{progress_uri}/_hold-{uuid.uuid4().hex}"
        settings = {
            "topic": uri,
            "measured": max(TopicFiles(uri).listing()[1].values(), default=[0, ""]),
            "extents": self._ledger()["extents"],
            "max_messages": max_messages,
            "follow": follow,
            "hold": marker,
            "cores": self.spark.sparkContext.defaultParallelism,
        }
        if self.spark not in _sessions_with_source:
            self.spark.dataSource.register(TopicSource)
            _sessions_with_source.add(self.spark)
        reader = self.spark.readStream.format(TopicSource.name()).schema(
            ENVELOPE_SCHEMA
        )
        return (
            reader.option("settings", json.dumps(settings))
            .load()
            .withMetadata("topic_offset", {HOLD_KEY: marker})
        )

    def _stream_files(self, options: dict, max_messages: int | None) -> DataFrame:
        """Stream with Spark's file source, which stops tracking files after a week and then ignores any that old."""
        if max_messages and "maxFilesPerTrigger" not in options:
            options.setdefault("maxBytesPerTrigger", max_messages * MESSAGE_BYTES)
        path = self.path
        if self._files.is_file(path):
            # The file source does not accept a single file path, so use a glob that matches only that file.
            parent, separator, name = path.rpartition("/")
            path = (
                parent
                + separator
                + "{"
                + re.sub(r"([\\{}\[\]*?,])", r"\\\1", name)
                + "}"
            )
        reader = self.spark.readStream.schema(self._STORED_SCHEMA).options(**options)
        return self._kept(
            reader.parquet(path, recursiveFileLookup=not self._is_file_sink())
        ).select(ENVELOPE_COLUMNS)

    def append(self, messages: DataFrame, sequence: str | None = None) -> None:
        """Append rows round-robin across partitions, so offsets increase with ``sequence`` within each partition.

        An optional ``source_id`` column is stored with the payload to trace a message back to its source row.
        This requires no shuffle and does not read existing messages.
        """
        if self._is_file_sink():
            raise ValueError(
                f"{self.path} is written by a stream; its readers would not see an append."
            )
        with temporary_folders(self.spark):
            ledger = self._ledger()
            self._add_load(self._dealt(messages, sequence, ledger), ledger)

    def add_unchanged(self, messages: DataFrame) -> None:
        """Append messages with their envelopes unchanged. Their offsets must come after the topic's existing ones."""
        self._add_load(self._in_blocks(messages), self._ledger())

    @staticmethod
    def _in_blocks(messages: DataFrame) -> DataFrame:
        return messages.select(ENVELOPE_COLUMNS).repartitionByRange(
            "topic_partition", "topic_offset"
        )

    def _dealt(
        self, messages: DataFrame, sequence: str | None, ledger: dict
    ) -> DataFrame:
        if not self._extents(ledger):
            self._files.publish_json(
                f"{self.path}/{_SETTINGS_FILE}", {"partitions": DEFAULT_PARTITIONS}
            )
        end_offsets = [
            {"number": partition, "end": offsets.end}
            for partition, offsets in self._extents(ledger).items()
        ]
        optional_cols = [
            (col(name) if name in messages.columns else lit(None))
            .cast("long")
            .alias(name)
            for name in ("sender_id", "source_id")
        ]
        if sequence:
            numbered = messages.select(
                "payload", *optional_cols, col(sequence).alias("place")
            )
        else:
            numbered = number_rows(
                messages.select("payload", *optional_cols), [], "place", start=0
            )
        sequence_no = col("place").cast("long") + ledger["n_appended"]
        partition = literal_array(end_offsets, "struct<number: long, end: long>")[
            (sequence_no % len(end_offsets)).cast("int")
        ]
        offset = partition["end"] + expr(f"place div {len(end_offsets)}")
        # Messages in one append share a timestamp, so use the sequence number as the ID to preserve send order.
        # That could collide with externally assigned IDs, in which case use the partition and offset instead.
        all_ids_generated = (
            sum(offsets.count for offsets in self._extents(ledger).values())
            == ledger["n_appended"]
        )
        metadata_cols = {
            "message_id": (
                sequence_no
                if all_ids_generated
                else _message_id(partition["number"], offset)
            ),
            "topic_partition": partition["number"],
            "topic_offset": offset,
            "record_ts": timestamp_millis(unix_millis(current_timestamp())),
            "sequence_no": sequence_no,
        }
        return numbered.withColumns(metadata_cols).select(
            *ENVELOPE_COLUMNS, "source_id", "sequence_no"
        )

    def _add_load(self, df: DataFrame, ledger: dict) -> None:
        """Write ``df`` and the updated ledger to a hidden staging directory, then commit both with a rename."""
        staging_dir = f"{self.path}/_staged-{uuid.uuid4().hex}"
        path = self._load_path(ledger["load"] + 1)
        partition_col = col("topic_partition")
        if "outcome" in df.columns:
            partition_col = when(self._is_rejected(), REJECTS_PART).otherwise(
                partition_col
            )
        try:
            self._write_sorted(
                df.withColumn("part", partition_col), f"{staging_dir}/messages"
            )
            added = compute_offset_ranges(
                self._stored(f"{staging_dir}/messages").filter(~self._is_rejected())
            )
            existing = merge_offset_ranges(ledger["extents"])
            if any(
                partition in existing and offsets.first < existing[partition].end
                for partition, offsets in added.items()
            ):
                raise ValueError(
                    f"The messages have offsets that {self.path} has already given out."
                )
            n_sequenced = (
                sum(offsets.count for offsets in added.values())
                if "sequence_no" in df.columns
                else 0
            )
            n_appended = ledger["n_appended"] + n_sequenced
            updates = {
                "load": ledger["load"] + 1,
                "extents": merge_offset_ranges(existing, added),
                "n_appended": n_appended,
            }
            self._files.write_json(f"{staging_dir}/{LEDGER_FILE}", ledger | updates)
            self._files.rename_to_new(staging_dir, path)
        finally:
            self._files.remove_own(staging_dir)
        self._own_loads.append(path)

    @staticmethod
    def _write_sorted(df: DataFrame, path: str) -> None:
        sorted_df = df.sortWithinPartitions("part", "topic_offset")
        sorted_df.write.partitionBy("part").option(
            "maxRecordsPerFile", FILE_MESSAGES
        ).parquet(path)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        outcome = when(col("reject_reason").isNull(), "accepted").otherwise("rejected")
        output_df = messages.select(
            *ENVELOPE_COLUMNS, "reject_reason", outcome.alias("outcome")
        )
        if self._declared_partitions():
            return output_df.writeStream.foreachBatch(self._append_batch)
        without_metadata = output_df.withMetadata("topic_offset", {})
        return (
            without_metadata.writeStream.format("parquet")
            .partitionBy("outcome")
            .option("path", self.path)
        )

    def _append_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Append a micro-batch unless already committed. A reply's ``source_id`` is its request's ``message_id``."""
        ledger = self._ledger()
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if ledger["last_batches"].get(query_id, -1) >= batch_id:
            return
        ledger["last_batches"][query_id] = batch_id
        with temporary_folders(self.spark), cached(batch) as cached_batch:
            accepted = cached_batch.filter(~self._is_rejected()).withColumn(
                "source_id", col("message_id")
            )
            rejected = cached_batch.filter(self._is_rejected())
            self._add_load(
                self._dealt(accepted, None, ledger).unionByName(
                    rejected, allowMissingColumns=True
                ),
                ledger,
            )


def with_first_offset(
    messages: DataFrame, first_offsets: Mapping[int, int]
) -> DataFrame:
    """Add each partition's ``first_offset`` for :func:`is_expired`. Broadcasts at most ``MAX_PARTITIONS`` rows."""
    rows = [
        {"topic_partition": partition, "first_offset": offset}
        for partition, offset in first_offsets.items()
    ]
    offsets_df = create_small_df(
        messages.sparkSession, rows, "topic_partition long, first_offset long"
    )
    return messages.join(broadcast(offsets_df), "topic_partition", "left")


def is_expired() -> Column:
    return coalesce(col("topic_offset") < col("first_offset"), lit(False))


def _read_checkpoint_offsets(files: Files, progress_dir: str | None) -> list[dict]:
    """Read each source's end offset in a query's latest micro-batch. Its format identifies the source type.

    An entry in Spark's offset log contains a version, settings and then one line per source.
    """
    log_dir = f"{progress_dir}/checkpoint/offsets"
    batch_ids = (
        [int(name) for name in files.children(log_dir) if name.isdigit()]
        if progress_dir
        else []
    )
    lines = (
        files.read_bytes(f"{log_dir}/{max(batch_ids)}").splitlines()[2:]
        if batch_ids
        else []
    )
    return [json.loads(line) for line in lines if line.startswith(b"{")]


class KafkaTopic(Topic):
    """A Kafka topic with ``<name>.rejected`` as its dead-letter topic. Requires Spark's Kafka connector.

    Spark's Kafka sink is at-least-once, so a restart may duplicate the messages of one micro-batch.
    ``options``, such as ``maxOffsetsPerTrigger``, are passed to the source; those prefixed with ``kafka.``
    are also passed to the sink.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, object] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.source_options = {
            "kafka.bootstrap.servers": servers,
            "subscribe": name,
            "includeHeaders": "true",
            **(options or {}),
        }
        self.sink_options = {
            key: value
            for key, value in self.source_options.items()
            if key.startswith("kafka.")
        }

    def read(self) -> DataFrame:
        return self.from_records(
            self.spark.read.format("kafka").options(**self.source_options).load()
        )

    def stream(
        self,
        start: str = EARLIEST,
        progress_dir: str | None = None,
        max_messages: int | None = None,
        follow: bool = True,
    ) -> DataFrame:
        rate_limit = {"maxOffsetsPerTrigger": max_messages} if max_messages else {}
        reader = self.spark.readStream.format("kafka").options(
            startingOffsets=start, **rate_limit
        )
        return self.from_records(reader.options(**self.source_options).load())

    def append(self, messages: DataFrame, sequence: str | None = None) -> None:
        self.to_records(messages).write.format("kafka").options(
            **self.sink_options
        ).save()

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            self.to_records(messages)
            .writeStream.format("kafka")
            .options(**self.sink_options)
        )

    @staticmethod
    def from_records(records: DataFrame) -> DataFrame:
        """Convert Kafka records to envelopes, reading the sender ID from a header."""
        partition = col("partition").cast("long")
        sender = get(
            F.filter("headers", lambda header: header["key"] == "sender_id"), 0
        )["value"]
        return records.select(
            _message_id(partition, col("offset")).alias("message_id"),
            partition.alias("topic_partition"),
            col("offset").alias("topic_offset"),
            col("timestamp").alias("record_ts"),
            sender.cast("string").try_cast("long").alias("sender_id"),
            col("value").cast("string").alias("payload"),
        )

    def to_records(self, messages: DataFrame) -> DataFrame:
        """Convert messages to records for the Kafka sink, which routes each by its ``topic`` column."""
        sender, reason = (
            (col(name) if name in messages.columns else lit(None)).cast("string")
            for name in ("sender_id", "reject_reason")
        )
        headers = [
            when(
                value.isNotNull(),
                struct(lit(key).alias("key"), value.cast("binary").alias("value")),
            )
            for key, value in (("sender_id", sender), ("reject_reason", reason))
        ]
        return messages.select(
            when(reason.isNull(), self.name)
            .otherwise(f"{self.name}.rejected")
            .alias("topic"),
            col("payload").alias("value"),
            array_compact(array(*headers)).alias("headers"),
        )


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open a Kafka topic for ``kafka://host:port/name?option=value``, or a Parquet topic for any other path."""
    parts = urlsplit(location)
    if parts.scheme == "kafka":
        return KafkaTopic(
            spark, parts.netloc, parts.path.strip("/"), dict(parse_qsl(parts.query))
        )
    return FolderTopic(spark, location)


def open_table_topic(spark: SparkSession, data_dir: str, name: str) -> FolderTopic:
    """Open one of the service's message tables as a topic."""
    return FolderTopic(spark, table_path(data_dir, name))


def persist_start_offsets(offsets: DataFrame, progress_dir: str) -> DataFrame:
    """Save ``offsets`` on the first run and return the saved copy, so restarts keep the same start offsets."""
    spark = offsets.sparkSession
    path = f"{progress_dir}/start_offsets"
    files = Files(spark)
    marker = f"{path}/_REMEMBERED"
    if files.exists(marker):
        return spark.read.schema(offsets.schema).parquet(path)
    saved_offsets = write_table(offsets, path)
    files.write_json(marker, {})
    return saved_offsets


def filter_from_offsets(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Keep messages at or after their partition's ``start_offset``. Unlisted partitions are new and read in full."""
    joined = Lookup(offsets, ["topic_partition"]).attach(
        messages, spread_by="topic_offset", how="left"
    )
    return joined.filter(
        coalesce(col("topic_offset") >= col("start_offset"), lit(True))
    ).select(ENVELOPE_COLUMNS)
