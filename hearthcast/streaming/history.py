"""Streaming jobs that persist topic history: a message archive, the latest result per request, and producer sessions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, struct, when

from hearthcast.functions.times import MINUTE_MS, millis_between, time_bucket, utc_day
from hearthcast.operators.frames import create_small_df
from hearthcast.operators.messages import (
    RESULT_PRICES,
    decode,
    is_accepted,
    decode_monitor_results,
)
from hearthcast.operators.recent import MESSAGE_ORDER
from hearthcast.sources.topics import Topic
from hearthcast.storage import Files
from hearthcast.streaming.runs import UNTIL_DRAINED, Run, Schedule, StreamJob
from hearthcast.streaming.tables import BatchTable, merge_by


class Archive:
    """Archives decoded messages exactly once, including late arrivals, in a table partitioned by UTC day.

    Malformed payloads are written unchanged to the ``status=quarantined`` partition. A single file
    sink writes both archived and quarantined rows, so they are committed atomically.
    """

    def __init__(self, spark: SparkSession, folder: str, fields: Sequence[str]):
        self.spark = spark
        self.folder = folder
        self.fields = list(fields)
        self.path = f"{folder}/archive"

    def run(self, topic: Topic | DataFrame, schedule: Schedule = UNTIL_DRAINED) -> None:
        messages_df = (
            schedule.stream(topic, self.folder) if isinstance(topic, Topic) else topic
        )
        archive_df = decode(messages_df, self.fields).select(
            "message_id",
            "record_ts",
            "sender_id",
            *self.fields,
            when(~is_accepted(), col("payload")).alias("payload"),
            when(is_accepted(), "archived").otherwise("quarantined").alias("status"),
            utc_day("record_ts").alias("day"),
        )
        writer = (
            archive_df.writeStream.format("parquet")
            .partitionBy("status", "day")
            .option("path", self.path)
        )
        Run(writer, [messages_df], self.folder, schedule).finish()

    def _division(self, status: str) -> DataFrame:
        decoded_schema = "message_id long, record_ts timestamp, sender_id long"
        decoded_schema += "".join(f", {name} double" for name in self.fields)
        schema = f"{decoded_schema}, payload string, status string, day date"
        is_empty = not Files(self.spark).count_children(self.path)
        archive_df = (
            create_small_df(self.spark, [], schema)
            if is_empty
            else self.spark.read.schema(schema).parquet(self.path)
        )
        return archive_df.filter(col("status") == status).drop("status")

    def messages(self) -> DataFrame:
        return self._division("archived").drop("payload")

    def quarantined(self) -> DataFrame:
        return self._division("quarantined").drop(*self.fields)


class LatestResultTracker(StreamJob):
    """Tracks the latest valid result and the number of results received for each sender and id."""

    rereads_batch = False

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = BatchTable(
            spark,
            f"{folder}/results",
            "sender_id long, id long, n_received long, "
            "latest struct<record_ts timestamp, message_id long, actual_price double, predicted_price double>",
        )
        self._merge = merge_by(["id", "sender_id"], n_received=F.sum, latest=F.max)

    def transform(self, results_df: DataFrame) -> DataFrame:
        latest = struct(*MESSAGE_ORDER, *RESULT_PRICES).alias("latest")
        return decode_monitor_results(results_df).select(
            "sender_id", "id", lit(1).alias("n_received"), latest
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_id, self._merge(batch_df))

    def results(self) -> DataFrame:
        latest_columns = [
            f"latest.{name}" for name in ("message_id", "record_ts", *RESULT_PRICES)
        ]
        return self._merge(self.table.read()).select(
            "sender_id", "id", *latest_columns, "n_received"
        )


class ProducerSessionizer(StreamJob):
    """Groups each sender's messages into sessions (runs), splitting on gaps longer than ``gap_ms``.

    Messages in the same ``gap_ms`` time bucket always share a session, so only per-bucket aggregates are stored.
    Sessions are built from a few hundred buckets per sender per day, regardless of message volume.
    """

    rereads_batch = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        features: Sequence[str],
        gap_ms: int = 5 * MINUTE_MS,
    ):
        super().__init__(spark, folder)
        self.features = list(features)
        self.gap_ms = gap_ms
        self._totals = {
            "run_start": F.min,
            "run_end": F.max,
            "n_messages": F.sum,
            "n_valid": F.sum,
        }
        self.slots = BatchTable(
            spark,
            f"{folder}/slots",
            "sender_id long, slot long, run_start timestamp, run_end timestamp, n_messages long, n_valid long",
        )
        self._merge = merge_by(["sender_id", "slot"], **self._totals)

    def transform(self, requests_df: DataFrame) -> DataFrame:
        return decode(requests_df, self.features, required=self.features).select(
            "sender_id",
            time_bucket("record_ts", self.gap_ms).alias("slot"),
            col("record_ts").alias("run_start"),
            col("record_ts").alias("run_end"),
            lit(1).alias("n_messages"),
            is_accepted().cast("int").alias("n_valid"),
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.slots.write(batch_id, self._merge(batch_df))

    def runs(self) -> DataFrame:
        sender_window = Window.partitionBy("sender_id").orderBy("slot")
        is_new_session = (
            millis_between(lag("run_end").over(sender_window), "run_start")
            > self.gap_ms
        )
        sessionized_df = self._merge(self.slots.read()).withColumn(
            "run", count_if(is_new_session).over(sender_window)
        )
        return merge_by(["sender_id", "run"], **self._totals)(sessionized_df).drop(
            "run"
        )
