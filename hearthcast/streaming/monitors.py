"""Streaming jobs that update the dashboard and the error monitor from a live topic.

Each monitor keeps the latest messages and a few counters in Spark's state store (see
:mod:`hearthcast.streaming.state`), and publishes a snapshot for pages and charts after each micro-batch.
State and output size stay bounded regardless of topic history or the number of restarts.
"""

import json
import logging
from abc import abstractmethod
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, struct, timestamp_micros, to_json

from hearthcast.operators import monitoring
from hearthcast.operators.frames import create_small_df
from hearthcast.operators.messages import (
    decode,
    decode_results,
    is_accepted,
    with_zero_defaults,
)
from hearthcast.operators.recent import RECENT_MESSAGES
from hearthcast.profiles import FEED_NAMES
from hearthcast.storage import Files
from hearthcast.streaming import state
from hearthcast.streaming.runs import StreamJob
from hearthcast.streaming.tables import BatchTable, get_latest_rows

log = logging.getLogger(__name__)


def _decode_predictions(messages_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    return with_zero_defaults(decode(messages_df, fields), fields)


class Monitor(StreamJob):
    """Tracks the ``fields`` of the latest ``size`` valid messages and publishes them as ``summary.json``."""

    output_mode = "update"
    rereads_batch = False
    settings = state.STATE_RETENTION_CONFIG | {
        "spark.sql.shuffle.partitions": state.NUM_SALTS
    }
    fields: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str, size: int = RECENT_MESSAGES):
        super().__init__(spark, folder)
        self.size = size

    def decode(self, messages_df: DataFrame) -> DataFrame:
        return _decode_predictions(messages_df, self.fields)

    def transform(self, messages_df: DataFrame) -> DataFrame:
        return state.track_recent_state(
            self.decode(messages_df), self.fields, self.size
        )

    def merged(self, batch_df: DataFrame) -> pd.DataFrame:
        """Merge state across salts. Each salt holds at most ``size`` messages and a few counters per partition."""
        return state.compact_rows(
            [batch_df.toArrow().to_pandas().assign(key=0)], self.size
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.show(self.merged(batch_df))

    def show(self, state_pdf: pd.DataFrame) -> None:
        """Publish the merged state. An empty micro-batch produces no rows and leaves the summary unchanged."""
        if len(state_pdf):
            recent = state_pdf[state_pdf["is_recent"]][
                ["micros", "message_id", *self.fields]
            ].to_dict("records")
            self._publish_document(
                "summary",
                {
                    "total": int(state_pdf["n"][state_pdf["outcome"] == 0].sum()),
                    "recent": recent,
                },
            )
        self.publish(state_pdf)

    def summary(self) -> DataFrame:
        """Return the published summary as a single row with ``total`` and ``recent`` columns."""
        document = Files(self.spark).read_published(
            f"{self.folder}/summary.json", {"total": 0, "recent": []}
        )
        fields_schema = ", ".join(
            f"{name} {'long' if name == 'id' else 'double'}" for name in self.fields
        )
        schema = f"total long, recent array<struct<micros long, message_id long, {fields_schema}>>"
        recent_with_ts = F.transform(
            "recent",
            lambda entry: entry.withField(
                "record_ts", timestamp_micros(entry["micros"])
            ),
        )
        return create_small_df(self.spark, [document], schema).withColumn(
            "recent", recent_with_ts
        )

    @abstractmethod
    def publish(self, state_pdf: pd.DataFrame) -> None:
        """Write the monitor's output. Called after the summary is updated from the merged state in ``state_pdf``."""

    def _publish_document(self, name: str, document: dict) -> None:
        Files(self.spark).publish_json(f"{self.folder}/{name}.json", document)


def _collect_documents(df: DataFrame, *columns: Column | str) -> list[dict]:
    """Collect a small DataFrame to the driver as one JSON document per row."""
    json_column = to_json(struct(*(columns or ["*"])), {"ignoreNullFields": "false"})
    return [json.loads(row[0]) for row in df.select(json_column).collect()]


class PriceSummary(Monitor):
    """Publishes the total prediction count and recent price statistics as ``stats.json``."""

    fields = ["prediction"]

    def stats(self) -> DataFrame:
        return self.summary().select(monitoring.price_stats())

    def publish(self, state_pdf: pd.DataFrame) -> None:
        self._publish_document("stats", _collect_documents(self.stats())[0])


class Dashboard(PriceSummary):
    """Publishes the price summary and a feed of the latest predictions as ``predictions.json``."""

    fields = monitoring.FEED_FIELDS

    def feed(self) -> DataFrame:
        return monitoring.feed(self.summary())

    def publish(self, state_pdf: pd.DataFrame) -> None:
        features = struct(*FEED_NAMES.values()).alias("features")
        records = _collect_documents(
            self.feed(),
            "id",
            "prediction",
            features,
            col("timestamp_ms").alias("timestamp"),
        )
        stats = _collect_documents(self.stats())[0]
        self._publish_document("stats", stats)
        self._publish_document("predictions", {"predictions": records, "stats": stats})


class ErrorMonitor(Monitor):
    """Publishes MAE, RMSE and chart data for the latest valid results as ``errors.json``."""

    fields = monitoring.SERIES_FIELDS

    def decode(self, messages_df: DataFrame) -> DataFrame:
        return with_zero_defaults(decode_results(messages_df, ["error"]), ["error"])

    def metrics(self) -> DataFrame:
        return self.summary().select(monitoring.error_metrics())

    def series(self) -> DataFrame:
        return monitoring.error_series(self.summary())

    def publish(self, state_pdf: pd.DataFrame) -> None:
        counts = state_pdf[state_pdf["outcome"] > 0].groupby("outcome")["n_new"].sum()
        skipped = {state.OUTCOMES[outcome]: n for outcome, n in counts.items() if n}
        if skipped:
            log.info("Skipped results in this micro-batch: %s", skipped)
        metrics = _collect_documents(self.metrics())[0]
        log.info(
            "Over the last %(samples)d results MAE is $%(mae_k)sK and RMSE $%(rmse_k)sK",
            metrics,
        )
        document = {
            "metrics": metrics,
            "series": _collect_documents(self.series()),
            "skipped_in_last_batch": skipped,
        }
        self._publish_document("errors", document)


class SenderDashboards(StreamJob):
    """Maintains a price summary per sender. Each micro-batch appends the updated summaries to the ``senders`` table."""

    output_mode = "update"
    rereads_batch = False

    def __init__(self, spark: SparkSession, folder: str, size: int = RECENT_MESSAGES):
        super().__init__(spark, folder)
        self.size = size
        stats_schema = "total long, avg_price double, max_price double, min_price double, last_price double"
        self.senders = BatchTable(
            spark, f"{folder}/senders", f"sender_id long, {stats_schema}"
        )

    def transform(self, messages_df: DataFrame) -> DataFrame:
        valid_df = _decode_predictions(messages_df, ["prediction"]).where(is_accepted())
        return state.track_recent_state(
            valid_df, ["prediction"], self.size, by="sender_id"
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        summaries_df = batch_df.groupBy(state.state_key().alias("sender_id")).agg(
            *state.summary_columns(["prediction"])
        )
        last_price = get("recent.prediction", 0).alias("last_price")
        self.senders.write(
            batch_id,
            summaries_df.select("sender_id", *monitoring.price_stats(), last_price),
        )

    def stats(self) -> DataFrame:
        return get_latest_rows(self.senders.read(), "sender_id")
