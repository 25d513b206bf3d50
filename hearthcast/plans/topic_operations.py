"""Running the service on dedicated topics with multiple partitions, producer runs and retention."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, from_json, lit

from hearthcast.operators.lookup import Lookup
from hearthcast.operators.ordering import number_rows
from hearthcast.operators.recent import MESSAGE_ORDER
from hearthcast.sources.model_store import load_catalog_model
from hearthcast.sources.retention import RetainedTopic
from hearthcast.sources.tables import read_table
from hearthcast.sources.topics import DEFAULT_PARTITIONS, FolderTopic
from hearthcast.storage import Files, resolve_job_dir, temporary_folders
from hearthcast.streaming.runs import Schedule
from hearthcast.streaming.scorer import Scorer, with_prices

log = logging.getLogger(__name__)

PRODUCER_RUNS = 2

_LOW_LATENCY_SCHEDULE = Schedule(follow=True, interval_seconds=0.1)


def _parse_prediction() -> Column:
    return from_json("payload", "prediction double")["prediction"].alias("prediction")


def serve_partitioned_topics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    partitions: int = DEFAULT_PARTITIONS,
    producer_runs: int = PRODUCER_RUNS,
) -> DataFrame:
    """Create both partitioned topics, publish and score the house requests, and trace each to its prediction.

    A rerun with the same ``out_dir`` reuses the existing topics and publishes only the missing requests.
    """
    job_dir = resolve_job_dir(spark, out_dir)
    score_fn = with_prices(load_catalog_model(spark, data_dir, "house/model"))
    requests, predictions = topics = [
        FolderTopic(spark, f"{job_dir}/{name}") for name in ("requests", "predictions")
    ]
    for topic in topics:
        topic.create(partitions)
        if not topic.exists():
            raise OSError(f"The topic {topic.path} is not there after it was set up.")

    with temporary_folders(spark):
        messages = read_table(spark, data_dir, "house_requests").select(
            *MESSAGE_ORDER, "sender_id", "payload"
        )
        numbered = number_rows(
            messages, MESSAGE_ORDER, "id", start=0
        ).withColumnRenamed("message_id", "source_id")
        n_messages = numbered.count()
        batch_size = max(1, -(-n_messages // producer_runs))
        for batch_start in range(requests.n_appended(), n_messages, batch_size):
            position = col("id") - batch_start
            requests.append(
                numbered.filter(position.between(0, batch_size - 1)).withColumn(
                    "place", position
                ),
                "place",
            )

    Scorer(spark, requests, predictions, f"{job_dir}/scorer").run(
        score_fn, Schedule(max_messages=batch_size)
    )
    for topic in topics:
        log.info("The partitions of %s end at %s", topic.path, topic.end_offsets())

    traced_requests = requests.read_traced().selectExpr(
        "message_id AS request",
        "source_id AS message_id",
        "sequence_no AS id",
        "topic_partition AS request_partition",
        "topic_offset AS request_offset",
    )
    traced_predictions = predictions.read_traced().select(
        col("source_id").alias("request"),
        col("topic_partition").alias("answer_partition"),
        col("topic_offset").alias("answer_offset"),
        _parse_prediction(),
    )
    return traced_requests.join(traced_predictions, "request", "left").drop("request")


def with_load_number(messages: DataFrame, n_loads: int) -> DataFrame:
    """Add a 1-based ``load`` that splits each topic partition evenly by offset, with the remainder in the last."""
    numbered = number_rows(
        messages, ["topic_partition", "topic_offset", "message_id"], "position"
    )
    partition_stats = numbered.groupBy("topic_partition").agg(
        F.min("position").alias("first"), count("*").alias("n")
    )
    with_stats = Lookup(partition_stats, ["topic_partition"]).attach(
        numbered, spread_by="position"
    )
    load_number = expr(
        f"least({n_loads}, 1 + (position - first) div nullif(n div {n_loads}, 0))"
    )
    return with_stats.select(*messages.columns, load_number.alias("load"))


def stream_through_retention(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run one scorer while messages are appended to its topic and expired, and report each request's status.

    Requests arrive in three loads. The scorer is paused while the second is appended and the 24-hour retention
    is applied, so some requests expire unconsumed. ``out_dir`` must not contain a previous run's topic.
    """
    job_dir = resolve_job_dir(spark, out_dir)
    score_fn = with_prices(load_catalog_model(spark, data_dir, "house/model"))
    requests = RetainedTopic(spark, f"{job_dir}/requests")
    replies = FolderTopic(spark, f"{job_dir}/replies")
    if requests.exists():
        raise FileExistsError(f"The working topic {requests.path} is not empty.")
    Files(spark).make_folder(requests.path)
    messages = read_table(spark, data_dir, "house_requests")
    run = Scorer(spark, requests, replies, f"{job_dir}/scorer").start(
        score_fn, _LOW_LATENCY_SCHEDULE
    )
    try:
        with temporary_folders(spark):
            loads = with_load_number(messages, 3)
            requests.add_unchanged(loads.filter("load = 1"))
            run.wait_for_offsets(requests.end_offsets())
            with run.paused():
                requests.add_unchanged(loads.filter("load = 2"))
                requests.expire()
            run.wait_for_offsets(requests.end_offsets())
            requests.add_unchanged(loads.filter("load = 3"))
            run.wait_for_offsets(requests.end_offsets())
            requests.expire()
    finally:
        run.stop()

    scored = replies.read().select(
        "message_id", lit("scored").alias("status"), _parse_prediction()
    )
    rejected = replies.read_rejects().select(
        "message_id", lit("rejected").alias("status")
    )
    retained = requests.read().select("message_id", lit(True).alias("stored"))
    statuses = messages.select("message_id").join(
        scored.unionByName(rejected, True), "message_id", "left"
    )
    return statuses.join(retained, "message_id", "left").fillna(
        {"status": "lost", "stored": False}
    )
