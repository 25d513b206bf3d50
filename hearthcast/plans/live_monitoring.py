"""Streaming topic monitors. Each job drains its topic and returns the resulting state.

Late messages are never dropped, and results are unaffected by read order or restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, count_distinct, lit

from hearthcast.operators.monitoring import FEED_FIELDS, error_metrics
from hearthcast.parallel import run_concurrently
from hearthcast.profiles import HOUSE
from hearthcast.sources.tables import read_table
from hearthcast.sources.topics import EARLIEST, LATEST, open_table_topic
from hearthcast.storage import resolve_job_dir
from hearthcast.streaming.consumers import ConsumerGroup
from hearthcast.streaming.history import (
    Archive,
    LatestResultTracker,
    ProducerSessionizer,
)
from hearthcast.streaming.monitors import (
    Dashboard,
    ErrorMonitor,
    PriceSummary,
    SenderDashboards,
)
from hearthcast.streaming.revisions import Deduplicator, ErrorAlerts, LatencyTracker
from hearthcast.streaming.windows import SlidingErrors

# Consumer group -> (monitor class, topic, offset reset policy for partitions with no committed offset).
CONSUMER_GROUPS = {
    "dashboard": (Dashboard, "house_predictions", LATEST),
    "error_monitor": (ErrorMonitor, "district_results", EARLIEST),
}


def stream_price_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the dashboard summary: the total prediction count and price statistics for the last 100."""
    summary = PriceSummary(spark, resolve_job_dir(spark, out_dir))
    summary.run(open_table_topic(spark, data_dir, "house_predictions"))
    return summary.stats()


def stream_dashboard_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the dashboard feed: the latest 50 predictions, numbered, with readable feature names."""
    dashboard = Dashboard(spark, resolve_job_dir(spark, out_dir))
    dashboard.run(open_table_topic(spark, data_dir, "house_predictions"))
    return dashboard.feed()


def stream_price_stats_by_sender(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return price statistics over each sender's last 100 predictions."""
    dashboards = SenderDashboards(spark, resolve_job_dir(spark, out_dir))
    dashboards.run(open_table_topic(spark, data_dir, "house_predictions"))
    return dashboards.stats()


def _run_error_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> ErrorMonitor:
    monitor = ErrorMonitor(spark, resolve_job_dir(spark, out_dir))
    monitor.run(open_table_topic(spark, data_dir, "district_results"))
    return monitor


def stream_error_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the error monitor's MAE and RMSE over the last 100 valid results, in $1,000s."""
    return _run_error_monitor(spark, data_dir, out_dir).metrics()


def stream_error_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the error monitor's chart series: the last 100 valid results, oldest first."""
    return _run_error_monitor(spark, data_dir, out_dir).series()


def stream_sliding_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute MAE and RMSE over one-hour event-time windows that slide every 15 minutes."""
    sliding_errors = SlidingErrors(spark, resolve_job_dir(spark, out_dir))
    sliding_errors.run(open_table_topic(spark, data_dir, "district_results"))
    return sliding_errors.windows()


def stream_error_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return alert transitions: when the MAE of the last 100 results exceeded $35,000 and when it recovered."""
    alerts = ErrorAlerts(spark, resolve_job_dir(spark, out_dir))
    alerts.run(open_table_topic(spark, data_dir, "district_results"))
    return alerts.changes()


def _resume_consumer_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> list[ConsumerGroup]:
    job_dir = resolve_job_dir(spark, out_dir)
    commits_df = read_table(spark, data_dir, "consumer_commits")

    def resume_group(group_name: str) -> ConsumerGroup:
        monitor_cls, topic_name, offset_reset = CONSUMER_GROUPS[group_name]
        topic = open_table_topic(spark, data_dir, topic_name)
        group = ConsumerGroup(
            monitor_cls(spark, f"{job_dir}/{group_name}"),
            topic,
            commits_df,
            group_name,
            topic_name,
            offset_reset,
        )
        group.resume()
        return group

    return run_concurrently(spark, resume_group, CONSUMER_GROUPS)


def resume_consumer_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resume both monitors from their committed offsets and report consumption per partition."""
    groups = _resume_consumer_groups(spark, data_dir, out_dir)
    dashboard_df, error_monitor_df = (
        group.positions().select(lit(group.name).alias("group_name"), "*")
        for group in groups
    )
    return dashboard_df.unionByName(error_monitor_df)


def stream_monitors_from_commits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run both monitors as consumer groups that commit offsets as they consume, and return their final metrics."""
    dashboard_group, error_group = _resume_consumer_groups(spark, data_dir, out_dir)
    price_stats_df = dashboard_group.monitor.stats().select(
        lit(dashboard_group.name).alias("group_name"), "*"
    )
    total = coalesce("total", lit(0)).alias("total")
    metrics_df = error_group.monitor.summary().select(
        lit(error_group.name).alias("group_name"), total, *error_metrics()
    )
    return price_stats_df.unionByName(
        metrics_df.drop("samples"), allowMissingColumns=True
    )


def stream_archive_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive predictions by day to preserve them beyond topic retention, and return daily statistics."""
    archive = Archive(spark, resolve_job_dir(spark, out_dir), FEED_FIELDS)
    archive.run(open_table_topic(spark, data_dir, "house_predictions"))
    return (
        archive.messages()
        .groupBy("day")
        .agg(
            count("*").alias("n_messages"),
            count_distinct("sender_id").alias("n_senders"),
            count("prediction").alias("n_priced"),
            avg("prediction").alias("avg_price"),
            F.min("prediction").alias("min_price"),
            F.max("prediction").alias("max_price"),
        )
    )


def stream_upsert_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest result for each request, handling duplicate and out-of-order messages."""
    tracker = LatestResultTracker(spark, resolve_job_dir(spark, out_dir))
    tracker.run(open_table_topic(spark, data_dir, "district_results"))
    return tracker.results()


def stream_dedupe_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop district requests that duplicate one from the preceding hour. The rest are stored with their payloads."""
    deduplicator = Deduplicator(spark, resolve_job_dir(spark, out_dir))
    deduplicator.run(open_table_topic(spark, data_dir, "district_requests"))
    return deduplicator.originals()


def stream_scoring_latency(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each district request's scoring latency, or nulls if no result arrived within ten minutes."""
    tracker = LatencyTracker(spark, resolve_job_dir(spark, out_dir))
    tracker.run(
        open_table_topic(spark, data_dir, "district_requests"),
        open_table_topic(spark, data_dir, "district_results"),
    )
    return tracker.latencies()


def stream_producer_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize house requests by sender. A gap of more than five minutes ends a session."""
    sessionizer = ProducerSessionizer(
        spark, resolve_job_dir(spark, out_dir), HOUSE.wire_fields
    )
    sessionizer.run(open_table_topic(spark, data_dir, "house_requests"))
    return sessionizer.runs()
