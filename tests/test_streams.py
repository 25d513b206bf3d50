"""A stream ends where its SQL statement does, however messages arrive and wherever it is interrupted."""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hearthcast.functions.times import DAY_MS
from hearthcast.plans import live_monitoring, live_monitoring_sql, live_scoring
from hearthcast.profiles import HOUSE
from hearthcast.sources.tables import TOPICS
from hearthcast.sources.topics import FolderTopic, open_table_topic
from hearthcast.streaming.history import Archive
from hearthcast.streaming.monitors import SenderDashboards
from hearthcast.streaming.revisions import Deduplicator, ErrorAlerts, LatencyTracker
from hearthcast.streaming.runs import Schedule, StreamJob
from hearthcast.streaming.tables import BatchTable, get_latest_rows
from tests.statements import STREAM_JOBS
from tests.support import (
    MONDAY,
    add_messages,
    assert_matches_sql,
    message,
    run_duckdb_query,
    collect_rows,
    write_rows,
)

# These fix where they start when they first run, so their topics are complete by then.
RESUMING_JOBS = [
    live_monitoring.resume_consumer_groups,
    live_monitoring.stream_monitors_from_commits,
]

# These write through Spark's file sink, and not through ``StreamJob._process``.
FILE_SINK_JOBS = [
    live_scoring.stream_score_houses,
    live_scoring.stream_score_districts,
    live_scoring.stream_rejected_requests,
    live_scoring.stream_model_rollover,
    live_scoring.launch_scoring_service,
    live_monitoring.stream_archive_predictions,
]

REVISION_JOB_CLASSES = (Deduplicator, LatencyTracker, ErrorAlerts)


def by_name(job):
    return job.__name__


def split_topics_randomly(tables, n_parts):
    """Each topic dealt into parts at random, so that most messages are late by days."""
    chance = np.random.default_rng(10)
    whole = {name: pq.read_table(Path(tables) / f"{name}.parquet") for name in TOPICS}
    dealt = {
        name: chance.integers(n_parts, size=len(table)) for name, table in whole.items()
    }
    return [
        {name: table.filter(dealt[name] == part) for name, table in whole.items()}
        for part in range(n_parts)
    ]


@pytest.mark.parametrize(
    "job", [job for job in STREAM_JOBS if job not in RESUMING_JOBS], ids=by_name
)
def test_with_late_messages_restarts_and_a_crash(
    spark, tables, own_tables, tmp_path, monkeypatch, job
):
    process = StreamJob._process

    def crash_before_commit(self, batch, batch_id):
        process(self, batch, batch_id)
        raise RuntimeError("lost before the commit")

    early, late = split_topics_randomly(tables, 2)
    out_dir = str(tmp_path / "out")
    for name, messages in early.items():
        add_messages(own_tables, name, messages)
    commit = tmp_path / "out/checkpoint/commits/0"
    if job in FILE_SINK_JOBS:
        # The sink has written the last micro-batch. Without its commit, Spark must run it again.
        job(spark, str(own_tables), out_dir)
        commit = max(commit.parent.glob("[0-9]"))
        commit.unlink()
        commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)
    else:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost before the commit"
        ):
            patch.setattr(StreamJob, "_process", crash_before_commit)
            job(spark, str(own_tables), out_dir)
    assert (
        tmp_path / "out/checkpoint/offsets" / commit.name
    ).exists() and not commit.exists()
    for name, messages in late.items():
        add_messages(own_tables, name, messages)
    assert_matches_sql(job(spark, str(own_tables), out_dir), STREAM_JOBS[job], tables)
    assert commit.exists()


@pytest.mark.parametrize("job", RESUMING_JOBS, ids=by_name)
def test_a_further_restart_delivers_nothing_again(spark, tables, tmp_path, job):
    for _ in range(2):
        assert_matches_sql(job(spark, tables, str(tmp_path)), STREAM_JOBS[job], tables)


@pytest.mark.parametrize("job", STREAM_JOBS, ids=by_name)
def test_on_empty_topics(spark, own_tables, tiny_tables, job):
    for table in (*TOPICS, "consumer_commits"):
        write_rows(own_tables, table, [], like=tiny_tables)
    assert_matches_sql(job(spark, str(own_tables)), STREAM_JOBS[job], own_tables)


def result(offset, seconds, error=0.0, key=1, sender=1):
    return message(
        offset,
        {"id": key, "actual_price": 1, "predicted_price": 1, "error": error},
        seconds,
        sender,
    )


def test_the_dashboard_publishes_its_summary_and_feed(spark, tmp_path):
    prices = [
        message(n, {"prediction": n, "f_4012": 10 * n}, seconds=n)
        for n in range(1, 121)
    ]
    add_messages(
        tmp_path, "house_predictions", [*prices, message(500, "cut {", seconds=500)]
    )
    live_monitoring.stream_dashboard_feed(spark, str(tmp_path), str(tmp_path / "out"))
    published = json.loads((tmp_path / "out/predictions.json").read_text())
    assert published["stats"] == {
        "total": 120,
        "avg_price": 70.5,
        "max_price": 120,
        "min_price": 21,
    }
    assert [record["id"] for record in published["predictions"]] == list(
        range(120, 70, -1)
    )
    newest = published["predictions"][0]
    assert (newest["features"]["square_footage"], newest["features"]["garage"]) == (
        1200,
        0,
    )
    assert newest["timestamp"] == (MONDAY.timestamp() + 120) * 1000


def test_the_error_monitor_publishes_metrics_and_reports_what_it_skips(spark, tmp_path):
    results = [result(n, n, error) for n, error in enumerate([0.1, -0.2, 0.3])]
    add_messages(
        tmp_path,
        "district_results",
        [*results, message(7, "[]"), message(8, {"id": 1})],
    )
    live_monitoring.stream_error_metrics(spark, str(tmp_path), str(tmp_path / "out"))
    published = json.loads((tmp_path / "out/errors.json").read_text())
    assert published["metrics"] == pytest.approx(
        {"samples": 3, "mae_k": 20, "rmse_k": 21.602469}
    )
    assert [point["abs_error_k"] for point in published["series"]] == pytest.approx(
        [10, 20, 30]
    )
    assert published["skipped_in_last_batch"] == {"not_object": 1, "missing_field": 1}


def test_a_late_original_replaces_its_copy_across_midnight(spark, tmp_path):
    day = 86_400

    def kept_after(*messages):
        add_messages(tmp_path, "district_requests", messages)
        kept = live_monitoring.stream_dedupe_requests(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return sorted(row["message_id"] for row in collect_rows(kept))

    assert kept_after(message(1, "same", day + 10, sender=None)) == [1]
    assert kept_after(
        message(2, "same", day + 10 - 3600, sender=None), message(3, None)
    ) == [2]
    after_the_hour = message(4, "same", day + 3610.001, sender=None)
    assert kept_after(after_the_hour, message(5, "Same", day, sender=None)) == [2, 4, 5]


def test_a_late_message_joins_two_runs(spark, tmp_path):
    def run_sizes_after(*seconds):
        add_messages(
            tmp_path, "house_requests", [message(int(at), "ping", at) for at in seconds]
        )
        runs = live_monitoring.stream_producer_runs(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return [row["n_messages"] for row in collect_rows(runs.orderBy("run_start"))]

    assert run_sizes_after(0, 300, 900, 1200.001) == [2, 1, 1]
    assert run_sizes_after(600) == [4, 1]


@pytest.mark.parametrize("seed", [1, 2])
def test_revisions_with_late_bursts_and_one_dominant_key(spark, tmp_path, seed):
    chance = random.Random(seed)

    def burst(first_offset, hours):
        seconds = [
            chance.choice(hours) * 3600 + chance.randrange(24) * 150 for _ in range(150)
        ]
        return [
            result(
                first_offset + n,
                at,
                *map(chance.choice, ([0.1, 0.6], [1, 1, 2, n], [None, 1])),
            )
            for n, at in enumerate(seconds)
        ]

    deduplicator, tracker, alerts = (
        kind(spark, str(tmp_path / kind.__name__)) for kind in REVISION_JOB_CLASSES
    )
    for step, hours in enumerate([range(3, 40), [1, 2, 20], [0, 39, 41]]):
        add_messages(tmp_path, "district_requests", burst(step * 1000, hours))
        add_messages(
            tmp_path,
            "district_results",
            burst(step * 1000, hours) + burst(step * 1000 + 500, hours),
        )
        requests, results = (
            open_table_topic(spark, str(tmp_path), f"district_{name}")
            for name in ("requests", "results")
        )
        deduplicator.run(requests.stream())
        tracker.run(requests.stream(), results.stream())
        alerts.run(results.stream())
    assert_matches_sql(
        deduplicator.kept().drop("payload"),
        live_monitoring_sql.ORIGINAL_REQUESTS,
        tmp_path,
    )
    assert_matches_sql(
        tracker.latencies(), live_monitoring_sql.SCORING_LATENCY, tmp_path
    )
    assert_matches_sql(alerts.changes(), live_monitoring_sql.ERROR_ALERTS, tmp_path)
    newest = run_duckdb_query(
        tmp_path,
        f"FROM ({live_monitoring_sql.ERROR_ALERTS}) ORDER BY record_ts, message_id",
    )[-1]
    assert (
        json.loads((tmp_path / "ErrorAlerts/alert.json").read_text())["message_id"]
        == newest["message_id"]
    )


@pytest.mark.parametrize("kind", [*REVISION_JOB_CLASSES, SenderDashboards], ids=by_name)
def test_rows_written_follow_the_batch_and_not_the_day(spark, tmp_path, setting, kind):
    setting("spark.sql.shuffle.partitions", 1)
    n_batches, size = 20, 30
    messages = [
        result(n, 100 * n, error=n // size % 8 // 4, key=n, sender=n)
        for n in range(n_batches * size)
    ]
    add_messages(tmp_path, "topic", messages)
    topics = [FolderTopic(spark, str(tmp_path / "topic.parquet"))] * (
        1 + (kind is LatencyTracker)
    )
    job = kind(spark, str(tmp_path / "out"))
    run = job.start(*topics, schedule=Schedule(max_messages=size))
    run.finish()
    written = (
        (job.senders if kind is SenderDashboards else job.answers)
        .read()
        .groupBy("batch_id")
        .count()
    )
    assert (
        run.n_batches == n_batches
        and 0 < max(row["count"] for row in collect_rows(written)) <= size
    )


def test_a_stream_is_not_shuffled_however_small_its_topic_starts(spark, tables):
    assert (
        "Repartition"
        not in open_table_topic(spark, tables, "house_predictions")
        .stream()
        ._jdf.queryExecution()
        .logical()
        .toString()
    )


def test_consumer_groups_follow_their_latest_commit_or_their_own_rule(
    spark, tmp_path, tiny_tables
):
    for topic in ("house_predictions", "district_results"):
        add_messages(
            tmp_path,
            topic,
            [message(n, "{}", partition=p) for p in (0, 1) for n in range(5, 10)],
        )
    commit = dict(
        group_name="dashboard",
        topic_name="house_predictions",
        topic_partition=0,
        committed_at=MONDAY,
    )
    commits = [
        commit | {"commit_id": 1, "next_offset": 9},
        commit | {"commit_id": 2, "next_offset": 7},
    ]
    write_rows(tmp_path, "consumer_commits", commits, like=tiny_tables)

    def positions():
        found = live_monitoring.resume_consumer_groups(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return sorted(tuple(row.values()) for row in collect_rows(found))

    monitor = [("error_monitor", 0, 5, 5, 5, 10), ("error_monitor", 1, 5, 5, 5, 10)]
    assert positions() == [
        ("dashboard", 0, 7, 3, 3, 10),
        ("dashboard", 1, 10, 0, 0, 10),
        *monitor,
    ]
    add_messages(
        tmp_path,
        "house_predictions",
        [message(10, "?", partition=1), message(4, "{}", partition=2)],
    )
    assert positions()[1:3] == [
        ("dashboard", 1, 10, 1, 0, 11),
        ("dashboard", 2, 4, 1, 1, 5),
    ]
    assert json.loads((tmp_path / "out/dashboard/stats.json").read_text())["total"] == 4
    latest = spark.read.parquet(
        *map(str, (tmp_path / "out/dashboard/commits").iterdir())
    ).filter("commit_id = 4")
    assert sorted(latest.select("topic_partition", "next_offset").collect()) == [
        (0, 10),
        (1, 11),
        (2, 5),
    ]


def test_the_archive_quarantines_unreadable_payloads(spark, tmp_path):
    add_messages(
        tmp_path,
        "topic",
        [message(1, {"f_3": "2"}), message(2, "cut {"), message(3, None)],
    )
    archive = Archive(spark, str(tmp_path / "out"), HOUSE.wire_fields)
    archive.run(open_table_topic(spark, str(tmp_path), "topic").stream())
    assert [
        (row["message_id"], row["f_3"]) for row in collect_rows(archive.messages())
    ] == [(1, None)]
    assert {row["payload"] for row in collect_rows(archive.quarantined())} == {
        "cut {",
        None,
    }


def test_a_batch_table_counts_each_batch_once_and_reads_only_the_days_asked_for(
    spark, tmp_path
):
    schema = "ms long, key long, value string"
    table = BatchTable(spark, str(tmp_path), schema, time="ms")
    assert table.read().isEmpty()
    batches = [[(-1, 1, "old"), (DAY_MS, 2, "kept")], [(3 * DAY_MS, 1, "new")]]
    for batch_id in (0, 1, 1):
        table.write(batch_id, spark.createDataFrame(batches[batch_id], schema))
    assert table.read().count() == 3
    assert sorted(get_latest_rows(table.read().drop("ms"), "key").collect()) == [
        (1, "new"),
        (2, "kept"),
    ]
    some = table.read([(0, 2 * DAY_MS)])
    assert some.collect() == [(DAY_MS, 2, "kept", 0)] and all(
        "/day=1/" in path for path in some.inputFiles()
    )


def test_the_kept_messages_have_their_payloads(spark, tmp_path):
    add_messages(
        tmp_path,
        "topic",
        [message(1, "same", 20), message(2, "same", 10), message(3, "other")],
    )
    job = Deduplicator(spark, str(tmp_path / "out"))
    job.run(
        open_table_topic(spark, str(tmp_path), "topic"),
        schedule=Schedule(max_messages=1),
    )
    assert sorted(job.kept().select("message_id", "payload").collect()) == [
        (2, "same"),
        (3, "other"),
    ]
