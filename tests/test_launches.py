"""Tests for discovering, stopping and replacing a scorer using only its progress directory."""

import json
import random
import subprocess
import sys
import time
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit, nullif, reflect

from hearthcast.cli import main
from hearthcast.plans.deployment import replace_running_scorer
from hearthcast.plans.shared_sql import HOUSE_REQUESTS, scoring_cte
from hearthcast.profiles import HOUSE
from hearthcast.sources.topics import FolderTopic
from hearthcast.streaming import launches
from hearthcast.streaming.launches import AlreadyRunningError, Launches
from hearthcast.streaming.runs import Schedule
from hearthcast.streaming.scorer import Scorer
from tests.support import (
    add_messages,
    message,
    run_duckdb_query,
    read_rows,
    collect_rows,
)

SINGLE_MESSAGE_SCHEDULE = Schedule(follow=True, interval_seconds=0, max_messages=1)


def make_delayed_echo(seconds):
    """Return a transform that echoes requests, sleeping for the given number of seconds on each one."""
    sleep_expr = reflect(
        lit("java.lang.Thread"), lit("sleep"), lit(round(1000 * seconds)).cast("long")
    )
    return lambda requests_df: requests_df.withColumn(
        "reject_reason", nullif(sleep_expr, lit("null"))
    )


@pytest.fixture
def scorer(spark, tmp_path):
    add_messages(tmp_path, "requests", [message(n, "{}") for n in range(50)])
    request_topic, reply_topic = (
        FolderTopic(spark, str(tmp_path / name))
        for name in ("requests.parquet", "replies")
    )
    yield Scorer(spark, request_topic, reply_topic, str(tmp_path))
    assert not spark.streams.active


def answered(scorer):
    return sorted(row["message_id"] for row in collect_rows(scorer.replies.read()))


def test_stop_from_another_process_waits_for_in_flight_batch_to_commit(
    scorer, tmp_path
):
    run = scorer.start(make_delayed_echo(1), SINGLE_MESSAGE_SCHEDULE)
    run.wait_until((tmp_path / "checkpoint/offsets/1").exists)
    with pytest.raises(AlreadyRunningError):
        scorer.start(make_delayed_echo(0))
    stop_script = "import os; open('_stop', 'w').write('{\"grace_seconds\": 60}'); os.rename('_stop', 'stop.json')"
    subprocess.run(
        [sys.executable, "-c", stop_script],
        cwd=tmp_path / "launches/00000001",
        check=True,
    )

    assert run.finish() == "clean" and run.query.exception() is None
    n_planned, n_committed = (
        len(list((tmp_path / "checkpoint" / log).glob("[0-9]*")))
        for log in ("offsets", "commits")
    )
    assert (
        2
        <= n_planned
        == n_committed
        == scorer.launches.status().n_messages
        == len(answered(scorer))
        < 50
    )
    assert not list(tmp_path.glob("_hold*"))


def test_batch_exceeding_grace_period_is_aborted_and_replayed_on_restart(
    scorer, tmp_path, capsys
):
    run = scorer.start(make_delayed_echo(600), SINGLE_MESSAGE_SCHEDULE)
    run.wait_until((tmp_path / "checkpoint/offsets/0").exists)
    stop_requested_at = time.monotonic()
    assert main(["stop", "--progress", str(tmp_path), "--grace", "1"]) == 0
    assert 1 <= time.monotonic() - stop_requested_at < 60
    assert json.loads(capsys.readouterr().out)["state"] == run.finish() == "forced"
    scorer.run(make_delayed_echo(0))
    assert answered(scorer) == list(range(50))


def test_missing_dead_or_failed_scorer_does_not_block_launch(
    spark, scorer, tmp_path, monkeypatch
):
    assert scorer.stop() is None
    Launches(spark, str(tmp_path)).claim()
    monkeypatch.setattr(launches, "LEASE_SECONDS", 2)
    assert scorer.stop().state == "died"
    with pytest.raises(ZeroDivisionError):
        scorer.start(lambda requests_df: 1 / 0)
    assert scorer.launches.status().state == "failed"
    scorer.run(make_delayed_echo(0))
    assert scorer.launches.status().launch == 3 and answered(scorer) == list(range(50))


def test_scorer_stops_when_superseded_after_lease_expiry(scorer, monkeypatch):
    run = scorer.start(make_delayed_echo(0), Schedule(follow=True))
    monkeypatch.setattr(launches, "LEASE_SECONDS", -1)
    scorer.launches.claim()
    assert run.finish() in ("clean", "forced")


def test_new_release_resumes_from_previous_offsets_regardless_of_file_layout(
    spark, tiny_tables, own_tables
):
    messages = read_rows(tiny_tables, "house_requests")
    random.Random(1).shuffle(messages)
    for part in range(3):
        add_messages(own_tables, "house_requests", messages[part::3])
    actual = collect_rows(replace_running_scorer(spark, str(own_tables)))

    offsets = defaultdict(list)
    for launch, model_path in enumerate(
        ["house/model", "house/models/version_10"], start=1
    ):
        sql = f"{scoring_cte(HOUSE_REQUESTS, HOUSE.wire_fields, model_path)} SELECT message_id, prediction FROM scored"
        expected = {
            row["message_id"]: row["prediction"]
            for row in run_duckdb_query(tiny_tables, sql)
        }
        assert sorted(expected) == sorted(row["message_id"] for row in actual)
        for row in (row for row in actual if row["launch"] == launch):
            assert row["model_path"] == model_path and row[
                "prediction"
            ] == pytest.approx(expected[row["message_id"]])
            offsets[launch, row["topic_partition"]].append(row["topic_offset"])
    assert all(
        max(offsets[1, partition]) < min(offsets[2, partition])
        for _, partition in list(offsets)
    )
