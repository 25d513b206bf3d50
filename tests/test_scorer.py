"""Tests for the scoring service: replies, rejects, starting offsets, shutdown, deployment and retraining."""

import json
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from hearthcast.models.fitting import ForestSettings
from hearthcast.plans import live_scoring, live_scoring_sql
from hearthcast.plans.shared_sql import HOUR, LABELLED_REQUESTS
from hearthcast.profiles import DISTRICT, HOUSE
from hearthcast.sources.model_files import ModelNotFound
from hearthcast.sources.model_store import ModelStore, load_catalog_model
from hearthcast.sources.topics import LATEST, FolderTopic, KafkaTopic, open_topic
from hearthcast.streaming import runs
from hearthcast.streaming.retraining import RetrainPolicy
from hearthcast.streaming.runs import Schedule
from hearthcast.streaming.scorer import Scorer, with_prices
from tests.support import (
    MONDAY,
    add_messages,
    assert_matches_sql,
    message,
    run_duckdb_query,
    read_rows,
    collect_rows,
    write_rows,
)

HOUSE_REQUEST = dict(zip(HOUSE.wire_fields, [1800, 3, 2, 1990, 1.25, 1, 5]))


def collect_message_ids(messages_df):
    return sorted(row["message_id"] for row in collect_rows(messages_df))


def test_replies_include_inputs_features_and_prediction_and_rejects_include_reason(
    spark, own_tables, tmp_path
):
    payloads = [
        HOUSE_REQUEST | {"note": "dropped"},
        "",
        "oops",
        "{}",
        HOUSE_REQUEST | {"f_3": "3"},
    ]
    add_messages(
        own_tables,
        "house_requests",
        [message(n, payload) for n, payload in enumerate(payloads)],
    )
    live_scoring.stream_score_houses(spark, str(own_tables), str(tmp_path))
    topic = FolderTopic(spark, str(tmp_path / "replies"))
    (reply,) = [json.loads(row["payload"]) for row in collect_rows(topic.read())]
    assert reply.pop("prediction") > 0
    assert reply == HOUSE_REQUEST | {"features": list(HOUSE_REQUEST.values())}
    rejects = collect_rows(topic.read_rejects().orderBy("message_id"))
    assert [row["reject_reason"] for row in rejects] == [
        "empty",
        "not_object",
        "missing_field",
        "bad_value",
    ]
    assert rejects[1]["payload"] == "oops"
    with pytest.raises(ValueError, match="written by a stream"):
        topic.append(topic.read())


def test_starting_at_latest_offset_skips_only_initial_backlog(
    spark, own_tables, tmp_path
):
    def append_and_score(*messages):
        add_messages(own_tables, "house_requests", messages)
        return collect_message_ids(
            live_scoring.stream_score_houses(
                spark, str(own_tables), str(tmp_path), start_at=LATEST
            )
        )

    assert append_and_score(message(1, HOUSE_REQUEST), message(2, HOUSE_REQUEST)) == []
    assert append_and_score(
        message(3, HOUSE_REQUEST), message(0, HOUSE_REQUEST, partition=1)
    ) == [3, 10**12]


def test_missing_model_fails_before_stream_starts(spark, tmp_path, tiny_tables):
    write_rows(tmp_path, "saved_models", [], like=tiny_tables)
    add_messages(tmp_path, "house_requests", [message(1, HOUSE_REQUEST)])
    for job in (live_scoring.stream_score_houses, live_scoring.launch_scoring_service):
        with pytest.raises(ModelNotFound, match="house/model"):
            job(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out/checkpoint").exists()


def test_next_run_resumes_where_timed_run_stopped(spark, tiny_tables, tmp_path):
    for n in range(12):
        add_messages(tmp_path, "requests", [message(n, HOUSE_REQUEST)])
    score_fn = with_prices(load_catalog_model(spark, tiny_tables, "house/model"))
    replies = FolderTopic(spark, str(tmp_path / "replies"))

    def run_scorer(schedule, **options):
        requests = FolderTopic(spark, str(tmp_path / "requests.parquet"), options)
        Scorer(spark, requests, replies, str(tmp_path / "progress")).run(
            score_fn, schedule
        )
        assert not spark.streams.active
        return collect_message_ids(replies.read())

    assert len(run_scorer(Schedule(seconds=0.01), maxFilesPerTrigger=1)) < 12
    assert run_scorer(Schedule()) == list(range(12))


def test_timed_run_processes_backlog_in_small_batches(
    spark, tiny_tables, tmp_path, monkeypatch
):
    for n in range(3):
        add_messages(tmp_path, "requests", [message(n, HOUSE_REQUEST)])
    monkeypatch.setattr(runs, "TIMED_BATCH_SHARE", 1e-12)
    score_fn = with_prices(load_catalog_model(spark, tiny_tables, "house/model"))

    def run_and_count_batches(name, schedule):
        requests, replies = (
            FolderTopic(spark, str(tmp_path / path))
            for path in ("requests.parquet", f"{name}/out")
        )
        Scorer(spark, requests, replies, str(tmp_path / name)).run(score_fn, schedule)
        return len(list((tmp_path / name / "checkpoint/commits").glob("[0-9]")))

    assert (
        run_and_count_batches("untimed", Schedule()),
        run_and_count_batches("timed", Schedule(seconds=600)),
    ) == (1, 3)


def test_timed_run_scores_all_requests_given_enough_time(spark, tiny_tables):
    scored_df = live_scoring.timed_scoring_run(spark, tiny_tables)
    assert_matches_sql(
        scored_df, live_scoring_sql.SCORED_DISTRICT_REQUESTS, tiny_tables
    )


def test_launch_replaces_running_scorer_with_requests_pending(
    spark, tiny_tables, tmp_path
):
    for n in range(4):
        add_messages(tmp_path, "requests", [message(n, HOUSE_REQUEST)])
    store = ModelStore(spark, str(tmp_path / "store"), tiny_tables)
    requests = FolderTopic(
        spark, str(tmp_path / "requests.parquet"), {"maxFilesPerTrigger": 1}
    )
    scorer = Scorer(
        spark,
        requests,
        FolderTopic(spark, str(tmp_path / "replies")),
        str(tmp_path / "progress"),
    )

    first_run = scorer.launch(
        store, "house", Schedule(follow=True, interval_seconds=86_400)
    )
    with pytest.raises(ModelNotFound):
        scorer.launch(store, "retired")
    assert first_run.query.isActive
    first_run.wait_until(lambda: first_run.n_batches)
    store.make_current(store.find("house/models/version_8"))
    scorer.launch(store, "house").finish()

    assert not first_run.query.isActive and first_run.query.exception() is None
    model_counts = Counter(
        json.loads(row["payload"])["model_path"]
        for row in collect_rows(scorer.replies.read())
    )
    assert model_counts == {"house/models/version_10": 1, "house/models/version_8": 3}


def test_short_runs_progress_within_one_file_and_score_exactly_once(
    spark, tables, tmp_path
):
    counts = [
        live_scoring.timed_scoring_run(
            spark, tables, str(tmp_path), seconds=0.002
        ).count()
        for _ in range(3)
    ]
    final_df = live_scoring.timed_scoring_run(spark, tables, str(tmp_path))
    assert 0 < counts[0] < counts[1] < counts[2] < final_df.count()
    assert_matches_sql(final_df, live_scoring_sql.SCORED_DISTRICT_REQUESTS, tables)


def test_first_launch_commits_partial_progress_and_stops_cleanly(
    spark, tiny_tables, tmp_path
):
    live_scoring.launch_scoring_service(spark, tiny_tables, str(tmp_path))
    first, second = (
        json.loads(path.read_text())
        for path in sorted(tmp_path.glob("launches/*/status.json"))
    )
    assert (
        first["state"] == second["state"] == "clean"
        and first["n_messages"]
        and second["n_messages"]
    )
    assert first["n_messages"] + second["n_messages"] == len(
        read_rows(tiny_tables, "house_requests")
    )


def test_relaunch_scores_files_appended_to_single_file_topic(
    spark, own_tables, tmp_path
):
    for n in range(3):
        add_messages(own_tables, "house_requests", [message(n, HOUSE_REQUEST)])
        assert collect_message_ids(
            live_scoring.launch_scoring_service(
                spark, str(own_tables), str(tmp_path / "out")
            )
        ) == [*range(n + 1)]


def test_auto_retrain_scores_same_day_and_late_requests_exactly_once(
    spark, own_tables, tiny_tables, tmp_path
):
    write_rows(own_tables, "districts", [], like=tiny_tables)
    request = dict.fromkeys([*DISTRICT.wire_fields, "actual_price"], 1)

    def append_and_score(times):
        add_messages(
            own_tables,
            "district_requests",
            [message(n, request, seconds) for n, seconds in times.items()],
        )
        return collect_message_ids(
            live_scoring.stream_auto_retrain(
                spark, str(own_tables), str(tmp_path / "out")
            )
        )

    assert append_and_score({0: 10, 1: 20, 2: 30}) == [0, 1, 2]
    assert append_and_score({3: 40, 4: -100_000, 5: 100_000}) == [0, 1, 2, 3, 4, 5]


def test_online_regression_matches_batch_fit_after_late_requests(
    spark, tables, own_tables, tmp_path
):
    messages = read_rows(tables, "district_requests")
    for batch in (messages[::2], messages[1::2]):
        add_messages(own_tables, "district_requests", batch)
        metrics = collect_rows(
            live_scoring.stream_online_learning(
                spark, str(own_tables), str(tmp_path)
            ).orderBy("hour_start")
        )
    columns = f"epoch({HOUR}), 1, {', '.join(DISTRICT.wire_fields)}, actual_price"
    rows = np.array(
        [
            [*row.values()]
            for row in run_duckdb_query(
                tables, f"SELECT {columns} FROM {LABELLED_REQUESTS}"
            )
        ]
    )
    hour_index = np.unique(rows[:, 0], return_inverse=True)[1]
    inputs = rows[:, 1:-1]
    prices = rows[:, -1]
    served_preds = load_catalog_model(spark, tables, "district/model").predict(
        inputs[:, 1:].copy()
    )

    def fit_ridge(hour):
        sqrt_weights = np.where(
            hour_index < hour, 0.95 ** ((hour - 1.0 - hour_index) / 2), 0
        )
        return np.linalg.lstsq(
            np.vstack([inputs * sqrt_weights[:, None], np.eye(9)[1:]]),
            np.append(prices * sqrt_weights, np.zeros(8)),
        )[0]

    assert len(metrics) == hour_index.max() + 1 and metrics[0]["online_rmse"] is None
    for hour, row in enumerate(metrics[1:], start=1):
        mask = hour_index == hour
        rmses = [
            np.sqrt(np.mean((preds[mask] - prices[mask]) ** 2))
            for preds in (inputs @ fit_ridge(hour), served_preds)
        ]
        assert [*row.values()][1:] == pytest.approx(
            [mask.sum(), (hour_index < hour).sum(), *rmses], rel=1e-7
        )
    published = json.loads((tmp_path / "formula.json").read_text())
    assert [
        published["intercept"],
        *published["coefficients"].values(),
    ] == pytest.approx(fit_ridge(len(metrics)), rel=1e-6)


def test_online_regression_is_numerically_stable_with_extreme_outlier(
    spark, own_tables, tmp_path
):
    fields = [*DISTRICT.wire_fields, "actual_price"]
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(60, 9))
    rows[7, :8] = 1e160
    requests = [
        message(n, dict(zip(fields, row)), 3600 * (n // 30))
        for n, row in enumerate(rows.tolist())
    ]
    add_messages(own_tables, "district_requests", requests)
    second_hour = (
        live_scoring.stream_online_learning(spark, str(own_tables), str(tmp_path))
        .orderBy("hour_start")
        .tail(1)
    )

    # Solve the first hour's normal equations with exact rational arithmetic.
    exact_rows = np.array(
        [[Fraction(value) for value in (1.0, *row)] for row in rows[:30].tolist()]
    )
    augmented = (
        exact_rows[:, :9].T @ exact_rows + np.diag([0, *[1] * 8, 0]).astype(object)[:9]
    )
    for i in range(9):
        pivot_row = augmented[i] / augmented[i, i]
        augmented -= np.outer(augmented[:, i], pivot_row)
        augmented[i] = pivot_row
    coefficients = augmented[:, 9].astype(float)
    errors = coefficients[0] + rows[30:, :8] @ coefficients[1:] - rows[30:, 8]
    assert second_hour[0].online_rmse == pytest.approx(
        np.sqrt(np.mean(errors**2)), rel=1e-9
    )


def test_request_at_release_timestamp_uses_new_model_version(spark, own_tables):
    (release,) = [
        row
        for row in read_rows(own_tables, "saved_models")
        if row["model_path"] == "house/models/version_9"
    ]
    release_seconds = (release["saved_at"] - MONDAY).total_seconds()
    times = [release_seconds, release_seconds - 0.001, -(10**9), 10**8]
    add_messages(
        own_tables,
        "house_requests",
        [message(n, HOUSE_REQUEST, seconds) for n, seconds in enumerate(times)],
    )
    scored = collect_rows(
        live_scoring.stream_model_rollover(spark, str(own_tables)).orderBy("message_id")
    )
    assert [row["model_path"].split("/")[-1] for row in scored] == [
        "version_9",
        "version_8",
        "model",
        "version_10",
    ]


def test_scorer_retrains_on_price_drift_and_persists_new_model(
    spark, own_tables, tiny_tables, tmp_path
):
    rng = random.Random(11)
    model = load_catalog_model(spark, tiny_tables, "district/model_current")
    districts = [
        row
        for row in read_rows(tiny_tables, "districts")
        if all(row[name] for name in DISTRICT.features)
    ]
    write_rows(own_tables, "districts", districts[:20], like=tiny_tables)

    def append_and_score(days, shift):
        for day in days:
            rows = rng.choices(districts, k=150)
            requests = [
                {field: row[name] for field, name in DISTRICT.columns.items()}
                | {"actual_price": (row["target"] or 0) + shift + rng.random() / 10}
                for row in rows
            ]
            messages = [
                message(day * 1000 + n, request, day * 86_400 + n)
                for n, request in enumerate(requests)
            ]
            add_messages(own_tables, "district_requests", messages)
        policy = RetrainPolicy(
            min_results=100,
            tolerance=2,
            settings=ForestSettings(num_trees=10, max_depth=6),
        )
        scored = collect_rows(
            live_scoring.stream_auto_retrain(
                spark, str(own_tables), str(tmp_path), policy
            )
        )
        assert len({row["message_id"] for row in scored}) == len(scored)
        return scored

    assert model.n_trees and {
        row["model_path"] for row in append_and_score([0], shift=0)
    } == {"district/model_current"}
    append_and_score([1], shift=5)
    scored = append_and_score([2], shift=5)
    by_day = [
        [row for row in scored if row["message_id"] // 1000 == day] for day in range(3)
    ]
    assert [{row["model_path"] for row in rows} for rows in by_day] == [
        {"district/model_current"},
        {"district/model_current"},
        {"district/models/version_4"},
    ]
    mae_before, mae_after = (
        sum(abs(row["error"]) for row in rows) / len(rows) for rows in by_day[1:]
    )
    assert mae_after < 0.8 * mae_before


def test_drift_in_latest_hours_of_first_batch_triggers_model_switch(
    spark, own_tables, tiny_tables, tmp_path
):
    rng = random.Random(12)
    rows = read_rows(tiny_tables, "districts")
    districts = [
        row
        for row in rows
        if all(value is not None and np.isfinite(value) for value in row.values())
    ]
    write_rows(own_tables, "districts", districts, like=tiny_tables)

    def make_messages(day, count, shift, population=districts):
        requests = [
            {field: row[name] for field, name in DISTRICT.columns.items()}
            | {"actual_price": row["target"] + shift + rng.random() / 10}
            for row in rng.choices(population, k=count)
        ]
        return [
            message(day * 10_000 + n, request, day * 86_400 + n)
            for n, request in enumerate(requests)
        ]

    def append_and_score(messages):
        add_messages(own_tables, "district_requests", messages)
        policy = RetrainPolicy(
            min_results=100,
            tolerance=2,
            settings=ForestSettings(num_trees=10, max_depth=6),
        )
        return collect_rows(
            live_scoring.stream_auto_retrain(
                spark, str(own_tables), str(tmp_path), policy, n_batches=1
            )
        )

    # Make the higher-priced houses much older than the rest so a retrained forest can distinguish them.
    older = [row | {"house_age": row["house_age"] + 100} for row in districts]
    first_batch = append_and_score(
        make_messages(0, 6000, shift=0)
        + make_messages(3, 150, shift=3, population=older)
    )
    assert Counter(row["model_path"] for row in first_batch) == {
        "district/model_current": 6150
    }
    # Earlier requests mask the drift: the error over the whole batch stays within tolerance.
    squared_errors = (
        np.array(
            [
                row["error"]
                for row in sorted(first_batch, key=lambda row: row["message_id"])
            ]
        )
        ** 2
    )
    assert squared_errors.mean() < 2**2 * squared_errors[:6000].mean()
    model_counts = Counter(
        row["model_path"] for row in append_and_score(make_messages(4, 10, shift=3))
    )
    assert model_counts == {
        "district/model_current": 6150,
        "district/models/version_4": 10,
    }


def test_message_envelope_round_trips_through_kafka_records(spark):
    topic = open_topic(
        spark, "kafka://broker:9092/prices?maxOffsetsPerTrigger=5&kafka.client.id=me"
    )
    assert (
        isinstance(topic, KafkaTopic)
        and topic.source_options["maxOffsetsPerTrigger"] == "5"
    )
    assert topic.sink_options == {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.client.id": "me",
    }

    sent = [("{}", 7, None), ("é?", None, "not_object")]
    sink_df = topic.to_records(
        spark.createDataFrame(
            sent, "payload string, sender_id long, reject_reason string"
        )
    )
    assert [row["topic"] for row in collect_rows(sink_df)] == [
        "prices",
        "prices.rejected",
    ]
    source_df = sink_df.selectExpr(
        "CAST(value AS BINARY) AS value",
        "headers",
        "2 AS partition",
        "5L AS offset",
        "now() AS timestamp",
    )
    received = collect_rows(topic.from_records(source_df))
    assert [(row["payload"], row["sender_id"]) for row in received] == [
        ("{}", 7),
        ("é?", None),
    ]
    assert received[0]["message_id"] == 2 * 10**12 + 5
