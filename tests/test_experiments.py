"""Check that the A/B test assigns each sender to one model and computes its metrics from per-sender errors."""

import json
import math
import statistics

import pytest

from hearthcast.plans.live_scoring import stream_ab_test
from hearthcast.plans.shared_sql import LABELLED_REQUESTS, scoring_cte
from hearthcast.profiles import DISTRICT
from hearthcast.sources.model_store import load_catalog_model
from hearthcast.sources.topics import open_table_topic
from hearthcast.streaming.experiments import Experiment, assign_arm
from hearthcast.streaming.runs import Schedule
from tests.support import (
    add_messages,
    message,
    run_duckdb_query,
    read_rows,
    collect_rows,
)

MODELS = {"A": "district/model_current", "B": "district/models/version_3"}


def test_comparison_is_exact_after_late_requests_and_restart(
    spark, tables, own_tables, tmp_path
):
    messages = read_rows(tables, "district_requests")
    add_messages(own_tables, "district_requests", messages[::2])
    models = {path: load_catalog_model(spark, tables, path) for path in MODELS.values()}
    experiment = Experiment(
        open_table_topic(spark, str(own_tables), "district_requests"),
        str(tmp_path),
        models,
    )
    experiment.run(Schedule(max_messages=400))
    initial_arms = {row.sender_id: row.arm for row in experiment.results().collect()}
    add_messages(own_tables, "district_requests", messages[1::2])
    actual = {
        row["sender_id"]: row
        for row in collect_rows(stream_ab_test(spark, str(own_tables), str(tmp_path)))
    }
    assert initial_arms and all(
        actual[sender]["arm"] == arm for sender, arm in initial_arms.items()
    )

    maes_by_arm = {}
    for arm, path in MODELS.items():
        expected = run_duckdb_query(
            tables,
            f"""{scoring_cte(LABELLED_REQUESTS, DISTRICT.wire_fields, path)}
            SELECT sender_id, count(*) AS n_requests, avg(abs(prediction - actual_price)) AS mae
            FROM scored WHERE sender_id IS NOT NULL GROUP BY ALL""",
        )
        arm_rows = [row for row in expected if actual[row["sender_id"]]["arm"] == arm]
        assert len(expected) == len(actual)
        assert all(
            {name: actual[row["sender_id"]][name] for name in row} == pytest.approx(row)
            for row in arm_rows
        )
        maes_by_arm[arm] = [row["mae"] for row in arm_rows]
    difference = statistics.mean(maes_by_arm["B"]) - statistics.mean(maes_by_arm["A"])
    std_error = math.sqrt(
        sum(statistics.variance(maes) / len(maes) for maes in maes_by_arm.values())
    )
    for metrics in (
        *actual.values(),
        json.loads((tmp_path / "comparison.json").read_text()),
    ):
        assert (metrics["difference"], metrics["std_error"]) == pytest.approx(
            (difference, std_error)
        )
    replies = [
        json.loads(row["payload"]) for row in collect_rows(experiment.replies.read())
    ]
    assert len(replies) == sum(row["n_requests"] for row in actual.values())
    assert {(reply["arm"], reply["model_path"]) for reply in replies} == set(
        MODELS.items()
    )


@pytest.mark.parametrize("senders", [[], [None, 1, 2, 3]])
def test_difference_is_null_with_too_few_senders(spark, own_tables, senders):
    request = dict.fromkeys([*DISTRICT.wire_fields, "actual_price"], 1)
    add_messages(
        own_tables,
        "district_requests",
        [message(n, request, sender=sender) for n, sender in enumerate(senders)],
    )
    actual_df = stream_ab_test(spark, str(own_tables)).select(
        "sender_id", "n_requests", "difference", "std_error"
    )
    assert sorted(actual_df.collect()) == [
        (sender, 1, None, None) for sender in senders[1:]
    ]


def test_arm_assignment_is_balanced(spark):
    senders_df = spark.range(0, 20_000, 2)
    assert abs(
        senders_df.filter(assign_arm("id") == 0).count() / 10_000 - 0.5
    ) < 2 / math.sqrt(10_000)
