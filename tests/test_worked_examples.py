"""Small test cases with hand-calculated expected results."""

import math
from datetime import date, timedelta
from pathlib import Path

import pytest

from hearthcast.plans import dashboard, delivery, explanations, requests, results
from hearthcast.profiles import DISTRICT, HOUSE
from hearthcast.sources.tables import TOPICS
from hearthcast.storage import get_shared_root
from tests.support import MONDAY, add_messages, message, collect_rows, write_rows


def values(df, *sort_cols):
    return [
        tuple(row.values())
        for row in collect_rows(df.orderBy(*sort_cols or df.columns[:1]))
    ]


def result(offset, actual, predicted, key=1, sender=1, **errors):
    return message(
        offset,
        {"id": key, "actual_price": actual, "predicted_price": predicted, **errors},
        sender=sender,
    )


def test_consumer_lag(spark, tmp_path, tiny_tables):
    seconds_by_offset = {
        0: 10,
        1: 50,
        65_535: 20,
        65_536: 100,
        65_537: 101,
        200_000: -500,
        200_001: 86_500,
    }
    for topic in TOPICS:
        add_messages(
            tmp_path,
            topic,
            [
                message(offset, None, seconds)
                for offset, seconds in seconds_by_offset.items()
            ],
        )
    commits = [
        ("a", 0, 9, 30),
        ("a", 0, 1, 100),
        ("a", 0, 65_537, 86_600),
        ("b", 0, 0, 10),
        ("b", 0, 200_002, 86_600),
        ("b", 7, 0, 10),
    ]
    rows = [
        dict(
            commit_id=n,
            group_name=group,
            topic_name="house_requests",
            topic_partition=partition,
            next_offset=offset,
        )
        | {"committed_at": MONDAY + timedelta(seconds=seconds)}
        for n, (group, partition, offset, seconds) in enumerate(commits)
    ]
    write_rows(tmp_path, "consumer_commits", rows, like=tiny_tables)
    monday = date(2025, 3, 3)
    tuesday = date(2025, 3, 4)
    assert values(
        delivery.consumer_lag(spark, str(tmp_path)).drop("topic_name"),
        "group_name",
        "topic_partition",
        "day",
    ) == [
        ("a", 0, monday, 1, 4, 600_000),
        ("a", 0, tuesday, 65_537, 3, 87_100_000),
        ("b", 0, monday, 0, 2, 510_000),
        ("b", 0, tuesday, 200_002, 0, None),
        ("b", 7, monday, 0, 0, None),
    ]


def test_dashboard_snapshots(spark, tmp_path):
    first_hour = [message(n, {"prediction": n}, seconds=n) for n in range(1, 151)]
    add_messages(
        tmp_path,
        "house_predictions",
        [*first_hour, message(200, "{}", 7200), message(201, "cut {", 3600)],
    )
    assert values(dashboard.dashboard_snapshots(spark, str(tmp_path))) == [
        (MONDAY, 150, 150, 100.5, 150, 51),
        (MONDAY + timedelta(hours=2), 1, 151, 99.99, 150, 0),
    ]


def test_calibration_by_decile(spark, tmp_path):
    add_messages(
        tmp_path,
        "district_results",
        [result(n, 1, price) for n, price in enumerate([*range(10, 0, -1), 1])],
    )
    actual = values(results.calibration_by_decile(spark, str(tmp_path)))
    assert actual == [
        (1, 2, 1, 1, 1, 1, 0),
        *((n, 1, n, n, n, 1, n - 1) for n in range(2, 11)),
    ]


def test_worst_results(spark, tmp_path):
    null_sender_results = [
        result(20, 5, 2, sender=None),
        result(21, 5, 2, sender=None),
        result(22, 2, 5, sender=None),
    ]
    add_messages(
        tmp_path,
        "district_results",
        [*(result(n, 0, n) for n in range(12)), *null_sender_results],
    )
    actual = values(
        results.worst_results(spark, str(tmp_path)).select(
            "message_id", "error_rank", "abs_error"
        )
    )
    assert actual == [*((n, 12 - n, n) for n in range(2, 12)), (20, 1, 3), (22, 2, 3)]


def test_audit_result_errors(spark, tmp_path):
    error_fields = [
        {"error": 1, "error_percentage": 50},
        {"error": "1"},
        {"error": -1},
        {"error": 1},
        {"error": 1, "error_percentage": 0.5},
    ]
    add_messages(
        tmp_path,
        "district_results",
        [
            *(result(n, 2, 3, **fields) for n, fields in enumerate(error_fields)),
            result(9, 0, 3, error=3),
        ],
    )
    assert values(results.audit_result_errors(spark, str(tmp_path))) == [
        (1, 1, "missing_error", None, 1),
        (2, 1, "wrong_error", -1, 1),
        (3, 1, "missing_percentage", 1, 1),
        (4, 1, "wrong_percentage", 1, 1),
    ]


def test_feature_drift(spark, tmp_path, tiny_tables):
    write_rows(
        tmp_path,
        "houses",
        [{"house_id": n, "square_footage": n} for n in range(1, 11)],
        like=tiny_tables,
    )
    add_messages(
        tmp_path,
        "house_requests",
        [message(n, dict.fromkeys(HOUSE.wire_fields, 10)) for n in range(10)],
    )
    actual = {
        feature: metrics
        for _, feature, *metrics in values(requests.feature_drift(spark, str(tmp_path)))
    }
    # The baseline proportion is 0.1 in every bin. Request proportions are 0.55 in the last bin and 0.05 elsewhere.
    assert actual["square_footage"] == pytest.approx(
        [10, 10, 0.45 * math.log(5.5) + 9 * 0.05 * math.log(2)]
    )
    assert actual["lot_size"] == [10, 10, None]


def test_prediction_contributions(spark, tmp_path, tiny_tables):
    def make_node(price, feature=-1, threshold=0.0, left=-1, right=-1):
        return dict(
            feature_index=feature,
            threshold=threshold,
            left_child=left,
            right_child=right,
            mean_price=price,
            row_count=1,
        )

    trees = [
        [
            make_node(2, 0, 5, 1, 2),
            make_node(1),
            make_node(4, 1, 30, 3, 4),
            make_node(3),
            make_node(8),
        ],
        [make_node(6)],
    ]
    model = dict(
        model_id=1,
        model_path="district/model",
        saved_at=MONDAY,
        has_metadata=True,
        feature_names=DISTRICT.wire_fields,
    )
    write_rows(tmp_path, "saved_models", [model], like=tiny_tables)
    write_rows(
        tmp_path,
        "forest_trees",
        [dict(tree_id=n, model_id=1, nodes=nodes) for n, nodes in enumerate(trees)],
        like=tiny_tables,
    )
    write_rows(
        tmp_path,
        "districts",
        [dict.fromkeys(DISTRICT.features, n) | {"district_id": n} for n in (5, 40)],
        like=tiny_tables,
    )
    contributions_df = explanations.prediction_contributions(spark, str(tmp_path))
    assert values(contributions_df) == [
        (5, 4, -0.5, *[0] * 7, 3.5),
        (40, 4, 1, 2, *[0] * 6, 7),
    ]


@pytest.mark.parametrize(
    "job",
    [
        dashboard.latest_predictions,
        dashboard.recent_price_stats,
        results.recent_error_metrics,
        results.recent_error_series,
    ],
)
def test_recent_message_reports_do_not_write_to_shared_storage(spark, tiny_tables, job):
    shared_root = Path(get_shared_root(spark).removeprefix("file:"))
    paths_before = set(shared_root.glob("hearthcast/*/*"))
    assert (
        job(spark, tiny_tables).collect()
        and set(shared_root.glob("hearthcast/*/*")) == paths_before
    )
