"""Check that sketch and resampling estimates stay within their stated error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from hearthcast.plans import (
    dashboard,
    datasets,
    evaluation,
    evaluation_sql,
    explanations,
    requests,
)
from hearthcast.plans.shared_sql import DAY, HOUSE_REQUESTS, complete_messages
from hearthcast.profiles import DISTRICT, HOUSE
from hearthcast.sources.model_store import load_catalog_model
from tests.support import (
    add_messages,
    is_finite,
    message,
    run_duckdb_query,
    read_rows,
    collect_rows,
    read_usable_rows,
    write_rows,
)


def assert_near_rank(sorted_values, value, quantile):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.005 * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_price_percentiles(spark, tables):
    prices = defaultdict(list)
    for row in run_duckdb_query(
        tables,
        f"SELECT {DAY} AS day, prediction FROM {complete_messages('house_predictions', ['prediction'])}",
    ):
        prices[str(row["day"])].append(row["prediction"])
        prices["all"].append(row["prediction"])
    estimates = collect_rows(dashboard.approx_price_quantiles(spark, tables))
    assert len(estimates) == len(prices) * len(dashboard.PERCENTILES)
    for row in estimates:
        assert row["n_prices"] == len(prices[row["period"]])
        assert_near_rank(
            sorted(prices[row["period"]]), row["price"], row["percentile"] / 100
        )


def test_feature_bins_skip_all_nan_feature(spark, tables, tmp_path):
    districts = [
        row | {"house_age": math.nan} for row in read_rows(tables, "districts")
    ]
    write_rows(tmp_path, "districts", districts, like=tables)
    bin_edges = collect_rows(datasets.approx_feature_bins(spark, str(tmp_path)))
    assert Counter(row["feature"] for row in bin_edges) == {
        name: 31 for name in DISTRICT.features if name != "house_age"
    }
    for row in bin_edges:
        values = sorted(
            district[row["feature"]]
            for district in districts
            if is_finite(district[row["feature"]])
        )
        assert row["n_values"] == len(values)
        assert_near_rank(values, row["cut"], row["cut_no"] / 32)


@pytest.fixture(scope="module")
def busy_topic(tmp_path_factory):
    """Build a topic with a few heavy hitters and more distinct houses than either sketch can track exactly."""
    rng = random.Random(8)
    folder = tmp_path_factory.mktemp("busy")

    def make_request(offset):
        area = int(rng.paretovariate(0.7)) if offset % 3 == 0 else offset
        garage = rng.choice([0, 0.0, -0.0])
        return (
            dict.fromkeys(HOUSE.wire_fields, 1) | {"f_4012": area, "f_15": garage}
            if offset % 50
            else "ping"
        )

    senders = [None, 1, 1, 1, 2, 3]
    messages = [
        message(n, make_request(n), sender=rng.choice(senders)) for n in range(90_000)
    ]
    add_messages(folder, "house_requests", messages)
    valid_requests = run_duckdb_query(folder, f"FROM {HOUSE_REQUESTS}")
    return str(folder), [
        (row["sender_id"], tuple(row[name] for name in HOUSE.wire_fields))
        for row in valid_requests
    ]


def test_distinct_houses(spark, busy_topic):
    folder, valid_requests = busy_topic
    estimates = collect_rows(requests.approx_distinct_houses(spark, folder))
    assert Counter(row["level"] for row in estimates) == {"sender": 4, "all": 1}
    for row in estimates:
        houses = [
            house
            for sender, house in valid_requests
            if row["level"] == "all" or sender == row["sender_id"]
        ]
        assert row["n_requests"] == len(houses)
        assert row["n_houses"] == pytest.approx(len(set(houses)), rel=0.05)


def test_frequent_houses(spark, busy_topic):
    folder, valid_requests = busy_topic
    counts = Counter(house for _, house in valid_requests)
    estimates = {
        tuple(row.values())[:-1]: row["n_requests"]
        for row in collect_rows(requests.frequent_houses(spark, folder))
    }
    assert (
        estimates.keys()
        >= {
            house
            for house, count in counts.items()
            if count >= 0.002 * len(valid_requests)
        }
        != set()
    )
    for house, estimate in estimates.items():
        assert counts[house] >= 0.001 * len(valid_requests) and abs(
            estimate - counts[house]
        ) <= 0.0005 * len(valid_requests)


def test_bootstrap_intervals_match_normal_approximation(spark, tables):
    errors = np.array(
        [
            row["error"]
            for row in run_duckdb_query(tables, evaluation_sql.PREDICTION_ERRORS)
        ]
    )
    rmse = math.sqrt(np.mean(errors**2))
    sqrt_n = math.sqrt(len(errors))
    expected = {
        "mae": (np.abs(errors).mean(), np.abs(errors).std() / sqrt_n),
        "rmse": (rmse, (errors**2).std() / (2 * rmse * sqrt_n)),
    }
    intervals = collect_rows(evaluation.bootstrap_metric_intervals(spark, tables))
    assert sorted(row["metric"] for row in intervals) == ["mae", "rmse"]
    for row in intervals:
        estimate, std_error = expected[row["metric"]]
        assert (row["n_rows"], row["estimate"]) == (
            len(errors),
            pytest.approx(estimate),
        )
        assert row["low"] == pytest.approx(
            estimate - 1.96 * std_error, abs=std_error / 2
        )
        assert row["high"] == pytest.approx(
            estimate + 1.96 * std_error, abs=std_error / 2
        )


def test_permutation_importance_matches_numpy_and_is_reproducible(spark, tables):
    rows = read_usable_rows(tables, HOUSE)
    model = load_catalog_model(spark, tables, "house/model")
    features = np.array([[row[name] for name in HOUSE.features] for row in rows], float)
    prices = np.array([row[HOUSE.label] for row in rows])
    rng = np.random.default_rng(9)

    def rmse(shuffled_index=None):
        inputs = features.copy()
        if shuffled_index is not None:
            rng.shuffle(inputs[:, shuffled_index])
        return math.sqrt(np.mean((model.predict(inputs) - prices) ** 2))

    first_run, second_run = (
        {
            row["feature"]: row
            for row in collect_rows(explanations.permutation_importance(spark, tables))
        }
        for _ in range(2)
    )
    for index, name in enumerate(HOUSE.features):
        assert first_run[name]["base_rmse"] == pytest.approx(rmse())
        assert first_run[name]["shuffled_rmse"] == pytest.approx(
            np.mean([rmse(index) for _ in range(10)]), rel=0.06
        )
        assert first_run[name]["shuffled_rmse"] == pytest.approx(
            second_run[name]["shuffled_rmse"], rel=1e-12
        )


def test_empty_input_returns_no_estimates(spark, own_tables, tiny_tables):
    for table in ("houses", "districts", "house_requests", "house_predictions"):
        write_rows(own_tables, table, [], like=tiny_tables)
    jobs = [
        dashboard.approx_price_quantiles,
        datasets.approx_feature_bins,
        requests.approx_distinct_houses,
        requests.frequent_houses,
        evaluation.bootstrap_metric_intervals,
        explanations.permutation_importance,
    ]
    assert [job(spark, str(own_tables)).count() for job in jobs] == [0] * len(jobs)
