"""Test the linear regression and regression tree baselines against NumPy reference implementations."""

import math
from fractions import Fraction

import numpy as np
import pytest

from hearthcast.plans import baselines
from hearthcast.profiles import HOUSE
from tests.support import assert_same_rows, collect_rows, read_usable_rows, write_rows


def as_arrays(rows):
    features = np.array([[row[name] for name in HOUSE.features] for row in rows], float)
    return features, np.array([row[HOUSE.label] for row in rows])


def test_linear_baseline_minimises_squared_error(spark, tables):
    features, prices = as_arrays(read_usable_rows(tables, HOUSE))
    design_matrix = np.column_stack([np.ones(len(prices)), features])
    weights = np.linalg.lstsq(design_matrix, prices)[0]
    mse = np.mean((design_matrix @ weights - prices) ** 2)
    (fit,) = collect_rows(baselines.linear_baseline(spark, tables))
    assert [*fit.values()] == pytest.approx(
        [len(prices), *weights, math.sqrt(mse), 1 - mse / prices.var()], rel=1e-7
    )


@pytest.mark.parametrize(
    "change",
    [
        lambda rows: [row | {"garage_size": 2} for row in rows],
        lambda rows: [
            row | {"lot_size": row["num_bedrooms"] * 0.1 + row["year_built"]}
            for row in rows
        ],
        lambda rows: rows[:7],
        lambda rows: [],
    ],
    ids=["constant feature", "dependent feature", "too few rows", "no rows"],
)
def test_linear_baseline_returns_nulls_when_rank_deficient(
    spark, tiny_tables, tmp_path, change
):
    rows = change(read_usable_rows(tiny_tables, HOUSE))
    write_rows(tmp_path, "houses", rows, like=tiny_tables)
    (fit,) = collect_rows(baselines.linear_baseline(spark, str(tmp_path)))
    assert fit.pop("n_rows") == len(rows) and set(fit.values()) == {None}


def brute_force_tree(rows):
    """Build a reference tree by evaluating every candidate split at each node, comparing gains as exact fractions."""
    features, prices = as_arrays(rows)
    exact_prices = np.array([Fraction(price) for price in prices])
    quantile_ranks = [math.ceil(k * len(rows) / 32) - 1 for k in range(1, 32)]
    candidates = [
        (feature_index, split_value)
        for feature_index in range(7)
        for split_value in np.unique(
            np.sort(features[:, feature_index])[quantile_ranks]
        )
    ]
    nodes, stack = [], [(1, 0, np.arange(len(rows)))]
    while stack:
        node_id, depth, row_indices = stack.pop()
        total = exact_prices[row_indices].sum()
        best_split = None
        best_score = total**2 / len(row_indices)
        for feature_index, split_value in candidates if depth < 6 else []:
            left_mask = features[row_indices, feature_index] <= split_value
            n_left = int(left_mask.sum())
            n_right = int((~left_mask).sum())
            if min(n_left, n_right) >= 20:
                left_sum = exact_prices[row_indices[left_mask]].sum()
                if (
                    score := left_sum**2 / n_left + (total - left_sum) ** 2 / n_right
                ) > best_score:
                    best_split = (
                        HOUSE.features[feature_index],
                        float(split_value),
                        left_mask,
                    )
                    best_score = score
        feature, threshold, left_mask = best_split or (None, None, None)
        node_stats = {
            "node": node_id,
            "depth": depth,
            "n_rows": len(row_indices),
            "mean_price": float(total / len(row_indices)),
        }
        nodes.append(node_stats | {"feature": feature, "threshold": threshold})
        if best_split:
            stack += [
                (2 * node_id, depth + 1, row_indices[left_mask]),
                (2 * node_id + 1, depth + 1, row_indices[~left_mask]),
            ]
    return nodes


def test_tree_selects_best_split_at_every_node(spark, tables):
    assert_same_rows(
        baselines.grow_regression_tree(spark, tables),
        brute_force_tree(read_usable_rows(tables, HOUSE)),
    )


@pytest.mark.parametrize(
    "change",
    [
        lambda row: {
            "garage_size": row["square_footage"],
            "lot_size": -1.0 * row["square_footage"],
        },
        lambda row: {"house_price": 0.1},
    ],
    ids=["tied features", "equal prices"],
)
def test_rounding_error_does_not_affect_splits(spark, tiny_tables, tmp_path, change):
    rows = [row | change(row) for row in read_usable_rows(tiny_tables, HOUSE)]
    write_rows(tmp_path, "houses", rows, like=tiny_tables)
    assert_same_rows(
        baselines.grow_regression_tree(spark, str(tmp_path)), brute_force_tree(rows)
    )


def test_empty_input_produces_empty_tree(spark, tiny_tables, tmp_path):
    write_rows(tmp_path, "houses", [], like=tiny_tables)
    assert baselines.grow_regression_tree(spark, str(tmp_path)).count() == 0
