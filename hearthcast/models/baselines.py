"""Simple, interpretable baseline models to compare a forest against. Both are fitted from aggregates only."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, get, lit

from hearthcast.functions.metrics import varies
from hearthcast.functions.numbers import bucket_index
from hearthcast.operators.frames import literal_array, explode_groups
from hearthcast.operators.ordering import exact_quantiles
from hearthcast.storage import cached

# Relative differences below this are treated as floating-point error, which depends on summation order.
_ROUNDING_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFit:
    intercept: float
    coefficients: dict[str, float]

    def prediction(self) -> Column:
        return sum(
            (col(name) * weight for name, weight in self.coefficients.items()),
            lit(self.intercept),
        )


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label: str
) -> LinearFit | None:
    """Fit an ordinary least squares model for ``label``, or return None if there is no unique solution.

    Covariances are computed in one pass and are centred, which preserves precision. MLlib's solver
    is not used because it silently returns one of the many solutions to a singular problem.
    """
    cols = [col(name).cast("double") for name in (*features, label)]
    pairs = list(combinations_with_replacement(range(len(cols)), 2))
    summary = df.agg(
        array(*map(avg, cols)).alias("means"),
        array(*map(varies, cols[:-1])).alias("varying"),
        array(*[covar_pop(cols[i], cols[j]) for i, j in pairs]).alias("covariances"),
    ).first()
    if not all(summary.varying):
        return None
    covariance = np.zeros((len(cols), len(cols)))
    for (i, j), value in zip(pairs, summary.covariances):
        covariance[i, j] = covariance[j, i] = value
    scale = np.sqrt(np.diag(covariance)[:-1])
    correlation = covariance[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation)[0] < _ROUNDING_TOLERANCE:
        return None
    weights = np.linalg.solve(correlation, covariance[:-1, -1] / scale) / scale
    intercept = summary.means[-1] - weights @ summary.means[:-1]
    return LinearFit(float(intercept), dict(zip(features, weights.tolist())))


@dataclass
class TreeNode:
    """A regression tree node. Node i has left child 2i (values <= threshold) and right child 2i + 1."""

    node: int
    n_rows: int
    mean_price: float
    feature: str | None = None
    threshold: float | None = None

    @property
    def depth(self) -> int:
        return self.node.bit_length() - 1


@dataclass(frozen=True)
class _Split:
    gain: float
    feature: str
    last_left_bin: int
    sides: tuple[tuple[int, float], tuple[int, float]]


def fit_regression_tree(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    max_depth: int = 6,
    min_leaf_rows: int = 20,
    n_bins: int = 32,
) -> list[TreeNode]:
    """Fit a single regression tree on all of ``df``, splitting at exact quantiles to reduce variance.

    Rows that share the same bin for every feature are pre-aggregated. Each level then takes one pass,
    which collects a count and a sum per active node, feature and bin.
    """
    bin_edges = exact_quantiles(df, features, n_bins)
    if not bin_edges:
        return []
    grouped = df.groupBy(
        *[bucket_index(name, bin_edges[name]).alias(name) for name in features]
    )
    with cached(
        grouped.agg(F.count("*").alias("n"), F.sum(label).alias("total"))
    ) as binned_df:
        n_rows, label_sum = binned_df.agg(F.sum("n"), F.sum("total")).first()
        nodes = {1: TreeNode(1, n_rows, label_sum / n_rows)}
        splits: dict[int, _Split] = {}
        for depth in range(max_depth):
            histograms = _collect_histograms(
                _assign_tree_nodes(binned_df, features, splits, depth), features
            )
            best_splits = {
                node: _find_best_split(hist, features, min_leaf_rows)
                for node, hist in histograms.items()
            }
            best_splits = {node: split for node, split in best_splits.items() if split}
            if not best_splits:
                break
            for node, split in best_splits.items():
                nodes[node].feature = split.feature
                nodes[node].threshold = bin_edges[split.feature][split.last_left_bin]
                for child, (count, mean) in enumerate(split.sides, start=2 * node):
                    nodes[child] = TreeNode(child, count, mean)
            splits |= best_splits
    return [nodes[node_id] for node_id in sorted(nodes)]


def _assign_tree_nodes(
    binned_df: DataFrame,
    features: Sequence[str],
    splits: Mapping[int, _Split],
    depth: int,
) -> DataFrame:
    """Add the ``node`` that each binned row reaches at ``depth``, dropping rows that end at a shallower leaf."""
    node_splits = [splits.get(node) for node in range(2**depth)]
    feature_indices = literal_array(
        [split and features.index(split.feature) for split in node_splits], "int"
    )
    split_bins = literal_array(
        [split and split.last_left_bin for split in node_splits], "int"
    )
    node = col("node")
    child = 2 * node + (
        get(array(*features), get(feature_indices, node)) > get(split_bins, node)
    ).cast("int")
    assigned_df = binned_df.withColumn("node", lit(1))
    for _ in range(depth):
        assigned_df = assigned_df.withColumn("node", child)
    return assigned_df.filter(node.isNotNull())


def _collect_histograms(
    df: DataFrame, features: Sequence[str]
) -> dict[int, dict[str, list[tuple[int, int, float]]]]:
    by_feature = explode_groups(
        "feature", {name: [col(name).alias("bin")] for name in features}
    )
    sums_df = (
        df.select("node", "n", "total", by_feature)
        .groupBy("node", "feature", "bin")
        .sum("n", "total")
    )
    histograms: dict = defaultdict(lambda: defaultdict(list))
    for node, feature, *bin_stats in sorted(sums_df.collect()):
        histograms[node][feature].append(bin_stats)
    return histograms


def _find_best_split(
    histogram: Mapping[str, list], features: Sequence[str], min_leaf_rows: int
) -> _Split | None:
    """Return the split that most reduces the sum of squared errors, if any. Ties go to the first candidate."""
    best = None
    for feature in features:
        bins, counts, label_sums = map(np.array, zip(*histogram[feature]))
        for end in range(1, len(bins)):
            n_left = int(counts[:end].sum())
            n_right = int(counts[end:].sum())
            left_mean = float(label_sums[:end].sum() / n_left)
            right_mean = float(label_sums[end:].sum() / n_right)
            if min(n_left, n_right) < min_leaf_rows or abs(
                left_mean - right_mean
            ) <= _ROUNDING_TOLERANCE * max(abs(left_mean), abs(right_mean)):
                continue
            gain = n_left * n_right / (n_left + n_right) * (left_mean - right_mean) ** 2
            if best is None or gain > best.gain * (1 + _ROUNDING_TOLERANCE):
                best = _Split(
                    gain,
                    feature,
                    int(bins[end - 1]),
                    ((n_left, left_mean), (n_right, right_mean)),
                )
    return best
