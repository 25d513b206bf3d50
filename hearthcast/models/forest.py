"""A fitted regression forest stored as flat arrays, and column expressions for scoring with it.

Spark passes each task's rows to the forest in Arrow batches, and traversal is vectorized over all
trees and rows, one level at a time. This is several times faster than MLlib's traversal of node
objects, produces identical doubles, and exposes per-tree predictions.
"""

import math
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of nodes sent to the executors per job, about 200 MB. A forest of 100 trees of
# depth 10 has at most 204,700.
MAX_NODES = 4_000_000

# Rows per traversal batch; small enough for the working arrays to fit in the CPU cache.
_ROWS_PER_BATCH = 256

LEAF = -1


@dataclass(frozen=True, eq=False)
class Forest:
    """The nodes of all trees, concatenated into flat arrays. Child pointers are indices into those arrays."""

    feature_names: tuple[str, ...]
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    @classmethod
    def from_nodes(cls, feature_names: Sequence[str], nodes: pa.Table) -> "Forest":
        """Build a forest from one row per node. Node and child ids are zero-based within each tree."""
        if not nodes.num_rows:
            raise ValueError("A forest needs at least one tree.")
        nodes = nodes.sort_by([("tree_id", "ascending"), ("node", "ascending")])
        local_index, feature, left, right = (
            nodes[name].to_numpy().astype(np.intp)
            for name in ("node", "feature_index", "left_child", "right_child")
        )
        global_index = np.arange(len(local_index))
        is_leaf = left == LEAF
        return cls(
            feature_names=tuple(feature_names),
            roots=np.flatnonzero(local_index == 0),
            feature=np.where(is_leaf, LEAF, feature),
            threshold=nodes["threshold"].to_numpy(),
            left=np.where(is_leaf, global_index, global_index - local_index + left),
            right=np.where(is_leaf, global_index, global_index - local_index + right),
            value=nodes["mean_price"].to_numpy(),
        )

    @property
    def n_trees(self) -> int:
        return len(self.roots)

    def renamed(self, names: Sequence[str]) -> "Forest":
        """Return a copy of the forest with its inputs renamed by position."""
        if len(names) != len(self.feature_names):
            raise ValueError(
                f"The model takes {list(self.feature_names)}, which {list(names)} cannot stand for."
            )
        return replace(self, feature_names=tuple(names))

    def with_inputs(self, names: Sequence[str]) -> "Forest":
        """Return a copy of the forest with its feature indices remapped to the order of ``names``."""
        missing = [name for name in self.feature_names if name not in names]
        if missing:
            raise ValueError(
                f"The model's inputs {missing} are not among {list(names)}."
            )
        new_indices = np.array([list(names).index(name) for name in self.feature_names])
        feature = np.where(self.feature == LEAF, LEAF, new_indices[self.feature])
        return replace(self, feature_names=tuple(names), feature=feature)

    def thresholds(self, name: str) -> list[float]:
        """Return a feature's distinct split thresholds across all trees, in ascending order."""
        return np.unique(
            self.threshold[self.feature == self.feature_names.index(name)]
        ).tolist()

    def _levels(self) -> Iterator[np.ndarray]:
        """Yield the internal nodes of all trees level by level, starting at the roots."""
        level = self.roots
        while len(level := level[self.feature[level] != LEAF]):
            yield level
            level = np.concatenate([self.left[level], self.right[level]])

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's leaf index in each tree, with shape (n_trees, n_rows). Leaves point to themselves."""
        depth = sum(1 for _ in self._levels())
        children = np.column_stack([self.left, self.right]).ravel()
        feature_indices = np.maximum(self.feature, 0)
        leaf_indices = np.empty((self.n_trees, len(rows)), np.intp)
        for start in range(0, len(rows), _ROWS_PER_BATCH):
            batch = rows[start : start + _ROWS_PER_BATCH]
            flat_values = batch.ravel()
            row_offsets = np.arange(len(batch)) * batch.shape[1]
            nodes = np.repeat(self.roots[:, None], len(batch), axis=1)
            for _ in range(depth):
                goes_right = flat_values.take(
                    feature_indices.take(nodes) + row_offsets
                ) > self.threshold.take(nodes)
                nodes = children.take(2 * nodes + goes_right)
            leaf_indices[:, start : start + len(batch)] = nodes
        return leaf_indices

    def tree_values(self, rows: np.ndarray) -> np.ndarray:
        """Return per-tree predictions with shape (n_trees, n_rows)."""
        return self.value.take(self.leaves(rows))

    def predict(self, rows: np.ndarray) -> np.ndarray:
        return _mean_of_trees(self.tree_values(rows))

    def path_credits(self) -> np.ndarray:
        """Return each feature's cumulative contribution along the decision path from the root to each node."""
        contributions = np.zeros((len(self.value), len(self.feature_names)))
        for parents in self._levels():
            for children in (self.left[parents], self.right[parents]):
                contributions[children] = contributions[parents]
                contributions[children, self.feature[parents]] += (
                    self.value[children] - self.value[parents]
                )
        return contributions


def _mean_of_trees(values: np.ndarray) -> np.ndarray:
    """Average the trees, summing sequentially as MLlib does. NumPy's summation order depends on the batch shape."""
    return sum(values) / len(values)


def _check_node_limit(forests: Sequence[Forest]) -> None:
    n_nodes = sum(len(forest.value) for forest in forests)
    if n_nodes > MAX_NODES:
        raise ValueError(
            f"{n_nodes} tree nodes are too many to send to the executors; the limit is {MAX_NODES}."
        )


def _arrow_to_matrix(arrays: Sequence[pa.Array]) -> np.ndarray:
    """Stack Arrow columns into an (n_rows, n_columns) matrix, converting nulls to NaN."""
    return np.column_stack([array.to_numpy(zero_copy_only=False) for array in arrays])


def _apply_forests(
    forests: Sequence[Forest],
    inputs: Sequence[Column],
    names: Sequence[str],
    compute: Callable[[np.ndarray], Sequence[np.ndarray]],
) -> Column:
    """Apply ``compute`` to the input matrix, giving a struct of doubles ``names`` that are null for non-finite rows."""
    _check_node_limit(forests)

    def apply_forest(*arrays: pa.Array) -> pa.Array:
        rows = _arrow_to_matrix(arrays)
        is_invalid = ~np.isfinite(rows).all(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(values, mask=is_invalid) for values in compute(rows)], list(names)
        )

    schema = ", ".join(f"{name} double" for name in names)
    return arrow_udf(apply_forest, f"struct<{schema}>")(
        *[col.try_cast("double") for col in inputs]
    )


def _select_model_inputs(forest: Forest, inputs: Mapping[str, Column]) -> list[Column]:
    missing = [name for name in forest.feature_names if name not in inputs]
    if missing:
        raise ValueError(f"The model's inputs {missing} are not among {list(inputs)}.")
    return [inputs[name] for name in forest.feature_names]


def prediction(forest: Forest, inputs: Mapping[str, Column]) -> Column:
    """Return the mean of the tree predictions, or null for rows with a non-finite input."""
    return _apply_forests(
        [forest],
        _select_model_inputs(forest, inputs),
        ["price"],
        lambda rows: [forest.predict(rows)],
    )["price"]


def predict_with_selected_forest(
    forests: Sequence[Forest], forest_index: Column, inputs: Mapping[str, Column]
) -> Column:
    """Return the prediction of ``forests[forest_index]``. Each row is scored only by its selected forest."""
    aligned_forests = [forest.with_inputs(list(inputs)) for forest in forests]

    def compute(rows: np.ndarray) -> list[np.ndarray]:
        prices = np.full(len(rows), np.nan)
        for index, forest in enumerate(aligned_forests):
            mask = rows[:, -1] == index
            prices[mask] = forest.predict(rows[mask, :-1])
        return [prices]

    return _apply_forests(
        forests, [*inputs.values(), forest_index], ["price"], compute
    )["price"]


def tree_prediction_stats(
    forest: Forest, inputs: Mapping[str, Column], tail_percent: int = 5
) -> Column:
    """Summarize the spread of per-tree predictions as ``prediction``, ``stddev``, ``low`` and ``high``.

    ``low`` and ``high`` are the nearest-rank percentiles at ``tail_percent`` and ``100 - tail_percent``.
    """
    ranks = [
        max(math.ceil(forest.n_trees * percent / 100), 1)
        for percent in (tail_percent, 100 - tail_percent)
    ]

    def compute(rows: np.ndarray) -> list[np.ndarray]:
        values = forest.tree_values(rows)
        mean = _mean_of_trees(values)
        sorted_values = np.sort(values, axis=0)
        return [
            mean,
            np.sqrt(_mean_of_trees((values - mean) ** 2)),
            *(sorted_values[rank - 1] for rank in ranks),
        ]

    return _apply_forests(
        [forest],
        _select_model_inputs(forest, inputs),
        ["prediction", "stddev", "low", "high"],
        compute,
    )


def feature_contributions(forest: Forest, inputs: Mapping[str, Column]) -> Column:
    """Decompose ``prediction`` into ``base`` plus per-feature contributions (``part_0``, ...) in model order."""
    base_value = _mean_of_trees(forest.value[forest.roots])

    def compute(rows: np.ndarray) -> list[np.ndarray]:
        node_contributions = forest.path_credits()
        leaves = forest.leaves(rows)
        contributions = (
            sum(node_contributions.take(tree_leaves, axis=0) for tree_leaves in leaves)
            / forest.n_trees
        )
        return [
            _mean_of_trees(forest.value.take(leaves)),
            np.full(len(rows), base_value),
            *contributions.T,
        ]

    names = [
        "prediction",
        "base",
        *(f"part_{index}" for index in range(len(forest.feature_names))),
    ]
    return _apply_forests(
        [forest], _select_model_inputs(forest, inputs), names, compute
    )


def error_sums_by_tree_count(
    forest: Forest,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a ``mapInArrow`` function that sums a task's errors using the first k trees, for every k.

    Input batches must contain the features in model order, followed by the label.
    """
    _check_node_limit([forest])
    tree_counts = np.arange(1, forest.n_trees + 1, dtype=np.int32)

    def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_rows = 0
        abs_sums = np.zeros(len(tree_counts))
        sq_sums = np.zeros(len(tree_counts))
        for batch in batches:
            rows = _arrow_to_matrix(batch.columns)
            errors = (
                forest.tree_values(rows[:, :-1]).cumsum(axis=0) / tree_counts[:, None]
                - rows[:, -1]
            )
            n_rows += len(rows)
            abs_sums += np.abs(errors).sum(axis=1)
            sq_sums += np.square(errors).sum(axis=1)
        if n_rows:
            row_counts = np.full(len(tree_counts), n_rows)
            yield pa.record_batch(
                {
                    "num_trees": tree_counts,
                    "n_rows": row_counts,
                    "absolute": abs_sums,
                    "squared": sq_sums,
                }
            )

    return sum_errors
