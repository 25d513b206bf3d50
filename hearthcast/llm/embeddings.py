"""Near-duplicate vector detection using a forest of random-projection spill trees.

Each tree recursively splits the space with random hyperplanes. A vector close to a plane is assigned to
both sides, so near neighbours are rarely separated. Vectors are compared only within a leaf.

Embeddings often lie in a narrow cone, which planes through the origin partition poorly. Planes through the
centroid do better, but separate more neighbours and so need more trees. A bounded sample is used to pick the
cheaper option. Planes are not shifted to each node's median, as that would split dense near-duplicate clusters.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from itertools import batched
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from hearthcast.llm.arrays import union_find_roots, to_list_array, mix64, offsets
from hearthcast.llm.components import component_labels, with_component_representatives
from hearthcast.operators.lookup import Lookup
from hearthcast.storage import materialize, stored_result

SAMPLE_SIZE = 2048

# Number of trees searched per pass, which bounds the size of each shuffle.
TREES_PER_PASS = 8

_VECTORS_PER_BATCH = 1024
_MAX_TREES = 10_000


def _collision_probability(cosines: np.ndarray, spill: float) -> np.ndarray:
    """Return the probability that two unit vectors share a side of a random plane.

    They are separated only if the whole spill region lies between them.
    """
    normal = NormalDist()
    grid = np.cos(np.linspace(math.pi - 1e-3, 0, 200))
    points = np.arange(0.02, 6, 0.04)
    weights = 0.08 * np.vectorize(normal.pdf)(points)
    cos_half_angle = np.sqrt((1 + grid[:, None]) / 2)
    sin_half_angle = np.sqrt((1 - grid[:, None]) / 2)
    split_probability = (
        np.maximum(
            0,
            2
            * np.vectorize(normal.cdf)(
                (sin_half_angle * points - spill) / cos_half_angle
            )
            - 1,
        )
        @ weights
    )
    return 1 - np.interp(cosines, grid, split_probability)


@dataclass(frozen=True)
class Forest:
    """A forest of random-projection spill trees.

    ``spill`` is the half-width of the overlap, in standard deviations of a unit vector's projection.
    The planes pass through ``centre``, or through the origin for vectors of a different dimension.
    """

    trees: int
    depth: int
    spill: float
    centre: tuple[float, ...] = ()

    @classmethod
    def sized_for(
        cls,
        vectors: int,
        threshold: float,
        recall: float,
        leaf_size: int,
        spill: float = 0.1,
    ) -> "Forest":
        """Build a forest deep enough for leaves of ``leaf_size``, with enough trees for ``recall`` at ``threshold``."""
        depth = max(
            1,
            math.ceil(
                math.log(max(vectors, 1) / leaf_size)
                / -math.log(NormalDist().cdf(spill))
            ),
        )
        return cls(1, depth, spill)._finding([np.array([threshold])], recall)

    def _finding(self, cosine_sets: Sequence[np.ndarray], recall: float) -> "Forest":
        """Return a copy with enough trees for ``recall`` on each set of pairs, given as cosines after centring."""
        trees = 1
        for cosines in filter(len, cosine_sets):
            miss_probability = (
                1
                - _collision_probability(
                    np.quantile(cosines, np.linspace(0, 1, 500)), self.spill
                )
                ** self.depth
            )
            while np.mean(miss_probability**trees) > 1 - recall and trees < _MAX_TREES:
                trees += 1
        return replace(self, trees=trees)

    def fitted(
        self,
        sample: np.ndarray,
        vectors: int,
        threshold: float,
        recall: float,
        leaf_size: int,
    ) -> "Forest":
        """Return this forest, or one centred on the mean of ``sample`` if that is cheaper for all ``vectors``.

        The centred forest must reach ``recall`` both on the sample's matching pairs and on a hypothetical
        pair with similarity ``threshold`` at each sampled vector.
        """
        centred = replace(self, centre=tuple(sample.mean(axis=0).tolist()))
        directions = centred._directions(sample)
        radii = np.linalg.norm(sample - centred.centre, axis=1)
        threshold_cosines = 1 - (1 - threshold) / np.maximum(radii, 1e-9) ** 2
        match_cosines = (directions @ directions.T)[
            np.triu(sample @ sample.T >= threshold, 1)
        ]
        centred = centred._finding([threshold_cosines, match_cosines], recall)

        def estimate_cost(forest: Forest) -> float:
            """Estimate the cost as one shuffle unit per leaf member, plus one per ``leaf_size`` others in its leaf."""
            trial_trees = range(min(forest.trees, TREES_PER_PASS))
            sizes = np.unique(
                replace(forest, trees=len(trial_trees)).leaves(sample)[1],
                return_counts=True,
            )[1]
            return (
                forest.trees
                / len(trial_trees)
                * sizes
                @ (1 + (sizes - 1) * vectors / len(sample) / leaf_size)
            )

        return (
            centred
            if centred.trees < _MAX_TREES
            and estimate_cost(centred) < 0.8 * estimate_cost(self)
            else self
        )

    def _directions(self, unit_vectors: np.ndarray) -> np.ndarray:
        if unit_vectors.shape[1] != len(self.centre):
            return unit_vectors
        centred = unit_vectors - self.centre
        return centred / np.maximum(
            np.linalg.norm(centred, axis=1, keepdims=True), 1e-300
        )

    @cached_property
    def _planes(self) -> dict[int, np.ndarray]:
        return {}

    def leaves(
        self, unit_vectors: np.ndarray, trees: Sequence[int] | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return vector indices and their leaf ids in ``trees`` (default: all). Nodes on a level share one plane."""
        trees = np.array(range(self.trees) if trees is None else trees)
        dim = unit_vectors.shape[1]
        if dim not in self._planes:
            self._planes[dim] = np.random.default_rng(dim).standard_normal(
                (self.trees, self.depth, dim)
            )
        projections = self._planes[dim][trees] @ self._directions(unit_vectors).T
        tree_indices, vector_indices = np.divmod(
            np.arange(len(trees) * len(unit_vectors)), len(unit_vectors)
        )
        node_ids = mix64((trees[tree_indices] << 32 | dim).astype(np.uint64))
        for level in range(self.depth):
            projection = projections[tree_indices, level, vector_indices]
            left, right = projection <= self.spill, projection >= -self.spill
            tree_indices, vector_indices = (
                np.concatenate([indices[left], indices[right]])
                for indices in (tree_indices, vector_indices)
            )
            node_ids = mix64(np.concatenate([node_ids[left] + 1, node_ids[right] + 2]))
        return vector_indices, node_ids.view(np.int64)


def _to_unit_vectors(embeddings: pa.ListArray) -> np.ndarray:
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    # Scaling by a power of two is exact, and keeps the squares from overflowing or underflowing.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _fit_forest(
    distinct_vectors: DataFrame,
    threshold: float,
    recall: float,
    leaf_size: int,
    sample_size: int,
) -> Forest:
    n_vectors = distinct_vectors.count()
    forest = Forest.sized_for(n_vectors, threshold, recall, leaf_size)
    if not n_vectors:
        return forest
    sample = (
        distinct_vectors.orderBy(xxhash64("embedding"))
        .limit(sample_size)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    dims = sample.value_lengths().to_numpy()
    modal_dim_sample = sample.filter(dims == np.bincount(dims).argmax())
    return forest.fitted(
        _to_unit_vectors(modal_dim_sample), n_vectors, threshold, recall, leaf_size
    )


def _assign_leaves(
    batches: Iterator[pa.RecordBatch], forest: Forest, trees: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Append a ``leaves`` column with each row's leaf ids in ``trees``."""
    for batch in batches:
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            same_dim_rows = batch.filter(dims == dim)
            for start in range(0, len(same_dim_rows), _VECTORS_PER_BATCH):
                chunk = same_dim_rows.slice(start, _VECTORS_PER_BATCH)
                vector_indices, leaf_ids = forest.leaves(
                    _to_unit_vectors(chunk["embedding"]), trees
                )
                yield chunk.append_column(
                    "leaves",
                    to_list_array(
                        leaf_ids[np.argsort(vector_indices)],
                        offsets(np.bincount(vector_indices)),
                    ),
                )


def _link_similar_vectors(cell: pa.Table, forest: Forest, threshold: float) -> pa.Table:
    """Return the link count and cluster root of each linked vector within a cell (a pair of tiles).

    A pair that shares several leaves is counted only in the one with the smallest id, so counts sum exactly
    across cells and no pairs need to be emitted. The other leaves of linked vectors are recomputed here,
    which is cheaper than shuffling them with every replica of every vector.
    """
    leaf, low_tile, high_tile = (
        cell[name][0].as_py() for name in ("leaf", "low", "high")
    )
    nodes, copies, tiles = (
        cell[name].to_numpy() for name in ("node", "copies", "tile")
    )
    unit_vectors = _to_unit_vectors(cell["embedding"].combine_chunks())
    rows = np.flatnonzero(tiles == low_tile)
    columns = np.flatnonzero(tiles == high_tile)
    is_match = unit_vectors[rows] @ unit_vectors[columns].T >= threshold
    if low_tile == high_tile:
        is_match = np.triu(is_match, 1)
    lower_leaf_members = defaultdict(lambda: ([], []))
    for side, (members, has_match) in enumerate(
        [(rows, is_match.any(axis=1)), (columns, is_match.any(axis=0))]
    ):
        if has_match.any():
            vector_indices, leaf_ids = forest.leaves(unit_vectors[members[has_match]])
            for index, leaf_id in zip(
                np.flatnonzero(has_match)[vector_indices[leaf_ids < leaf]].tolist(),
                leaf_ids[leaf_ids < leaf].tolist(),
            ):
                lower_leaf_members[leaf_id][side].append(index)
    for leaf_rows, leaf_columns in lower_leaf_members.values():
        if leaf_rows and leaf_columns:
            is_match[np.ix_(leaf_rows, leaf_columns)] = False
    row_indices, column_indices = np.nonzero(is_match)
    left = rows[row_indices]
    right = columns[column_indices]
    link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    roots = nodes[union_find_roots(len(nodes), left, right)]
    return pa.table(
        {"node": nodes, "root": roots, "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)


def _search_leaves(
    distinct_vectors: DataFrame,
    forest: Forest,
    trees: Sequence[int],
    threshold: float,
    tile_size: int,
) -> DataFrame:
    """Link similar vectors within each leaf of ``trees``.

    Planes cannot split a dense cluster of near-duplicates, so large leaves are partitioned into tiles
    and each pair of tiles is processed as a separate cell.
    """
    schema = distinct_vectors.withColumn(
        "leaves", array().cast("array<long>")
    ).schema.toNullable()
    with_leaves = materialize(
        distinct_vectors.mapInArrow(
            partial(_assign_leaves, forest=forest, trees=trees), schema
        )
    )
    leaf_members = with_leaves.withColumn("leaf", explode("leaves")).drop("leaves")
    tile_counts = leaf_members.groupBy("leaf").agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    with_tile_counts = (
        Lookup(tile_counts.filter("tiles > 1"), ["leaf"])
        .attach(leaf_members, spread_by="node", how="left")
        .fillna({"tiles": 1})
    )
    tiled = with_tile_counts.withColumn("tile", pmod(xxhash64("node"), "tiles"))
    replicated = tiled.withColumn(
        "other", explode(sequence(lit(0).cast("long"), col("tiles") - 1))
    )
    tile_pair_columns = {
        "low": least("tile", "other"),
        "high": greatest("tile", "other"),
    }
    cells = replicated.withColumns(tile_pair_columns).drop("tiles", "other")
    by_cell = cells.groupBy("leaf", "low", "high")
    return by_cell.applyInArrow(
        lambda cell: _link_similar_vectors(cell, forest, threshold),
        "node long, root long, links long",
    )


@stored_result
def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.95,
    leaf_size: int = 512,
    tile_size: int = 1024,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Cluster near-duplicate vectors by cosine similarity.

    Reads ``vec_id`` and ``embedding``. Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``. Pairs at the
    threshold are found with probability ``recall``, closer pairs with higher probability, and pairs below it
    never. ``n_links`` counts the other directly linked rows, including duplicate vectors and rows.
    ``component_id`` is the smallest id in the connected component, and ``kept`` flags the rows with that id.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked, and
    neither are vectors of different dimensions. Null ids are ignored for ``component_id``; a component with
    only null ids has a null ``component_id`` and is kept. Empty input gives an empty result.

    The forest's parameters are fitted on at most ``sample_size`` distinct vectors, but every vector is indexed.
    """
    is_finite = forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )
    is_valid = coalesce(is_finite & exists("embedding", lambda x: x != 0), lit(False))
    valid_rows = vectors.select("vec_id", "embedding").filter(is_valid)
    vector_counts = valid_rows.groupBy("embedding").agg(count("*").alias("copies"))
    distinct_vectors = materialize(
        vector_counts.withColumn("node", monotonically_increasing_id())
    )
    forest = _fit_forest(distinct_vectors, threshold, recall, leaf_size, sample_size)
    passes = batched(range(forest.trees), TREES_PER_PASS)
    pass_results = [
        materialize(
            _search_leaves(distinct_vectors, forest, trees, threshold, tile_size)
        )
        for trees in passes
    ]
    matches = reduce(DataFrame.union, pass_results)
    labels = component_labels(
        matches.filter("node != root")
        .select(col("node").alias("a"), col("root").alias("b"))
        .distinct()
    )
    degrees = distinct_vectors.join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    link_counts = degrees.select(
        "embedding",
        "node",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    clustered = with_component_representatives(
        valid_rows.join(link_counts, "embedding").drop("embedding"), labels, "vec_id"
    )
    invalid_rows = vectors.filter(~is_valid).select(
        "vec_id", lit(0).cast("long"), "vec_id"
    )
    result = clustered.select(
        "vec_id", "n_links", col("leader").alias("component_id")
    ).union(invalid_rows)
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
