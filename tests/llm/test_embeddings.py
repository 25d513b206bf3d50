import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hearthcast.llm import queries
from hearthcast.llm.embeddings import Forest, near_duplicate_vectors
from tests.llm.support import count_row_occurrences, find_connected_components


def table(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).selectExpr("*", "1 AS node", "2 AS label", "3 AS kept")


def make_vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def random_unit_vectors(rng, count):
    vectors = rng.normal(size=(count, 32))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("tile_size", [1024, 16])
def test_links_and_components_match_brute_force(spark, tile_size):
    rng = np.random.default_rng(1)
    base = random_unit_vectors(rng, 200)
    cluster = make_vectors_at_cosine(rng, np.repeat(base[:1], 60, axis=0), 0.95)
    vectors = np.concatenate(
        [
            base,
            make_vectors_at_cosine(rng, base[:40], 0.901),
            make_vectors_at_cosine(rng, base[40:80], 0.899),
            cluster,
            base[:5],
            4 * base[:3],
        ]
    )
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    components = find_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    expected = Counter(
        (n, int(adjacency[n].sum()), min(components[n]), n == min(components[n]))
        for n in range(len(vectors))
    )
    result_df = near_duplicate_vectors(
        table(spark, list(enumerate(vectors.tolist()))),
        recall=1 - 1e-7,
        leaf_size=64,
        tile_size=tile_size,
    )
    assert count_row_occurrences(result_df) == expected


def compute_recall(forest, vectors, neighbors):
    vector_leaves, neighbor_leaves = (
        set(zip(*forest.leaves(batch))) for batch in (vectors, neighbors)
    )
    return len({index for index, _ in vector_leaves & neighbor_leaves}) / len(vectors)


def test_forest_recall_is_near_target_at_similarity_threshold():
    rng = np.random.default_rng(2)
    forest = Forest.sized_for(1_000_000, 0.9, 0.95, 512)
    vectors = random_unit_vectors(rng, 2000)
    assert (
        compute_recall(forest, vectors, make_vectors_at_cosine(rng, vectors, 0.9))
        > 0.92
    )


def fitted(vectors):
    settings = len(vectors), 0.9, 0.95, 512
    return Forest.sized_for(*settings).fitted(vectors[:2048], *settings)


def test_leaf_sizes_are_bounded_for_anisotropic_vectors():
    rng = np.random.default_rng(3)
    vectors = make_vectors_at_cosine(
        rng, np.repeat(random_unit_vectors(rng, 1), 80_000, axis=0), math.sqrt(0.7)
    )
    forest = fitted(vectors)
    leaf_sizes = np.unique(forest.leaves(vectors, range(3))[1], return_counts=True)[1]
    assert (
        leaf_sizes @ leaf_sizes / leaf_sizes.sum() < 1.5 * 512
        and leaf_sizes.max() < 6 * 512
    )
    assert (
        compute_recall(
            forest, vectors[-2000:], make_vectors_at_cosine(rng, vectors[-2000:], 0.9)
        )
        > 0.92
    )


def test_recall_stays_high_in_dense_near_duplicate_cluster():
    rng = np.random.default_rng(4)
    cluster = make_vectors_at_cosine(
        rng, np.repeat(random_unit_vectors(rng, 1), 80_000, axis=0), 0.97
    )
    assert compute_recall(fitted(cluster), cluster[-2000:], cluster[-4000:-2000]) > 0.92


def test_embedding_groups_finds_injected_pairs_without_false_positives(spark, tmp_path):
    rng = np.random.default_rng(5)
    base = make_vectors_at_cosine(
        rng, np.repeat(random_unit_vectors(rng, 1), 6000, axis=0), math.sqrt(0.4)
    )
    vectors = np.concatenate([base, make_vectors_at_cosine(rng, base[:1000], 0.9001)])
    pq.write_table(
        pa.table({"vec_id": range(7000), "embedding": list(vectors)}),
        tmp_path / "embeddings.parquet",
    )
    expected_counts = np.concatenate(
        [(batch @ vectors.T >= 0.9).sum(axis=1) - 1 for batch in np.split(vectors, 7)]
    )
    actual_counts = (
        queries.embedding_groups(spark, str(tmp_path))
        .toArrow()
        .sort_by("vec_id")["n_links"]
        .to_numpy()
    )
    assert (
        actual_counts <= expected_counts
    ).all() and actual_counts.sum() >= 0.92 * expected_counts.sum()


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [math.inf, 1.0],
    ]
    duplicate_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (None, [1e200, 1e200]),
        (21, [1e-200, 1e-200]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *duplicate_rows,
        (22, [1.0, 1.0, 0.0]),
        (None, [-1.0, 1.0]),
    ]
    expected = [(n, 0, n, True) for n in (*range(len(invalid_vectors)), 22, None)] + [
        (vec_id, 3, 20, vec_id == 20) for vec_id, _ in duplicate_rows
    ]
    assert count_row_occurrences(near_duplicate_vectors(table(spark, rows))) == Counter(
        expected
    )
