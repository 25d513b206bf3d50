import random
import re
import string
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from hearthcast.llm import queries, simhash
from hearthcast.llm.components import component_labels
from tests.llm.support import (
    count_row_occurrences,
    find_connected_components,
    documents,
    replace_words,
    min_id,
    make_edge_case_documents,
    generate_text,
)
from tests.support import read_rows


def reference_fingerprint(text):
    lowercase_text = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_text)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    components = find_connected_components(range(len(rows)), similar_pairs)
    return [
        (rows[i][0], fingerprints[i], min_id(rows[j][0] for j in components[i]))
        for i in range(len(rows))
    ]


def corpus():
    original = generate_text(1, 2000)
    near_duplicates = [(n, replace_words(original, 7 * n)) for n in range(1, 30)]
    short_docs = [
        (50, "One"),
        (51, "one  TWO"),
        (52, "ONE\ttwo"),
        (53, "a b c d"),
        (54, "one two"),
        (55, "É"),
        (56, "é"),
    ]
    return [*near_duplicates, *short_docs, *make_edge_case_documents()]


def test_groups_match_brute_force(spark):
    actual = count_row_occurrences(
        simhash.near_duplicate_groups(documents(spark, corpus())),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    expected = reference_groups(corpus())
    assert Counter(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual.elements()
    ) == Counter(expected)
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, component_id in expected
                if component_id == 1
            }
        )
        > 3
    )


def test_job_matches_brute_force(spark, tiny_tables):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(tiny_tables, "documents")]
    actual = count_row_occurrences(
        queries.simhash_groups(spark, tiny_tables),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == Counter(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_groups(rows)
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_hamming_edges_yield_same_components_as_brute_force(spark, distance):
    rng = random.Random(distance)
    fingerprints = {
        sum(1 << bit for bit in rng.sample([*range(14), 63], rng.randrange(9)))
        for _ in range(120)
    }
    nodes_df = spark.createDataFrame(
        [(fingerprint - (fingerprint >> 63 << 64),) for fingerprint in fingerprints],
        "node long",
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in simhash.find_hamming_edges(nodes_df, distance).collect()
    ]
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, similar_pairs
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    docs_df = documents(spark, corpus())
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert (
        deduplicated_df.columns == docs_df.columns
        and deduplicated_df.filter(col("row") != "row").isEmpty()
    )
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, component_id in reference_groups(corpus())
        if doc_id == component_id
    }
    assert Counter(
        (doc_id, reference_fingerprint(text))
        for doc_id, text in count_row_occurrences(
            deduplicated_df, "doc_id", "text"
        ).elements()
    ) == Counter(representatives)


def test_labels_chain_and_star_components_spanning_multiple_tasks(spark):
    edges = [
        *((n, n + 1) for n in range(150)),
        *((1000, n) for n in range(1001, 1100)),
        (-5, 2000),
        (2000, -5),
        (3000, 3000),
    ]
    random.Random(0).shuffle(edges)
    labels = dict(
        component_labels(
            spark.createDataFrame(edges, "a long, b long"), links_per_task=60
        ).collect()
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {
        node: {other for other in labels if labels[other] == label}
        for node, label in labels.items()
    } == expected
