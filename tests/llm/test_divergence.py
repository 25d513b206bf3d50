"""Test the source audit against a dense reference that compares every term. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from hearthcast.llm import arrays, divergence, queries, queries_sql
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    count_row_occurrences,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_matches_sql


def make_source_documents(spark, rows):
    df = spark.createDataFrame(
        rows, "lang string, source string, text string"
    ).repartition(3)
    return df.withColumns(
        {
            name: lit(name)
            for name in (*CONFLICTING_COLUMN_NAMES, "hash", "n", "term", "copies", "p")
        }
    )


def reference_audit(rows, min_documents, top_terms):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_frequencies = defaultdict(Counter)
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        term_counts[lang][source].update(terms)
        doc_frequencies[lang].update(set(terms))
    for lang, sources in term_counts.items():
        vocabulary = [
            term for term, n in doc_frequencies[lang].items() if n >= min_documents
        ]

        def smoothed_frequencies(counts):
            total = sum(counts[term] for term in vocabulary) + 2 * len(vocabulary)
            return {
                term: 1 + 10**9 * (counts[term] + 2) // total for term in vocabulary
            }

        def chi_square_distance(p, q, terms):
            return sum(
                (p[term] - q[term]) ** 2 // (p[term] + q[term]) for term in terms
            )

        overall = smoothed_frequencies(sum(sources.values(), Counter()))
        for source, source_counts in sources.items():
            p = smoothed_frequencies(source_counts)
            pairs = {
                other: chi_square_distance(
                    p, smoothed_frequencies(sources[other]), vocabulary
                )
                for other in sources
                if other != source
            }
            terms = {
                term: chi_square_distance(p, overall, [term])
                for term in vocabulary
                if source_counts[term] and p[term] > overall[term]
            }
            for part, distances, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranking = sorted(
                    distances, key=lambda item: (-distances[item], item.encode())
                )[:limit]
                yield from (
                    (lang, source, part, item, distances[item], rank)
                    for rank, item in enumerate(ranking, 1)
                )


@pytest.mark.parametrize("sources_per_tile", [divergence.SOURCES_PER_TILE, 2])
def test_audit_matches_brute_force(spark, monkeypatch, sources_per_tile):
    if sources_per_tile == 2:
        monkeypatch.setattr(arrays, "SLICE_BYTES", 1000)
        monkeypatch.setattr(divergence, "_COUNTS_HELD", 300)
        monkeypatch.setattr(divergence, "BYTES_PER_BUCKET", 50_000)
    rng = random.Random(1)
    sources = ["web", "books", "Zeit", "é", "🙂", "￮", "", None]
    texts = [generate_text(n, rng.randrange(40), "abÉé") for n in range(120)]
    rows = [
        *(
            (rng.choice(["en", "fr", "", None]), rng.choice(sources), rng.choice(texts))
            for _ in range(400)
        ),
        *(
            ("en", rng.choice(sources[:3]), "The SAME the_same, 2the")
            for _ in range(200)
        ),
        *(("en", "odd", text) for _, text in make_edge_case_documents()),
        *(("en", source, "ab ba") for source in ("twin 1", "twin 2")),
        ("en", "no terms", "123"),
        *(("no vocabulary", source, f"once{source}") for source in sources),
        *[("one source", "web", "word")] * 5,
    ]
    audit_df = divergence.audit_sources(
        make_source_documents(spark, rows), 3, 4, sources_per_tile
    )
    assert count_row_occurrences(audit_df) == Counter(reference_audit(rows, 3, 4))


def test_deduplicates_by_text_and_language_despite_hash_collisions(spark):
    rows = [*[(0, 1, "same")] * 3, (0, 2, "same"), (3, 3, "same"), (0, 1, "other")]
    texts_df = spark.createDataFrame(
        rows, "language long, group long, text string"
    ).withColumn("hash", lit(7))
    actual = {
        (row.language, row.text): sorted(row.copies)
        for row in divergence.deduplicate_texts(texts_df, texts_df).collect()
    }
    assert actual == {
        (0, "same"): [(1, 3), (2, 1)],
        (3, "same"): [(3, 1)],
        (0, "other"): [(1, 1)],
    }


def test_smoothed_frequency_is_exact_when_intermediates_exceed_int64(spark):
    count = 10**13 + 7
    total = 3 * 10**14
    n_terms = 10**8
    df = spark.createDataFrame(
        [(count, total, n_terms)], "count long, total long, n_terms long"
    )
    (actual,) = df.select(divergence._smoothed_frequency("count", "total")).first()
    assert actual == 1 + 10**9 * (count + 2) // (total + 2 * n_terms)


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_audit_is_empty_for_empty_or_null_input(spark, rows):
    assert divergence.audit_sources(make_source_documents(spark, rows)).isEmpty()


def test_source_divergence_matches_sql(spark, tables):
    assert_matches_sql(
        queries.source_divergence(spark, tables), queries_sql.SOURCE_DIVERGENCE, tables
    )
