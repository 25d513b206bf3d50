"""Test that fill-in-the-middle examples match a line-based reference and are reversible. All texts are synthetic."""

import hashlib
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthcast.llm import infill, queries, queries_sql
from tests.llm.support import (
    count_row_occurrences,
    documents,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
)
from tests.support import assert_matches_sql


def reference_infill_split(text, draws):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    start, end = sorted(draw % (len(lines) + 1) for draw in draws)
    return (
        len(lines),
        "".join(lines[:start]),
        "".join(lines[start:end]),
        "".join(lines[end:]),
    )


def reference_infill_example(doc_id, text, percent):
    digest = hashlib.sha256(
        f"7:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    n_lines, prefix, middle, suffix = reference_infill_split(text, draws[:2])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= percent:
        return doc_id, n_lines, "plain", None, None, text, text
    if draws[3] % 100 < 50:
        return (
            doc_id,
            n_lines,
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
            text,
        )
    return (
        doc_id,
        n_lines,
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
        text,
    )


def generate_multiline_text(seed, n_words):
    return generate_text(seed, n_words).replace(". ", ".\n")


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.text("\n\rxé🙂", max_size=80),
    st.lists(st.integers(0, 99), min_size=2, max_size=2),
    st.integers(1, 12),
)
def test_split_offsets_are_independent_of_chunk_boundaries(text, draws, chunk_bytes):
    n_lines, prefix, middle, _ = reference_infill_split(text, draws)
    expected = (
        n_lines,
        *(
            size
            for head in (prefix, prefix + middle)
            for size in (len(head.encode()), len(head))
        ),
    )
    assert (
        infill.find_split_offsets(
            infill.ChunkSummaryCache(chunk_bytes).summaries(text.encode()), draws
        )
        == expected
    )


def test_cache_reuses_summaries_for_shared_passage_at_different_offsets():
    cache = infill.ChunkSummaryCache()
    passage = generate_multiline_text(1, 5000)
    first, second = (
        cache.summaries((generate_text(n, 7 * n) + passage).encode()) for n in (2, 3)
    )
    assert len({*map(id, first)} & {*map(id, second)}) >= len(second) - 3 > 20


def test_summaries_are_unaffected_by_hash_collisions_or_full_cache(monkeypatch):
    text = generate_multiline_text(1, 3000).encode()
    expected = infill.ChunkSummaryCache().summaries(text)
    small_cache = infill.ChunkSummaryCache(max_bytes=5000)
    assert small_cache.summaries(text) == expected and len(small_cache._known) < 10
    monkeypatch.setattr(infill, "xxh3_64_intdigest", lambda chunk: 0)
    assert infill.ChunkSummaryCache().summaries(text) == expected


@pytest.mark.parametrize("percent, chunk_bytes", [(100, infill.CHUNK_BYTES), (60, 8)])
def test_examples_match_brute_force_and_round_trip(spark, percent, chunk_bytes):
    edge_cases = [
        "\n",
        "\n\n\n",
        "a\n",
        "\na",
        "a\r\nb\rc\u2028d",
        "x <M> y\n",
        "<P\n>\n<\nS>\n<",
        "<p>\nP>\n<S",
    ]
    rows = [
        *((n, generate_multiline_text(n % 20, 10 * n)) for n in range(-5, 60)),
        *((100 + n, edge_cases[n % len(edge_cases)]) for n in range(80)),
        *make_edge_case_documents(),
    ]
    examples_df = infill.fill_in_middle(
        documents(spark, rows), percent=percent, chunk_bytes=chunk_bytes
    )
    expected = Counter(
        reference_infill_example(doc_id, text or "", percent) for doc_id, text in rows
    )
    assert (
        count_row_occurrences(
            examples_df.withColumn("text", infill.restore_original_text())
        )
        == expected
    )


def test_fill_in_middle_handles_empty_input_and_avoids_shuffle(spark):
    assert infill.fill_in_middle(documents(spark, [])).isEmpty()
    assert "Exchange" not in get_executed_plan(
        infill.fill_in_middle(spark.range(3).selectExpr("id AS doc_id", "'a' AS text"))
    )


def test_infill_examples_match_sql(spark, tables):
    assert_matches_sql(
        queries.infill_examples(spark, tables), queries_sql.INFILL_EXAMPLES, tables
    )
