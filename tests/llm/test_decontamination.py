import hashlib
import random
import re
import string
from collections import Counter

import pytest

from hearthcast.llm import decontamination, queries, queries_sql
from tests.llm.support import (
    count_row_occurrences,
    documents,
    replace_words,
    make_edge_case_documents,
    generate_text,
    to_contiguous_ranges,
)
from tests.support import assert_matches_sql, read_rows


def tokenize_words(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_overlap_report(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    for doc_id, text in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), to_contiguous_ranges(
            matched_positions
        ), tuple(sorted(map(str, matched_ids - {None})))


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "1 AS words", "2 AS window"
    )


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 12_000])
def test_find_contamination_matches_brute_force(spark, block_bytes):
    rng = random.Random(5)
    passage = generate_text(1, 30)

    def generate_low_entropy_text(n_words):
        return " ".join(rng.choices(["a", "B"], k=n_words))

    items = [
        (2, passage),
        (10, passage),
        (10, passage),
        (3, "Lone"),
        (4, "two words"),
        (5, "École of five short words"),
    ]
    items += [
        (6, None),
        (7, "?!"),
        (None, generate_text(2, 12)),
        (8, generate_low_entropy_text(25)),
        (9, generate_low_entropy_text(7)),
    ]
    rows = [
        (1, f"{generate_text(3, 20)} {passage.replace(' ', ',  ')} end"),
        (2, " ".join(passage.split()[:9])),
        (3, replace_words(passage, 12)),
        (4, "LONE"),
        (5, "two_words and école of five short words, ÉCOLE OF FIVE SHORT WORDS; two"),
        (6, generate_text(2, 12)),
        (7, f"{passage} " * 2000),
        *((n, generate_low_entropy_text(60)) for n in range(10, 30)),
        *make_edge_case_documents(),
        (4, "LONE"),
    ]
    result_df = decontamination.find_contamination(
        documents(spark, rows), benchmark(spark, items), block_bytes=block_bytes
    )
    assert count_row_occurrences(result_df) == Counter(
        reference_overlap_report(rows, items)
    )


def test_find_contamination_respects_max_mismatches(spark):
    item = generate_text(1, 10)
    rows = [
        *((n, replace_words(item, n)) for n in range(10)),
        (10, replace_words(item, 2, 7)),
    ]
    result_df = decontamination.find_contamination(
        documents(spark, rows), benchmark(spark, [(1, item)]), max_mismatches=1
    )
    assert count_row_occurrences(result_df, "doc_id", "n_hit") == Counter(
        [*((n, 10) for n in range(10)), (10, 0)]
    )


@pytest.mark.parametrize("items", [[], [(1, generate_text(1, 12))]])
def test_only_contaminated_rows_are_dropped(spark, items):
    rows = [
        (1, generate_text(1, 12)),
        (1, "same id, other text"),
        *make_edge_case_documents(),
    ]
    docs_df = documents(spark, rows)
    clean_df = decontamination.drop_contaminated(docs_df, benchmark(spark, items))
    assert clean_df.columns == docs_df.columns and count_row_occurrences(
        clean_df, "doc_id", "text"
    ) == Counter(rows[len(items) :])


def test_benchmark_overlap_matches_sql(spark, tables):
    assert_matches_sql(
        queries.benchmark_overlap(spark, tables), queries_sql.BENCHMARK_OVERLAP, tables
    )


def test_benchmark_overlap_matches_brute_force(spark, tiny_tables):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(tiny_tables, "documents")]
    items = [
        (row["item_id"], row["text"]) for row in read_rows(tiny_tables, "benchmark")
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(matched_ids),
            hashlib.sha256(",".join(matched_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, _, matched_ids in reference_overlap_report(
            rows, items
        )
    ]
    assert count_row_occurrences(
        queries.benchmark_overlap(spark, tiny_tables)
    ) == Counter(expected)
