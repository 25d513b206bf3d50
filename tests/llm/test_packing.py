"""Test that packing places every token exactly once in a near-minimal number of sequences. All texts are synthetic."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from hearthcast.llm import packing, packing_plan, queries, tokens
from tests.llm.support import (
    count_row_occurrences,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import read_rows, collect_rows

WORD_BPE_TOKENIZER_FILE = "word_bpe_49k.json"

FRAGMENTS = [
    *"aZé İΣ\n\t\r\v\x1c\x85\xa0\u2003.,!'1²你🙂\x00\u0301\u030c\u0338",
    *(
        "J",
        "÷",
        "ß",
        ";",
        "?",
        "'s",
        "'RE",
        "word",
        "</w>",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
    ),
]


@pytest.fixture(scope="module")
def encoder():
    return tokens.WordEncoder(tokens.read_tokenizer_definition(WORD_BPE_TOKENIZER_FILE))


def reference_chunks(rows, tokenizer_file, max_tokens):
    tokenizer = Tokenizer.from_str(tokens.read_tokenizer_definition(tokenizer_file))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), max_tokens)):
            piece_tokens = ids[start : start + max_tokens]
            yield doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes()


def count_gapless_sequences(placements, capacity):
    """Return the sequence count, asserting that no sequence has gaps or overlaps or exceeds ``capacity``.

    ``placements`` contains (sequence, offset, length) tuples.
    """
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values(), default=0) <= capacity
    )
    return len(sequence_lengths)


def count_planned_sequences(lengths, capacity, n_groups=packing_plan.NUM_SIZE_GROUPS):
    plan = packing_plan.plan_packing(
        np.bincount(np.array(lengths, int), minlength=capacity + 1), n_groups
    )
    placements = [
        (
            entry.first_sequence + sequence,
            entry.offset + slot * entry.length,
            entry.length,
        )
        for entry in plan
        for sequence in range(entry.n_sequences)
        for slot in range(entry.each)
    ]
    assert Counter(length for *_, length in placements) == Counter(lengths)
    return count_gapless_sequences(placements, capacity)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoder_matches_reference_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        text_tokens.tolist() for text_tokens in np.split(ids, offsets[1:-1])
    ] == expected


@settings(max_examples=200, deadline=None, database=None)
@given(st.data(), st.integers(1, 60), st.integers(1, 12))
def test_plan_places_each_piece_exactly_once(data, capacity, n_groups):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=40)) * data.draw(
        st.integers(1, 9)
    )
    assert count_planned_sequences(lengths, capacity, n_groups) >= math.ceil(
        sum(lengths) / capacity
    )


def test_size_groups_have_equal_counts_and_round_lengths_up():
    counts = np.bincount(
        [100, 90, 80, 70, 60, 50, 40, 35, 30, 26, 25, 3], minlength=101
    )
    assert packing_plan.group_lengths_by_size(counts, 3) == {
        90: [70, 80, 90],
        60: [40, 50, 60],
        35: [26, 30, 35],
    }


@pytest.mark.parametrize("seed", range(5))
def test_configuration_lp_matches_exhaustive_basis_search(seed):
    rng = random.Random(seed)
    demands = {size: rng.randint(1, 50) for size in rng.sample(range(26, 70), 4)}
    feasible_configs = [
        config
        for n in (1, 2, 3)
        for config in combinations_with_replacement(demands, n)
        if sum(config) <= 100
    ]
    bases = (
        np.array([[config.count(size) for config in basis] for size in demands])
        for basis in combinations(feasible_configs, 4)
    )
    solutions = (
        np.linalg.solve(basis, [*demands.values()])
        for basis in bases
        if abs(np.linalg.det(basis)) > 0.5
    )
    optimum = min(solution.sum() for solution in solutions if solution.min() > -1e-9)
    assert sum(
        count for _, count in packing_plan.solve_configuration_lp(demands, 100)
    ) == pytest.approx(optimum)


def test_plan_is_optimal_where_greedy_packing_is_not():
    # Best-fit decreasing pairs the length-40 pieces and needs 1,400 sequences.
    assert count_planned_sequences([40, 30, 30] * 1200, 100) == 1200


def test_plan_size_is_bounded_for_large_corpus():
    lengths = (
        np.random.default_rng(0).lognormal(6.3, 1.1, 200_000).astype(int) % 4096 + 1
    )
    plan = packing_plan.plan_packing(np.bincount(lengths, minlength=4097) * 1_000_003)
    n_sequences = max(entry.first_sequence + entry.n_sequences for entry in plan)
    assert (
        len(plan) < 10 * 4096 and n_sequences < 1.002 * lengths.sum() * 1_000_003 / 4096
    )


@pytest.mark.parametrize("name", [WORD_BPE_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_packing_round_trips_every_document(spark, name):
    rows = [
        *((n, generate_text(n, n)) for n in range(60)),
        (60, "a " * 63),
        (61, "a " * 64),
        *make_edge_case_documents(),
    ]
    pieces_df = tokens.tokenize_into_pieces(
        documents(spark, rows),
        tokens.read_tokenizer_definition(name),
        max_tokens=64,
        end_id=1,
    )
    conflicting_columns = {
        column: lit(column)
        for column in ("record", "tie", "number", "rank", "place", "offset")
    }
    packed_df = packing.pack_pieces(
        pieces_df.withColumns(conflicting_columns), max_tokens=64
    )
    expected = list(reference_chunks(rows, name, 64))
    assert count_row_occurrences(packed_df, *pieces_df.columns) == Counter(
        expected
    ) and set(count_row_occurrences(packed_df, "rank")) == {("rank",)}
    count_gapless_sequences(
        count_row_occurrences(packed_df, "sequence_id", "offset", "length").elements(),
        64,
    )
    unpacked = Counter(
        (doc_id, piece_tokens.tobytes())
        for row in collect_rows(packing.assemble_sequences(packed_df))
        for doc_id, piece_tokens in zip(
            row["doc_ids"],
            np.split(np.frombuffer(row["ids"], "<u4"), np.cumsum(row["lengths"])),
        )
    )
    assert unpacked == Counter((doc_id, ids) for doc_id, *_, ids in expected)


def test_pack_pieces_handles_empty_input_and_rejects_invalid_lengths(spark):
    empty_df = tokens.tokenize_into_pieces(
        documents(spark, []),
        tokens.read_tokenizer_definition(WORD_BPE_TOKENIZER_FILE),
        8,
        end_id=1,
    )
    assert packing.pack_pieces(empty_df, 8).isEmpty()
    rows = [(1, 0, 9), (2, 0, None), (3, 0, 0), (4, 0, 8)]
    pieces_df = spark.createDataFrame(rows, "doc_id long, piece int, length int")
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(pieces_df, 8)


def test_packed_pieces_match_reference_tokenizer_and_are_near_optimal(spark, tables):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(tables, "documents")]
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in reference_chunks(rows, WORD_BPE_TOKENIZER_FILE, 4096)
    ]
    packed_df = queries.packed_pieces(spark, tables)
    assert count_row_occurrences(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == Counter(expected)
    n_sequences = count_gapless_sequences(
        count_row_occurrences(packed_df, "sequence_id", "offset", "length").elements(),
        4096,
    )
    assert n_sequences <= math.ceil(sum(piece[3] for piece in expected) / 4096) + 1
