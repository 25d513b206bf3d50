import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from hearthcast.llm import queries, repeats
from hearthcast.llm.arrays import SLICE_BYTES
from hearthcast.llm.suffix_array import suffix_array
from tests.llm.support import (
    count_row_occurrences,
    documents,
    replace_words,
    make_edge_case_documents,
    generate_text,
    to_contiguous_ranges,
)
from tests.support import read_rows


def reference_repeat_removal(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + width]
        for text in texts
        for start in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - width + 1):
            if window_counts[text[start : start + width]] > 1:
                removed_mask[start : start + width] = True
        retained_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        yield doc_id, len(text), int(removed_mask.sum()), to_contiguous_ranges(
            np.flatnonzero(removed_mask).tolist()
        ), retained_bytes


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 4))
def test_suffixes_are_sorted(pattern, n_repeats):
    symbols = pattern * n_repeats
    assert suffix_array(np.array(symbols, np.uint64)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize(
    "width, segments_per_array", [(400, repeats.SEGMENTS_PER_ARRAY), (400, 3), (21, 50)]
)
def test_repeat_removal_matches_brute_force(spark, width, segments_per_array):
    rng = random.Random(width)
    passage = generate_text(1, 300)
    exact_width_text = generate_text(2, 200, "abcdefgh")[:width]
    short_text = generate_text(3, 200, "abcdefgh")[: width - 1]
    rows = [
        *(
            (n, f"{generate_text(10 + n, n)}{passage[n:]}{generate_text(50 + n, 20)}")
            for n in range(8)
        ),
        *(
            (10 + n, replace_words(generate_text(4, 400), *rng.sample(range(400), 4)))
            for n in range(6)
        ),
        (20, f"1{exact_width_text}é"),
        (21, f"2{exact_width_text}è"),
        (22, f"3{short_text}4"),
        (23, f"5{short_text}6"),
        (24, "z" * width),
        (25, "y" * (width + 1)),
        (26, "start " + "period " * 12_000 + "end"),
        (27, "\0" * 30 + generate_text(5, 100) * 3),
        *((30 + n, "".join(rng.choices("01", [20, 1], k=700))) for n in range(5)),
        *make_edge_case_documents(),
    ]
    result_df = repeats.remove_repeats(
        documents(spark, rows), width, segments_per_array
    )
    assert count_row_occurrences(result_df) == Counter(
        reference_repeat_removal(rows, width)
    )


def test_job_matches_brute_force(spark, tiny_tables):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(tiny_tables, "documents")]
    expected = [
        (
            *id_and_counts,
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
            bool(spans),
        )
        for *id_and_counts, spans, retained_bytes in reference_repeat_removal(rows, 400)
    ]
    assert count_row_occurrences(queries.repeated_bytes(spark, tiny_tables)) == Counter(
        expected
    )


def test_python_workers_receive_small_arrow_batches(spark, setting, monkeypatch):
    batch_bytes_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    list_segments = repeats._list_segments
    total_bytes = spark.sparkContext.accumulator(0)
    oversized_batches = spark.sparkContext.accumulator(0)

    def record_batch_size(batch):
        total_bytes.add(batch.nbytes)
        oversized_batches.add(int(batch.nbytes > 2 * SLICE_BYTES))
        return batch

    monkeypatch.setattr(
        repeats,
        "_list_segments",
        lambda batches, **kwargs: list_segments(
            map(record_batch_size, batches), **kwargs
        ),
    )
    setting(batch_bytes_key, "48m")
    text = generate_text(1, 3000)
    docs_df = spark.range(600, numPartitions=1).select(
        col("id").alias("doc_id"), lit(text).alias("text")
    )
    assert count_row_occurrences(repeats.remove_repeats(docs_df), "n_removed") == {
        (len(text.encode()),): 600
    }
    assert total_bytes.value > 4 * SLICE_BYTES and oversized_batches.value == 0
    assert spark.conf.get(batch_bytes_key) == "48m"
