"""Exact substring deduplication using suffix arrays built in parallel.

A corpus-wide suffix array does not fit on one machine, so the work is partitioned by content. Each window
of ``min_bytes`` is assigned an anchor, its minimizer: the probe (a fixed-length substring) with the smallest
hash. Consecutive windows with the same anchor form a segment. Identical windows have the same anchor, so
only segments that share an anchor need to be compared. Duplicate segments are counted before the shuffle,
and the distinct segments of each anchor go into the same suffix array. Skewed anchors with too many
segments for one array are recursively repartitioned with longer probes until each partition fits.

Hashes are shuffled for all segments. A document is shuffled only to read a segment that shares its anchor
with a different segment, or to remove duplicate bytes.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, length, lit, pmod, struct
from xxhash import xxh3_64_intdigest

from hearthcast.llm.arrays import (
    SLICE_BYTES,
    byte_hashes,
    minimizers,
    offsets,
    rolling_hashes,
    find_run_starts,
    slice_batches,
    values,
)
from hearthcast.llm.rows import keyed_content, apply_bloom_filter, get_column_type
from hearthcast.llm.spans import covered, remove_spans, merge_spans, read_keyed_spans
from hearthcast.llm.suffix_array import common_prefix_lengths, suffix_array
from hearthcast.storage import materialize, stored_result

MIN_BYTES = 400

# Target number of segments per suffix array. Anchors with more segments are repartitioned.
SEGMENTS_PER_ARRAY = 2000

# Each recursion level reduces the number of candidate probes per window by this factor.
_NARROWING = 17

_WINDOWS_PER_BATCH = 1 << 16
_SYMBOL_BYTES = 8
_SEGMENT_KEY = ("anchor", "digest")
_SEGMENT_COLUMNS = ("start", "stop", "lead", *_SEGMENT_KEY, "copies", "reach")
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batch size, since each task holds several copies of a batch outside the JVM heap."""
    original_limit = spark.conf.get(_BATCH_BYTES_SETTING)
    spark.conf.set(_BATCH_BYTES_SETTING, str(SLICE_BYTES))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_SETTING, original_limit)


def _extract_segments(
    content: bytes, min_bytes: int, probe: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield arrays of segment start, stop, lead (bytes before the anchor), anchor, digest, copies and reach.

    Periodic text produces runs of identical segments. Each run is collapsed into one entry ending at ``reach``.
    """
    for base in range(0, len(content) - min_bytes + 1, _WINDOWS_PER_BATCH):
        block = content[base : base + _WINDOWS_PER_BATCH + min_bytes - 1]
        hashes = rolling_hashes(byte_hashes(block), probe)
        minimizer_pos = minimizers(hashes, min_bytes - probe + 1)
        starts = find_run_starts(minimizer_pos)
        stops = np.append(starts[1:], len(minimizer_pos)) + min_bytes - 1
        digests = np.array(
            [
                xxh3_64_intdigest(block[a:b])
                for a, b in zip(starts.tolist(), stops.tolist())
            ],
            np.uint64,
        )
        run_starts = find_run_starts(digests)
        run_stops = np.append(run_starts[1:], len(digests))
        anchor_pos = minimizer_pos[starts[run_starts]]
        keys = hashes[anchor_pos].view(np.int64), digests[run_starts].view(np.int64)
        reach = base + stops[run_stops - 1]
        yield base + starts[run_starts], base + stops[run_starts], anchor_pos - starts[
            run_starts
        ], *keys, run_stops - run_starts, reach


def _list_segments(
    batches: Iterator[pa.RecordBatch], min_bytes: int, probe: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "content"):
        parts = [
            (np.full(len(columns[0]), row_index), *columns)
            for row_index, content in enumerate(values(batch["content"]))
            for columns in _extract_segments(content, min_bytes, probe)
        ]
        if parts:
            row_indices, *columns = map(np.concatenate, zip(*parts))
            yield pa.record_batch(
                [batch["row"].take(row_indices), *columns],
                names=["row", *_SEGMENT_COLUMNS],
            )


def find_repeated_windows(
    segments: list[bytes], anchor_offsets: list[int], min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment index and offset of each window that has a duplicate at the same distance from its anchor.

    Segments are padded to align their anchors to 8-byte boundaries, and every 8 bytes form one symbol of a
    sparse suffix array. A window consists of an unaligned head, full symbols and an unaligned tail. Suffixes
    that share the full symbols form one interval of the array, within which heads and tails are compared.
    """
    step = _SYMBOL_BYTES
    left_pads = [step + -anchor_offset % step for anchor_offset in anchor_offsets]
    padded = [
        bytes(pad) + segment + bytes(step + -(pad + len(segment)) % step)
        for pad, segment in zip(left_pads, segments)
    ]
    bounds = offsets([len(padded_segment) for padded_segment in padded])
    segment_starts = bounds[:-1] + left_pads
    segment_stops = segment_starts + [len(segment) for segment in segments]
    symbols = np.frombuffer(b"".join(padded), ">u8").astype(np.uint64)
    suffixes = suffix_array(symbols)
    lcp = common_prefix_lengths(symbols, suffixes, min_bytes // step)
    suffix_segments = np.searchsorted(bounds, suffixes * step, "right") - 1
    is_repeated = np.zeros(bounds[-1], bool)
    for head_len in range(step):
        num_symbols, tail_len = divmod(min_bytes - head_len, step)
        start = suffixes * step - head_len
        in_bounds = np.flatnonzero(
            (start >= segment_starts[suffix_segments])
            & (start + min_bytes <= segment_stops[suffix_segments])
        )
        interval_ids = np.cumsum(lcp < num_symbols)[in_bounds]
        heads = symbols[suffixes[in_bounds] - 1] & (1 << 8 * head_len) - 1
        tails = symbols[suffixes[in_bounds] + num_symbols] & 2**64 - (
            1 << 8 * (step - tail_len)
        )
        keys = np.stack([tails, heads, interval_ids.astype(np.uint64)])
        order = np.lexsort(keys)
        matches = (keys[:, order[1:]] == keys[:, order[:-1]]).all(axis=0)
        is_repeated[start[in_bounds[order[1:][matches]]]] = is_repeated[
            start[in_bounds[order[:-1][matches]]]
        ] = True
    repeat_starts = np.flatnonzero(is_repeated)
    segment_ids = np.searchsorted(bounds, repeat_starts, "right") - 1
    return segment_ids, repeat_starts - segment_starts[segment_ids]


def _find_segment_repeats(segments: pa.Table, min_bytes: int) -> pa.Table:
    """Return each run of repeated windows as a byte range relative to its segment."""
    segment_ids, starts = find_repeated_windows(
        segments["content"].to_pylist(), segments["lead"].to_pylist(), min_bytes
    )
    first = find_run_starts((segment_ids << 32) + starts - np.arange(len(starts)))
    last = np.append(first[1:], len(starts))[: len(first)] - 1
    keys = segments.select(_SEGMENT_KEY).take(segment_ids[first])
    return keys.append_column("from", pa.array(starts[first])).append_column(
        "to", pa.array(starts[last] + min_bytes)
    )


def _find_repeated_ranges(
    texts: DataFrame,
    distinct_segments: DataFrame,
    min_bytes: int,
    probe: int,
    segments_per_array: int,
) -> DataFrame:
    """Return ``row``, ``start`` and ``stop`` for repeats in segments that occur once but share their anchor."""
    shared_anchors = materialize(
        distinct_segments.groupBy("anchor")
        .agg(count("*").alias("rivals"))
        .filter("rivals > 1")
    )
    total_segments, max_per_anchor = shared_anchors.agg(
        F.sum("rivals"), F.max("rivals")
    ).first()
    candidates = apply_bloom_filter(distinct_segments, shared_anchors, "anchor").join(
        shared_anchors, "anchor"
    )
    candidate_spans = materialize(
        candidates.select(*_SEGMENT_KEY, "rivals", "n", "first.*")
    )
    segments = read_keyed_spans(texts, candidate_spans).select(
        *_SEGMENT_KEY, "rivals", "lead", "content"
    )
    # Once the probe is as long as the window, distinct segments share an anchor only on a hash collision.
    has_skew = (max_per_anchor or 0) > segments_per_array and probe < min_bytes
    is_skewed = (col("rivals") > segments_per_array) & lit(has_skew)
    if has_skew:
        segments = materialize(segments)
    bucket_id = pmod(
        "anchor", lit(math.ceil((total_segments or 1) / segments_per_array))
    )
    # Use an explicit partition count so this expensive stage is not coalesced into a few tasks.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = (
        segments.filter(~is_skewed)
        .withColumn("array", bucket_id)
        .repartition(num_partitions, "array")
        .groupBy("array")
    )
    ranges = buckets.applyInArrow(
        lambda table: _find_segment_repeats(table, min_bytes),
        "anchor long, digest long, from long, to long",
    )
    if has_skew:
        skewed_segments = segments.filter(is_skewed).select(
            struct(*_SEGMENT_KEY).alias("row"), "content"
        )
        longer_probe = min_bytes - (min_bytes - probe) // _NARROWING
        skewed_repeats = _removals(
            skewed_segments, min_bytes, longer_probe, segments_per_array
        )
        ranges = ranges.union(skewed_repeats.select("row.*", inline("spans")))
    joined = (
        candidate_spans.filter("n = 1")
        .select(*_SEGMENT_KEY, "row", "start")
        .join(materialize(ranges), list(_SEGMENT_KEY))
    )
    return joined.select(
        "row",
        (col("start") + col("from")).alias("start"),
        (col("start") + col("to")).alias("stop"),
    )


@stored_result
def _removals(
    keyed: DataFrame, min_bytes: int, probe: int, segments_per_array: int
) -> DataFrame:
    """Return the ``spans`` to remove for each ``row`` whose ``content`` contains duplicate substrings."""
    schema = ", ".join(
        [
            f"row {get_column_type(keyed, 'row')}",
            *(f"{name} long" for name in _SEGMENT_COLUMNS),
        ]
    )
    with _limit_arrow_batch_size(keyed.sparkSession):
        segments = materialize(
            keyed.mapInArrow(
                partial(_list_segments, min_bytes=min_bytes, probe=probe), schema
            )
        )
    repeated_anchors = (
        segments.groupBy("anchor").agg(F.sum("copies").alias("n")).filter("n > 1")
    )
    candidates = materialize(apply_bloom_filter(segments, repeated_anchors, "anchor"))
    first_occurrence = F.min(struct("row", "start", "stop", "lead")).alias("first")
    distinct_segments = materialize(
        candidates.groupBy(*_SEGMENT_KEY).agg(
            F.sum("copies").alias("n"), first_occurrence
        )
    )
    duplicate_segments = candidates.join(
        distinct_segments.filter("n > 1").select(*_SEGMENT_KEY), list(_SEGMENT_KEY)
    )
    duplicate_ranges = duplicate_segments.select(
        "row", "start", col("reach").alias("stop")
    )
    return merge_spans(
        duplicate_ranges.union(
            _find_repeated_ranges(
                keyed, distinct_segments, min_bytes, probe, segments_per_array
            )
        )
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    segments_per_array: int = SEGMENTS_PER_ARRAY,
) -> DataFrame:
    """Remove duplicate substrings, returning ``doc_id``, ``n_bytes``, ``n_removed``, removed ``spans`` and ``kept``.

    A byte is removed if it is part of a substring of ``min_bytes`` that also occurs elsewhere, in the same
    or another document, including overlapping occurrences. All occurrences are removed, so duplicate rows
    lose their entire text. Substrings never cross document boundaries. Texts shorter than ``min_bytes`` are
    unchanged, and null text is treated as empty. ``kept`` holds the remaining bytes as binary, since a span
    may split a multi-byte character. Duplicate segments are identified by their anchor and a 64-bit digest.
    Long texts are hashed in blocks and held in full only for slicing.
    """
    if min_bytes < 2 * _SYMBOL_BYTES:
        raise ValueError(f"min_bytes must be {2 * _SYMBOL_BYTES} or more.")
    return remove_spans(
        docs,
        _removals(keyed_content(docs), min_bytes, min_bytes // 3, segments_per_array),
    ).select(
        col("row.id").alias("doc_id"),
        length("content").cast("long").alias("n_bytes"),
        covered("spans").alias("n_removed"),
        "spans",
        "kept",
    )
