"""Find duplicate passages regardless of paragraph boundaries, using sliding-window MinHash and edit distance.

Every window of ``min_words`` words has an LSH band of one MinHash value. A passage contains many windows,
which gives the same recall as using several bands, and identical windows always collide. Adjacent windows
with the same band form an excerpt, so there is only about one row per ten words. Collisions are only
candidates: each is verified by aligning the words around both positions and extending the match as far
as possible.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from hearthcast.llm.arrays import (
    chain_hashes,
    to_list_array,
    minimizers,
    mix64,
    offsets,
    rolling_hashes,
    find_run_starts,
    slice_batches,
    values,
)
from hearthcast.llm.rows import apply_bloom_filter, find_duplicate_keys
from hearthcast.storage import materialize

EXCERPT_SCHEMA = "struct<at:int,bucket:long,checksums:binary>"

# Source texts are fetched in blocks of this many words, to avoid shuffling a long text for a short match.
_BLOCK_WORDS = 32
# Collisions between two texts at the same relative offset are aligned together, in segments of up to this many words.
_STRETCH_WORDS = 256
# The bucket hash includes this many words after the minimizer, so a common phrase alone does not cause a collision.
_TRAILING_WORDS = 3
# Consecutive matching words required to extend a match past an edit.
_RESYNC_WORDS = 3
_EDITS_PER_SIDE = 3
_CHECKSUM_BYTES = 4

Words = list[bytes]


class Excerpts(NamedTuple):
    """The minimizer position (``at``), bucket and window count of each excerpt, plus a checksum per window."""

    at: np.ndarray
    buckets: np.ndarray
    n_windows: np.ndarray
    window_checksums: np.ndarray


def band_windows(shingles: np.ndarray, window_size: int) -> Excerpts:
    """Group a text's sliding windows of ``window_size`` shingles into excerpts. Each window belongs to exactly one."""
    hashes = mix64(shingles)
    n_trailing = min(_TRAILING_WORDS, window_size - 1)
    window_minimizers = minimizers(
        hashes[: max(len(hashes) - n_trailing, 0)], window_size - n_trailing
    )
    run_starts = find_run_starts(window_minimizers)
    positions = window_minimizers[run_starts]
    buckets = chain_hashes(hashes[positions], hashes[positions + n_trailing]).view(
        np.int64
    )
    checksums = mix64(rolling_hashes(hashes, window_size)).astype(np.uint32)
    return Excerpts(
        positions.astype(np.int32),
        buckets,
        np.diff(run_starts, append=len(window_minimizers)),
        checksums,
    )


def to_excerpt_array(excerpts_per_doc: list[Excerpts]) -> pa.ListArray:
    """Build an Arrow array with one list of ``EXCERPT_SCHEMA`` structs per document."""
    positions, buckets, n_windows, checksums = map(
        np.concatenate, zip(*excerpts_per_doc)
    )
    byte_offsets = (offsets(n_windows) * _CHECKSUM_BYTES).astype(np.int32)
    packed = pa.Array.from_buffers(
        pa.binary(),
        len(positions),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(checksums)],
    )
    structs = pa.StructArray.from_arrays(
        [positions, buckets, packed], ["at", "bucket", "checksums"]
    )
    return to_list_array(
        structs, offsets([len(excerpts.at) for excerpts in excerpts_per_doc])
    )


def _pair_with_first_occurrence(
    members_df: DataFrame, duplicates_df: DataFrame
) -> DataFrame:
    """Pair each later ``place`` with the ``first`` occurrence of its ``key``. Relies on AQE to split skewed keys."""
    return (
        apply_bloom_filter(members_df, duplicates_df, "key")
        .join(duplicates_df, "key")
        .filter("place != first")
        .select("place", "first")
    )


def collisions(excerpts_df: DataFrame) -> DataFrame:
    """Return candidate pairs of an excerpt's position ``place`` (``row``, ``at``) and an earlier position ``first``.

    Buckets are never expanded into all pairs. An exact duplicate is paired with its first occurrence. Any
    other excerpt is paired with its bucket's first member and, per window, the first member with that checksum.
    """

    def aggregate_occurrences(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.min("place").alias("first"), count("*").alias("n_members")
        )

    def select_duplicates(groups_df: DataFrame) -> DataFrame:
        return groups_df.filter("n_members > 1").select("key", "first")

    positioned_df = excerpts_df.withColumn("place", struct("row", "at"))
    colliding_df = apply_bloom_filter(
        positioned_df, find_duplicate_keys(excerpts_df, "bucket"), "bucket"
    )
    members_df = materialize(
        colliding_df.select(
            "bucket", xxhash64("bucket", "checksums").alias("key"), "place"
        )
    )
    exact_groups_df = materialize(aggregate_occurrences(members_df, "key", "bucket"))

    # Fetch checksums only for buckets whose members differ, which happens at match boundaries.
    variants_df = aggregate_occurrences(
        apply_bloom_filter(
            positioned_df, find_duplicate_keys(exact_groups_df, "bucket"), "bucket"
        ),
        "bucket",
        "checksums",
    )
    starts = sequence(lit(1), F.length("checksums"), lit(_CHECKSUM_BYTES))
    window_keys = transform(
        starts,
        lambda pos: xxhash64("bucket", substring("checksums", pos, _CHECKSUM_BYTES)),
    )
    keyed_df = materialize(variants_df).select(
        col("first").alias("place"),
        explode(array_append(window_keys, col("bucket"))).alias("key"),
    )
    duplicate_windows_df = materialize(
        select_duplicates(aggregate_occurrences(keyed_df, "key"))
    )
    return _pair_with_first_occurrence(
        members_df, select_duplicates(exact_groups_df)
    ).union(_pair_with_first_occurrence(keyed_df, duplicate_windows_df))


def to_alignment_seeds(pairs_df: DataFrame) -> DataFrame:
    """Merge the pairs from ``collisions`` into alignment seeds, returning ``row`` and ``seed``.

    A seed covers words ``at`` through ``last``; adding ``shift`` gives their positions in the ``source`` text.
    """
    shift = col("first.at") - col("place.at")
    shifts_df = pairs_df.select(
        "place.*", xxhash64("first.row").alias("source"), shift.alias("shift")
    )
    by_segment = shifts_df.groupBy(
        "row", "source", "shift", floor(col("at") / _STRETCH_WORDS).alias("stretch")
    )
    segments_df = by_segment.agg(F.min("at").alias("at"), F.max("at").alias("last"))
    # Within one text, allow fewer edits than the distance between the positions, or it could align with itself.
    self_distance = when(xxhash64("row") == col("source"), -col("shift"))
    max_edits = least(lit(_EDITS_PER_SIDE), self_distance - 1).alias("max_edits")
    return segments_df.select(
        "row", struct("at", "last", "source", "shift", max_edits).alias("seed")
    )


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "content"):
        tokenized_texts = (
            content.lower().split() for content in values(batch["content"])
        )
        blocks = [
            list(map(b" ".join, batched(words, _BLOCK_WORDS)))
            for words in tokenized_texts
        ]
        yield pa.record_batch(
            {
                "source": batch["source"],
                "blocks": pa.array(blocks, pa.list_(pa.binary())),
            }
        )


def _can_resync(words: Words, source_words: Words, start: int, max_edits: int) -> bool:
    """Check for a run of shared words close enough to the mismatch at ``start`` to be reached within ``max_edits``."""
    lookahead = slice(start, start + _RESYNC_WORDS * max_edits + 1)
    source_word_set = set(source_words[lookahead])
    run_length = 0
    for word in words[lookahead]:
        run_length = run_length + 1 if word in source_word_set else 0
        if run_length == _RESYNC_WORDS:
            return True
    return False


def match_lengths_by_edits(
    words: Words, source_words: Words, max_edits: int
) -> list[int]:
    """Return how many leading ``words`` match a prefix of ``source_words`` with 0, 1, ... ``max_edits`` edits.

    An edit is a word substitution, insertion or deletion. Only the furthest point on each diagonal of the
    edit distance table is kept (Ukkonen, 1985). If the texts cannot resync after the first mismatch, only
    the zero-edit length is returned.
    """
    if words == source_words:
        return [len(words)]
    frontier, furthest, match_lengths = {0: 0}, 0, []
    for edits in range(max_edits + 1):
        next_frontier: dict[int, int] = {}
        for shift, start in frontier.items():
            stop = start
            limit = min(len(words), len(source_words) - shift)
            while stop < limit and words[stop] == source_words[stop + shift]:
                stop += 1
            if not edits or stop - start >= _RESYNC_WORDS:
                furthest = max(furthest, stop)
            if edits < max_edits:
                for diagonal, next_start in (
                    (shift, stop + 1),
                    (shift - 1, stop + 1),
                    (shift + 1, stop),
                ):
                    next_frontier[diagonal] = max(
                        next_frontier.get(diagonal, 0), next_start
                    )
        match_lengths.append(furthest)
        if not edits and not _can_resync(words, source_words, furthest, max_edits):
            break
        frontier = next_frontier
    return match_lengths


class Aligner(NamedTuple):
    """Seed-and-extend aligner. A match needs at least ``min_words`` words, plus ``words_per_edit`` for each edit."""

    min_words: int
    words_per_edit: int

    @property
    def reach(self) -> int:
        """Number of words aligned on each side of a collision. Longer matches collide again, so work stays linear."""
        return self.min_words + _EDITS_PER_SIDE * self.words_per_edit

    def blocks(self, texts_df: DataFrame, seeds_df: DataFrame) -> DataFrame:
        """Fetch every source ``block`` needed to align the seeds of each ``row``. Expects materialized ``seeds_df``."""
        word_bounds = (col("seed.at") - self.reach, col("seed.last") + self.reach)
        block_bounds = (
            (greatest(pos + col("seed.shift"), lit(0)) / _BLOCK_WORDS).cast("int")
            for pos in word_bounds
        )
        block_numbers = explode(sequence(*block_bounds)).alias("number")
        block_key = struct("source", "number").alias("address")
        required_df = materialize(
            seeds_df.select("row", "seed.source", block_numbers)
            .distinct()
            .select("row", block_key)
        )
        sources_df = texts_df.select(xxhash64("row").alias("source"), "content")
        split_df = apply_bloom_filter(
            sources_df, required_df.select("address.source"), "source"
        ).mapInArrow(_split_into_blocks, "source long, blocks array<binary>")
        blocks_df = split_df.select(
            "source", posexplode("blocks").alias("number", "words")
        ).select(block_key, "words")
        fetched_df = required_df.join(
            materialize(
                apply_bloom_filter(blocks_df, required_df, "address").distinct()
            ),
            "address",
        )
        return fetched_df.select("row", struct("address.*", "words").alias("block"))

    def matches(
        self, words: Words, seeds: Iterable[tuple], blocks: Iterable[tuple]
    ) -> Iterator[tuple[int, int]]:
        """Yield the [start, stop) word range of each verified match in one text, given its seed and block tuples."""
        words_by_block = {
            (source, block_number): block.split()
            for source, block_number, block in blocks
        }
        for first_pos, last_pos, source, shift, max_edits in seeds:
            first_block = max(first_pos + shift - self.reach, 0) // _BLOCK_WORDS
            source_words = []
            for block_number in range(
                first_block, (last_pos + shift + self.reach) // _BLOCK_WORDS + 1
            ):
                source_words += words_by_block.get((source, block_number), ())
            yield from self._along(
                words,
                source_words,
                first_pos,
                last_pos,
                shift - first_block * _BLOCK_WORDS,
                max_edits,
            )

    def _along(
        self,
        words: Words,
        source_words: Words,
        pos: int,
        last_pos: int,
        shift: int,
        max_edits: int,
    ) -> Iterator[tuple[int, int]]:
        """Yield the matches found by extending each run of equal words between ``pos`` and ``last_pos`` both ways."""
        max_extension = self.reach
        anchor_length = min(_RESYNC_WORDS, self.min_words)

        def is_exact_match(start: int, length: int) -> bool:
            return (
                words[start : start + length]
                == source_words[start + shift : start + shift + length]
            )

        def get_reversed_context(tokens: Words, end: int) -> Words:
            return tokens[max(end - max_extension, 0) : end][::-1]

        while pos <= last_pos:
            if is_exact_match(pos, anchor_length):
                end = last_pos if is_exact_match(pos, last_pos - pos) else pos
                while end < last_pos and words[end] == source_words[end + shift]:
                    end += 1
                left_lengths = match_lengths_by_edits(
                    get_reversed_context(words, pos),
                    get_reversed_context(source_words, pos + shift),
                    max_edits,
                )
                right_lengths = match_lengths_by_edits(
                    words[end : end + max_extension],
                    source_words[end + shift : end + shift + max_extension],
                    max_edits,
                )
                for (left_edits, n_left), (right_edits, n_right) in product(
                    enumerate(left_lengths), enumerate(right_lengths)
                ):
                    if (
                        n_left + end - pos + n_right
                        >= self.min_words
                        + (left_edits + right_edits) * self.words_per_edit
                    ):
                        yield pos - n_left, end + n_right
                pos = end
            pos += 1
