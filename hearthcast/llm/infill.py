"""Fill-in-the-middle (FIM) examples: a text's middle lines are moved to the end, delimited by sentinel tokens.

The formats follow Bavarian et al., "Efficient training of language models to fill in the middle"
(2022). Texts are split by content-defined chunking with a rolling hash, so a shared passage produces
the same chunks at any position. Each task caches the line-end offsets of its chunks. A document's split
points are located by taking prefix sums of the per-chunk counts, then indexing into the chunk containing each one.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    sha2,
    split_part,
    substring,
    when,
)
from xxhash import xxh3_64_intdigest

from hearthcast.llm.arrays import SLICE_BYTES, byte_hashes, rolling_hashes, values
from hearthcast.llm.rows import content

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

CHUNK_BYTES = 512
CACHE_BYTES = 32 << 20

_HASH_WINDOW_BYTES = 8
_ENTRY_BYTES, _LINE_BYTES = 400, 80
_SPLIT_FIELDS = ("n", "prefix_bytes", "prefix_chars", "head_bytes", "head_chars")


class ChunkSummary(NamedTuple):
    """A chunk, its character count, and the byte and character offsets just after each newline."""

    chunk: bytes
    n_chars: int
    byte_ends: list[int]
    char_ends: list[int]


_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def _summarize_chunk(chunk: bytes) -> ChunkSummary:
    """Compute a chunk's character count and line-end offsets.

    Characters are counted by their UTF-8 leading byte, so a chunk boundary may fall inside a character.
    """
    leading_bytes = chunk.translate(None, _CONTINUATION_BYTES)
    byte_ends, char_ends = (
        [*accumulate(len(line) + 1 for line in data.split(b"\n")[:-1])]
        for data in (chunk, leading_bytes)
    )
    return ChunkSummary(chunk, len(leading_bytes), byte_ends, char_ends)


class ChunkSummaryCache:
    """A cache of chunk summaries, limited to about ``max_bytes``. Hits are verified by comparing content."""

    def __init__(self, chunk_bytes: int = CHUNK_BYTES, max_bytes: int = CACHE_BYTES):
        self.chunk_bytes = chunk_bytes
        self.max_bytes = max_bytes
        self._known: dict[int, ChunkSummary] = {}
        self._held_bytes = 0

    def _chunk_ends(self, text: bytes) -> Iterator[int]:
        """Yield chunk end offsets where the rolling hash is below a threshold.

        Every chunk except the last is at least a quarter of ``chunk_bytes``.
        """
        last_end = 0
        for block_start in range(0, len(text), SLICE_BYTES):
            hashes = rolling_hashes(
                byte_hashes(
                    text[
                        block_start : block_start + SLICE_BYTES + _HASH_WINDOW_BYTES - 1
                    ]
                ),
                _HASH_WINDOW_BYTES,
            )
            for end in (
                np.flatnonzero(hashes <= (2**64 - 1) // self.chunk_bytes)
                + block_start
                + _HASH_WINDOW_BYTES
            ).tolist():
                if end - last_end >= self.chunk_bytes // 4 and end < len(text):
                    yield (last_end := end)
        yield len(text)

    def _summary(self, chunk: bytes) -> ChunkSummary:
        digest = xxh3_64_intdigest(chunk)
        summary = self._known.get(digest)
        if summary is None or summary.chunk != chunk:
            summary = self._known[digest] = _summarize_chunk(chunk)
            self._held_bytes += (
                _ENTRY_BYTES + len(chunk) + _LINE_BYTES * len(summary.byte_ends)
            )
            if self._held_bytes > self.max_bytes:
                self._known, self._held_bytes = {}, 0
        return summary

    def summaries(self, text: bytes) -> list[ChunkSummary]:
        return [
            self._summary(text[start:stop])
            for start, stop in pairwise([0, *self._chunk_ends(text)])
        ]


def find_split_offsets(
    summaries: list[ChunkSummary], draws: list[int]
) -> tuple[int, ...]:
    """Return the line count n, then the byte and character offsets of both split points.

    Each split point falls after ``draw % (n + 1)`` lines.
    """
    line_offsets = [
        *accumulate((len(summary.byte_ends) for summary in summaries), initial=0)
    ]
    byte_offsets = [
        *accumulate((len(summary.chunk) for summary in summaries), initial=0)
    ]
    char_offsets = [*accumulate((summary.n_chars for summary in summaries), initial=0)]
    n = line_offsets[-1] + (summaries[-1].chunk[-1:] not in (b"", b"\n"))

    def find_line_end(n_lines: int) -> tuple[int, int]:
        if n_lines == 0:
            return 0, 0
        if n_lines > line_offsets[-1]:
            return byte_offsets[-1], char_offsets[-1]
        index = bisect_left(line_offsets, n_lines) - 1
        line_in_chunk = n_lines - line_offsets[index] - 1
        return (
            byte_offsets[index] + summaries[index].byte_ends[line_in_chunk],
            char_offsets[index] + summaries[index].char_ends[line_in_chunk],
        )

    first, second = sorted(draw % (n + 1) for draw in draws)
    return n, *find_line_end(first), *find_line_end(second)


def _split_offsets_column(
    text: str, first_draw: Column, second_draw: Column, chunk_bytes: int
) -> Column:
    @arrow_udf(f"struct<{', '.join(f'{name}: long' for name in _SPLIT_FIELDS)}>")
    def compute_split_offsets(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cache = ChunkSummaryCache(chunk_bytes)
        for columns in batches:
            splits = [
                find_split_offsets(cache.summaries(text_bytes), draws)
                for text_bytes, *draws in zip(*map(values, columns))
            ]
            fields = np.array(splits, np.int64).reshape(-1, len(_SPLIT_FIELDS)).T.copy()
            yield pa.StructArray.from_arrays(list(fields), _SPLIT_FIELDS)

    return compute_split_offsets(text, first_draw, second_draw)


def fill_in_middle(
    docs: DataFrame,
    seed: int = 7,
    percent: int = 100,
    suffix_first_percent: int = 50,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert documents to fill-in-the-middle examples.

    Returns ``doc_id``, the line count ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    The format and two split points on line boundaries are derived from the SHA-256 of ``<seed>:<doc_id>``. Of the
    ``percent`` of documents that are transformed, ``suffix_first_percent`` use the ``spm`` format and the rest
    ``psm``. The others are ``plain``: the output is the original text, and both sizes are null. Texts that
    are empty, null or contain a sentinel are always ``plain``. Equal split points give an empty middle.

    A null id is hashed as an empty string, and duplicate rows give identical results. Other columns are ignored,
    and empty input gives an empty result. A very long text is hashed in blocks and takes a few times its size
    in memory. No shuffle is performed, as summarizing a chunk is cheaper than transferring it.
    """
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    draws = [
        conv(substring("digest", 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    ]
    with_splits = docs.select(
        "doc_id", content().alias("content"), digest.alias("digest")
    ).withColumn(
        "cuts", _split_offsets_column("content", draws[0], draws[1], chunk_bytes)
    )
    text = col("content").cast("string")
    has_sentinel = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        when((text == "") | has_sentinel | (draws[2] % 100 >= percent), "plain")
        .when(draws[3] % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    split_offsets = [
        col(name).cast("int") for name in ("cuts.prefix_bytes", "cuts.head_bytes")
    ]
    bounds = [lit(0), *split_offsets, length("content")]
    prefix, middle, suffix = (
        concat(
            lit(sentinel), substring("content", start + 1, stop - start).cast("string")
        )
        for sentinel, (start, stop) in zip((PREFIX, MIDDLE, SUFFIX), pairwise(bounds))
    )
    output = (
        when(col("form") == "psm", concat(prefix, suffix, middle))
        .when(col("form") == "spm", concat(suffix, prefix, middle))
        .otherwise(text)
    )
    is_transformed = col("form") != "plain"
    return with_splits.withColumn("form", form).select(
        "doc_id",
        "cuts.n",
        "form",
        when(is_transformed, col("cuts.prefix_chars")).alias("prefix_chars"),
        when(is_transformed, col("cuts.head_chars") - col("cuts.prefix_chars")).alias(
            "middle_chars"
        ),
        output.alias("output"),
    )


def restore_original_text(output: str = "output", form: str = "form") -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` columns."""

    def extract_between(start_token: str, end_token: str) -> Column:
        return split_part(
            split_part(output, lit(start_token), lit(2)), lit(end_token), lit(1)
        )

    middle = split_part(output, lit(MIDDLE), lit(2))
    return (
        when(
            col(form) == "psm",
            concat(
                extract_between(PREFIX, SUFFIX), middle, extract_between(SUFFIX, MIDDLE)
            ),
        )
        .when(
            col(form) == "spm",
            concat(
                extract_between(PREFIX, MIDDLE), middle, extract_between(SUFFIX, PREFIX)
            ),
        )
        .otherwise(col(output))
    )
