"""Byte-level BPE tokenization that encodes duplicate chunks only once.

Content-defined chunking with a rolling hash splits a duplicated passage into the same chunks regardless
of its position. Spark counts the chunks, encodes each duplicate once and joins its tokens back to the
documents. A chunk boundary may fall inside a word, so words that span a boundary are then re-encoded.
"""

import json
import os
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    make_valid_utf8,
    struct,
)
from tokenizers import Tokenizer
from xxhash import xxh3_128_digest

from hearthcast.llm.arrays import (
    SLICE_BYTES,
    byte_hashes,
    to_list_array,
    offsets,
    rolling_hashes,
    slice_batches,
    values,
)
from hearthcast.llm.rows import (
    bloom_left_join,
    apply_bloom_filter,
    row_key,
    get_column_type,
)
from hearthcast.llm.spans import read_spans
from hearthcast.storage import materialize, stored_result

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
CHUNK_BYTES = 1024

_HASH_WINDOW_BYTES = 16
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_BYTES = 64
_WORDS_PER_BATCH = 512
_UTF8_WHITESPACE = [
    character.encode() for character in map(chr, range(0x3001)) if character.isspace()
]


def read_tokenizer(path: str | None = None) -> str:
    """Read a local ``tokenizers`` JSON definition, by default ``DEFAULT_TOKENIZER_FILE`` in $TOKENIZER_DIR.

    It must be a byte-level BPE that does not modify its input, or re-encoding chunk boundaries would not be exact.
    """
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    ).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and model["type"] == "BPE"
    )
    modifies_input = (
        config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or model.get("dropout")
    )
    consumes_whitespace = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or token["content"].split() != [token["content"]]
        for token in added_tokens
    )
    if not is_byte_level or modifies_input or consumes_whitespace:
        raise ValueError(
            "Need a byte-level BPE without normalizer, prefix space, dropout or tokens that take white space."
        )
    return definition


def find_word_boundaries(content: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return ``text_offsets`` plus the offset of every space or line feed not preceded by whitespace.

    The pre-tokenizer never matches or looks across these boundaries, so each side encodes independently.
    """
    data = np.frombuffer(b"\0\0\0" + content, np.uint8)
    candidates = np.flatnonzero((data[3:] == 0x20) | (data[3:] == 0x0A))
    preceding_bytes = sum(
        data[candidates + i].astype(np.int32) << 8 * (2 - i) for i in range(3)
    )
    follows_whitespace = np.zeros(len(candidates), bool)
    for size in (1, 2, 3):
        whitespace_codes = [
            int.from_bytes(space) for space in _UTF8_WHITESPACE if len(space) == size
        ]
        follows_whitespace |= np.isin(
            preceding_bytes & (1 << 8 * size) - 1, whitespace_codes
        )
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[candidates[~follows_whitespace]] = is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _to_binary_array(content, byte_offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(),
        len(byte_offsets) - 1,
        [None, pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(content)],
    )


class CachedTokenizer:
    """Per-task tokenizer with a bounded word cache, since most words repeat."""

    def __init__(self, definition: str):
        self._definition = definition
        self._known: dict[bytes, bytes] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Raw bytes of each token, indexed by token id.

        A byte-level vocabulary maps printable Latin-1 bytes to themselves and the rest to U+0100 onward.
        """
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
        ]
        codepoint_to_byte = {
            0x100 + i: byte
            for i, byte in enumerate(sorted(set(range(256)) - set(printable)))
        }
        base_vocab = self._tokenizer.get_vocab(with_added_tokens=False)
        bytes_by_id = {
            token_id: token.translate(codepoint_to_byte).encode("latin-1")
            for token, token_id in base_vocab.items()
        }
        bytes_by_id |= {
            token_id: token.content.encode()
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        return pa.array(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 1)
            ],
            pa.binary(),
        )

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        return pc.binary_length(self._token_bytes).to_numpy()

    def positions(self, ids: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each token, followed by the end offset of the last one."""
        return offsets(self._token_sizes[ids])

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text independently and return the concatenated token ids and each text's offset into them."""
        content = b"".join(texts)
        text_offsets = offsets([len(text) for text in texts])
        words = _to_binary_array(
            content, find_word_boundaries(content, text_offsets)
        ).dictionary_encode()
        packed = self._encode_words(words.dictionary.to_pylist())
        ids_by_word = to_list_array(
            np.frombuffer(b"".join(packed), np.int32),
            offsets([len(buf) // 4 for buf in packed]),
        )
        ids = ids_by_word.take(words.indices).flatten().to_numpy()
        return ids, np.searchsorted(self.positions(ids), text_offsets)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Return each word's token ids as packed int32 bytes.

        Cache misses are batched as pre-tokenized input, so tokens never merge across words.
        """
        packed = list(map(self._known.get, words))
        for miss_indices in batched(
            [i for i, ids in enumerate(packed) if ids is None], _WORDS_PER_BATCH
        ):
            uncached_words = [words[i] for i in miss_indices]
            (encoding,) = self._tokenizer.encode_batch_fast(
                [[word.decode() for word in uncached_words]],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids = np.array(encoding.ids, np.int32)
            id_offsets = np.searchsorted(
                self.positions(ids), offsets([len(word) for word in uncached_words])
            ).tolist()
            for i, word, (start, stop) in zip(
                miss_indices, uncached_words, pairwise(id_offsets)
            ):
                packed[i] = ids[start:stop].tobytes()
                if (
                    len(self._known) < _MAX_CACHED_WORDS
                    and len(word) <= _MAX_CACHED_WORD_BYTES
                ):
                    self._known[word] = packed[i]
        return packed

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode token id lists to text, skipping unknown and null ids and replacing invalid UTF-8 with U+FFFD."""
        id_offsets = offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._token_bytes.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._token_bytes)))
        ).fill_null(b"")
        joined = pc.binary_join(to_list_array(tokens, id_offsets), pa.scalar(b""))
        return pa.array(
            [text.decode(errors="replace") for text in values(joined)], pa.string()
        )


def find_chunk_boundaries(content: bytes, chunk_bytes: int) -> list[int]:
    """Return content-defined chunk boundaries, including 0 and the end offset.

    Interior boundaries never split a character and are at least an eighth of ``chunk_bytes`` apart.
    """
    candidate_arrays = [np.zeros(1, np.int64)]
    for start in range(0, len(content) - _HASH_WINDOW_BYTES, SLICE_BYTES):
        hashes = rolling_hashes(
            byte_hashes(content[start : start + SLICE_BYTES + _HASH_WINDOW_BYTES - 1]),
            _HASH_WINDOW_BYTES,
        )
        candidate_arrays.append(start + np.flatnonzero(hashes < 2**64 // chunk_bytes))
    candidates = np.concatenate(candidate_arrays)
    boundaries = candidates[1:][np.diff(candidates) > chunk_bytes // 8].tolist()
    return (
        [0, *(pos for pos in boundaries if content[pos] & 0xC0 != 0x80), len(content)]
        if content
        else [0]
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "content"):
        chunks = [
            (row_index, start, stop, xxh3_128_digest(content[start:stop]))
            for row_index, content in enumerate(values(batch["content"]))
            for start, stop in pairwise(find_chunk_boundaries(content, chunk_bytes))
        ]
        if chunks:
            row_indices, starts, stops, digests = map(pa.array, zip(*chunks))
            yield pa.record_batch(
                {
                    "row": batch["row"].take(row_indices),
                    "start": starts,
                    "stop": stops,
                    "chunk": digests,
                }
            )


def _encode_chunks(
    batches: Iterator[pa.RecordBatch], definition: str
) -> Iterator[pa.RecordBatch]:
    tokenizer = CachedTokenizer(definition)
    for batch in slice_batches(batches, "content"):
        yield pa.record_batch(
            {
                "chunk": batch["chunk"],
                "ids": to_list_array(*tokenizer.encode(batch["content"].to_pylist())),
            }
        )


def _reencode_chunk_boundaries(
    tokenizer: CachedTokenizer,
    content: bytes,
    text_offsets: np.ndarray,
    chunk_boundaries: np.ndarray,
    ids: np.ndarray,
) -> np.ndarray:
    """Correct per-chunk token ``ids`` to match encoding each text delimited by ``text_offsets`` in one piece.

    Each chunk boundary is expanded to the nearest word boundary on both sides. Per-chunk and full-text
    tokenization are guaranteed to agree outside these spans, so re-encoding them gives an exact match.
    Chunk boundaries that are already word boundaries are skipped.
    """
    word_boundaries = find_word_boundaries(content, text_offsets)
    word_indices = np.searchsorted(word_boundaries, chunk_boundaries, "right") - 1
    word_indices = np.unique(
        word_indices[word_boundaries[word_indices] != chunk_boundaries]
    )
    starts = word_boundaries[word_indices]
    stops = word_boundaries[word_indices + 1]
    reencoded_ids, id_offsets = tokenizer.encode(
        [content[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())]
    )
    positions = tokenizer.positions(ids)
    unchanged_starts = np.r_[0, np.searchsorted(positions, stops)]
    unchanged_stops = np.r_[np.searchsorted(positions, starts), len(ids)]
    segments = [ids[: unchanged_stops[0]]]
    for i in range(len(word_indices)):
        segments += [
            reencoded_ids[id_offsets[i] : id_offsets[i + 1]],
            ids[unchanged_starts[i + 1] : unchanged_stops[i + 1]],
        ]
    return np.concatenate(segments)


def _encode_texts(
    tokenizer: CachedTokenizer, texts: list[bytes], shared_chunks: pa.ListArray
) -> pa.ListArray:
    """Encode texts by reusing shared chunk tokens, encoding the gaps and re-encoding the chunk boundaries."""
    text_offsets = offsets([len(text) for text in texts])
    content = b"".join(texts)
    chunks = shared_chunks.flatten()
    base_offsets = np.repeat(
        text_offsets[:-1], shared_chunks.value_lengths().fill_null(0).to_numpy()
    )
    starts, stops = (
        base_offsets + chunks.field(name).to_numpy() for name in ("start", "stop")
    )
    ids_by_start = {
        start: tokens.values.to_numpy()
        for start, tokens in zip(starts.tolist(), chunks.field("ids"))
    }
    chunk_boundaries = np.unique(np.concatenate([text_offsets, starts, stops]))
    gaps = [
        (start, stop)
        for start, stop in pairwise(chunk_boundaries.tolist())
        if start not in ids_by_start
    ]
    gap_ids, id_offsets = tokenizer.encode(
        [content[start:stop] for start, stop in gaps]
    )
    ids_by_start |= {
        start: gap_ids[id_start:id_stop]
        for (start, _), (id_start, id_stop) in zip(gaps, pairwise(id_offsets))
    }
    concatenated_ids = np.concatenate(
        [
            np.empty(0, np.int32),
            *(ids_by_start[start] for start in sorted(ids_by_start)),
        ]
    )
    ids = _reencode_chunk_boundaries(
        tokenizer, content, text_offsets, chunk_boundaries, concatenated_ids
    )
    return to_list_array(ids, np.searchsorted(tokenizer.positions(ids), text_offsets))


def _encode_document_batches(
    batches: Iterator[pa.RecordBatch], definition: str, round_trip: bool
) -> Iterator[pa.RecordBatch]:
    tokenizer = CachedTokenizer(definition)
    for batch in slice_batches(batches, "content"):
        ids = _encode_texts(tokenizer, batch["content"].to_pylist(), batch["shared"])
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": ids}
            | ({"decoded": tokenizer.decode(ids)} if round_trip else {})
        )


@stored_result
def _shared_chunks(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return every occurrence of each duplicate chunk, with ``first`` flagging the one to encode."""
    keyed_docs = docs.select(
        row_key().alias("row"), col("text").cast("binary").alias("content")
    )
    schema = (
        f"row {get_column_type(keyed_docs, 'row')}, start long, stop long, chunk binary"
    )
    chunks = materialize(
        keyed_docs.mapInArrow(partial(_chunk_batches, chunk_bytes=chunk_bytes), schema)
    )
    location = struct("row", "start")
    duplicates = materialize(
        chunks.groupBy("chunk")
        .agg(F.min(location).alias("least"), count("*").alias("n"))
        .filter("n > 1")
    )
    occurrences = (
        apply_bloom_filter(chunks, duplicates, "chunk")
        .distinct()
        .join(duplicates, "chunk")
    )
    return occurrences.select(
        "row", "start", "stop", "chunk", (location == col("least")).alias("first")
    )


def encode_documents(
    docs: DataFrame,
    definition: str,
    chunk_bytes: int = CHUNK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Return each document's ``doc_id`` and token ``ids``, identical to tokenizing the full text directly.

    ``definition`` comes from ``read_tokenizer``. No tokens are added and no truncation or padding is
    applied. Special token strings in the text are encoded as those tokens. Null or empty text produces
    no ids, and invalid UTF-8 is replaced with U+FFFD. ``round_trip`` adds a ``decoded`` text column.

    Only documents containing a duplicate chunk are shuffled. Duplicate rows get identical ids. Very
    long texts are encoded in full, using arrays roughly ten times the size of the text.
    """
    docs = docs.select(
        "doc_id", make_valid_utf8(coalesce("text", lit(""))).alias("text")
    )
    occurrences = _shared_chunks(docs, chunk_bytes)
    distinct_chunks = read_spans(
        docs, occurrences.filter("first").drop("first")
    ).select("chunk", "content")
    encoded_chunks = materialize(
        distinct_chunks.mapInArrow(
            partial(_encode_chunks, definition=definition),
            "chunk binary, ids array<int>",
        )
    )
    shared_chunks = (
        occurrences.join(encoded_chunks, "chunk")
        .groupBy("row")
        .agg(collect_list(struct("start", "stop", "ids")).alias("shared"))
    )
    keyed_docs = docs.select(
        row_key().alias("row"), "doc_id", col("text").cast("binary").alias("content")
    )
    schema = f"doc_id {get_column_type(docs, 'doc_id')}, ids array<int>" + (
        ", decoded string" if round_trip else ""
    )
    encode_batches = partial(
        _encode_document_batches, definition=definition, round_trip=round_trip
    )
    return (
        bloom_left_join(keyed_docs, shared_chunks, "row", keys=occurrences)
        .drop("row")
        .mapInArrow(encode_batches, schema)
    )


def decoded(ids: Column | str, definition: str) -> Column:
    """Decode an array of token ids to text, including special tokens. A null array decodes to an empty string."""

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(CachedTokenizer(definition).decode, batches)

    return decode(ids)
