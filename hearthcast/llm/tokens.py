"""Token ids of whole texts from any ``tokenizers`` file, cut into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from string import ascii_letters, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from hearthcast.llm.arrays import (
    flatten_bytes,
    to_list_array,
    offsets,
    slice_batches,
    split_words,
)
from hearthcast.llm.rows import get_column_type

# Ids are stored as trainers read them: little-endian, unsigned, 32 bits each.
ID_TYPE = np.dtype("<u4")

# The pre-tokens of a word-level BPE: contractions, runs of letters, single digits and runs of other signs.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_PUNCTUATION = ",.;:!?"
_CACHE_BYTES = 48 << 20
_WORDS_PER_BATCH = 512


def read_tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The ``tokenizers`` JSON file ``name`` in a folder of this machine; by default that is $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _character_mask(data: bytes, characters: str) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(chr(byte) in characters for byte in range(256))), bool
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID_TYPE
    )


class TextEncoder:
    """One task's tokenizer."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts laid end to end, and the bounds of each text among them."""
        ids = [_encode_text(self.tokenizer, text) for text in texts.to_pylist()]
        return np.concatenate(ids), offsets([len(own) for own in ids])


class WordEncoder(TextEncoder):
    """The same for a word-level BPE, several times faster: a bounded cache holds the ids of each word.

    No pre-token of such a tokenizer crosses white space, or goes on from a letter to a punctuation mark.
    """

    @staticmethod
    def suits(definition: str) -> bool:
        parsed = json.loads(definition)
        model = parsed["model"]
        added = parsed["added_tokens"]
        return (
            (parsed["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (parsed["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
            and bool(model.get("end_of_word_suffix"))
            and not model.get("dropout")
            and not any(
                one["single_word"]
                or set(one["content"]) & set(whitespace + _PUNCTUATION)
                for one in added
            )
        )

    def __init__(self, definition: str):
        super().__init__(definition)
        self._forget()
        self._merges_only = Tokenizer(self.tokenizer.model)
        self._merges_only.pre_tokenizer = WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        suffix = self.tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [number for token, number in vocabulary.items() if token.endswith(suffix)]
        ] = True

    def _forget(self) -> None:
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = to_list_array(np.empty(0, ID_TYPE), [0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = flatten_bytes(texts)
        raw = data.tobytes()
        stops = np.flatnonzero(_character_mask(raw, _PUNCTUATION)[2:]) + 2
        before, last = data[stops - 2], data[stops - 1]
        # In UTF-8 the small letters of Latin-1 are C3 9F to C3 BF, but for the division sign.
        after_letter = _character_mask(last.tobytes(), ascii_letters) | (
            (before == 0xC3) & (last >= 0x9F) & (last != 0xB7)
        )
        words, word_bounds = split_words(
            data, bounds, _character_mask(raw, whitespace), stops[after_letter]
        )
        places = self._look_up(words.dictionary.view(pa.large_string()))
        by_word = self._known_ids.take(places).take(words.indices)
        return by_word.flatten().to_numpy(), by_word.offsets.to_numpy()[
            word_bounds
        ].astype(np.int64)

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """The place of each word in the cache, to which the new ones are added."""
        if self._known_words.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            self._forget()
        places = pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        is_letters = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        is_ascii = pc.ascii_is_alpha(words).to_numpy(zero_copy_only=False)
        known_words = [self._known_words]
        known_ids = [self._known_ids]
        n_known = len(self._known_words)
        for is_own, encode in (
            (is_ascii, self._encode_ascii_letters),
            (is_letters & ~is_ascii, self._encode_letters),
            (~is_letters, self._encode_any),
        ):
            new = np.flatnonzero(is_own & (places < 0))
            places[new], n_known = n_known + np.arange(len(new)), n_known + len(new)
            for start in range(0, len(new), _WORDS_PER_BATCH):
                known_words.append(words.take(new[start : start + _WORDS_PER_BATCH]))
                known_ids.append(
                    encode(known_words[-1].to_numpy(zero_copy_only=False).tolist())
                )
        self._known_words, self._known_ids = pa.concat_arrays(
            known_words
        ), pa.concat_arrays(known_ids)
        return places

    def _by_pre_token(self, tokenizer: Tokenizer, text: str) -> pa.ListArray:
        ids = _encode_text(tokenizer, text)
        return to_list_array(
            ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        )

    def _encode_ascii_letters(self, words: list[str]) -> pa.ListArray:
        """Such a word is a single pre-token: itself in lower case."""
        return self._by_pre_token(self._merges_only, " ".join(words).lower())

    def _encode_letters(self, words: list[str]) -> pa.ListArray:
        """Such a word has one pre-token at least, and hardly ever more."""
        ids = self._by_pre_token(self.tokenizer, " ".join(words))
        return ids if len(ids) == len(words) else self._encode_any(words)

    def _encode_any(self, words: list[str]) -> pa.ListArray:
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        bounds = np.searchsorted(
            np.array(encoding.word_ids, np.int64), np.arange(len(words) + 1)
        )
        return to_list_array(np.array(encoding.ids, ID_TYPE), bounds)


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch],
    kind: type[TextEncoder],
    definition: str,
    max_tokens: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in slice_batches(batches, "text", times=3):
        encoder = encoder or kind(definition)
        ids, bounds = encoder.encode(batch["text"])
        ids = np.insert(ids, bounds[1:], end_id)
        lengths = np.diff(bounds) + 1
        n_pieces = -(-lengths // max_tokens)
        document = np.repeat(np.arange(len(batch)), n_pieces)
        piece = np.arange(len(document)) - offsets(n_pieces)[document]
        length = np.minimum(lengths[document] - piece * max_tokens, max_tokens)
        buffers = [
            None,
            pa.py_buffer((offsets(length) * ID_TYPE.itemsize).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(document),
                "piece": piece.astype(np.int32),
                "start": piece * max_tokens,
                "length": length,
                "ids": pa.Array.from_buffers(pa.binary(), len(piece), buffers),
            }
        )


def tokenize_into_pieces(
    docs: DataFrame, definition: str, max_tokens: int, end_id: int
) -> DataFrame:
    """``doc_id``, ``piece`` (from 0), ``start``, ``length`` and packed ``ids`` of each piece of each document.

    A document is its text's ids, without special tokens added, and then ``end_id``. Only one of over
    ``max_tokens`` is cut, into pieces of that length and a rest. A null or empty text is one piece of
    ``end_id`` alone, and bytes that are no UTF-8 count as U+FFFD. Null ids and repeated rows give pieces like
    any others; other columns are ignored. A very long text takes arrays of about ten times its size.
    Nothing is shuffled.
    """
    kind = WordEncoder if WordEncoder.suits(definition) else TextEncoder
    texts = docs.select(
        "doc_id", make_valid_utf8(coalesce("text", lit(""))).alias("text")
    )
    cut = partial(
        _tokenize_and_split,
        kind=kind,
        definition=definition,
        max_tokens=max_tokens,
        end_id=end_id,
    )
    return texts.mapInArrow(
        cut,
        f"doc_id {get_column_type(texts, 'doc_id')}, piece int, start long, length long, ids binary",
    )
