import hashlib
import json
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from hearthcast.llm import bpe, queries
from tests.llm.support import (
    count_row_occurrences,
    documents,
    replace_words,
    make_edge_case_documents,
    generate_text,
)
from tests.support import read_rows


@pytest.fixture(scope="module")
def definition():
    return bpe.read_tokenizer()


def reference_token_ids(definition, texts):
    return [
        tuple(encoding.ids)
        for encoding in Tokenizer.from_str(definition).encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("chunk_bytes", [8, 64, bpe.CHUNK_BYTES])
def test_token_ids_match_reference_and_round_trip(spark, definition, chunk_bytes):
    rng = random.Random(chunk_bytes)
    fragments = [
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        " ",
        " ",
        "　",
        "\x85",
        "\x1c",
        "'s",
        "'ll",
        "it",
        "123",
        "é",
        "à",
        "你好",
        "🙂",
        "?!",
    ]
    edge_case_texts = [
        "".join(rng.choices([*fragments, "<|endoftext|>", "<|end"], k=300))
        for _ in range(30)
    ]
    texts = [
        *edge_case_texts,
        *(f"x{text[7:]} " for text in edge_case_texts),
        *(replace_words(generate_text(1, 900), n) for n in (5, 400)),
        "ab" * 5000,
        " " * 3000,
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    result_df = bpe.encode_documents(
        documents(spark, rows), definition, chunk_bytes, round_trip=True
    )
    expected = reference_token_ids(definition, [text for _, text in rows])
    assert count_row_occurrences(result_df) == Counter(
        (doc_id, ids, text or "") for (doc_id, text), ids in zip(rows, expected)
    )


def test_duplicate_passage_is_encoded_once(spark):
    passage = generate_text(1, 3000)
    docs_df = documents(
        spark, [(n, f"{generate_text(10 + n, 5 + n)} {passage}") for n in range(5)]
    )
    duplicate_chunks = (
        bpe._shared_chunks(docs_df, 256)
        .selectExpr("first", "stop - start AS size")
        .collect()
    )
    encoded_bytes, reused_bytes = (
        sum(row.size for row in duplicate_chunks if row.first == flag)
        for flag in (True, False)
    )
    assert (
        0.9 * len(passage.encode()) < encoded_bytes <= len(passage.encode()) + 1
        and reused_bytes > 3.8 * encoded_bytes
    )


def test_decodes_arbitrary_token_ids(spark, definition):
    id_lists = [[15496, 995, 50256], [], [127], [447, 247, 10**6], [8582, 25081]]
    result_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, -1]]], "ids array<int>"
    ).select(bpe.decoded("ids", definition))
    assert [row[0] for row in result_df.collect()] == [
        *Tokenizer.from_str(definition).decode_batch(
            id_lists, skip_special_tokens=False
        ),
        "",
        "",
    ]


def test_rejects_tokenizer_with_normalizer(definition, tmp_path):
    (tmp_path / "lower.json").write_text(
        json.dumps(json.loads(definition) | {"normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_tokenizer(str(tmp_path / "lower.json"))


def test_token_digests_hashes_ids_and_text(spark, definition, tiny_tables):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = read_rows(tiny_tables, "documents")
    encoded = zip(rows, reference_token_ids(definition, [row["text"] for row in rows]))
    expected = [
        (
            row["doc_id"],
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(row["text"]),
        )
        for row, ids in encoded
    ]
    assert count_row_occurrences(queries.token_digests(spark, tiny_tables)) == Counter(
        expected
    )
