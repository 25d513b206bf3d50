"""A text of tens of megabytes is processed whole. It is made up for the test."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from hearthcast.llm import divergence, queries, queries_sql, tokens
from tests.llm.support import count_row_occurrences, generate_text
from tests.support import assert_matches_sql

BLOCK = generate_text(1, 5000).replace(". ", ".\n") + "\n"
TIMES = 700


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("long")
    columns = {
        "doc_id": [1],
        "text": [BLOCK * TIMES],
        "lang": ["en"],
        "source": ["long"],
    }
    pq.write_table(pa.table(columns), corpus_dir / "documents.parquet")
    assert len(columns["text"][0]) > 20_000_000
    return str(corpus_dir)


def test_long_document_infill_matches_sql(spark, corpus):
    assert_matches_sql(
        queries.infill_examples(spark, corpus), queries_sql.INFILL_EXAMPLES, corpus
    )


def test_long_document_packing_preserves_token_count(spark, corpus):
    block_encoding = Tokenizer.from_str(
        tokens.read_tokenizer_definition("word_bpe_49k.json")
    ).encode(BLOCK, add_special_tokens=False)
    assert (
        queries.packed_pieces(spark, corpus).agg(F.sum("length")).first()[0]
        == len(block_encoding.ids) * TIMES + 1
    )


def test_long_document_term_frequencies_match_split_document(spark, corpus):
    long_doc_df = spark.read.parquet(f"{corpus}/documents.parquet")
    blocks_df = spark.range(TIMES).select("id", lit(BLOCK), lit("en"), lit("parts"))
    audit_df = divergence.audit_sources(long_doc_df.union(blocks_df))
    assert (
        count_row_occurrences(audit_df.filter("part = 'pair'"), "value") == {(0,): 2}
        and audit_df.filter("part = 'term'").count() == 20
    )
