from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

import corpus_pipeline
from hearthcast.llm import bpe, queries
from hearthcast.storage import materialize, get_shared_root
from tests.llm.support import CONFLICTING_COLUMN_NAMES, make_edge_case_documents
from tests.support import read_rows, collect_rows, write_rows

JOBS = [
    queries.simhash_groups,
    queries.personal_data,
    queries.benchmark_overlap,
    queries.quality_scores,
    queries.repeated_passages,
    queries.repeated_bytes,
    queries.languages,
    queries.token_digests,
    queries.embedding_groups,
    queries.packed_pieces,
    queries.infill_examples,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_produce_empty_result(spark, tiny_tables, tmp_path, job):
    for table in ("documents", "labels", "benchmark", "embeddings"):
        write_rows(tmp_path, table, [], like=tiny_tables)
    assert job(spark, str(tmp_path)).collect() == []


def test_each_stage_removes_targeted_content_and_keeps_clean_documents(
    spark, tables, tmp_path
):
    rows = read_rows(tables, "documents")
    labels = read_rows(tables, "labels")
    high_quality_texts = [
        rows[label["doc_id"]]["text"] for label in labels if label["quality"]
    ]
    text_a, text_b, text_c, text_d = (
        " ".join(text.split(" ")[::-1])
        for text in [text for text in high_quality_texts if len(text) > 3000][:4]
    )
    # Injected test cases: corrupted text, a duplicate, a benchmark passage and a synthetic email address.
    injected_docs = {
        5000: text_a,
        5001: text_a.replace(" ", "%%% "),
        5002: text_a + " ",
        5003: f"{text_b} {read_rows(tables, 'benchmark')[0]['text']}",
        5004: f"{text_c} jo@example.com {text_d}",
    }
    extra_rows = [*injected_docs.items(), *make_edge_case_documents()]
    write_rows(
        tmp_path,
        "documents",
        rows + [{"doc_id": doc_id, "text": text} for doc_id, text in extra_rows],
        like=tables,
    )
    docs_df = spark.read.parquet(str(tmp_path / "documents.parquet")).select(
        "*", *(lit(1).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
    retained_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, tables))
        assert output_df.dtypes == docs_df.dtypes
        docs_df = output_df
        retained_by_stage.append(
            {
                row["doc_id"]: row
                for row in collect_rows(
                    docs_df.filter(col("doc_id").isin(list(injected_docs)))
                )
            }
        )
    assert [sorted(doc_ids) for doc_ids in retained_by_stage] == [
        [5000, 5002, 5003, 5004],
        [5000, 5003, 5004],
        [5000, 5004],
        [5000, 5004],
    ]
    redacted = retained_by_stage[-1][5004]
    assert (
        "<EMAIL>" in redacted["text"]
        and "@" not in redacted["text"]
        and redacted["n_chars"] == len(redacted["text"])
    )
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, tables)
    token_ids = encoded_df.filter("doc_id = 5004").first().ids
    assert (
        encoded_df.count() == docs_df.count()
        and Tokenizer.from_str(bpe.read_tokenizer()).decode(token_ids)
        == redacted["text"]
    )


def test_run_leaves_only_final_output_in_shared_storage(spark, tiny_tables):
    def list_shared_dirs():
        return set(
            Path(get_shared_root(spark).removeprefix("file:")).glob("hearthcast/*/*")
        )

    dirs_before = list_shared_dirs()
    result_df = corpus_pipeline.run(spark, tiny_tables)
    assert (
        100 < result_df.filter("n_tokens = size(ids)").count() < 200
        and len(list_shared_dirs() - dirs_before) == 1
    )
