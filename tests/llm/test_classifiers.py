import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit, when

from hearthcast.llm import language, quality, queries
from hearthcast.llm.boosting import fit_boosted_trees
from tests.llm.support import (
    count_row_occurrences,
    documents,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
)
from tests.support import read_rows, collect_rows, write_rows


def fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_boosting_learns_xor_and_matches_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(3000, 4)).round(1)
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > -0.5)).astype(float)
    model = fit_boosted_trees(features[:2000], labels[:2000], trees=30)
    assert np.mean((model.probability(features[2000:]) > 0.5) == labels[2000:]) > 0.98

    def traverse(row, tree, node=0):
        if node >= model.feature.shape[1]:
            return model.leaf[tree, node - model.feature.shape[1]]
        return traverse(
            row,
            tree,
            2 * node
            + 1
            + (row[model.feature[tree, node]] > model.threshold[tree, node]),
        )

    margins = np.array(
        [
            model.bias + sum(traverse(row, tree) for tree in range(30))
            for row in features[:50]
        ]
    )
    assert model.probability(features[:50]) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_predicts_held_out_quality_without_label_leakage(spark, tables, tmp_path):
    scored_by_id = {
        row["doc_id"]: row
        for row in collect_rows(queries.quality_scores(spark, tables))
    }
    labels = read_rows(tables, "labels")
    assert all(
        row["held_out"] == (fold(doc_id, 5) == 0)
        and row["predicted"] == (row["score"] >= 0.3)
        for doc_id, row in scored_by_id.items()
    )
    assert (
        np.mean(
            [
                scored_by_id[row["doc_id"]]["predicted"] == row["quality"]
                for row in labels
                if fold(row["doc_id"], 5) == 0
            ]
        )
        > 0.93
    )

    write_rows(tmp_path, "documents", read_rows(tables, "documents")[::-1], like=tables)
    write_rows(
        tmp_path,
        "labels",
        [
            row | {"quality": 0} if fold(row["doc_id"], 5) == 0 else row
            for row in labels
        ],
        like=tables,
    )
    assert {
        row["doc_id"]: row
        for row in collect_rows(queries.quality_scores(spark, str(tmp_path)))
    } == scored_by_id


def test_quality_model_handles_edge_case_rows_and_labels(spark):
    # The low-quality documents are deliberately corrupted prose.
    clean_rows, corrupted_rows = [(n, generate_text(n, 80)) for n in range(40)], [
        (n, generate_text(n, 80).replace(" ", "### ")) for n in range(40, 80)
    ]
    docs_df = documents(
        spark, [*clean_rows, *corrupted_rows, *make_edge_case_documents()]
    )
    label_rows = [
        *((n, int(n < 40)) for n in range(80)),
        (1, 1),
        (2, None),
        (None, 0),
        (9000, 0),
        (777, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    model = quality.fit_quality_model(docs_df, labels_df, max_training_rows=60)
    scores = collect_rows(quality.score_quality(docs_df, model))
    assert len(scores) == docs_df.count() and all(
        0 <= row["score"] <= 1 for row in scores
    )
    assert (
        len({row["score"] for row in scores if row["doc_id"] in (9000, 9001, 9002)})
        == 1
    )
    filtered_df = quality.drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns and count_row_occurrences(
        filtered_df.filter("doc_id < 80"), "doc_id", "text"
    ) == Counter(clean_rows)
    assert set(
        count_row_occurrences(
            quality.score_quality(
                docs_df, quality.fit_quality_model(docs_df, labels_df.limit(0))
            ),
            "score",
        )
    ) == {(0.5,)}


def test_held_out_language_predictions_are_accurate_and_calibrated(spark, tables):
    lang_by_id = {row["doc_id"]: row["lang"] for row in read_rows(tables, "documents")}
    predictions = collect_rows(queries.languages(spark, tables))
    assert len(predictions) == len(lang_by_id) and all(
        row["held_out"] == (fold(row["doc_id"], 4) == 2) for row in predictions
    )
    held_out = [row for row in predictions if row["held_out"]]
    accuracy = np.mean(
        [row["lang_pred"] == lang_by_id[row["doc_id"]] for row in held_out]
    )
    assert (
        accuracy > 0.97
        and abs(np.mean([row["score"] for row in held_out]) - accuracy) < 0.05
    )


def test_identify_language_handles_edge_cases_and_rejects_unseen_scripts(spark):
    alphabets = ["abcdefg", "hijklmn", "опрстуф"]
    training_df = documents(
        spark,
        [(n, generate_text(n, 40, alphabets[n % 3])) for n in range(150)]
        + make_edge_case_documents(),
    )
    lang_col = when(col("doc_id") < 150, concat(lit("l"), col("doc_id") % 3))
    model = language.fit_language_model(
        training_df.withColumn("lang", lang_col), max_training_rows=120
    )
    rows = [
        *((n, generate_text(500 + n, 30, alphabets[n]).upper()) for n in range(3)),
        (3, "12 + 34!"),
        (4, "ΩΨΧ ΦΥ"),
        *make_edge_case_documents(),
    ]
    predictions_df = language.identify_language(documents(spark, rows), model)
    predictions = {
        row["doc_id"]: (row["language"], row["rejected"])
        for row in collect_rows(predictions_df)
    }
    assert (
        predictions_df.count() == len(rows)
        and predictions_df.filter("score NOT BETWEEN 0 AND 1").isEmpty()
    )
    assert [predictions[n] for n in range(3)] == [(f"l{n}", False) for n in range(3)]
    assert {predictions[n] for n in (3, 9000, 9001, 9002)} == {("und", True)}
    assert predictions[4][0] in model.languages and predictions[4][1]
    assert "Exchange" not in get_executed_plan(
        language.identify_language(
            spark.range(1).selectExpr("id AS doc_id", "'a' AS text"), model
        )
    )


@pytest.mark.parametrize("lang, expected", [(None, "und"), ("xx", "xx")])
def test_handles_zero_or_one_training_language(spark, lang, expected):
    docs_df = documents(spark, [(1, "some words")]).withColumn(
        "lang", lit(lang).cast("string")
    )
    assert (
        language.identify_language(docs_df, language.fit_language_model(docs_df))
        .first()
        .language
        == expected
    )


def test_learns_single_document_language_and_still_calibrates(spark):
    alphabets = {"l0": "abcdefg", "l1": "hijklmn", "rare": "опрстуф"}
    rows = [
        (n, generate_text(n, 40, alphabets[lang]), lang)
        for n, lang in enumerate(["rare", *["l0", "l1"] * 60])
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs_df)
    assert model.temperature != pytest.approx(1)
    assert count_row_occurrences(
        language.identify_language(docs_df, model), "doc_id", "language"
    ) == Counter(row[::2] for row in rows)


def test_language_scores_match_mean_subword_embedding_reference(spark):
    rng = np.random.default_rng(1)
    shapes = (1 << language.BUCKET_BITS, language.DIMENSIONS), (language.DIMENSIONS, 3)
    model = language.LanguageModel(
        ["a", "b", "c"], *(rng.normal(size=shape) for shape in shapes), temperature=0.7
    )
    rows = [
        *((n, generate_text(n, 5 * n + 1)) for n in range(8)),
        (8, "École, 42: STRASSE\n你好"),
    ]
    predictions = collect_rows(
        language.identify_language(documents(spark, rows), model).orderBy("doc_id")
    )
    for (_, text), row in zip(rows, predictions, strict=True):
        padded = (
            b" "
            + b" ".join(re.findall(rb"[a-z\x80-\xff]+", text.lower().encode()))
            + b"   "
        )
        subwords = [
            padded[start : start + size]
            for start in range(len(padded) - 3)
            for size in language.SUBWORD_BYTES
        ]
        buckets = [
            int.from_bytes(subword, "little") * 0x9E3779B1 % 2**32
            >> 32 - language.BUCKET_BITS
            for subword in subwords
        ]
        exp_logits = np.exp(
            model.embeddings[buckets].mean(axis=0) @ model.weights / model.temperature
        )
        assert row["language"] == model.languages[exp_logits.argmax()]
        assert row["score"] == pytest.approx(
            exp_logits.max() / exp_logits.sum(), rel=1e-5
        )


def test_held_out_language_labels_do_not_affect_predictions(
    spark, tiny_tables, tmp_path
):
    rows = read_rows(tiny_tables, "documents")
    relabelled = [
        row | {"lang": "leaked"} if fold(row["doc_id"], 4) == 2 else row for row in rows
    ]
    write_rows(tmp_path, "documents", relabelled, like=tiny_tables)
    assert count_row_occurrences(
        queries.languages(spark, str(tmp_path))
    ) == count_row_occurrences(queries.languages(spark, tiny_tables))
