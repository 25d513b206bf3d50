"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes a session, the previous stage's output and the table directory. All stages except the
last preserve the input columns, whose names cannot collide with an operator's internal columns.
Long texts are not truncated, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from hearthcast.llm import decontamination, pii, quality, queries, simhash
from hearthcast.sources.tables import read_balanced, read_table
from hearthcast.storage import (
    materialize,
    new_shared_path,
    temporary_folders,
    write_table,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring below 0.3. Null text is scored as empty; without labels, nothing is dropped."""
    return quality.drop_low_quality(
        docs, queries.train_quality_model(spark, sf_dir), threshold=0.3
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping each cluster's lowest id. Duplicate rows form a cluster, as do empty texts."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Rows with null text keep their ``n_chars``."""
    redacted = pii.redact(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and the decoded text. Null text has no ids."""
    return queries.build_tokenization_report(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("personal_data", redact_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output to shared storage."""
    path = new_shared_path(spark, "corpus")
    docs = read_balanced(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with temporary_folders(spark):
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return write_table(final_stage(spark, docs, sf_dir), path)
