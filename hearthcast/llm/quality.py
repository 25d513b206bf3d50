"""Score document quality with boosted trees trained on document-level text features."""

import math
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from hearthcast.llm.arrays import to_list_array, values
from hearthcast.llm.boosting import BoostedTrees, fit_boosted_trees
from hearthcast.llm.rows import content

MAX_TRAINING_ROWS = 50_000
THRESHOLD = 0.3

# Each class yields one feature: the fraction of the text's bytes in that class.
BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "symbol": b"#$%&*+/<=>@\\^_`{|}~",
    "beyond_ascii": bytes(range(128, 256)),
}
FEATURE_NAMES = (
    *(f"{name}_share" for name in BYTE_CLASSES),
    "log_words",
    "word_length",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "log_words_per_line",
    "repeated_line_share",
    "closed_line_share",
)

_CLASS_OF_BYTE = np.array(
    [[byte in members for byte in range(256)] for members in BYTE_CLASSES.values()],
    float,
)


def _extract_features(text: bytes) -> list[float]:
    words = text.split()
    if not words:
        return [0.0] * len(FEATURE_NAMES)
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    return [
        *_CLASS_OF_BYTE
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / len(text),
        math.log(len(words)),
        word_lengths.mean(),
        np.count_nonzero(word_lengths <= 3) / len(words),
        np.count_nonzero(word_lengths >= 12) / len(words),
        len(word_counts) / len(words),
        max(word_counts.values()) / len(words),
        (
            1 - len(set(zip(words, words[1:], words[2:]))) / (len(words) - 2)
            if len(words) > 2
            else 0.0
        ),
        math.log(len(words) / len(lines)),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / len(lines),
    ]


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array([_extract_features(text) for text in values(texts)], float).reshape(
        -1, len(FEATURE_NAMES)
    )


def statistics() -> Column:
    """Return the features of ``text`` as an array in ``FEATURE_NAMES`` order. Null or blank text gives all zeros."""

    @arrow_udf("array<double>")
    def compute_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            _build_feature_matrix(texts).ravel(),
            np.arange(len(texts) + 1) * len(FEATURE_NAMES),
        )

    return compute_features(content())


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> BoostedTrees:
    """Train a classifier on ``labels.quality`` (0 or 1, by ``doc_id``) using at most ``max_training_rows`` documents.

    Rows are sampled by id hash, so training is reproducible. The limit also bounds the broadcast and the
    rows collected to the driver. Other label values and null ids are ignored, and rows are deduplicated.
    With no training examples, the model predicts 0.5 for every text.
    """
    valid_labels = labels.filter(
        col("quality").isin(0, 1) & col("doc_id").isNotNull()
    ).select("doc_id", "quality")
    matched_labels = valid_labels.distinct().join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "quality").limit(
        max_training_rows
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = labelled_docs.select(
        "doc_id", col("quality").cast("double"), statistics().alias("row")
    ).distinct()
    training_table = (
        examples.orderBy("doc_id", "quality", "row").limit(max_training_rows).toArrow()
    )
    features = (
        training_table["row"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return fit_boosted_trees(features, training_table["quality"].to_numpy())


def quality_score(model: BoostedTrees) -> Column:
    """Return the probability that ``text`` is high quality. The score depends only on the text and is never null."""

    @arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(_build_feature_matrix(texts)))

    return predict_quality(content())


def score_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``accepted`` (``score >= threshold``) for each document, without a shuffle.

    Null text is scored as empty, and duplicate rows get identical scores. Long texts are processed
    without chunking, using roughly 20 times their size in memory.
    """
    scored = docs.select("doc_id", quality_score(model).alias("score"))
    return scored.withColumn("accepted", col("score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep only the documents that ``score_quality`` accepts, preserving all columns."""
    return docs.filter(quality_score(model) >= threshold)
