"""Language identification using a linear softmax classifier over averaged embeddings of hashed subwords.

The design follows Joulin et al., "Bag of tricks for efficient text classification" (2016). Tasks run
stochastic gradient descent on shards of a bounded sample, and their weights are averaged after each epoch.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    pmod,
    when,
    xxhash64,
)

from hearthcast.llm.arrays import to_list_array, offsets, values
from hearthcast.storage import materialize, temporary_folders

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 8_000
MAX_LANGUAGES = 1_000

BUCKET_BITS = 15
DIMENSIONS = 16
SUBWORD_BYTES = (2, 3, 4)

_NUM_SHARDS = 6
_CALIBRATION_SHARD = 0
_MIN_EXAMPLES = 15
_NUM_EPOCHS = 2
_MIN_STEPS = 2_000
_LEARNING_RATE = 0.5
_BYTES_PER_BATCH = 1 << 20

# Lowercases A-Z and maps non-alphabetic ASCII characters to a space, the word delimiter.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 else byte | 0x20 if chr(byte).isalpha() else 0x20
    for byte in range(256)
)


class LanguageModel(NamedTuple):
    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    min_score: float = 0.5

    def logits(self, bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        averaged = [
            frequencies @ self.embeddings.take(buckets, axis=0)
            for buckets, frequencies in bags
        ]
        return np.array(averaged, np.float64).reshape(-1, DIMENSIONS) @ self.weights


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _build_subword_bag(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the subwords in ``text`` and each bucket's relative frequency."""
    data = np.frombuffer(
        b" " + b" ".join(text.translate(_CASE_FOLD_TABLE).split()) + b"   ", np.uint8
    )
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for start in range(0, len(data) - 3, _BYTES_PER_BATCH):
        block = data[start : start + _BYTES_PER_BATCH + 3]
        four_grams = np.ndarray(len(block) - 3, "<u4", block, strides=(1,))
        subwords = np.concatenate(
            [four_grams & (1 << 8 * size) - 1 for size in SUBWORD_BYTES]
        )
        counts += np.bincount(
            subwords * np.uint32(0x9E3779B1) >> 32 - BUCKET_BITS, minlength=len(counts)
        )
    buckets = np.flatnonzero(counts > 0)
    return buckets.astype(np.int32), (counts[buckets] / counts.sum()).astype(np.float32)


def _text_bytes_if_has_letter() -> Column:
    """Return lowercased ``text`` as bytes if it contains a letter, otherwise null."""
    return when(col("text").rlike(r"\p{L}"), lower("text").cast("binary"))


def _read_subword_bags(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    return [
        (buckets.values.to_numpy(), frequencies.values.to_numpy())
        for buckets, frequencies in zip(table["buckets"], table["shares"])
    ]


def _sample_training_examples(docs: DataFrame, max_training_rows: int) -> DataFrame:
    """Return a deterministic sample of distinct texts as subword bags, with an equal quota for each language."""

    @arrow_udf("struct<buckets:array<int>,shares:array<float>>")
    def build_bags(texts: pa.Array) -> pa.Array:
        buckets, frequencies = zip(*map(_build_subword_bag, values(texts)))
        bag_offsets = offsets([len(text_buckets) for text_buckets in buckets])
        return pa.StructArray.from_arrays(
            [
                to_list_array(np.concatenate(field), bag_offsets)
                for field in (buckets, frequencies)
            ],
            ["buckets", "shares"],
        )

    valid_docs = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    keyed = valid_docs.select(
        col("lang").cast("string"), xxhash64("text").alias("key"), "text"
    )
    keys = materialize(keyed.select("lang", "key").distinct())
    sample_order = pmod("key", lit(1 << 32)) * col("count").cast("double")
    lang_counts = materialize(keys.groupBy("lang").count())
    sample = (
        keys.join(lang_counts, "lang")
        .orderBy(sample_order, "key", "lang")
        .limit(max_training_rows)
    )
    texts = keyed.join(
        broadcast(sample.select("lang", "key")), ["lang", "key"]
    ).dropDuplicates(["lang", "key"])
    shard = pmod(xxhash64("key"), lit(_NUM_SHARDS))
    featurized = texts.withColumn("bag", build_bags(_text_bytes_if_has_letter()))
    return materialize(featurized.select("lang", "key", shard.alias("shard"), "bag.*"))


def _train_shard(model: LanguageModel, shard: pa.Table, epoch: int) -> pa.Table:
    """Run one epoch of SGD on a shard. The learning rate decays to 0 by the end of the last epoch."""
    shard = shard.sort_by([("key", "ascending"), ("lang", "ascending")])
    bags = _read_subword_bags(shard)
    labels = [model.languages.index(name) for name in values(shard["lang"])]
    embeddings = model.embeddings.copy()
    weights = model.weights.copy()
    n_steps = max(_MIN_STEPS, len(bags))
    for step, example_index in enumerate(
        np.random.default_rng(epoch).permutation(n_steps) % len(bags)
    ):
        learning_rate = _LEARNING_RATE * (1 - (epoch + step / n_steps) / _NUM_EPOCHS)
        buckets, frequencies = bags[example_index]
        bag_embeddings = embeddings.take(buckets, axis=0)
        hidden = frequencies @ bag_embeddings
        error = _softmax(hidden @ weights)
        error[labels[example_index]] -= 1
        # Divide by the bag's squared norm so the averaged embedding gets the same step size for short and long texts.
        embeddings[buckets] = bag_embeddings - np.outer(
            frequencies * (learning_rate / (frequencies @ frequencies)), weights @ error
        )
        weights -= learning_rate * np.outer(hidden, error) / (1 + hidden @ hidden)
    parameters = np.concatenate([embeddings.ravel(), weights.ravel()])
    return pa.table(
        {
            "shard": shard["shard"][:1],
            "size": [len(bags)],
            "parameters": to_list_array(parameters, [0, len(parameters)]),
        }
    )


def _train_epoch(
    model: LanguageModel, examples: DataFrame, epoch: int
) -> LanguageModel:
    schema = "shard long, size long, parameters array<float>"
    shard_models = examples.groupBy("shard").applyInArrow(
        lambda shard: _train_shard(model, shard, epoch), schema
    )
    results = shard_models.toArrow().sort_by("shard")
    shard_parameters = (
        results["parameters"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(results), -1)
    )
    embeddings, weights = np.split(
        np.average(shard_parameters, 0, results["size"].to_numpy()).astype(np.float32),
        [model.embeddings.size],
    )
    return model._replace(
        embeddings=embeddings.reshape(-1, DIMENSIONS),
        weights=weights.reshape(DIMENSIONS, -1),
    )


def _calibrate_model(
    model: LanguageModel, examples: DataFrame, precision: float
) -> LanguageModel:
    """Fit the temperature on held-out examples, then the lowest score threshold that achieves ``precision``."""

    def score_shard(shard: pa.Table) -> pa.Table:
        logits = model.logits(_read_subword_bags(shard))
        return pa.table(
            {
                "lang": shard["lang"],
                "logits": to_list_array(
                    logits.ravel(), np.arange(len(logits) + 1) * logits.shape[1]
                ),
            }
        )

    scored = (
        examples.groupBy("shard")
        .applyInArrow(score_shard, "lang string, logits array<double>")
        .toArrow()
    )
    if not len(scored):
        return model
    logits = (
        scored["logits"].combine_chunks().flatten().to_numpy().reshape(len(scored), -1)
    )
    labels = np.array([model.languages.index(name) for name in values(scored["lang"])])
    # Smooth the labels as in Platt scaling; fewer examples mean stronger smoothing.
    smoothing = 1 / (len(labels) + 2)
    targets = (1 - smoothing) * np.eye(logits.shape[1])[
        labels
    ] + smoothing / logits.shape[1]
    temperature = min(
        np.geomspace(0.1, 10, 41),
        key=lambda value: -(targets * np.log(_softmax(logits / value) + 1e-300)).sum(),
    )
    scores = _softmax(logits / temperature).max(axis=1)
    ranking = np.argsort(-scores, kind="stable")
    meets_precision = np.cumsum(
        (logits.argmax(axis=1) == labels)[ranking]
    ) >= precision * np.arange(1, len(labels) + 1)
    threshold = (
        0.0
        if meets_precision[-1]
        else scores[ranking][meets_precision].min(initial=1.0)
    )
    return model._replace(
        temperature=float(temperature), min_score=max(model.min_score, float(threshold))
    )


def fit_language_model(
    docs: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS, precision: float = 0.95
) -> LanguageModel:
    """Train a model to predict ``lang`` from the full ``text`` of at most ``max_training_rows`` documents.

    One sixth of the sample is held out for calibration. Rows without a language or a letter are ignored, and
    duplicate texts count once. A language with too few examples for a holdout is replicated in full to every
    training shard, and only the other languages are used for calibration.
    With no examples, the model has no languages and labels every text as undetermined.
    """
    with temporary_folders(docs.sparkSession):
        examples = _sample_training_examples(docs, max_training_rows)
        is_calibration = col("shard") == _CALIBRATION_SHARD
        lang_counts = (
            examples.groupBy("lang")
            .agg(count_if(is_calibration).alias("spare"), count("*").alias("n"))
            .collect()
        )
        if len(lang_counts) > MAX_LANGUAGES:
            raise ValueError(
                f"More than {MAX_LANGUAGES} languages; is `lang` a language column?"
            )
        rng = np.random.default_rng(0)
        weights = rng.normal(
            0, 1 / math.sqrt(DIMENSIONS), (DIMENSIONS, len(lang_counts))
        ).astype(np.float32)
        model = LanguageModel(
            sorted(row.lang for row in lang_counts),
            np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32),
            weights,
        )
        if not lang_counts:
            return model
        rare_languages = [
            row.lang for row in lang_counts if row.n - row.spare < _MIN_EXAMPLES
        ]
        is_rare = col("lang").isin(rare_languages)
        training_shards = array(
            [
                lit(shard).cast("long")
                for shard in range(_NUM_SHARDS)
                if shard != _CALIBRATION_SHARD
            ]
        )
        sharded = examples.withColumn(
            "shard", explode(when(is_rare, training_shards).otherwise(array("shard")))
        )
        for epoch in range(_NUM_EPOCHS):
            model = _train_epoch(model, sharded.filter(~is_calibration), epoch)
        return _calibrate_model(model, sharded.filter(is_calibration), precision)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's ``doc_id``, predicted ``language``, calibrated ``score`` and ``rejected`` flag.

    A prediction is rejected if its score is below ``model.min_score``. A text that is null or has no letters
    is labelled ``und`` with score 0, and is therefore rejected. Ties are broken by language name. Duplicate rows
    give identical results, and a very long text is processed in blocks. No shuffle is performed.
    """

    @arrow_udf("struct<language:string,score:double>")
    def predict_language(texts: pa.Array) -> pa.Array:
        languages = [UNDETERMINED] * len(texts)
        scores = [0.0] * len(texts)
        for i, text in enumerate(values(texts)):
            if text is not None and model.languages:
                probabilities = _softmax(
                    model.logits([_build_subword_bag(text)])[0] / model.temperature
                )
                languages[i], scores[i] = (
                    model.languages[probabilities.argmax()],
                    probabilities.max(),
                )
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
            ["language", "score"],
        )

    predictions = docs.select(
        "doc_id", predict_language(_text_bytes_if_has_letter()).alias("best")
    ).select("doc_id", "best.*")
    return predictions.withColumn("rejected", col("score") < model.min_score)
