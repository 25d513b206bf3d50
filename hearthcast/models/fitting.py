"""Fitting regression forests with MLlib."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from hearthcast.functions.names import column, make_unique_name
from hearthcast.models.forest import Forest
from hearthcast.operators.splits import SEED, repartition_deterministically
from hearthcast.sources.model_files import load_model
from hearthcast.storage import cached, new_shared_path

log = logging.getLogger(__name__)

# Every partition sends histograms for all active nodes at each level, which favours large partitions,
# but MLlib uses about 1 KB per row, which limits their size. The partition count affects the fitted
# trees, so it is derived from the row count only.
ROWS_PER_PARTITION = 250_000
MIN_PARTITIONS = 8


@dataclass(frozen=True)
class ForestSettings:
    num_trees: int = 100
    max_depth: int = 10
    seed: int = SEED


DEFAULT_SETTINGS = ForestSettings()


@dataclass(frozen=True)
class FittedModel:
    """A newly fitted model: the MLlib pipeline, its saved location in shared storage, and its trees."""

    pipeline: PipelineModel
    folder: str
    forest: Forest
    n_rows: int


def build_assembler(features: Sequence[str]) -> VectorAssembler:
    """Build the stage that assembles ``features`` into one vector, in the given order."""
    return VectorAssembler(
        inputCols=list(features), outputCol=make_unique_name("features", features)
    )


def fit_forest(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    settings: ForestSettings = DEFAULT_SETTINGS,
    n_rows: int | None = None,
) -> FittedModel:
    """Fit a forest on all of ``df``. Features and label must be finite. Pass ``n_rows`` to skip the count.

    The result is deterministic regardless of row order, file layout or cluster size.
    """
    spark = df.sparkSession
    n_rows = df.count() if n_rows is None else n_rows
    if not n_rows:
        raise ValueError("There are no rows to train on.")
    label_col = make_unique_name("price", features)
    # MLlib cannot resolve some column names, so fit on safe aliases. The saved pipeline keeps the original names.
    aliases = [f"input_{index}" for index in range(len(features))]
    examples_df = df.select(
        *[column(name).cast("double") for name in (*features, label)]
    ).toDF(*aliases, label_col)
    n_partitions = max(MIN_PARTITIONS, math.ceil(n_rows / ROWS_PER_PARTITION))
    assembler = build_assembler(features)
    regressor = RandomForestRegressor(
        featuresCol=assembler.getOutputCol(),
        labelCol=label_col,
        predictionCol=make_unique_name("prediction", features),
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        seed=settings.seed,
        cacheNodeIds=True,
    )
    log.info("Fitting %s on %d rows", settings, n_rows)
    with cached(
        repartition_deterministically(examples_df, n_partitions, "copy_no")
    ) as train_df:
        pipeline = PipelineModel(
            [
                assembler,
                regressor.fit(
                    assembler.transform(train_df, {assembler.inputCols: aliases})
                ),
            ]
        )
    model_dir = new_shared_path(spark, "model")
    pipeline.write().session(spark).save(model_dir)
    return FittedModel(pipeline, model_dir, load_model(spark, model_dir), n_rows)
