"""The training job: select the label and features, split, fit, evaluate and save."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import NumericType

from hearthcast.functions.metrics import regression_metrics
from hearthcast.functions.names import column, make_unique_name
from hearthcast.functions.numbers import all_finite
from hearthcast.models.fitting import (
    DEFAULT_SETTINGS,
    FittedModel,
    ForestSettings,
    fit_forest,
)
from hearthcast.models.forest import Forest, prediction
from hearthcast.models.scoring import map_model_inputs
from hearthcast.operators.columns import ColumnRoles, Untrainable, assign_column_roles
from hearthcast.operators.csv_lines import FolderTable
from hearthcast.operators.splits import TEST_FRACTION, draw, exact_holdout, assign_split
from hearthcast.sources.model_files import copy_model
from hearthcast.storage import cached

log = logging.getLogger(__name__)

PREVIEW_ROWS = 10


@dataclass(frozen=True)
class TrainingRun:
    """A fitted model and its test metrics. The metrics are None if the test set is empty."""

    model: FittedModel
    n_train: int
    n_test: int
    rmse: float | None
    mae: float | None
    r2: float | None
    preview: list[Row]

    @property
    def n_usable(self) -> int:
        return self.n_train + self.n_test

    def figures(self) -> dict[str, float | None]:
        return {
            name: getattr(self, name)
            for name in ("n_usable", "n_train", "n_test", "rmse", "mae", "r2")
        }


def predict_prices(df: DataFrame, forest: Forest, label: str) -> DataFrame:
    """Return ``price`` and ``prediction`` for each row. Column names must match the forest's feature names."""
    prediction_col = prediction(forest, map_model_inputs(forest.feature_names))
    return df.select(column(label).alias("price"), prediction_col.alias("prediction"))


def train_and_evaluate(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    is_test: Column,
    settings: ForestSettings = DEFAULT_SETTINGS,
    n_train: int | None = None,
) -> TrainingRun:
    """Split ``df`` by ``is_test``, fit on the training set and evaluate on the test set. All rows must be usable."""
    model = fit_forest(df.filter(~is_test), features, label, settings, n_train)
    test_df = df.filter(is_test)
    metrics = regression_metrics(F.col("prediction"), F.col("price"))
    test_metrics = (
        predict_prices(test_df, model.forest, label)
        .agg(count("*").alias("n_test"), *metrics)
        .first()
    )
    sample_df = test_df.orderBy(draw([*features, label], "preview")).limit(PREVIEW_ROWS)
    preview = predict_prices(sample_df, model.forest, label).collect()
    run = TrainingRun(
        model=model, n_train=model.n_rows, preview=preview, **test_metrics.asDict()
    )
    log.info(
        "%d usable rows: %d for training, %d for testing",
        run.n_usable,
        run.n_train,
        run.n_test,
    )
    log.info("On the test rows RMSE is %s, MAE %s and R2 %s", run.rmse, run.mae, run.r2)
    for row in preview:
        log.info("Price %.4f, prediction %.4f", row.price, row.prediction)
    return run


def train_on_lines(
    parsed_df: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    model_dir: str,
    settings: ForestSettings = DEFAULT_SETTINGS,
    min_rows: int = 1,
) -> TrainingRun:
    """Train on parsed CSV lines, each with a unique ``key``, and save the model.

    20% of the usable rows, rounded down, are held out for testing based on the hash of the key.
    """
    with cached(parsed_df) as cached_df:
        usable_df = cached_df.filter(all_finite([*features, label]))
        n_usable = usable_df.count()
        if n_usable < min_rows:
            raise Untrainable(
                "too_few_rows", f"{n_usable} rows are usable, and {min_rows} are needed"
            )
        n_test = math.floor(TEST_FRACTION * n_usable)
        is_test = exact_holdout(usable_df, [key], Fraction(n_test, n_usable))
        run = train_and_evaluate(
            usable_df, features, label, is_test, settings, n_usable - n_test
        )
    copy_model(parsed_df.sparkSession, run.model.folder, model_dir)
    return run


def train_on_folder(
    table: FolderTable,
    roles: ColumnRoles,
    model_dir: str,
    settings: ForestSettings = DEFAULT_SETTINGS,
    min_rows: int = 1,
) -> TrainingRun:
    """Train on a folder of CSV files and save the model. Lines with missing or invalid numbers are skipped."""
    key = make_unique_name("line_key", roles.places)
    parsed_df = table.numbers(roles.places, key)
    run = train_on_lines(
        parsed_df, roles.features, roles.label, key, model_dir, settings, min_rows
    )
    log.info(
        "Set aside %d of %d lines as unusable",
        table.n_lines - run.n_usable,
        table.n_lines,
    )
    return run


def train_on_table(
    df: DataFrame,
    model_dir: str,
    key: str | None = None,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> tuple[ColumnRoles, TrainingRun]:
    """Train on any typed DataFrame and save the model.

    The ``key`` column is excluded from the features, and rows that share a key go to the same split. Without
    a key, duplicate rows go to the same split. Raises ``Untrainable`` if no training row is usable.
    """
    is_numeric = [isinstance(field.dataType, NumericType) for field in df.schema]
    roles = assign_column_roles(df.columns, is_numeric, exclude=[key] if key else [])
    positional_df = df.toDF(*[f"c{index}" for index in range(len(df.columns))])
    cols = {
        name: F.col(f"c{index}").cast("double") for name, index in roles.places.items()
    }
    split_expr = assign_split(
        [f"c{df.columns.index(key)}"] if key else list(cols.values())
    )
    split_col = make_unique_name("subset", cols)
    examples_df = positional_df.select(
        *[col.alias(name) for name, col in cols.items()], split_expr.alias(split_col)
    )
    with cached(examples_df.filter(all_finite(cols))) as usable_df:
        is_test = F.col(split_col) == "test"
        n_train = usable_df.filter(~is_test).count()
        if not n_train:
            raise Untrainable(
                "too_few_rows", "no usable row is on the training side of the split"
            )
        run = train_and_evaluate(
            usable_df, roles.features, roles.label, is_test, settings, n_train
        )
    copy_model(df.sparkSession, run.model.folder, model_dir)
    return roles, run
