"""Evaluation metrics and error analysis for the saved models on the labelled tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, floor, grouping_id, when

from hearthcast.functions.metrics import mae, rmse, signed_errors
from hearthcast.models.evaluation import (
    bootstrap_intervals,
    compare_models,
    errors_by_forest_size,
)
from hearthcast.models.scoring import score
from hearthcast.operators.frames import literal_array
from hearthcast.operators.monitoring import in_thousands
from hearthcast.profiles import DISTRICT, DOLLARS_PER_UNIT, HOUSE, DatasetProfile
from hearthcast.sources.model_files import ModelNotFound
from hearthcast.sources.model_store import (
    LEGACY_MODEL_PATH,
    ModelStore,
    load_catalog_model,
    model_search_paths,
)
from hearthcast.sources.tables import read_balanced

CELLS_PER_DEGREE = 2


def _score_with_errors(
    spark: SparkSession, data_dir: str, profile: DatasetProfile
) -> DataFrame:
    """Score a profile's usable rows with its saved model, adding ``prediction`` and the signed errors."""
    usable_df = profile.usable(read_balanced(spark, data_dir, profile.table))
    scored_df = score(
        usable_df,
        load_catalog_model(spark, data_dir, f"{profile.store}/{LEGACY_MODEL_PATH}"),
        profile.columns,
    )
    return scored_df.withColumns(signed_errors(col("prediction"), col(profile.label)))


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's prediction and signed error, plus the price in dollars and absolute error in $1,000s."""
    return _score_with_errors(spark, data_dir, DISTRICT).select(
        DISTRICT.key,
        col(DISTRICT.label).alias("actual_price"),
        col("prediction").alias("predicted_price"),
        "error",
        "error_percentage",
        (col("prediction") * DOLLARS_PER_UNIT).alias("predicted_price_usd"),
        in_thousands(col("error")).alias("abs_error_k"),
    )


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R2 for every complete house model in a single pass over the houses."""
    store = ModelStore(spark, catalog_dir=data_dir)
    models = store.complete_models(HOUSE.store)
    if not models:
        raise ModelNotFound(model_search_paths(HOUSE.store))
    forests = store.load_all(models)
    houses_df = HOUSE.usable(read_balanced(spark, data_dir, HOUSE.table))
    return compare_models(houses_df, forests, HOUSE.columns, HOUSE.label).select(
        literal_array([model.model_path for model in models], "string")[
            col("model")
        ].alias("model_path"),
        literal_array([forest.n_trees for forest in forests], "int")[
            col("model")
        ].alias("n_trees"),
        "n_rows",
        "rmse",
        "mae",
        "r2",
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the house model's bias and error metrics by neighborhood quality and bedrooms, with subtotals."""
    segment_cols = ["neighborhood_quality", "num_bedrooms"]
    error = col("error")
    level = (
        when(grouping_id() == 0, "segment")
        .when(grouping_id() == 1, "quality")
        .otherwise("total")
    )
    metrics = {
        "n_rows": count("*"),
        "mean_price": avg(HOUSE.label),
        "bias": avg(error),
        "mae": mae(error),
        "rmse": rmse(error),
    }
    segment_rollup = _score_with_errors(spark, data_dir, HOUSE).rollup(*segment_cols)
    metrics_df = segment_rollup.agg(
        level.alias("level"), *[expr.alias(name) for name, expr in metrics.items()]
    )
    return metrics_df.filter(col("n_rows") > 0).select("level", *segment_cols, *metrics)


def error_by_map_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the district model's errors on a half-degree grid, for districts with valid coordinates."""
    has_valid_coordinates = col("latitude").between(-90, 90) & col("longitude").between(
        -180, 180
    )
    cell_cols = [
        floor(col(coordinate_col) * CELLS_PER_DEGREE).cast("int").alias(name)
        for name, coordinate_col in (
            ("lat_cell", "latitude"),
            ("lon_cell", "longitude"),
        )
    ]
    return (
        _score_with_errors(spark, data_dir, DISTRICT)
        .filter(has_valid_coordinates)
        .groupBy(*cell_cols)
        .agg(
            count("*").alias("n_rows"),
            avg(DISTRICT.label).alias("mean_actual"),
            avg("prediction").alias("mean_predicted"),
            mae(col("error")).alias("mae"),
            rmse(col("error")).alias("rmse"),
        )
    )


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the district model's MAE and RMSE, to separate real changes from noise."""
    return bootstrap_intervals(
        _score_with_errors(spark, data_dir, DISTRICT), DISTRICT.key
    )


def forest_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the house model's error by number of trees, to help choose a forest size for serving."""
    houses_df = HOUSE.usable(read_balanced(spark, data_dir, HOUSE.table))
    return errors_by_forest_size(
        houses_df,
        load_catalog_model(spark, data_dir, "house/model"),
        HOUSE.columns,
        HOUSE.label,
    )
