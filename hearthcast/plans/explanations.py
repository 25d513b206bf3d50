"""Explainability and prediction uncertainty for the saved models."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hearthcast.functions.numbers import finite_or_null
from hearthcast.models import forest
from hearthcast.models.evaluation import mean_response, shuffled_errors
from hearthcast.models.scoring import map_model_inputs
from hearthcast.profiles import DISTRICT, HOUSE
from hearthcast.sources.model_store import load_catalog_model
from hearthcast.sources.tables import read_balanced, read_table

PARTIAL_DEPENDENCE_GRIDS = {
    "square_footage": range(500, 5001, 500),
    "neighborhood_quality": range(1, 11),
}


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the increase in the house model's RMSE when each feature is permuted across all houses."""
    houses_df = HOUSE.usable(read_table(spark, data_dir, HOUSE.table))
    metrics_df = shuffled_errors(
        houses_df,
        load_catalog_model(spark, data_dir, "house/model"),
        HOUSE.columns,
        HOUSE.label,
    )
    importance = col("shuffled_rmse") - col("base_rmse")
    return metrics_df.select(
        "feature", "base_rmse", "shuffled_rmse", importance.alias("importance")
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the house model's partial dependence on square footage and on neighborhood quality."""
    houses_df = HOUSE.scorable(read_table(spark, data_dir, HOUSE.table))
    model = load_catalog_model(spark, data_dir, "house/model")
    curve_dfs = [
        mean_response(houses_df, model, HOUSE.columns, feature, grid).select(
            lit(feature).alias("feature"), "*"
        )
        for feature, grid in PARTIAL_DEPENDENCE_GRIDS.items()
    ]
    return reduce(DataFrame.unionByName, curve_dfs)


def prediction_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each district's prediction into a base price and feature contributions along the decision paths."""
    model = load_catalog_model(spark, data_dir, "district/model").with_inputs(
        DISTRICT.wire_fields
    )
    districts_df = DISTRICT.scorable(read_balanced(spark, data_dir, DISTRICT.table))
    contributions_df = districts_df.select(
        DISTRICT.key,
        forest.feature_contributions(model, map_model_inputs(DISTRICT.columns)).alias(
            "of"
        ),
    )
    contribution_cols = [
        col(f"of.part_{index}").alias(name)
        for index, name in enumerate(DISTRICT.features)
    ]
    return contributions_df.select(
        DISTRICT.key, "of.base", *contribution_cols, "of.prediction"
    )


def prediction_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's price interval from the per-tree predictions and flag whether it covers the label."""
    model = load_catalog_model(spark, data_dir, "district/model")
    districts_df = DISTRICT.scorable(read_balanced(spark, data_dir, DISTRICT.table))
    intervals_df = districts_df.withColumn(
        "of", forest.tree_prediction_stats(model, map_model_inputs(DISTRICT.columns))
    )
    is_covered = finite_or_null(DISTRICT.label).between(col("of.low"), col("of.high"))
    return intervals_df.select(DISTRICT.key, "of.*", is_covered.alias("covered"))
