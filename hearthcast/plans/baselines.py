"""Baselines for the house price random forest: linear regression and a single interpretable regression tree."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from hearthcast.functions.metrics import r2, rmse
from hearthcast.models.baselines import fit_least_squares, fit_regression_tree
from hearthcast.operators.frames import create_small_df
from hearthcast.profiles import HOUSE
from hearthcast.sources.tables import read_table


def linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares price model and return its coefficients and metrics, or nulls if it is underdetermined."""
    houses = HOUSE.usable(read_table(spark, data_dir, HOUSE.table))
    fit = fit_least_squares(houses, HOUSE.features, HOUSE.label)
    terms = (
        {"intercept": fit.intercept, **fit.coefficients}
        if fit
        else dict.fromkeys(["intercept", *HOUSE.features])
    )
    price = col(HOUSE.label)
    error = (fit.prediction() if fit else lit(None).cast("double")) - price
    return houses.agg(
        count("*").alias("n_rows"),
        *[lit(value).cast("double").alias(name) for name, value in terms.items()],
        rmse(error).alias("rmse"),
        r2(error, price).alias("r2"),
    )


def grow_regression_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one regression tree on all usable houses, using the forest's split criterion without random sampling."""
    nodes = fit_regression_tree(
        HOUSE.usable(read_table(spark, data_dir, HOUSE.table)),
        HOUSE.features,
        HOUSE.label,
    )
    return create_small_df(
        spark,
        [asdict(node) | {"depth": node.depth} for node in nodes],
        "node int, depth int, n_rows long, mean_price double, feature string, threshold double",
    )
