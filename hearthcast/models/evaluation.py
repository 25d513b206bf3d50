"""Evaluating forests on labelled data and explaining their predictions."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    first,
    lead,
    lit,
    percentile,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from hearthcast.functions.metrics import regression_metrics, rmse
from hearthcast.functions.numbers import bucket_index
from hearthcast.models.forest import Forest, error_sums_by_tree_count, prediction
from hearthcast.models.scoring import map_model_inputs
from hearthcast.operators.frames import explode_groups
from hearthcast.operators.splits import draw, repartition_deterministically, uniform

RESAMPLES = 200
SHUFFLE_GROUP_ROWS = 4_096
SCORED_ROWS_PER_PARTITION = 1_000_000

# Poisson(1) CDF: the probability that a row appears at most 0, 1, 2, ... times in a resample.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(16)))


def compare_models(
    df: DataFrame,
    forests: Sequence[Forest],
    columns: Mapping[str, str] | Sequence[str],
    label: str,
) -> DataFrame:
    """Compute ``n_rows``, ``rmse``, ``mae`` and ``r2`` per forest in one pass. ``model`` indexes ``forests``."""
    inputs = map_model_inputs(columns)
    predictions = array(*[prediction(forest, inputs) for forest in forests])
    scored_df = df.select(col(label), predictions.alias("predictions"))
    metrics = [
        struct(*regression_metrics(col("predictions")[index], col(label)))
        for index in range(len(forests))
    ]
    metrics_df = scored_df.agg(
        count("*").alias("n_rows"), array(*metrics).alias("metrics")
    )
    return metrics_df.select(
        "n_rows", posexplode("metrics").alias("model", "of")
    ).select("model", "n_rows", "of.*")


def errors_by_forest_size(
    df: DataFrame, forest: Forest, columns: Mapping[str, str], label: str
) -> DataFrame:
    """Compute ``rmse`` and ``mae`` using the first k trees, for every k. Each task emits one row per k."""
    cols = [
        col(name).cast("double")
        for name in (*(columns[name] for name in forest.feature_names), label)
    ]
    schema = "num_trees int, n_rows long, absolute double, squared double"
    partial_sums_df = df.select(cols).mapInArrow(
        error_sums_by_tree_count(forest), schema
    )
    return partial_sums_df.groupBy("num_trees").agg(
        sqrt(F.sum("squared") / F.sum("n_rows")).alias("rmse"),
        (F.sum("absolute") / F.sum("n_rows")).alias("mae"),
    )


def bootstrap_intervals(
    errors_df: DataFrame, key: str, n_resamples: int = RESAMPLES
) -> DataFrame:
    """Compute MAE and RMSE from the ``error`` column, with 95% Poisson bootstrap confidence intervals.

    A row's weight in each resample is derived from its unique ``key``, so all resamples are aggregated
    in one pass and only the partial sums are shuffled. Resample 0 is the original data.
    """
    resample = col("resample")
    exploded_df = errors_df.select(
        draw([key], "bootstrap").alias("ticket"),
        F.abs("error").alias("size"),
        explode(sequence(lit(0), lit(n_resamples))).alias("resample"),
    )
    uniform_df = exploded_df.withColumn(
        "chance", uniform(["ticket", "resample"], "resample")
    )
    weighted_df = uniform_df.withColumn(
        "times", when(resample == 0, 1).otherwise(bucket_index("chance", _POISSON_CDF))
    )
    n_rows, abs_error = F.sum("times"), col("size")
    metrics_df = weighted_df.groupBy("resample").agg(
        n_rows.alias("n_rows"),
        try_divide(F.sum(col("times") * abs_error), n_rows).alias("mae"),
        sqrt(try_divide(F.sum(col("times") * abs_error * abs_error), n_rows)).alias(
            "rmse"
        ),
    )
    value = col("value")
    return (
        metrics_df.unpivot(["resample", "n_rows"], ["mae", "rmse"], "metric", "value")
        .groupBy("metric")
        .agg(
            F.max(when(resample == 0, col("n_rows"))).alias("n_rows"),
            F.max(when(resample == 0, value)).alias("estimate"),
            percentile(when(resample > 0, value), 0.025).alias("low"),
            percentile(when(resample > 0, value), 0.975).alias("high"),
        )
    )


def shuffled_errors(
    df: DataFrame, forest: Forest, columns: Mapping[str, str], label: str
) -> DataFrame:
    """Compute permutation importance: the RMSE before and after permuting each feature across all rows.

    Rows are randomly grouped and ordered, and each takes its value from the next row in its group.
    This gives a permutation in which every row is an equally likely donor, at the cost of one shuffle.
    """
    features = list(columns.values())
    n_rows = df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(n_rows / SCORED_ROWS_PER_PARTITION))
    numbered_df = repartition_deterministically(
        df.select(*features, label), n_partitions, "copy_no"
    )
    row_hash = draw(numbered_df.columns, "shuffle")
    n_groups = max(1, math.ceil(n_rows / SHUFFLE_GROUP_ROWS))
    grouped_df = numbered_df.withColumns(
        {"ticket": row_hash, "group": pmod(row_hash, lit(n_groups))}
    )
    group_window = Window.partitionBy("group").orderBy("ticket")
    feature_struct = struct(*features)
    paired_df = grouped_df.repartition(n_partitions, "group").withColumn(
        "donor",
        coalesce(
            lead(feature_struct).over(group_window),
            first(feature_struct).over(group_window),
        ),
    )

    def compute_error(overrides: Mapping[str, Column]) -> Column:
        return prediction(forest, map_model_inputs(columns) | overrides) - col(label)

    permuted = {
        name: compute_error({input_name: col("donor")[name]})
        for input_name, name in columns.items()
    }
    errors_df = paired_df.select(
        compute_error({}).alias("base"),
        *[err.alias(name) for name, err in permuted.items()],
    )
    rmse_df = errors_df.agg(
        *[rmse(col(name)).alias(name) for name in errors_df.columns]
    ).filter(col("base").isNotNull())
    by_feature = explode_groups(
        "feature", {name: [col(name).alias("shuffled_rmse")] for name in features}
    )
    return rmse_df.select(col("base").alias("base_rmse"), by_feature)


def mean_response(
    df: DataFrame,
    forest: Forest,
    columns: Mapping[str, str],
    feature: str,
    grid: Sequence[float],
) -> DataFrame:
    """Compute partial dependence: the mean prediction with ``feature`` set to each ``grid_value`` in all rows.

    Rows whose other features fall between the same split thresholds get identical predictions. They
    are pre-aggregated and scored once, so beyond a certain size extra rows only add scan cost.
    """
    other_cols = {
        input_name: name
        for input_name, name in columns.items()
        if name != feature and input_name in forest.feature_names
    }
    binned_df = df.groupBy(
        *[
            bucket_index(name, forest.thresholds(input_name))
            for input_name, name in other_cols.items()
        ]
    ).agg(
        count("*").alias("n"),
        *[F.min(name).alias(name) for name in other_cols.values()],
    )
    spark = df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    grid_col = explode(array(*map(lit, grid))).alias(feature)
    exploded_df = (
        binned_df.select("n", *other_cols.values())
        .repartition(n_partitions)
        .select("*", grid_col)
    )
    weighted_df = exploded_df.select(
        col(feature).alias("grid_value"),
        "n",
        (prediction(forest, map_model_inputs(columns)) * col("n")).alias("total"),
    )
    # Union with the grid so that every value has an output row even when the input is empty.
    grid_df = (
        spark.range(0, 1, 1, 1)
        .select(grid_col)
        .toDF("grid_value")
        .withColumn("n", lit(0))
    )
    return (
        weighted_df.unionByName(grid_df, allowMissingColumns=True)
        .groupBy("grid_value")
        .agg(
            F.sum("n").alias("n_rows"),
            try_divide(F.sum("total"), F.sum("n")).alias("mean_prediction"),
        )
    )
