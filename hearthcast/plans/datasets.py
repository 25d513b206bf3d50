"""Prepare the house and district tables for training: validation, profiling and splitting."""

import logging

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    lit,
    percentile_approx,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from hearthcast.functions.metrics import varies
from hearthcast.functions.numbers import finite_or_null
from hearthcast.models.fitting import build_assembler
from hearthcast.operators import validation
from hearthcast.operators.frames import unpivot_features, create_small_df
from hearthcast.operators.splits import exact_holdout, assign_split
from hearthcast.profiles import DISTRICT, HOUSE, SIGNED_FEATURES
from hearthcast.sources.csv_files import write_csv
from hearthcast.sources.tables import read_table
from hearthcast.storage import resolve_job_dir

log = logging.getLogger(__name__)

FOREST_BINS = 32


def stage_datasets(df: DataFrame, key: str, staging_dir: str) -> dict[str, DataFrame]:
    """Write an exact 20% holdout of ``df`` as the CSV dataset ``streaming`` and the rest as ``train``."""
    is_holdout = exact_holdout(df, [key])
    splits = {"train": df.filter(~is_holdout), "streaming": df.filter(is_holdout)}
    return {
        name: write_csv(split_df, f"{staging_dir}/{name}")
        for name, split_df in splits.items()
    }


def prepare_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Hold out 20% of the districts for streaming, stage both splits as CSV, and read them back."""
    staged_dfs = stage_datasets(
        read_table(spark, data_dir, DISTRICT.table),
        DISTRICT.key,
        resolve_job_dir(spark, out_dir),
    )
    train_df, streaming_df = (
        df.select(
            DISTRICT.key, lit(name).alias("dataset"), *DISTRICT.features, DISTRICT.label
        )
        for name, df in staged_dfs.items()
    )
    return train_df.unionByName(streaming_df)


def check_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each district against the form's input rules and write the rows partitioned by outcome."""
    reasons = validation.format_validation_errors(
        validation.validate_features(DISTRICT.features, SIGNED_FEATURES)
    )
    validated_df = read_table(spark, data_dir, DISTRICT.table).withColumn(
        "reasons", reasons
    )
    outcomes_df = validated_df.withColumn(
        "outcome", when(col("reasons") == "", "accepted").otherwise("rejected")
    )
    path = f"{resolve_job_dir(spark, out_dir)}/districts"
    outcomes_df.write.partitionBy("outcome").parquet(path, mode="overwrite")
    stored_df = spark.read.schema(outcomes_df.schema).parquet(path)
    return stored_df.select(
        DISTRICT.key, (col("outcome") == "accepted").alias("accepted"), "reasons"
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the houses roughly 80/20 into train and test. A listing's rows share a split to prevent leakage."""
    houses_df = read_table(spark, data_dir, HOUSE.table)
    split_df = houses_df.select(
        HOUSE.key, HOUSE.label, assign_split([HOUSE.key]).alias("subset")
    )
    log.info(
        "%d rows: %d for training, %d for testing", *count_subsets(split_df).first()
    )
    return split_df


def count_subsets(split_df: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``n_train`` and ``n_test`` from the ``subset`` column in a single pass."""
    subset_counts = [
        count_if(col("subset") == name).alias(f"n_{name}") for name in ("train", "test")
    ]
    return split_df.agg(count("*").alias("n_rows"), *subset_counts)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each house's feature vector, dropping rows with an invalid feature."""
    assembled_df = build_assembler(HOUSE.features).transform(
        HOUSE.scorable(read_table(spark, data_dir, HOUSE.table))
    )
    return assembled_df.select(
        HOUSE.key,
        vector_to_array("features").alias("features"),
        col(HOUSE.label).alias("price"),
    )


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts, summary statistics and price correlation for each house column in a single pass."""
    column_names = [*HOUSE.features, HOUSE.label]
    unpivoted_df = read_table(spark, data_dir, HOUSE.table).select(
        finite_or_null(HOUSE.label).alias("price"),
        lit(True).alias("is_cell"),
        unpivot_features(column_names),
    )
    # Placeholder rows keep every column in the profile of an empty table without affecting the statistics.
    placeholder_df = create_small_df(
        spark, [{"feature": name} for name in column_names], "feature string"
    )
    value = finite_or_null("value")
    x = when(col("price").isNotNull(), value)
    y = when(value.isNotNull(), col("price"))
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return (
        unpivoted_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy(col("feature").alias("column_name"))
        .agg(
            (count("is_cell") - count("value")).alias("n_null"),
            (count("value") - count(value)).alias("n_not_finite"),
            count(value).alias("n_finite"),
            count_if(value < 0).alias("n_negative"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            stddev_pop(value).alias("stddev"),
            when(varies(x) & varies(y), correlation).alias("price_correlation"),
        )
    )


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate equal-frequency bin boundaries using one quantile sketch per district feature."""
    probabilities = [i / FOREST_BINS for i in range(1, FOREST_BINS)]
    quantiles_df = read_table(spark, data_dir, DISTRICT.table).agg(
        *[
            struct(
                count(value).alias("n"),
                percentile_approx(value, probabilities, 2_000).alias("cuts"),
            ).alias(name)
            for name, value in zip(
                DISTRICT.features, map(finite_or_null, DISTRICT.features)
            )
        ]
    )
    feature_bins_df = quantiles_df.unpivot([], DISTRICT.features, "feature", "bins")
    boundaries_df = feature_bins_df.select(
        "feature", "bins.n", posexplode("bins.cuts").alias("place", "cut")
    )
    return boundaries_df.select(
        "feature", (col("place") + 1).alias("cut_no"), col("n").alias("n_values"), "cut"
    )
