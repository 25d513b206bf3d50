"""Profiling of client requests: data quality, repeat frequency and drift from the training data."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    avg,
    call_function,
    col,
    concat_ws,
    count_if,
    element_at,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    ln,
    split,
    when,
    xxhash64,
    zip_with,
)

from hearthcast.functions.numbers import bucket_index, finite_or_null
from hearthcast.functions.times import utc_day
from hearthcast.operators.frames import literal_array, explode_groups
from hearthcast.operators.messages import (
    REJECT_REASONS,
    filter_complete_requests,
    decode,
    is_accepted,
)
from hearthcast.operators.ordering import exact_quantiles
from hearthcast.profiles import DISTRICT, HOUSE
from hearthcast.sources.tables import read_balanced, read_table

DRIFT_BINS = 10

# The HLL sketch of distinct houses has 2**14 registers, for a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# A house is reported if it accounts for at least this fraction of all requests. Tracking this many
# houses keeps the sketch's error under 0.011% of all requests.
HEAVY_HITTER_FRACTION = 0.0015
MAX_TRACKED_HOUSES = 20_000


def _read_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_complete_requests(
        read_balanced(spark, data_dir, "house_requests"), HOUSE.wire_fields
    )


def _house_key_columns() -> list[Column]:
    """Return a request's seven feature columns, normalizing -0.0 to 0.0 so that equal values have equal hashes."""
    return [col(name) + 0.0 for name in HOUSE.wire_fields]


def decode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every labelled request into typed columns, keeping any fields that can be parsed."""
    decoded = decode(
        read_balanced(spark, data_dir, "district_requests"),
        [*DISTRICT.wire_fields, "actual_price"],
        ["id"],
    )
    return decoded.select(
        "message_id", "is_object", "id", *DISTRICT.as_features(), "actual_price"
    )


def request_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid house requests, and rejected ones by reason, for each day and sender."""
    decoded = decode(
        read_balanced(spark, data_dir, "house_requests"),
        HOUSE.wire_fields,
        required=HOUSE.wire_fields,
    )
    return decoded.groupBy(utc_day("record_ts").alias("day"), "sender_id").agg(
        F.count("*").alias("n_messages"),
        *[
            count_if(col("reject_reason") == reason).alias(f"n_{reason}")
            for reason in REJECT_REASONS
        ],
        count_if(is_accepted()).alias("n_valid"),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily population stability index (PSI) of each feature, binned by the house table's deciles."""
    houses = read_table(spark, data_dir, HOUSE.table)
    bin_edges = exact_quantiles(houses, HOUSE.features, DRIFT_BINS)

    def bin_features(df: DataFrame, *extra_columns: Column) -> DataFrame:
        columns_by_feature = {
            name: [
                finite_or_null(name).alias("value"),
                bucket_index(name, bin_edges.get(name, [])).alias("bin"),
            ]
            for name in HOUSE.features
        }
        return df.select(
            *extra_columns, explode_groups("feature", columns_by_feature)
        ).filter(col("value").isNotNull())

    def smoothed_proportions() -> Column:
        counts = [count_if(col("bin") == index) for index in range(DRIFT_BINS)]
        return array(*[(count + 1) / (F.count("*") + DRIFT_BINS) for count in counts])

    baseline = dict(
        bin_features(houses).groupBy("feature").agg(smoothed_proportions()).collect()
    )
    baseline_array = literal_array(
        [baseline.get(name) for name in HOUSE.features], "array<double>"
    )
    expected_proportions = element_at(
        baseline_array, array_position(lit(HOUSE.features), col("feature")).cast("int")
    )
    psi_terms = zip_with(
        expected_proportions, "shares", lambda p, q: (q - p) * ln(q / p)
    )
    requests = _read_valid_requests(spark, data_dir).select(
        "record_ts", *HOUSE.as_features()
    )
    return (
        bin_features(requests, utc_day("record_ts").alias("day"))
        .groupBy("day", "feature")
        .agg(
            F.count("*").alias("n_requests"),
            avg("value").alias("request_mean"),
            smoothed_proportions().alias("shares"),
        )
        .withColumn("psi", aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term))
        .drop("shares")
    )


def out_of_range_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request values outside the range of the house table, where a forest cannot extrapolate."""
    range_aggs = [
        array(F.min(finite_or_null(name)), F.max(finite_or_null(name)))
        for name in HOUSE.features
    ]
    feature_ranges = read_table(spark, data_dir, HOUSE.table).agg(*range_aggs).first()
    bounds = [[lit(bound).cast("double") for bound in pair] for pair in feature_ranges]
    columns_by_feature = {
        name: [col(wire_field).alias("requested"), low.alias("low"), high.alias("high")]
        for (wire_field, name), (low, high) in zip(HOUSE.columns.items(), bounds)
    }
    feature_values = _read_valid_requests(spark, data_dir).select(
        "message_id", explode_groups("feature", columns_by_feature)
    )
    return feature_values.filter(~col("requested").between(col("low"), col("high")))


def approx_distinct_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct houses requested, per sender and overall, using HLL sketches."""
    sketch = hll_sketch_agg(xxhash64(*_house_key_columns()), DISTINCT_SKETCH_BITS)
    sender_sketches = (
        _read_valid_requests(spark, data_dir)
        .groupBy("sender_id")
        .agg(F.count("*").alias("n"), sketch.alias("houses"))
    )
    totals = sender_sketches.rollup("sender_id").agg(
        when(grouping_id() == 0, "sender").otherwise("all").alias("level"),
        F.sum("n").alias("n_requests"),
        hll_sketch_estimate(hll_union_agg("houses")).alias("n_houses"),
    )
    return totals.filter(col("n_requests") > 0).select(
        "level", "sender_id", "n_requests", "n_houses"
    )


def frequent_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find houses requested often enough that their predictions are worth caching, using a frequent-items sketch."""
    house_key = concat_ws(
        ",", *[value.cast("string") for value in _house_key_columns()]
    )
    top_k = call_function(
        "approx_top_k",
        house_key,
        lit(math.ceil(2 / HEAVY_HITTER_FRACTION)),
        lit(MAX_TRACKED_HOUSES),
    )
    summary = _read_valid_requests(spark, data_dir).agg(
        F.count("*").alias("n"), top_k.alias("top")
    )
    heavy_hitters = summary.select("n", inline("top")).filter(
        col("count") >= HEAVY_HITTER_FRACTION * col("n")
    )
    feature_values = split("item", ",").cast("array<double>")
    return heavy_hitters.select(
        *[
            feature_values[index].alias(name)
            for index, name in enumerate(HOUSE.wire_fields)
        ],
        col("count").alias("n_requests"),
    )
