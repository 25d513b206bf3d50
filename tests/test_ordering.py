"""Tests global ordering and splits against plain Python, using skewed data where a third of the rows share a value."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from hearthcast.operators import ordering, splits
from hearthcast.operators.lookup import Lookup
from hearthcast.plans import datasets, delivery
from hearthcast.profiles import DISTRICT
from tests.support import (
    add_messages,
    assert_same_rows,
    message,
    read_rows,
    collect_rows,
)


@pytest.fixture
def many_runs(setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def skewed(spark, many_runs):
    rng = random.Random(3)
    rows = [
        (7 if key % 3 == 0 else rng.randrange(20), key, rng.uniform(-9, 9))
        for key in range(900)
    ]
    rng.shuffle(rows)
    return sorted(rows), spark.createDataFrame(rows, "at long, key long, value double")


def test_rows_are_numbered_in_order_without_gaps(skewed):
    rows, df = skewed
    numbered_df = ordering.number_rows(df, ["at", "key"], "position", start=0)
    assert {row["key"]: row["position"] for row in collect_rows(numbered_df)} == {
        row[1]: i for i, row in enumerate(rows)
    }


def test_sort_spreads_skewed_key_across_partitions(skewed):
    sorted_df = ordering._materialize_sorted_partitions(skewed[1], ["at", "key"])
    assert (
        max(row["count"] for row in collect_rows(sorted_df.groupBy("_run").count()))
        < 900 / 4
    )


def test_trailing_window_spans_block_boundaries(skewed, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 1)
    rows, df = skewed
    windowed_df = ordering.with_trailing_window(
        df,
        ["at", "key"],
        4,
        lambda window: {"total": F.sum("value").over(window.rowsBetween(-4, 0))},
    )
    expected = [
        {
            "key": row[1],
            "position": i + 1,
            "total": sum(frame_row[2] for frame_row in rows[max(i - 4, 0) : i + 1]),
        }
        for i, row in enumerate(rows)
    ]
    assert_same_rows(windowed_df.select("key", "position", "total"), expected)


def test_trailing_window_reshuffles_only_partition_boundary_rows(spark, setting):
    setting("spark.sql.adaptive.enabled", False)
    n_rows = 200_000
    df = spark.range(n_rows).selectExpr(f"id * 7919 % {n_rows} AS key")
    windowed_df = ordering.with_trailing_window(
        df,
        ["key"],
        99,
        lambda window: {"least": F.min("key").over(window.rowsBetween(-99, 0))},
    )
    mismatched_df = windowed_df.filter(
        "position != key + 1 OR least != greatest(key - 99, 0)"
    )
    assert mismatched_df.collect() == [] and windowed_df.count() == n_rows

    def count_shuffle_records(plan):
        n_written = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if plan.nodeName() == "Exchange"
            else 0
        )
        return n_written + sum(
            count_shuffle_records(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    assert (
        0
        < count_shuffle_records(mismatched_df._jdf.queryExecution().executedPlan())
        < n_rows / 20
    )


@pytest.mark.parametrize("parts", [2, 10, 32])
def test_exact_quantiles(skewed, parts):
    rows, df = skewed
    sparse_df = df.withColumns(
        {"few": when(col("key") < 3, col("key")), "none": lit(math.nan)}
    )
    column_values = {
        "at": sorted(row[0] for row in rows),
        "value": sorted(row[2] for row in rows),
        "few": [0, 1, 2],
    }
    assert ordering.exact_quantiles(
        sparse_df, ["at", "value", "few", "none"], parts
    ) == {
        name: [
            values[math.ceil(Fraction(k * len(values), parts)) - 1]
            for k in range(1, parts)
        ]
        for name, values in column_values.items()
    }


@pytest.mark.parametrize("n_rows", [0, 1, 4, 5, 6, 20_640, 600_001])
def test_exact_holdout_selects_one_fifth_of_rows(spark, n_rows):
    df = spark.range(n_rows)
    assert df.filter(splits.exact_holdout(df, ["id"])).count() == math.ceil(n_rows / 5)


def test_exact_holdout_is_independent_of_partitioning_and_id_order(spark):
    def collect_holdout_ids(df):
        return {
            row["id"]
            for row in collect_rows(df.filter(splits.exact_holdout(df, ["id"])))
        }

    holdout_ids = collect_holdout_ids(spark.range(5000))
    assert holdout_ids == collect_holdout_ids(spark.range(4999, -1, -1).repartition(3))
    assert 400 < sum(key < 2500 for key in holdout_ids) < 600


def test_exact_holdout_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="unique"):
        splits.exact_holdout(spark.range(10).withColumn("id", lit(1)), ["id"])


def test_repartition_is_deterministic_and_spreads_duplicates(skewed, monkeypatch):
    monkeypatch.setattr(splits, "COPIES_PER_CHUNK", 16)
    rows, df = skewed

    def repartition_and_collect(source_df):
        return collect_rows(
            splits.repartition_deterministically(
                source_df.select("at"), 4, "copy_no"
            ).withColumn("task", spark_partition_id())
        )

    repartitioned = repartition_and_collect(df)
    assert repartitioned == repartition_and_collect(df.orderBy("value").coalesce(1))
    assert Counter(row["at"] for row in repartitioned) == Counter(
        row[0] for row in rows
    )
    assert len({(row["at"], row["copy_no"]) for row in repartitioned}) == len(rows)
    assert len({row["task"] for row in repartitioned if row["at"] == 7}) == 4


@pytest.mark.parametrize(
    "limit, join", [(10**6, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, skewed, monkeypatch, limit, join
):
    monkeypatch.setattr("hearthcast.operators.lookup.BROADCAST_LIMIT_BYTES", limit)
    rows, df = skewed
    lookup = Lookup(
        spark.range(10).select(col("id").alias("at"), (-col("id")).alias("found")),
        ["at"],
    )
    joined_df = lookup.attach(df, spread_by="key", how="left").select("key", "found")
    assert_same_rows(
        joined_df,
        [{"key": key, "found": -at if at < 10 else None} for at, key, _ in rows],
    )
    assert join in joined_df._jdf.queryExecution().executedPlan().toString()


def test_max_prior_timestamp_propagates_across_blocks_and_offset_gaps(spark, tmp_path):
    rng = random.Random(4)
    messages = [
        message(offset, None, rng.randrange(5000), partition=partition)
        for partition in (0, 1)
        for offset in rng.sample(range(400), 120)
    ]
    add_messages(tmp_path, "topic", messages)
    result_df = delivery.with_max_prior_timestamp(
        spark.read.parquet(str(tmp_path / "topic.parquet")), block_offsets=8
    )

    def get_max_prior_timestamp(msg):
        same_partition = [
            row for row in messages if row["topic_partition"] == msg["topic_partition"]
        ]
        return max(
            (
                row["record_ts"]
                for row in same_partition
                if row["topic_offset"] < msg["topic_offset"]
            ),
            default=None,
        )

    assert {
        row["message_id"]: row["newest_before"] for row in collect_rows(result_df)
    } == {msg["message_id"]: get_max_prior_timestamp(msg) for msg in messages}


def test_random_split_assigns_each_listing_to_one_subset(spark, tables):
    split = collect_rows(datasets.random_split(spark, tables))
    assert Counter(row["house_id"] for row in split) == Counter(
        row["house_id"] for row in read_rows(tables, "houses")
    )
    assignments = sorted({(row["house_id"], row["subset"]) for row in split})
    assert len(assignments) == len(dict(assignments))
    for sample in (
        assignments,
        assignments[: len(assignments) // 2],
        assignments[len(assignments) // 2 :],
    ):
        assert abs(
            sum(subset == "train" for _, subset in sample) / len(sample) - 0.8
        ) <= 2 / math.sqrt(len(sample))


def test_prepare_datasets_is_lossless_and_idempotent(spark, tables, tmp_path):
    datasets.prepare_datasets(spark, tables, str(tmp_path))
    staged = collect_rows(datasets.prepare_datasets(spark, tables, str(tmp_path)))
    source = read_rows(tables, DISTRICT.table)
    assert Counter(row.pop("dataset") for row in staged)["streaming"] == math.ceil(
        len(source) / 5
    )
    assert sorted(map(repr, staged)) == sorted(map(repr, source))
    for name in ("train", "streaming"):
        assert (
            next((tmp_path / name).glob("*.csv"))
            .read_text()
            .startswith("district_id,med_inc,")
        )
