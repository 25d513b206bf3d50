"""Helpers for building and reshaping DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit, struct

from hearthcast.functions.names import column


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive ``columns`` so that each is evaluated once per row.

    Catalyst pushes filters through a plain projection by inlining the expression at every
    reference. A generator blocks this predicate pushdown, even if it emits only one row.
    """
    values = struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", inline(array(values)))


def literal_array(values: Sequence[Any], element_type: str) -> Column:
    """Build a constant array from a JSON string, so the plan holds one literal regardless of array length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a report or lookup table, without starting Python workers."""
    return spark.range(0, 1, 1, 1).select(
        inline(literal_array(list(rows), f"struct<{schema}>"))
    )


def explode_groups(key_col: str, groups: Mapping[Any, Sequence[Column]]) -> Column:
    """Return a generator that emits one row per group: its key as ``key_col``, followed by its columns."""
    return inline(
        array(
            *[
                struct(lit(key).alias(key_col), *values)
                for key, values in groups.items()
            ]
        )
    )


def unpivot_features(features: Sequence[str]) -> Column:
    """Return a generator that emits one ``(feature, value)`` row per feature column."""
    return explode_groups(
        "feature",
        {name: [column(name).cast("double").alias("value")] for name in features},
    )
