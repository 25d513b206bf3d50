"""Scoring DataFrames with a loaded forest."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from hearthcast.functions.names import column
from hearthcast.models.forest import Forest, prediction


def map_model_inputs(columns: Mapping[str, str] | Sequence[str]) -> dict[str, Column]:
    """Map model input names to source columns. Given a sequence, each input uses the column of the same name."""
    pairs = columns.items() if isinstance(columns, Mapping) else zip(columns, columns)
    return {name: column(source) for name, source in pairs}


def score(
    df: DataFrame,
    forest: Forest,
    columns: Mapping[str, str] | None = None,
    name: str = "prediction",
) -> DataFrame:
    """Add a prediction column to a batch or streaming DataFrame. Rows with a non-finite input get null.

    ``columns`` maps model inputs to DataFrame columns where their names differ.
    """
    source_cols = {
        feature: (columns or {}).get(feature, feature)
        for feature in forest.feature_names
    }
    missing = [source for source in source_cols.values() if source not in df.columns]
    if missing:
        raise ValueError(
            f"The table lacks the model's inputs {missing}; it has {df.columns}."
        )
    return df.withColumn(name, prediction(forest, map_model_inputs(source_cols)))
