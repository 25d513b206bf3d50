"""Column name normalization and label and feature selection."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hearthcast.functions.names import (
    find_name_collisions,
    clean_name,
    make_unique_name,
)

# Name of the label column. If it is absent, the last column is used as the label.
LABEL_NAME = "price"


class Untrainable(ValueError):
    """Raised when the data cannot be used for training. ``status`` holds the reason code."""

    def __init__(self, status: str, detail: str):
        super().__init__(f"{status}: {detail}")
        self.status = status


@dataclass(frozen=True)
class ColumnRoles:
    """The normalized names and column indices of a table's label and features."""

    label: str
    features: list[str]
    places: dict[str, int]


def clean_names(names: Sequence[str]) -> list[str]:
    """Normalize column names, raising on collisions. Unnamed columns get a name based on their index."""
    cleaned = [clean_name(name) for name in names]
    if collisions := find_name_collisions(cleaned):
        raise Untrainable(
            "name_clash", f"the names {collisions} are alike once cleaned"
        )
    return [
        name or make_unique_name(f"_c{index}", cleaned)
        for index, name in enumerate(cleaned)
    ]


def with_clean_names(df: DataFrame) -> DataFrame:
    return df.toDF(*clean_names(df.columns))


def assign_column_roles(
    names: Sequence[str],
    numeric_flags: Sequence[bool],
    exclude: Collection[str] = (),
    allow_text_label: bool = False,
) -> ColumnRoles:
    """Normalize the names and select all numeric columns except the label and ``exclude`` as features."""
    cleaned = clean_names(names)
    label = LABEL_NAME if LABEL_NAME in cleaned else cleaned[-1]
    if not (allow_text_label or numeric_flags[cleaned.index(label)]):
        raise Untrainable(
            "label_not_numeric",
            f"the label {label!r} holds values that are not numbers",
        )
    excluded = {label, *map(clean_name, exclude)}
    features = [
        name
        for name, is_numeric in zip(cleaned, numeric_flags)
        if is_numeric and name not in excluded
    ]
    if not features:
        raise Untrainable(
            "no_features", f"no column beside the label {label!r} is numeric"
        )
    return ColumnRoles(
        label, features, {name: cleaned.index(name) for name in (*features, label)}
    )
