"""Validation rules and string-to-double coercion for model inputs."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, when

from hearthcast.functions.names import column
from hearthcast.functions.numbers import decimal_value, is_finite


def validation_error(value: Column, allow_negative: bool) -> Column:
    """Return ``missing``, ``not_finite`` or ``negative`` (unless ``allow_negative``), or null for a valid value."""
    error = when(value.isNull(), "missing").when(~is_finite(value), "not_finite")
    return error if allow_negative else error.when(value < 0, "negative")


def validate_features(
    features: Sequence[str], signed_features: Collection[str]
) -> dict[str, Column]:
    return {
        name: validation_error(column(name), name in signed_features)
        for name in features
    }


def format_validation_errors(errors: Mapping[str, Column]) -> Column:
    """Return comma-separated ``name:error`` pairs, or an empty string if there are no errors."""
    return concat_ws(
        ",", *[concat(lit(f"{name}:"), error) for name, error in errors.items()]
    )


def first_invalid_feature(errors: Mapping[str, Column]) -> Column:
    """Return the name of the first feature that failed validation, or null if all passed."""
    return coalesce(*[when(error.isNotNull(), name) for name, error in errors.items()])


def coerce_to_doubles(
    string_fields: Column, features: Sequence[str]
) -> dict[str, Column]:
    """Convert a struct's string fields to doubles. Anything other than a plain decimal string becomes null."""
    return {name: decimal_value(string_fields[name]) for name in features}
