"""Numeric expressions that handle nulls, NaN, infinities and non-numeric strings."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, rint, when

from hearthcast.functions.names import column, quoted

DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def is_finite(value: Column | str) -> Column:
    """Return true for a number that is neither NaN nor infinite, and null for null input.

    Spark orders NaN above infinity, so one comparison covers both.
    """
    return F.abs(column(value).cast("double")) < float("inf")


def all_finite(column_names: Iterable[str]) -> Column:
    return expr(
        " AND ".join(
            f"abs(double({quoted(name)})) < double('inf')" for name in column_names
        )
    )


def finite_or_null(value: Column | str) -> Column:
    return when(is_finite(value), column(value).cast("double"))


def zero_if_null(value: Column | str) -> Column:
    return coalesce(column(value), lit(0.0))


def decimal_value(text: Column | str) -> Column:
    """Parse a decimal string as a finite double, returning null if it is invalid.

    Stricter than a cast, which also accepts ``NaN``, ``1d``, hexadecimal and tab-padded text.
    """
    text = column(text)
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & is_finite(number), number)


def round_half_up(value: Column | str) -> Column:
    """Round to the nearest integer as a double, with ties towards positive infinity. Never returns negative zero."""
    value = column(value)
    nearest = rint(value)
    return nearest + when(value - nearest == 0.5, 1.0).otherwise(0.0)


def bucket_index(column_name: str, boundaries: Sequence[float]) -> Column:
    """Count the ascending ``boundaries`` strictly below a column's value, using binary search."""

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        middle = (low + high) // 2
        condition = f"{quoted(column_name)} > {float(boundaries[middle])!r}D"
        return f"if({condition}, {build_search_sql(middle + 1, high)}, {build_search_sql(low, middle)})"

    return expr(build_search_sql(0, len(boundaries)))
