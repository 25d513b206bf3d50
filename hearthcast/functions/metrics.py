"""Prediction errors and aggregate regression metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, sqrt, try_divide, var_pop, when


def signed_errors(predicted: Column, actual: Column) -> dict[str, Column]:
    """Return ``error`` and ``error_percentage``, positive when the model overpredicts.

    The percentage is null when the actual price is zero.
    """
    error = predicted - actual
    return {"error": error, "error_percentage": try_divide(error, actual) * 100}


def mae(error: Column) -> Column:
    return avg(F.abs(error))


def rmse(error: Column) -> Column:
    return sqrt(avg(error * error))


def varies(value: Column) -> Column:
    """Return true if the values are not all equal. Unlike a variance check, this has no rounding error."""
    return F.max(value) > F.min(value)


def r2(error: Column, actual: Column) -> Column:
    """Compute ``1 - SSE / SST``, which can be negative, unlike ``regr_r2``. Null if ``actual`` is constant."""
    return when(varies(actual), 1 - try_divide(avg(error * error), var_pop(actual)))


def regression_metrics(predicted: Column, actual: Column) -> list[Column]:
    """Return ``rmse``, ``mae`` and ``r2`` expressions for a single-pass aggregation."""
    error = predicted - actual
    return [
        rmse(error).alias("rmse"),
        mae(error).alias("mae"),
        r2(error, actual).alias("r2"),
    ]
