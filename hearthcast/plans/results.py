"""Evaluation of the served district model over the full result topic."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    least,
    lit,
    row_number,
    sqrt,
    when,
)

from hearthcast.functions import formats
from hearthcast.functions.metrics import mae, r2, rmse, signed_errors
from hearthcast.functions.times import utc_day
from hearthcast.operators import monitoring
from hearthcast.operators.messages import (
    RESULT_ERRORS,
    RESULT_PRICES,
    accepted,
    decode_results,
    is_accepted,
    decode_monitor_results,
    with_zero_defaults,
)
from hearthcast.operators.ordering import with_trailing_window, number_rows
from hearthcast.operators.recent import (
    MESSAGE_ORDER,
    RECENT_MESSAGES,
    collect_latest_messages,
)
from hearthcast.sources.tables import read_balanced
from hearthcast.storage import resolve_job_dir, write_table

log = logging.getLogger(__name__)

WORST_PER_SENDER = 10

# Rounding tolerances for comparing a reported error and its percentage with values recomputed from the prices.
ERROR_TOLERANCE = 0.0001
PERCENTAGE_TOLERANCE = 0.01


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_balanced(spark, data_dir, "district_results")


def _read_results(
    spark: SparkSession, data_dir: str, error_fields: Sequence[str] = ()
) -> DataFrame:
    return decode_monitor_results(_topic(spark, data_dir), error_fields)


def _recompute_errors() -> dict[str, Column]:
    return signed_errors(col("predicted_price"), col("actual_price"))


def valid_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the results that the error monitor accepts. Rejected results are stored with their reason and counted."""
    columns = ["message_id", "id", *RESULT_PRICES, *RESULT_ERRORS]
    decoded = decode_results(_topic(spark, data_dir), RESULT_ERRORS).select(
        *columns, "is_object", "reject_reason"
    )
    stored_results = write_table(decoded, f"{resolve_job_dir(spark, out_dir)}/results")
    reject_counts = stored_results.filter(~is_accepted()).agg(
        count_if(~col("is_object")), count_if("is_object")
    )
    log.info(
        "Skipped %d messages that are no object and %d that lack a required field",
        *reject_counts.first(),
    )
    return with_zero_defaults(accepted(stored_results), RESULT_ERRORS)


def _read_recent_results(spark: SparkSession, data_dir: str) -> DataFrame:
    results = _read_results(spark, data_dir, ["error"]).select(
        *MESSAGE_ORDER, *monitoring.SERIES_FIELDS
    )
    return collect_latest_messages(results, monitoring.SERIES_FIELDS)


def recent_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error monitor's current metrics: MAE and RMSE of the last 100 valid results, in $1,000s."""
    return _read_recent_results(spark, data_dir).select(monitoring.error_metrics())


def recent_error_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error monitor's current chart data: the last 100 valid results, oldest first."""
    return monitoring.error_series(_read_recent_results(spark, data_dir))


def rolling_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error monitor's rolling MAE and RMSE as of each valid result."""
    error_k = col("error_k")

    def compute_metrics(ordered_window: WindowSpec) -> dict[str, Column]:
        trailing_window = ordered_window.rowsBetween(1 - RECENT_MESSAGES, 0)
        return {
            "mae_k": avg(error_k).over(trailing_window),
            "rmse_k": sqrt(avg(error_k * error_k).over(trailing_window)),
        }

    results = _read_results(spark, data_dir, ["error"])
    errors = results.select(
        *MESSAGE_ORDER, monitoring.in_thousands(col("error")).alias("error_k")
    )
    sample_count = least("position", lit(RECENT_MESSAGES)).alias("samples")
    rolling_metrics = with_trailing_window(
        errors, MESSAGE_ORDER, RECENT_MESSAGES - 1, compute_metrics
    )
    return rolling_metrics.select("message_id", sample_count, "mae_k", "rmse_k")


def result_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted values that the error monitor logs for each valid result."""
    return _read_results(spark, data_dir, ["error_percentage"]).select(
        "message_id",
        "id",
        formats.thousands_of_dollars(col("actual_price")).alias("actual_text"),
        formats.thousands_of_dollars(col("predicted_price")).alias("predicted_text"),
        formats.percentage(col("error_percentage")).alias("error_text"),
    )


def calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual prices by exact prediction decile, to reveal bias at low or high predictions."""
    results = _read_results(spark, data_dir).select("message_id", *RESULT_PRICES)
    ranked = number_rows(results, ["predicted_price", "message_id"], "rank", start=0)
    decile = expr(f"rank * 10 div {max(ranked.count(), 1)} + 1").cast("int")
    return ranked.groupBy(decile.alias("decile")).agg(
        count("*").alias("n_results"),
        F.min("predicted_price").alias("min_predicted"),
        F.max("predicted_price").alias("max_predicted"),
        avg("predicted_price").alias("mean_predicted"),
        avg("actual_price").alias("mean_actual"),
        mae(_recompute_errors()["error"]).alias("mae"),
    )


def worst_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's ten largest errors, deduplicating resends. Each task emits only its top ten per sender."""
    deduplicated = (
        _read_results(spark, data_dir)
        .groupBy("sender_id", "id", *RESULT_PRICES)
        .agg(F.min("message_id").alias("message_id"))
        .withColumn("abs_error", F.abs(_recompute_errors()["error"]))
    )
    rank_window = Window.partitionBy("sender_id").orderBy(
        desc("abs_error"), "message_id"
    )
    top_errors = deduplicated.withColumn(
        "error_rank", row_number().over(rank_window)
    ).filter(col("error_rank") <= WORST_PER_SENDER)
    return top_errors.select(
        "message_id", "sender_id", "error_rank", "id", *RESULT_PRICES, "abs_error"
    )


def daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's daily bias and error metrics, along with its cumulative RMSE."""
    error, error_percentage = _recompute_errors().values()
    results_by_day = _read_results(spark, data_dir).groupBy(
        utc_day("record_ts").alias("day")
    )
    daily_metrics = results_by_day.agg(
        count("*").alias("n_results"),
        avg(error).alias("bias"),
        mae(error).alias("mae"),
        rmse(error).alias("rmse"),
        r2(error, col("actual_price")).alias("r2"),
        mae(error_percentage).alias("mape"),
        F.sum(error * error).alias("squared"),
    )
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_window = Window.orderBy("day")
    rmse_to_date = sqrt(
        F.sum("squared").over(cumulative_window)
        / F.sum("n_results").over(cumulative_window)
    )
    return daily_metrics.withColumn("rmse_to_date", rmse_to_date).drop("squared")


def audit_result_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find results whose error fields, which the monitor trusts, are missing or inconsistent with their prices."""
    reported_error, reported_percentage = map(col, RESULT_ERRORS)
    expected_error, expected_percentage = _recompute_errors().values()
    finding = (
        when(reported_error.isNull(), "missing_error")
        .when(F.abs(reported_error - expected_error) > ERROR_TOLERANCE, "wrong_error")
        .when(col("actual_price") == 0, None)
        .when(reported_percentage.isNull(), "missing_percentage")
        .when(
            F.abs(reported_percentage - expected_percentage) > PERCENTAGE_TOLERANCE,
            "wrong_percentage",
        )
    )
    audited = accepted(decode_results(_topic(spark, data_dir), RESULT_ERRORS)).select(
        "message_id",
        "id",
        finding.alias("finding"),
        reported_error.alias("reported_error"),
        expected_error.alias("expected_error"),
    )
    return audited.filter(col("finding").isNotNull())
