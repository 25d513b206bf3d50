"""DuckDB SQL equivalents of the jobs in :mod:`hearthcast.plans.results`.

The live error monitor's final output matches the same results.
"""

from hearthcast.plans import shared_sql
from hearthcast.plans.shared_sql import DAY, ORDER_BY_MESSAGE, r2

_RESULTS = shared_sql.VALID_RESULTS
_RECENT = f"(FROM {_RESULTS} ORDER BY record_ts DESC, message_id DESC LIMIT 100)"

VALID_RESULTS = f"""
SELECT message_id, id, actual_price, predicted_price, coalesce(error, 0) AS error,
       coalesce(error_percentage, 0) AS error_percentage
FROM {_RESULTS}
"""

RECENT_ERROR_METRICS = f"""
SELECT count(*) AS samples, avg(error_k) AS mae_k, sqrt(avg(error_k ** 2)) AS rmse_k FROM {_RECENT}
"""

RECENT_ERROR_SERIES = f"""
SELECT (row_number() OVER ({ORDER_BY_MESSAGE}) - 1)::INTEGER AS sample_index, message_id, id, actual_price * 100 AS actual_k,
       predicted_price * 100 AS predicted_k, error_k AS abs_error_k
FROM {_RECENT}
"""

ROLLING_ERROR_METRICS = f"""
SELECT message_id, count(*) OVER recent AS samples, avg(error_k) OVER recent AS mae_k,
       sqrt(avg(error_k ** 2) OVER recent) AS rmse_k
FROM {_RESULTS} WINDOW recent AS ({ORDER_BY_MESSAGE} ROWS 99 PRECEDING)
"""

RESULT_LOG_LINES = f"""
SELECT message_id, id, printf('$%.2fK', actual_price * 100) AS actual_text,
       printf('$%.2fK', predicted_price * 100) AS predicted_text,
       printf('%.2f%%', coalesce(error_percentage, 0)) AS error_text
FROM {_RESULTS}
"""

CALIBRATION_BY_DECILE = f"""
SELECT decile, count(*) AS n_results, min(predicted_price) AS min_predicted, max(predicted_price) AS max_predicted,
       avg(predicted_price) AS mean_predicted, avg(actual_price) AS mean_actual, avg(abs(true_error)) AS mae
FROM (
    SELECT *, ((row_number() OVER (ORDER BY predicted_price, message_id) - 1) * 10 // count(*) OVER () + 1)::INTEGER
              AS decile
    FROM {_RESULTS}
)
GROUP BY decile
"""

WORST_RESULTS = f"""
SELECT message_id, sender_id,
       (row_number() OVER (PARTITION BY sender_id ORDER BY abs_error DESC, message_id))::INTEGER AS error_rank,
       id, actual_price, predicted_price, abs_error
FROM (
    SELECT min(message_id) AS message_id, sender_id, id, actual_price, predicted_price, abs(true_error) AS abs_error
    FROM {_RESULTS} GROUP BY ALL
)
QUALIFY error_rank <= 10
"""

DAILY_SCORECARD = f"""
SELECT day, count(*) AS n_results, avg(true_error) AS bias, avg(abs(true_error)) AS mae,
       sqrt(avg(true_error ** 2)) AS rmse,
       {r2("true_error", "actual_price")} AS r2, avg(abs(true_error / nullif(actual_price, 0))) * 100 AS mape,
       sqrt(sum(sum(true_error ** 2)) OVER (ORDER BY day) / sum(count(*)) OVER (ORDER BY day)) AS rmse_to_date
FROM (SELECT *, {DAY} AS day FROM {_RESULTS}) GROUP BY day
"""

AUDIT_RESULT_ERRORS = f"""
SELECT message_id, id,
       CASE WHEN error IS NULL THEN 'missing_error'
            WHEN abs(error - true_error) > 0.0001 THEN 'wrong_error'
            WHEN actual_price <> 0 AND error_percentage IS NULL THEN 'missing_percentage'
            WHEN abs(error_percentage - true_error / nullif(actual_price, 0) * 100) > 0.01 THEN 'wrong_percentage'
       END AS finding,
       error AS reported_error, true_error AS expected_error
FROM {_RESULTS} WHERE finding IS NOT NULL
"""
