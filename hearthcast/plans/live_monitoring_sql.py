"""DuckDB SQL for the final results of the streaming jobs in :mod:`hearthcast.plans.live_monitoring`.

The dashboard and error monitor queries are defined alongside their batch versions.
"""

from hearthcast.plans.shared_sql import (
    DASHBOARD_MESSAGES,
    DAY,
    ORDER_BY_MESSAGE,
    VALID_RESULTS,
    all_finite,
    decoded,
)
from hearthcast.profiles import HOUSE

PRICE_STATS_BY_SENDER = f"""
SELECT sender_id, count(*) AS total, avg(prediction) FILTER (age <= 100) AS avg_price,
       max(prediction) FILTER (age <= 100) AS max_price, min(prediction) FILTER (age <= 100) AS min_price,
       arg_max(prediction, id) AS last_price
FROM (SELECT *, row_number() OVER (PARTITION BY sender_id ORDER BY id DESC) AS age FROM {DASHBOARD_MESSAGES})
GROUP BY sender_id
"""

SLIDING_ERRORS = f"""
SELECT to_timestamp((floor(epoch_ms(record_ts) / 900000) - back) * 900) AS window_start, count(*) AS samples,
       avg(error_k) AS mae_k, sqrt(avg(error_k ** 2)) AS rmse_k
FROM {VALID_RESULTS}, range(4) AS quarters(back) GROUP BY ALL
"""

ERROR_ALERTS = f"""
SELECT message_id, record_ts, CASE WHEN mae_k > 35 THEN 'alert' ELSE 'normal' END AS state, mae_k
FROM (
    SELECT message_id, record_ts, avg(error_k) OVER recent AS mae_k FROM {VALID_RESULTS}
    WINDOW recent AS ({ORDER_BY_MESSAGE} ROWS 99 PRECEDING) QUALIFY count(*) OVER recent = 100
)
QUALIFY (mae_k > 35) IS DISTINCT FROM lag(mae_k > 35) OVER ({ORDER_BY_MESSAGE})
"""

CONSUMER_POSITIONS = " UNION ALL ".join(
    f"""
    SELECT '{group}' AS group_name, topic_partition, start_offset, count(*) FILTER (is_unread) AS n_delivered,
           count(doc) FILTER (is_unread) AS n_objects,
           coalesce(max(topic_offset) FILTER (is_unread) + 1, start_offset) AS next_offset
    FROM (
        SELECT *, coalesce(committed, {default_offset}) AS start_offset, topic_offset >= start_offset AS is_unread
        FROM {decoded(topic)} LEFT JOIN (
            SELECT topic_partition, last(next_offset ORDER BY committed_at, commit_id) AS committed
            FROM consumer_commits WHERE group_name = '{group}' AND topic_name = '{topic}' GROUP BY ALL
        ) USING (topic_partition)
        WINDOW own_partition AS (PARTITION BY topic_partition)
    )
    GROUP BY topic_partition, start_offset
    """
    for group, topic, default_offset in (
        ("dashboard", "house_predictions", "max(topic_offset) OVER own_partition + 1"),
        ("error_monitor", "district_results", "min(topic_offset) OVER own_partition"),
    )
)


def _unconsumed_messages(messages: str, group: str, topic: str) -> str:
    """Build a subquery of the ``messages`` a consumer group has not read, ranked by ``age`` (1 is the newest)."""
    return f"""(
        SELECT *, row_number() OVER (ORDER BY record_ts DESC, message_id DESC) AS age FROM {messages}
        WHERE message_id IN (
            SELECT message_id FROM {topic} JOIN ({CONSUMER_POSITIONS}) USING (topic_partition)
            WHERE group_name = '{group}' AND topic_offset >= start_offset
        )
    )"""


MONITORS_FROM_COMMITS = f"""
SELECT 'dashboard' AS group_name, count(*) AS total, coalesce(avg(prediction) FILTER (age <= 100), 0) AS avg_price,
       coalesce(max(prediction) FILTER (age <= 100), 0) AS max_price,
       coalesce(min(prediction) FILTER (age <= 100), 0) AS min_price, NULL::DOUBLE AS mae_k, NULL::DOUBLE AS rmse_k
FROM {_unconsumed_messages(DASHBOARD_MESSAGES, "dashboard", "house_predictions")}
UNION ALL
SELECT 'error_monitor', count(*), NULL, NULL, NULL, avg(error_k) FILTER (age <= 100),
       sqrt(avg(error_k ** 2) FILTER (age <= 100))
FROM {_unconsumed_messages(VALID_RESULTS, "error_monitor", "district_results")}
"""

ARCHIVED_DAYS = f"""
SELECT {DAY} AS day, count(*) AS n_messages, count(DISTINCT sender_id) AS n_senders, count(prediction) AS n_priced,
       avg(prediction) AS avg_price, min(prediction) AS min_price, max(prediction) AS max_price
FROM {decoded("house_predictions", ["prediction"])} WHERE doc IS NOT NULL GROUP BY ALL
"""

LATEST_RESULTS = f"""
SELECT sender_id, id, message_id, record_ts, actual_price, predicted_price,
       count(*) OVER (PARTITION BY sender_id, id) AS n_received
FROM {VALID_RESULTS}
QUALIFY 1 = row_number() OVER (PARTITION BY sender_id, id ORDER BY record_ts DESC, message_id DESC)
"""

ORIGINAL_REQUESTS = f"""
SELECT message_id, sender_id, record_ts FROM district_requests WHERE payload IS NOT NULL
QUALIFY coalesce(
    epoch_ms(record_ts) - lag(epoch_ms(record_ts)) OVER (PARTITION BY sender_id, payload {ORDER_BY_MESSAGE}) > 3600000, true
)
"""

SCORING_LATENCY = f"""
SELECT request.message_id, request.id, result.message_id AS result_message_id,
       epoch_ms(result.record_ts) - epoch_ms(request.record_ts) AS latency_ms
FROM {decoded("district_requests")} AS request LEFT JOIN {decoded("district_results")} AS result
    ON result.sender_id IS NOT DISTINCT FROM request.sender_id AND result.id = request.id
    AND epoch_ms(result.record_ts) - epoch_ms(request.record_ts) BETWEEN 0 AND 600000
WHERE request.id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY request.message_id ORDER BY result.record_ts, result.message_id)
"""

PRODUCER_RUNS = f"""
SELECT sender_id, min(record_ts) AS run_start, max(record_ts) AS run_end, count(*) AS n_messages,
       count(*) FILTER ({all_finite(HOUSE.wire_fields)}) AS n_valid
FROM (
    SELECT *, count(*) FILTER (gap_ms > 300000) OVER (PARTITION BY sender_id {ORDER_BY_MESSAGE}) AS run
    FROM (
        SELECT *, epoch_ms(record_ts) - lag(epoch_ms(record_ts)) OVER (PARTITION BY sender_id {ORDER_BY_MESSAGE}) AS gap_ms
        FROM {decoded("house_requests", HOUSE.wire_fields)}
    )
)
GROUP BY sender_id, run
"""
