"""DuckDB SQL equivalents of the queries in :mod:`hearthcast.plans.delivery`."""

from hearthcast.plans.delivery import TOPICS
from hearthcast.plans.shared_sql import decoded

RECONCILE_REQUESTS_RESULTS = f"""
SELECT sender_id, id, count(*) FILTER (is_request) AS n_requests, count(*) FILTER (NOT is_request) AS n_results,
       CASE WHEN n_requests = 0 THEN 'stray' WHEN n_results = 0 THEN 'unanswered'
            WHEN n_results = n_requests THEN 'matched'
            WHEN n_results < n_requests THEN 'short' ELSE 'surplus' END AS status
FROM (
    SELECT sender_id, id, true AS is_request FROM {decoded("district_requests")}
    UNION ALL
    SELECT sender_id, id, false FROM {decoded("district_results")}
)
WHERE id IS NOT NULL GROUP BY sender_id, id
"""

LATE_MESSAGES = """
SELECT message_id, topic_partition, sender_id,
       max(record_ts) OVER (
           PARTITION BY topic_partition ORDER BY topic_offset RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS newest_before,
       epoch_ms(newest_before) - epoch_ms(record_ts) AS lateness_ms
FROM house_predictions QUALIFY lateness_ms > 600000
"""

CONSUMER_LAG = f"""
WITH messages AS ({" UNION ALL ".join(f"SELECT '{name}' AS topic, * FROM {name}" for name in TOPICS)}),
    daily AS (
        SELECT *, CAST(epoch_ms(epoch_ms(committed_at)) AS DATE) AS day FROM consumer_commits
        QUALIFY 1 = row_number() OVER (
            PARTITION BY group_name, topic_name, topic_partition, day ORDER BY committed_at DESC, commit_id DESC
        )
    )
SELECT group_name, topic_name, daily.topic_partition, day, next_offset, count(message_id) AS n_waiting,
       max(epoch_ms(committed_at) - epoch_ms(record_ts)) AS oldest_wait_ms
FROM daily LEFT JOIN messages
    ON topic = topic_name AND messages.topic_partition = daily.topic_partition
    AND topic_offset >= next_offset AND record_ts <= committed_at
GROUP BY ALL
"""

EXPIRED_MESSAGES = " UNION ALL ".join(
    f"""
    SELECT '{topic}' AS topic_name, topic_partition, first_offset,
           count(*) FILTER (topic_offset < first_offset) AS n_expired,
           count(*) FILTER (topic_offset >= first_offset) AS n_kept,
           CASE WHEN next_offset IS NOT NULL
                THEN count(*) FILTER (topic_offset BETWEEN next_offset AND first_offset - 1) END AS n_lost
    FROM (
        SELECT *, coalesce(
            min(topic_offset) FILTER (epoch_ms(record_ts) >= cutoff) OVER own, max(topic_offset) OVER own + 1
        ) AS first_offset
        FROM (SELECT *, max(epoch_ms(record_ts)) OVER () - 86400000 AS cutoff FROM {topic})
        WINDOW own AS (PARTITION BY topic_partition)
    ) LEFT JOIN (
        SELECT topic_partition, last(next_offset ORDER BY committed_at, commit_id) AS next_offset
        FROM consumer_commits WHERE group_name = '{group}' AND topic_name = '{topic}' GROUP BY ALL
    ) USING (topic_partition)
    GROUP BY topic_partition, first_offset, next_offset
    """
    for topic, group in (
        ("house_requests", "house_scorer"),
        ("house_predictions", "dashboard"),
    )
)
