"""DuckDB reference queries for :mod:`hearthcast.plans.dashboard` and the streaming dashboard's final state."""

from hearthcast.plans.shared_sql import DASHBOARD_MESSAGES, HOUR

FEED_RECORDS = f"SELECT * EXCLUDE (record_ts, sender_id), epoch_ms(record_ts) AS timestamp_ms FROM {DASHBOARD_MESSAGES}"

LATEST_PREDICTIONS = f"{FEED_RECORDS} ORDER BY id DESC LIMIT 50"

RECENT_PRICE_STATS = f"""
SELECT coalesce(max(id), 0) AS total, coalesce(avg(prediction), 0) AS avg_price,
       coalesce(max(prediction), 0) AS max_price, coalesce(min(prediction), 0) AS min_price
FROM (FROM {DASHBOARD_MESSAGES} ORDER BY id DESC LIMIT 100)
"""

_ROLLING = f"""(
    SELECT message_id, record_ts, id AS total, avg(prediction) OVER recent AS avg_price,
           max(prediction) OVER recent AS max_price, min(prediction) OVER recent AS min_price
    FROM {DASHBOARD_MESSAGES} WINDOW recent AS (ORDER BY id ROWS 99 PRECEDING)
)"""

ROLLING_PRICE_STATS = f"SELECT * EXCLUDE (record_ts) FROM {_ROLLING}"

DASHBOARD_SNAPSHOTS = f"""
SELECT hour_start, count(*) OVER hour AS n_new, total, avg_price, max_price, min_price
FROM (SELECT *, {HOUR} AS hour_start FROM {_ROLLING})
WINDOW hour AS (PARTITION BY hour_start) QUALIFY total = max(total) OVER hour
"""


def _round_half_up(value: str) -> str:
    return f"(floor({value})::HUGEINT + ({value} - floor({value}) >= 0.5)::INTEGER)"


DASHBOARD_CARDS = f"""
SELECT message_id, '$' || format('{{:,}}', {_round_half_up("prediction")}) AS price_text,
       format('{{:,}} sq ft', {_round_half_up("square_footage")}) AS area_text,
       'Built ' || {_round_half_up("year_built")} AS built_text,
       CASE WHEN epoch_ms(record_ts) = 0 THEN 'N/A'
            ELSE strftime(epoch_ms(epoch_ms(record_ts)), '%-I:%M:%S %p') END AS time_text
FROM {DASHBOARD_MESSAGES}
"""
