"""DuckDB SQL equivalents of the jobs in :mod:`hearthcast.plans.topic_operations`."""

from hearthcast.plans.shared_sql import HOUSE_REQUESTS, scoring_cte
from hearthcast.profiles import HOUSE

REQUESTS_THROUGH_RETENTION = f"""{scoring_cte(HOUSE_REQUESTS, HOUSE.wire_fields, "house/model")},
loaded AS (
    SELECT message_id, topic_partition, epoch_ms(record_ts) AS ms,
           row_number() OVER (PARTITION BY topic_partition ORDER BY topic_offset, message_id) AS place,
           count(*) OVER (PARTITION BY topic_partition) // 3 AS third
    FROM house_requests
),
first_expiry AS (
    SELECT *, place > 2 * third OR bool_or(ms >= (SELECT max(ms) - 86400000 FROM loaded WHERE place <= 2 * third))
                  OVER (PARTITION BY topic_partition ORDER BY place) AS survives
    FROM loaded
),
second_expiry AS (
    SELECT *, bool_or(survives AND ms >= (SELECT max(ms) - 86400000 FROM loaded))
                  OVER (PARTITION BY topic_partition ORDER BY place) AS stored
    FROM first_expiry
)
SELECT message_id,
       CASE WHEN place > third AND NOT survives THEN 'lost' WHEN prediction IS NULL THEN 'rejected' ELSE 'scored' END
           AS status,
       if(status = 'scored', prediction, NULL) AS prediction, stored
FROM second_expiry LEFT JOIN scored USING (message_id)
"""
