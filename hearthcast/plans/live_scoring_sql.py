"""DuckDB SQL equivalents of the jobs in :mod:`hearthcast.plans.live_scoring`."""

from hearthcast.plans.requests_sql import CLASSIFIED_REQUESTS
from hearthcast.plans.serving_sql import RESOLVE_MODELS
from hearthcast.plans.shared_sql import (
    HOUR,
    HOUSE_REQUESTS,
    LABELLED_REQUESTS,
    complete_messages,
    comma_separated,
    scoring_cte,
    tree_traversal_cte,
)
from hearthcast.profiles import DISTRICT, HOUSE

SCORED_HOUSE_REQUESTS = f"""{scoring_cte(HOUSE_REQUESTS, HOUSE.wire_fields, "house/model")}
SELECT message_id, {comma_separated(HOUSE.wire_fields)}, prediction FROM scored
"""

REJECTED_HOUSE_REQUESTS = f"""
SELECT message_id, sender_id, class AS reject_reason, payload FROM {CLASSIFIED_REQUESTS} WHERE class <> 'valid'
"""

_DISTRICT_REQUESTS = complete_messages(
    "district_requests", DISTRICT.wire_fields, ["actual_price"]
)

SCORED_DISTRICT_REQUESTS = f"""{scoring_cte(_DISTRICT_REQUESTS, DISTRICT.wire_fields, "district/model")}
SELECT message_id, id, actual_price, prediction AS predicted_price, prediction - actual_price AS error,
       error / nullif(actual_price, 0) * 100 AS error_percentage
FROM scored
"""

_IS_SERVED = (
    f"model_id = (SELECT model_id FROM ({RESOLVE_MODELS}) WHERE store = 'house')"
)

SERVED_PREDICTIONS = f"""{tree_traversal_cte(HOUSE_REQUESTS, HOUSE.wire_fields, _IS_SERVED)}
SELECT message_id, model_path, prediction FROM scored
"""

_IS_RELEASE = "regexp_full_match(model_path, 'house/(model|models/version_[0-9]+)')"

PREDICTIONS_BY_RELEASE = f"""{tree_traversal_cte(HOUSE_REQUESTS, HOUSE.wire_fields, _IS_RELEASE)}
SELECT message_id, model_path, prediction
FROM scored JOIN saved_models USING (model_id, model_path)
WHERE model_path = 'house/model' OR saved_at <= record_ts
QUALIFY 1 = row_number() OVER (
    PARTITION BY message_id ORDER BY model_path = 'house/model', saved_at DESC, model_id DESC
)
"""

_IS_COMPARED = "model_path IN ('district/model_current', 'district/models/version_3')"

SHADOW_COMPARISON = f"""{tree_traversal_cte(LABELLED_REQUESTS, DISTRICT.wire_fields, _IS_COMPARED)}
SELECT {HOUR} AS hour_start, count(*) AS n_requests, avg(current_miss) AS current_mae,
       avg(candidate_miss) AS candidate_mae, count(*) FILTER (candidate_miss < current_miss) AS candidate_wins
FROM (
    SELECT message_id, record_ts,
           min(abs(prediction - actual_price)) FILTER (model_path = 'district/model_current') AS current_miss,
           min(abs(prediction - actual_price)) FILTER (model_path <> 'district/model_current') AS candidate_miss
    FROM scored GROUP BY ALL
)
GROUP BY ALL
"""
