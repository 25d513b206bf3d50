"""DuckDB SQL equivalents of the jobs in :mod:`hearthcast.plans.serving`."""

from hearthcast.plans.shared_sql import (
    DAY,
    LABELLED_REQUESTS,
    all_finite,
    complete_messages,
    parse_decimal,
    comma_separated,
    scoring_cte,
    tree_traversal_cte,
)
from hearthcast.profiles import DISTRICT, HOUSE, SIGNED_FEATURES

SCORE_HOUSES = f"""{scoring_cte("houses", HOUSE.features, "house/model")}
SELECT house_id, house_price, prediction FROM scored
"""

_NUMBERS = comma_separated(
    f"{parse_decimal(f'texts.{name}')} AS {name}" for name in DISTRICT.features
)

_INPUTS = f"""(
    SELECT call_id, channel, position, {_NUMBERS}
    FROM (
        SELECT call_id, channel, (generate_subscripts(inputs, 1) - 1)::INTEGER AS position, unnest(inputs) AS texts
        FROM (SELECT DISTINCT * FROM service_calls)
    )
)"""

COERCE_FEATURES = f"""
SELECT * EXCLUDE (channel), ({" + ".join(f"({name} IS NULL)::INTEGER" for name in DISTRICT.features)}) AS n_unusable
FROM {_INPUTS}
"""

SCORE_BATCH_CALLS = f"""{scoring_cte(f"(FROM {_INPUTS} WHERE channel = 'batch')", DISTRICT.features, "district/model")}
SELECT call_id, position, success, CASE WHEN success THEN prediction END AS predicted_price
FROM (
    SELECT *, bool_and(coalesce({all_finite(DISTRICT.features)}, false)) OVER (PARTITION BY call_id) AS success
    FROM scored
)
"""

PRICES_THROUGH_OUTAGE = " UNION ALL ".join(
    f"""({scoring_cte(_INPUTS, DISTRICT.features, model_path)}
    SELECT '{phase}' AS phase, call_id, position, '{source}' AS source, prediction AS predicted_price FROM scored)"""
    for phase, source, model_path in (
        ("normal", "shared", "district/model_current"),
        ("outage", "local", "district/model"),
    )
)

_FORMS = f"""(
    SELECT call_id, {_NUMBERS}
    FROM (SELECT DISTINCT call_id, inputs[1] AS texts FROM service_calls WHERE channel = 'form')
)"""

_BAD_FIELD = " ".join(
    f"WHEN {name} IS NULL OR ({name} < 0 AND {name not in SIGNED_FEATURES}) THEN '{name}'"
    for name in DISTRICT.features
)

SCORE_FORM_CALLS = f"""{scoring_cte(_FORMS, DISTRICT.features, "district/model")}
SELECT call_id, bad_field IS NULL AS success, bad_field, CASE WHEN success THEN prediction END AS predicted_price,
       predicted_price * 100000 AS predicted_price_usd,
       '$' || format('{{:,.2f}}', predicted_price_usd) AS formatted_price
FROM (SELECT *, CASE {_BAD_FIELD} END AS bad_field FROM scored)
"""

_LOGGED = f"""(
    SELECT * RENAME (prediction AS logged_prediction)
    FROM {complete_messages("house_predictions", HOUSE.wire_fields, ["prediction"])}
)"""

RESCORE_PREDICTION_LOG = f"""{scoring_cte(_LOGGED, HOUSE.wire_fields, "house/models/version_10")}
SELECT message_id, {DAY} AS day, logged_prediction, prediction AS new_prediction,
       prediction - logged_prediction AS price_change
FROM scored
"""

RESOLVE_MODELS = """
WITH listed AS (
    SELECT *, split_part(model_path, '/', 1) AS store,
           TRY_CAST(regexp_extract(model_path, '^[^/]*/models/version_([0-9]+)$', 1) AS HUGEINT) AS version,
           CASE WHEN NOT has_metadata THEN 'none'
                WHEN model_path = store || '/model_current' THEN 'current'
                WHEN version IS NOT NULL THEN 'version'
                WHEN model_path = store || '/model' THEN 'legacy'
                ELSE 'none' END AS source
    FROM saved_models
)
SELECT store, source, CASE WHEN source <> 'none' THEN model_id END AS model_id,
       CASE WHEN source <> 'none' THEN model_path END AS model_path,
       CASE WHEN source <> 'none' THEN len(feature_names)::INTEGER END AS n_features
FROM listed
QUALIFY 1 = row_number() OVER (
    PARTITION BY store
    ORDER BY list_position(['current', 'version', 'legacy', 'none'], source), version DESC, listed.model_id DESC
)
"""

PROMOTE_BEST_MODEL = f"""{tree_traversal_cte(LABELLED_REQUESTS, DISTRICT.wire_fields, "model_path LIKE 'district/%'")}
SELECT model_path, n_requests, rmse, mae,
       row_number() OVER (ORDER BY rmse, model_path <> 'district/model_current', model_id DESC) = 1 AS best
FROM (
    SELECT model_id, model_path, count(row_no) AS n_requests, sqrt(avg((prediction - actual_price) ** 2)) AS rmse,
           avg(abs(prediction - actual_price)) AS mae
    FROM models LEFT JOIN scored USING (model_id, model_path) GROUP BY ALL
)
"""
