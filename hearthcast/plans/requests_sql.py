"""DuckDB SQL equivalents of the jobs in :mod:`hearthcast.plans.requests`."""

from hearthcast.plans.shared_sql import (
    DAY,
    HOUSE_REQUESTS,
    all_finite,
    decoded,
    exact_quantiles,
    unpivot_features,
    comma_separated,
)
from hearthcast.profiles import DISTRICT, HOUSE

DECODE_REQUESTS = f"""
SELECT message_id, doc IS NOT NULL AS is_object, id,
       {comma_separated(f"{wire_field} AS {name}" for wire_field, name in DISTRICT.columns.items())}, actual_price
FROM {decoded("district_requests", [*DISTRICT.wire_fields, "actual_price"])}
"""

_HAS_MISSING_FIELD = " OR ".join(
    f"coalesce(json_type(doc, '$.{name}'), 'NULL') = 'NULL'"
    for name in HOUSE.wire_fields
)
_CLASSES = ("empty", "not_object", "missing_field", "bad_value", "valid")

CLASSIFIED_REQUESTS = f"""(
    SELECT *, CASE WHEN coalesce(payload, '') = '' THEN 'empty' WHEN doc IS NULL THEN 'not_object'
                   WHEN {_HAS_MISSING_FIELD} THEN 'missing_field' WHEN {all_finite(HOUSE.wire_fields)} THEN 'valid'
                   ELSE 'bad_value' END AS class
    FROM {decoded("house_requests", HOUSE.wire_fields)}
)"""

REQUEST_QUALITY_REPORT = f"""
SELECT {DAY} AS day, sender_id, count(*) AS n_messages,
       {comma_separated(f"count(*) FILTER (class = '{name}') AS n_{name}" for name in _CLASSES)}
FROM {CLASSIFIED_REQUESTS}
GROUP BY ALL
"""

_REFERENCE_VALUES = unpivot_features("houses", HOUSE.features)
_REQUEST_VALUES = unpivot_features(HOUSE_REQUESTS, HOUSE.features, HOUSE.wire_fields)

FEATURE_DRIFT = f"""
WITH cuts AS (SELECT feature, list(cut) AS cuts FROM {exact_quantiles("houses", HOUSE.features, 10)} GROUP BY ALL),
    known AS (
        SELECT feature, len(list_filter(cuts, lambda cut: cut < value)) AS bin FROM {_REFERENCE_VALUES} JOIN cuts USING (feature)
    ),
    asked AS (
        SELECT {DAY} AS day, feature, value, len(list_filter(cuts, lambda cut: cut < value)) AS bin
        FROM {_REQUEST_VALUES} LEFT JOIN cuts USING (feature)
    ),
    expected AS (
        SELECT feature, each_bin, (count(*) FILTER (bin = each_bin) + 1) / (count(*) + 10) AS p
        FROM known, range(10) AS bins(each_bin) GROUP BY ALL
    ),
    observed AS (
        SELECT day, feature, each_bin, count(*) AS n, avg(value) AS mean,
               (count(*) FILTER (bin = each_bin) + 1) / (count(*) + 10) AS q
        FROM asked, range(10) AS bins(each_bin) GROUP BY ALL
    )
SELECT day, feature, min(n) AS n_requests, min(mean) AS request_mean, sum((q - p) * ln(q / p)) AS psi
FROM observed LEFT JOIN expected USING (feature, each_bin) GROUP BY ALL
"""

OUT_OF_RANGE_REQUESTS = f"""
SELECT message_id, feature, value AS requested, low, high
FROM {_REQUEST_VALUES}
JOIN (SELECT feature, min(value) AS low, max(value) AS high FROM {_REFERENCE_VALUES} GROUP BY ALL) USING (feature)
WHERE value < low OR value > high
"""
