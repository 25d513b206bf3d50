"""DuckDB SQL equivalents of the queries in :mod:`hearthcast.plans.datasets`."""

from hearthcast.plans.shared_sql import finite_or_null, comma_separated, scorable
from hearthcast.profiles import DISTRICT, HOUSE, SIGNED_FEATURES

_FAULTS = comma_separated(
    f"""'{name}:' || CASE WHEN {name} IS NULL THEN 'missing' WHEN NOT isfinite({name}) THEN 'not_finite'
                          WHEN {name} < 0 AND {name not in SIGNED_FEATURES} THEN 'negative' END"""
    for name in DISTRICT.features
)

CHECK_FEATURES = f"""
SELECT district_id, reasons = '' AS accepted, reasons
FROM (SELECT *, concat_ws(',', {_FAULTS}) AS reasons FROM districts)
"""

ASSEMBLE_FEATURES = f"""
SELECT house_id, [{comma_separated(HOUSE.features)}]::DOUBLE[] AS features, house_price AS price FROM {scorable(HOUSE)}
"""

PROFILE_FEATURES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count(raw) AS n_null, count(raw) - count(x) AS n_not_finite,
           count(x) AS n_finite, count(*) FILTER (x < 0) AS n_negative, min(x) AS min_value, max(x) AS max_value,
           avg(x) AS mean_value, stddev_pop(x) AS stddev,
           CASE WHEN count(DISTINCT x) FILTER (y IS NOT NULL) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1
                THEN corr(x, y) END AS price_correlation
    FROM (SELECT {name} AS raw, {finite_or_null(name)} AS x, {finite_or_null("house_price")} AS y FROM houses)
    """ for name in (*HOUSE.features, HOUSE.label))
