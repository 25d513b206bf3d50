"""DuckDB SQL equivalents of the queries in :mod:`hearthcast.plans.explanations`."""

from hearthcast.plans.shared_sql import (
    finite_or_null,
    comma_separated,
    scorable,
    scoring_cte,
)
from hearthcast.profiles import DISTRICT, HOUSE

_DISTRICTS = scoring_cte(scorable(DISTRICT), DISTRICT.features, "district/model")

_CONTRIBUTION_COLUMNS = comma_separated(
    f"coalesce(sum(mean_price - parent_price) FILTER (tested = {index}), 0) / count(DISTINCT tree_id) AS {name}"
    for index, name in enumerate(DISTRICT.features)
)

PREDICTION_CONTRIBUTIONS = f"""{_DISTRICTS},
    credits AS (
        SELECT row_no, avg(mean_price) FILTER (tested IS NULL) AS base, {_CONTRIBUTION_COLUMNS}
        FROM steps JOIN nodes USING (tree_id, node) GROUP BY row_no
    )
SELECT district_id, credits.* EXCLUDE (row_no), prediction FROM credits JOIN scored USING (row_no)
"""

PREDICTION_SPREAD = f"""{_DISTRICTS},
    spreads AS (
        SELECT row_no, stddev_pop(mean_price) AS stddev, list_sort(list(mean_price)) AS sorted FROM leaves GROUP BY ALL
    )
SELECT district_id, prediction, stddev, sorted[(len(sorted) + 19) // 20] AS low,
       sorted[(19 * len(sorted) + 19) // 20] AS high, {finite_or_null("target")} BETWEEN low AND high AS covered
FROM spreads JOIN scored USING (row_no)
"""

_GRID = """(
    SELECT 'square_footage' AS feature, (step * 500)::INTEGER AS grid_value FROM range(1, 11) AS steps(step)
    UNION ALL
    SELECT 'neighborhood_quality', step::INTEGER FROM range(1, 11) AS steps(step)
)"""

_GRID_INPUTS = f"""(
    SELECT feature, grid_value,
           {comma_separated(f"if(feature = '{name}', grid_value, {name}) AS {name}" for name in HOUSE.features)}
    FROM {scorable(HOUSE)}, {_GRID}
)"""

PARTIAL_DEPENDENCE = f"""{scoring_cte(_GRID_INPUTS, HOUSE.features, "house/model")}
SELECT feature, grid_value, count(row_no) AS n_rows, avg(prediction) AS mean_prediction
FROM {_GRID} LEFT JOIN scored USING (feature, grid_value) GROUP BY ALL
"""
