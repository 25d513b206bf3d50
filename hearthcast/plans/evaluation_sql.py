"""DuckDB SQL equivalents of the queries in :mod:`hearthcast.plans.evaluation`."""

from hearthcast.plans.shared_sql import r2, scoring_cte, usable, tree_traversal_cte
from hearthcast.profiles import DISTRICT, HOUSE

_HOUSES = scoring_cte(usable(HOUSE), HOUSE.features, "house/model")
_DISTRICTS = scoring_cte(usable(DISTRICT), DISTRICT.features, "district/model")

PREDICTION_ERRORS = f"""{_DISTRICTS}
SELECT district_id, target AS actual_price, prediction AS predicted_price, prediction - target AS error,
       error / nullif(target, 0) * 100 AS error_percentage, prediction * 100000 AS predicted_price_usd,
       abs(error) * 100 AS abs_error_k
FROM scored
"""

EVALUATE_SAVED_MODELS = f"""{tree_traversal_cte(usable(HOUSE), HOUSE.features, "model_path LIKE 'house/%'")}
SELECT model_path,
       (SELECT count(*)::INTEGER FROM forest_trees WHERE forest_trees.model_id = models.model_id) AS n_trees,
       count(row_no) AS n_rows, sqrt(avg((prediction - house_price) ** 2)) AS rmse,
       avg(abs(prediction - house_price)) AS mae, {r2("prediction - house_price", "house_price")} AS r2
FROM models LEFT JOIN scored USING (model_id, model_path) GROUP BY models.model_id, model_path
"""

ERROR_BY_SEGMENT = f"""{_HOUSES}
SELECT CASE grouping(neighborhood_quality, num_bedrooms) WHEN 0 THEN 'segment'
            WHEN 1 THEN 'quality' ELSE 'total' END AS level,
       neighborhood_quality, num_bedrooms, count(*) AS n_rows, avg(house_price) AS mean_price,
       avg(prediction - house_price) AS bias, avg(abs(prediction - house_price)) AS mae,
       sqrt(avg((prediction - house_price) ** 2)) AS rmse
FROM scored GROUP BY ROLLUP (neighborhood_quality, num_bedrooms) HAVING count(*) > 0
"""

ERROR_BY_MAP_CELL = f"""{_DISTRICTS}
SELECT floor(2 * latitude)::INTEGER AS lat_cell, floor(2 * longitude)::INTEGER AS lon_cell, count(*) AS n_rows,
       avg(target) AS mean_actual, avg(prediction) AS mean_predicted, avg(abs(prediction - target)) AS mae,
       sqrt(avg((prediction - target) ** 2)) AS rmse
FROM scored WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY ALL
"""

FOREST_SIZE_CURVE = f"""{_HOUSES}
SELECT num_trees, sqrt(avg(error ** 2)) AS rmse, avg(abs(error)) AS mae
FROM (
    SELECT (row_number() OVER first_trees)::INTEGER AS num_trees,
           avg(mean_price) OVER first_trees - house_price AS error
    FROM leaves JOIN inputs USING (row_no) WINDOW first_trees AS (PARTITION BY row_no ORDER BY tree_id)
)
GROUP BY ALL
"""
