"""DuckDB SQL for scoring uploaded files."""

from hearthcast.plans.shared_sql import CSV_LINES, parse_decimal, scoring_cte
from hearthcast.profiles import DISTRICT, DOLLARS_PER_UNIT, HOUSE

_DISTRICT_NAMES = [name.lower() for name in DISTRICT.wire_fields]

_DATA_LINES = f"""({CSV_LINES}
    SELECT *, CASE WHEN list_has_all(names, {HOUSE.features}) THEN 'house/model'
                   WHEN list_has_all(names, {_DISTRICT_NAMES}) THEN 'district/model' END AS fitting
    FROM (
        SELECT folder, file_id, line_no, cells,
               CASE WHEN folder = 'legacy' THEN {[*HOUSE.features, HOUSE.label]}
                    ELSE list_transform(header, lambda name: lower(trim(name, ' '))) END AS names
        FROM lines JOIN headers USING (folder, file_id) WHERE folder = 'legacy' OR NOT is_header
    )
)"""


def _priced_lines_query(
    model_path: str, column_names: list[str], dollars_per_unit: int
) -> str:
    inputs = [
        parse_decimal(f"cells[list_position(names, '{name}')]") for name in column_names
    ]
    return f"""({scoring_cte(f"(FROM {_DATA_LINES} WHERE fitting = '{model_path}')", inputs, model_path)}
        SELECT folder, file_id, line_no, model_path,
               CASE WHEN len(cells) <> len(names) THEN 'wrong_cell_count'
                    WHEN prediction IS NULL THEN 'bad_input' ELSE 'priced' END AS status,
               CASE WHEN len(cells) = len(names) THEN prediction * {dollars_per_unit} END AS price_usd
        FROM scored
    )"""


PRICED_LINES = f"""
{_priced_lines_query("house/model", HOUSE.features, 1)}
UNION ALL {_priced_lines_query("district/model", _DISTRICT_NAMES, DOLLARS_PER_UNIT)}
UNION ALL SELECT folder, file_id, line_no, NULL, 'no_model', NULL FROM {_DATA_LINES} WHERE fitting IS NULL
"""
