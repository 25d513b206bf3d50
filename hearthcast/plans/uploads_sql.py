"""DuckDB SQL equivalents of the queries in :mod:`hearthcast.plans.uploads`."""

from hearthcast.plans.shared_sql import CSV_LINES, parse_decimal, comma_separated
from hearthcast.profiles import HOUSE

STAGE_CSV_FILES = """
SELECT folder, file_id, count(*) AS n_lines, sum(strlen(line) + 1)::BIGINT AS n_bytes,
       arg_min(line, line_no) AS first_line, arg_max(line, line_no) AS last_line
FROM csv_lines GROUP BY ALL
"""

_COLUMNS = rf"""{CSV_LINES},
    names AS (
        SELECT folder, file_id, generate_subscripts(header, 1)::INTEGER AS position, unnest(header) AS name FROM headers
    ),
    cells AS (
        SELECT folder, file_id, generate_subscripts(cells, 1) AS position, trim(unnest(cells), ' ') AS cell
        FROM lines JOIN headers USING (folder, file_id) WHERE NOT is_header AND len(cells) = len(header)
    ),
    columns AS (
        SELECT folder, file_id, position, name,
               regexp_replace(
                   translate(regexp_replace(name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '. -', '___'), '^([0-9])', 'f_\1'
               ) AS clean_name,
               count(*) FILTER (cell <> '') AS n_values,
               count(*) FILTER (cell = '') AS n_missing,
               CASE WHEN n_values = 0 THEN 'string'
                    WHEN n_values = count_if(regexp_full_match(cell, '[+-]?[0-9]+')
                                             AND TRY_CAST(cell AS BIGINT) IS NOT NULL)
                        THEN 'integer'
                    WHEN n_values = count({parse_decimal("cell")}) THEN 'double'
                    WHEN n_values = count_if(lower(cell) IN ('true', 'false')) THEN 'boolean'
                    WHEN n_values = count_if(regexp_full_match(cell, '\d\d\d\d-\d\d-\d\d')
                                             AND year(TRY_CAST(cell AS DATE)) > 0)
                        THEN 'date'
                    ELSE 'string' END AS inferred_type
        FROM names LEFT JOIN cells USING (folder, file_id, position)
        GROUP BY folder, file_id, position, name
    )
"""

CSV_INFER_SCHEMA = f"""{_COLUMNS}
SELECT folder, file_id, position, name AS header_name, inferred_type, n_values, n_missing FROM columns
"""

NORMALIZE_COLUMNS = f"""{_COLUMNS}
SELECT folder, file_id, position, name AS raw_name, clean_name,
       count(*) OVER (PARTITION BY folder, file_id, lower(clean_name)) > 1 AS clash
FROM columns
"""

RESOLVE_LABEL_FEATURES = f"""{_COLUMNS},
    roles AS (
        SELECT *, inferred_type IN ('integer', 'double') AS is_numeric,
               position = coalesce(min(position) FILTER (clean_name = 'price') OVER file, max(position) OVER file)
                   AS is_label
        FROM columns WINDOW file AS (PARTITION BY folder, file_id)
    )
SELECT folder, file_id, min(clean_name) FILTER (is_label) AS label_source,
       min(position) FILTER (is_label) AS label_position, bool_or(is_label AND is_numeric) AS label_numeric,
       coalesce(string_agg(clean_name, ',' ORDER BY position) FILTER (is_numeric AND NOT is_label), '') AS features,
       (count(*) FILTER (is_numeric AND NOT is_label))::INTEGER AS n_features
FROM roles GROUP BY folder, file_id
"""

_HOUSE_VALUES = comma_separated(
    f"CASE WHEN status = 'ok' THEN {parse_decimal(f'cells[{position}]')} END AS {name}"
    for position, name in enumerate((*HOUSE.features, HOUSE.label), start=1)
)

CSV_SCAN_HOUSES = f"""{CSV_LINES}
SELECT file_id, line_no,
       CASE WHEN len(cells) <> 8 THEN 'wrong_cell_count'
            WHEN len(list_filter(cells, lambda cell: trim(cell, ' ') <> '' AND {parse_decimal("cell")} IS NULL)) > 0
                THEN 'bad_cell'
            ELSE 'ok' END AS status,
       {_HOUSE_VALUES}
FROM lines WHERE folder = 'legacy' OR (folder IN ('train', 'stream') AND NOT is_header)
"""
