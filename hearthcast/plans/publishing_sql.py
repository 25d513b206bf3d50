"""DuckDB SQL equivalents of the jobs in :mod:`hearthcast.plans.publishing` whose output has no serialized payload."""

from hearthcast.plans.shared_sql import finite_or_null, comma_separated
from hearthcast.plans.uploads_sql import CSV_SCAN_HOUSES
from hearthcast.profiles import HOUSE

PUBLISH_FIRST_RECORDS = f"""
SELECT row_number() OVER (ORDER BY district_id) - 1 AS id, district_id, {finite_or_null("target")} AS actual_price
FROM districts ORDER BY district_id LIMIT 1000
"""

PUBLISH_HOUSE_FILES = f"""
SELECT row_number() OVER (ORDER BY file_id, line_no) - 1 AS position,
       {comma_separated(f"{name} AS {wire_field}" for wire_field, name in HOUSE.columns.items())}
FROM ({CSV_SCAN_HOUSES})
WHERE status = 'ok' AND file_id IN (SELECT file_id FROM csv_lines WHERE folder = 'stream')
"""
