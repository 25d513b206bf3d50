"""Test helpers for comparing results and building small tables and topics."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from hearthcast.profiles import DatasetProfile

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MONDAY = datetime(2025, 3, 3, tzinfo=timezone.utc)

TOPIC_SCHEMA = pa.schema(
    [
        ("message_id", pa.int64()),
        ("topic_partition", pa.int64()),
        ("topic_offset", pa.int64()),
        ("record_ts", pa.timestamp("us", "UTC")),
        ("sender_id", pa.int64()),
        ("payload", pa.string()),
    ]
)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def _sort_key(row: Mapping) -> list:
    """Build a sort key with exact values first, so floating-point rounding cannot change which rows are paired."""

    def format_value(value):
        return f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)

    values = [
        value.timestamp() * 1000 // 1 if isinstance(value, datetime) else value
        for value in row.values()
    ]
    exact_values = [
        repr(value)
        for value, raw in zip(values, row.values())
        if not isinstance(raw, float | None)
    ]
    return [exact_values, [format_value(value) for value in values]]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table | list[dict],
    expected: DataFrame | pa.Table | list[dict],
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        result if isinstance(result, list) else collect_rows(result)
        for result in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    assert_same_rows(actual, run_duckdb_query(data_dir, sql))


def message(
    offset: int,
    payload: Mapping | str | None,
    seconds: float = 0,
    sender: int | None = 1,
    partition: int = 0,
) -> dict:
    """Build a message timestamped ``seconds`` after ``MONDAY``. Mapping payloads are JSON-encoded; strings are used as is."""
    return {
        "message_id": partition * 10**12 + offset,
        "topic_partition": partition,
        "topic_offset": offset,
        "record_ts": MONDAY + timedelta(milliseconds=round(seconds * 1000)),
        "sender_id": sender,
        "payload": json.dumps(payload) if isinstance(payload, Mapping) else payload,
    }


def add_messages(
    data_dir: Path, topic: str, messages: Iterable[Mapping] | pa.Table
) -> None:
    """Append ``messages`` to the topic directory as a new Parquet part file."""
    topic_dir = data_dir / f"{topic}.parquet"
    topic_dir.mkdir(parents=True, exist_ok=True)
    table = (
        messages
        if isinstance(messages, pa.Table)
        else pa.Table.from_pylist(list(messages), TOPIC_SCHEMA)
    )
    pq.write_table(
        table, topic_dir / f"part-{len(list(topic_dir.iterdir())):05d}.parquet"
    )


def write_csv_lines(
    data_dir: Path, files: Mapping[tuple[str, int], Sequence[str]]
) -> None:
    """Write the ``csv_lines`` table from each file's lines, in reverse so that no job can rely on row order."""
    rows = [
        {"file_id": file_id, "folder": folder, "line_no": line_no, "line": line}
        for (folder, file_id), lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    pq.write_table(pa.Table.from_pylist(rows[::-1]), data_dir / "csv_lines.parquet")


def read_rows(data_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def write_rows(
    data_dir: Path, table: str, rows: Iterable[Mapping], like: str | Path
) -> None:
    """Write ``rows`` using the schema of the same table in the ``like`` directory."""
    schema = pq.read_schema(Path(like) / f"{table}.parquet")
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), data_dir / f"{table}.parquet"
    )


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def read_usable_rows(data_dir: str | Path, profile: DatasetProfile) -> list[dict]:
    required_columns = [*profile.features, profile.label]
    return [
        row
        for row in read_rows(data_dir, profile.table)
        if all(is_finite(row[name]) for name in required_columns)
    ]


def r_squared(pairs: Iterable[tuple[float, float]]) -> float:
    """Compute R-squared (``1 - SSE / SST``) from (actual, predicted) pairs."""
    actual, predicted = np.array(list(pairs)).T
    return 1 - np.mean((predicted - actual) ** 2) / actual.var()


def run_duckdb_query(data_dir: str | Path, sql: str) -> list[dict]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table().to_pylist()
