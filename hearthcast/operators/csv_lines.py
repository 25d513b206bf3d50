"""CSV parsing over a DataFrame of lines: ``folder``, ``file_id``, ``line_no`` and ``line``.

Each line is a row, so one large file gets the same parallelism as many small files. Only header
extraction groups lines by file.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    bit_or,
    col,
    count,
    count_if,
    get,
    min_by,
    posexplode,
    posexplode_outer,
    size,
    struct,
    when,
)

from hearthcast.functions import csv_cells
from hearthcast.functions.numbers import decimal_value
from hearthcast.operators.frames import with_columns_evaluated_once
from hearthcast.operators.lookup import Lookup

FILE_KEY = ["folder", "file_id"]
LINE_KEY = ["file_id", "line_no"]

MAX_DESCRIBED_COLUMNS = 1_000_000


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~csv_cells.is_blank(col("line")))


def extract_file_headers(lines: DataFrame) -> Lookup:
    """Return the line number (``header_no``) and cells (``header``) of each file's first non-blank line."""
    first = (
        drop_blank_lines(lines)
        .groupBy("file_id", "folder")
        .agg(F.min(struct("line_no", "line")).alias("first"))
    )
    header = csv_cells.split_cells(col("first.line"))
    return Lookup(
        first.select(
            *FILE_KEY, col("first.line_no").alias("header_no"), header.alias("header")
        ),
        FILE_KEY,
    )


def explode_header_cells(headers: Lookup) -> DataFrame:
    """Return one row per header cell, with its zero-based column index in ``place``."""
    return headers.rows.select(*FILE_KEY, posexplode("header").alias("place", "name"))


def parse_data_lines(
    lines: DataFrame, headers: Lookup, headerless: Sequence[str] = ()
) -> DataFrame:
    """Split the non-blank lines after each file's header into ``cells``.

    For folders listed in ``headerless``, the first line is also treated as data.
    """
    joined = headers.attach(drop_blank_lines(lines), spread_by="line_no")
    data_lines = joined.filter(
        (col("line_no") > col("header_no")) | col("folder").isin(list(headerless))
    )
    return with_columns_evaluated_once(
        data_lines, {"cells": csv_cells.split_cells(col("line"))}
    )


def _count_cells(
    data_lines: DataFrame, group_cols: Sequence[str], expected_width: Column
) -> DataFrame:
    """Aggregate cell ``kinds`` and counts per column. Lines of the wrong width count under a null ``place``."""
    valid_cells = when(size("cells") == expected_width, col("cells"))
    cells = data_lines.select(
        *group_cols, posexplode_outer(valid_cells).alias("place", "cell")
    )
    return cells.groupBy(*group_cols, "place").agg(
        bit_or(csv_cells.infer_cell_kind(col("cell"))).alias("kinds"),
        count("*").alias("n_cells"),
        count_if(csv_cells.is_blank(col("cell"))).alias("n_empty"),
    )


def profile_file_columns(lines: DataFrame) -> DataFrame:
    """Return one row per file and column: ``place``, ``name``, ``kinds``, ``n_cells`` and ``n_empty``."""
    headers = extract_file_headers(lines)
    counts = _count_cells(parse_data_lines(lines, headers), FILE_KEY, size("header"))
    profiles = explode_header_cells(headers).join(counts, [*FILE_KEY, "place"], "left")
    return profiles.fillna({"kinds": csv_cells.EMPTY, "n_cells": 0, "n_empty": 0})


def parse_by_position(
    lines: DataFrame, names: Sequence[str], headerless: Sequence[str] = ()
) -> DataFrame:
    """Parse data lines by position into the double columns ``names`` and add a ``status`` column.

    The status is ``wrong_cell_count``, ``bad_cell`` or ``ok``. Values are populated only for ``ok``
    lines, and empty cells become null.
    """
    cells = {name: get("cells", index) for index, name in enumerate(names)}
    data_lines = parse_data_lines(lines, extract_file_headers(lines), headerless)
    parsed = with_columns_evaluated_once(
        data_lines, {name: decimal_value(cell) for name, cell in cells.items()}
    )
    invalid_flags = [
        col(name).isNull() & ~csv_cells.is_blank(cell) for name, cell in cells.items()
    ]
    status = (
        when(size("cells") != len(names), "wrong_cell_count")
        .when(array_contains(array(*invalid_flags), True), "bad_cell")
        .otherwise("ok")
    )
    validated = with_columns_evaluated_once(parsed, {"status": status})
    values = [when(col("status") == "ok", col(name)).alias(name) for name in names]
    return validated.select(*FILE_KEY, "line_no", "line", "status", *values)


def parse_by_header(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse the columns ``names`` as doubles using each file's header. Missing or non-numeric values become null."""

    def get_cell(name: str) -> Column:
        return get("cells", (array_position("header", name) - 1).cast("int"))

    data_lines = parse_data_lines(lines, extract_file_headers(lines))
    raw_values = with_columns_evaluated_once(
        data_lines, {name: get_cell(name) for name in names}
    )
    return raw_values.select(
        *LINE_KEY, *[decimal_value(name).alias(name) for name in names]
    )


@dataclass(frozen=True)
class FolderTable:
    """A folder read as one table. All header lines are skipped, and column names come from the first file."""

    names: list[str]
    numeric: list[bool]
    n_lines: int
    lines: DataFrame

    def numbers(self, column_indices: dict[str, int], key_col: str) -> DataFrame:
        """Select a unique ``key_col`` and the given columns as doubles from lines matching the header width."""
        valid_lines = self.lines.filter(size("cells") == len(self.names))
        values = [
            decimal_value(get("cells", index)).alias(name)
            for name, index in column_indices.items()
        ]
        return valid_lines.select(struct(*LINE_KEY).alias(key_col), *values)


def describe_folder_tables(lines: DataFrame) -> dict[str, FolderTable]:
    """Profile all folders that have a header in one pass, collecting only one row per column to the driver."""
    headers = extract_file_headers(lines)
    schemas = Lookup(
        headers.rows.groupBy("folder").agg(min_by("header", "file_id").alias("names")),
        ["folder"],
    )
    data_lines = parse_data_lines(lines, headers)
    counts = _count_cells(
        schemas.attach(data_lines, spread_by="line_no"), ["folder"], size("names")
    )
    names = schemas.rows.select("folder", posexplode("names").alias("place", "name"))
    profiles = (
        names.join(counts, ["folder", "place"], "full")
        .select(
            "folder",
            "place",
            "name",
            "n_cells",
            csv_cells.is_numeric(col("kinds")).alias("numeric"),
        )
        .limit(MAX_DESCRIBED_COLUMNS + 1)
        .collect()
    )
    if len(profiles) > MAX_DESCRIBED_COLUMNS:
        raise ValueError(
            f"The folders have more than {MAX_DESCRIBED_COLUMNS} columns in all."
        )
    profiles_by_folder: dict[str, list] = {}
    for row in profiles:
        profiles_by_folder.setdefault(row.folder, []).append(row)
    tables = {}
    for folder, rows in profiles_by_folder.items():
        columns = sorted(
            (row for row in rows if row.place is not None), key=lambda row: row.place
        )
        tables[folder] = FolderTable(
            names=[row.name for row in columns],
            numeric=[bool(row.numeric) for row in columns],
            n_lines=sum(row.n_cells or 0 for row in rows if row.place in (None, 0)),
            lines=data_lines.filter(col("folder") == folder),
        )
    return tables
