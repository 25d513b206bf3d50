"""Split CSV lines into cells and infer their types."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

from hearthcast.functions.numbers import decimal_value

_CELL_PATTERN = r',((?:[^,"]++|"[^"]*+"?+)*+)'
_QUOTED_PART_PATTERN = r'"((?:[^"]++|"")*+)"?+'

# Cell types are bit flags, so the types seen in a column can be aggregated with bitwise OR.
EMPTY = 0
INTEGER = 1
DOUBLE = 2
BOOLEAN = 4
DATE = 8
STRING = 16


def is_blank(text: Column) -> Column:
    """Return true if a cell or line is empty or contains only spaces."""
    return trim(text) == ""


def split_cells(line: Column) -> Column:
    """Split a line into unquoted cells. An unclosed quote extends to the end of the line."""
    raw_cells = regexp_extract_all(concat(lit(","), line), lit(_CELL_PATTERN), 1)
    return when(line.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    return replace(
        regexp_replace(cell, _QUOTED_PART_PATTERN, "$1"), lit('""'), lit('"')
    )


def infer_cell_kind(cell: Column) -> Column:
    """Return the flag of the narrowest type that can represent a cell."""
    text = trim(cell)
    is_date = (
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
        & text.try_cast("date").isNotNull()
    )
    return (
        when(text == "", EMPTY)
        .when(
            text.rlike(r"\A[+-]?+[0-9]++\z") & text.try_cast("long").isNotNull(),
            INTEGER,
        )
        .when(decimal_value(text).isNotNull(), DOUBLE)
        .when(text.rlike(r"(?i)\A(?:true|false)\z"), BOOLEAN)
        .when(is_date, DATE)
        .otherwise(STRING)
    )


def is_numeric(type_mask: Column) -> Column:
    """Return true if a column's ``type_mask`` has at least one numeric flag and no other flags."""
    return type_mask.isin(INTEGER, DOUBLE, INTEGER | DOUBLE)


def resolve_type_name(type_mask: Column) -> Column:
    """Return the name of the common type for all flags in a column's ``type_mask``."""
    return (
        when(type_mask == INTEGER, "integer")
        .when(is_numeric(type_mask), "double")
        .when(type_mask == BOOLEAN, "boolean")
        .when(type_mask == DATE, "date")
        .otherwise("string")
    )
