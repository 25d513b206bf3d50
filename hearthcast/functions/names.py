"""Quote column names and sanitize the headers of uploaded files."""

import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_replace, translate

# Characters replaced with underscores, and the prefix added to names that start with a digit.
SEPARATORS = ". -"
DIGIT_PREFIX = "f_"

_OUTER_WHITESPACE_PATTERN = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, escaping special characters. A Column is returned unchanged."""
    return col(quoted(value)) if isinstance(value, str) else value


def clean_name(name: str) -> str:
    """Sanitize a header cell for use as a column name: ``' 3.5 m-x'`` becomes ``'f_3_5_m_x'``."""
    normalized = name.strip().translate(
        str.maketrans(SEPARATORS, "_" * len(SEPARATORS))
    )
    return re.sub(r"\A(?=[0-9])", DIGIT_PREFIX, normalized)


def clean_name_column(name: Column | str) -> Column:
    """Apply the :func:`clean_name` rules to the values of a string column."""
    trimmed = regexp_replace(column(name), _OUTER_WHITESPACE_PATTERN, "")
    normalized = translate(trimmed, SEPARATORS, "_" * len(SEPARATORS))
    return regexp_replace(normalized, r"\A(?=[0-9])", DIGIT_PREFIX)


def find_name_collisions(names: Iterable[str]) -> list[str]:
    """Return the names that are ambiguous under Spark's case-insensitive column resolution."""
    names = list(names)
    counts = Counter(name.lower() for name in names)
    return [name for name in names if counts[name.lower()] > 1]


def make_unique_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``candidate`` until it no longer collides with ``existing_names``, ignoring case."""
    lowercase_names = {name.lower() for name in existing_names}
    while candidate.lower() in lowercase_names:
        candidate += "_"
    return candidate
