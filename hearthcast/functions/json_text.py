"""Strict parsing and serialization of flat JSON messages using Spark's built-in JSON functions.

``from_json`` ignores trailing text after the first value. To detect it, a sentinel field is inserted
before the payload's last brace: the payload is exactly one object only if the sentinel is parsed.

``from_json`` also reports type mismatches in the same way as syntax errors. The few payloads that
fail to parse with a numeric schema are therefore reparsed with a string schema, which fails only on
malformed JSON.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    from_json,
    lit,
    octet_length,
    regexp_replace,
    replace,
    struct,
    substring,
    to_json,
    when,
)

from hearthcast.functions.names import quoted

_END, _BROKEN = "end mark", "broken text"
_END_SENTINEL_VALUE = 8391027465019283
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _BROKEN,
}

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"


def _parse(text: Column, field_types: Mapping[str, str]) -> Column:
    fields_ddl = "".join(
        f"{quoted(name)} {data_type}, " for name, data_type in field_types.items()
    )
    without_last_brace = substring(text.cast("binary"), 1, octet_length(text) - 1).cast(
        "string"
    )
    with_sentinel = concat(
        without_last_brace, lit(f',"{_END}":{_END_SENTINEL_VALUE}}}')
    )
    parsed = from_json(
        with_sentinel,
        f"{fields_ddl}`{_END}` long, `{_BROKEN}` string",
        _STRICT_JSON_OPTIONS,
    )
    return when(text.endswith("}"), parsed)


def is_valid_object(parsed: Column) -> Column:
    """Return true if :func:`parse_numeric_fields` or :func:`parse_string_fields` parsed exactly one valid object."""
    return parsed[_BROKEN].isNull() & parsed[_END].eqNullSafe(_END_SENTINEL_VALUE)


def parse_numeric_fields(payload: Column, field_types: Mapping[str, str]) -> Column:
    """Parse top-level ``double`` or ``long`` fields into a struct. Check :func:`is_valid_object` before using it."""
    return when(
        ~payload.contains(str(_END_SENTINEL_VALUE)), _parse(payload, field_types)
    )


def parse_string_fields(payload: Column, field_names: Iterable[str]) -> Column:
    """Parse top-level fields into a struct of strings, which is valid for any well-formed object.

    A space is inserted after every double quote. It is ignored between tokens but prefixes every key
    and string value. This distinguishes ``"1.5"`` from ``1.5`` and prevents collisions with the sentinel key.
    """
    padded = replace(payload, lit('"'), lit('" '))
    trimmed = regexp_replace(padded, rf"\}}{_WHITESPACE_PATTERN}\z", "}")
    # The sentinel is appended after a comma, so an empty object needs a placeholder field.
    non_empty = regexp_replace(
        trimmed, rf"\A{_WHITESPACE_PATTERN}\{{{_WHITESPACE_PATTERN}\}}\z", '{"":0}'
    )
    return _parse(non_empty, {f" {name}": "string" for name in field_names})


def cast_numeric_fields(struct_col: str, field_types: Mapping[str, str]) -> Column:
    """Cast the :func:`parse_string_fields` result in ``struct_col`` to the :func:`parse_numeric_fields` schema.

    Any value other than null or an unquoted number of the expected type becomes NaN, or null for a long.
    """

    def build_cast_sql(name: str) -> str:
        field = f"{struct_col}.{quoted(' ' + name)}"
        value = f"if(startswith({field}, ' '), NULL, try_cast({field} AS {field_types[name]}))"
        return (
            f"coalesce({value}, if({field} IS NULL, NULL, double('nan')))"
            if field_types[name] == "double"
            else value
        )

    fields_sql = "".join(
        f"{build_cast_sql(name)} AS {quoted(name)}, " for name in field_types
    )
    return expr(f"struct({fields_sql}{struct_col}.`{_END}`, {struct_col}.`{_BROKEN}`)")


def to_json_object(fields: Mapping[str, Column]) -> Column:
    """Serialize ``fields`` as a JSON object, omitting null values."""
    values = [value.alias(name) for name, value in fields.items()]
    return to_json(struct(*values), {"ignoreNullFields": "true"})
