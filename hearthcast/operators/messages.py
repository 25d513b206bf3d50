"""Decoding, validation and encoding of the service's JSON messages, for batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from hearthcast.functions.json_text import (
    is_valid_object,
    to_json_object,
    cast_numeric_fields,
    parse_numeric_fields,
    parse_string_fields,
)
from hearthcast.functions.names import quoted
from hearthcast.functions.numbers import finite_or_null, zero_if_null
from hearthcast.operators.frames import with_columns_evaluated_once

# Reasons for rejecting a message, in order of precedence.
REJECT_REASONS = ("empty", "not_object", "missing_field", "bad_value")

RESULT_PRICES = ("actual_price", "predicted_price")
RESULT_ERRORS = ("error", "error_percentage")


def _with_parsed_payload(messages: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse ``payload`` into the struct ``_object``, which is null unless the payload is a single JSON object."""
    payload = col("payload")
    numbers = col("_numbers")
    strings = col("_texts")
    parsed = messages.withColumn("_numbers", parse_numeric_fields(payload, types))
    reparsed = parsed.withColumn(
        "_texts", when(~is_valid_object(numbers), parse_string_fields(payload, types))
    )
    fields = when(is_valid_object(numbers), numbers).when(
        is_valid_object(strings), cast_numeric_fields("_texts", types)
    )
    return with_columns_evaluated_once(reparsed, {"_object": fields})


def decode(
    messages: DataFrame,
    doubles: Sequence[str] = (),
    integers: Sequence[str] = (),
    required: Sequence[str] = (),
) -> DataFrame:
    """Extract the given ``payload`` fields into columns and add ``is_object`` and ``reject_reason``.

    Fields in ``doubles`` must be unquoted finite numbers, and fields in ``integers`` must be unquoted
    integers that fit in a long. An invalid field becomes null without affecting the others.
    ``reject_reason`` is null for a JSON object in which all ``required`` fields are valid.
    """
    types = dict.fromkeys(doubles, "double") | dict.fromkeys(integers, "long")
    field_refs = {name: f"_object.{quoted(name)}" for name in types}
    validity_checks = {
        name: f"abs({field_refs[name]}) < double('inf')" for name in doubles
    }
    validity_checks |= {name: f"{field_refs[name]} IS NOT NULL" for name in integers}
    empty, not_object, missing_field, bad_value = REJECT_REASONS
    reason = f"""CASE
        WHEN _object IS NULL THEN if(payload <> '', '{not_object}', '{empty}')
        WHEN {" AND ".join(["true", *(validity_checks[name] for name in required)])} THEN NULL
        WHEN {" OR ".join(["false", *(f"{field_refs[name]} IS NULL" for name in required)])} THEN '{missing_field}'
        ELSE '{bad_value}'
    END"""
    return _with_parsed_payload(messages, types).selectExpr(
        *map(quoted, messages.columns),
        "_object IS NOT NULL AS is_object",
        *[
            f"if({validity_checks[name]}, {field_refs[name]}, NULL) AS {quoted(name)}"
            for name in types
        ],
        f"{reason} AS reject_reason",
    )


def is_accepted() -> Column:
    return col("reject_reason").isNull()


def accepted(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that passed validation."""
    return decoded.filter(is_accepted()).drop("is_object", "reject_reason")


def filter_complete_requests(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the messages in which all ``fields`` are finite numbers."""
    return accepted(decode(messages, fields, required=fields))


def filter_labelled_requests(messages: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the requests that have all ``features`` and the label, ``actual_price``."""
    return filter_complete_requests(messages, [*features, "actual_price"])


def filter_messages_with_id(messages: DataFrame) -> DataFrame:
    """Return the messages that have an integer ``id``."""
    return accepted(decode(messages, integers=["id"], required=["id"]))


def decode_results(messages: DataFrame, error_fields: Sequence[str] = ()) -> DataFrame:
    """Decode result messages. ``id`` and both prices are required; ``error_fields`` are optional."""
    return decode(
        messages,
        [*RESULT_PRICES, *error_fields],
        ["id"],
        required=["id", *RESULT_PRICES],
    )


def decode_monitor_results(
    messages: DataFrame, error_fields: Sequence[str] = ()
) -> DataFrame:
    """Decode valid results for the error monitor, using ``error_fields`` as reported, or 0 if missing or invalid."""
    return with_zero_defaults(
        accepted(decode_results(messages, error_fields)), error_fields
    )


def decode_dashboard_messages(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Decode predictions for the dashboard, accepting any JSON object. Missing or invalid fields default to 0."""
    return with_zero_defaults(accepted(decode(messages, fields)), fields)


def with_zero_defaults(decoded: DataFrame, fields: Sequence[str]) -> DataFrame:
    return decoded.withColumns({name: zero_if_null(name) for name in fields})


def encode_request_payload(
    fields: Mapping[str, Column | str], request_id: Column | None = None
) -> Column:
    """Serialize a request as JSON. Non-finite values are omitted because JSON cannot represent them."""
    id_field = {} if request_id is None else {"id": request_id}
    return to_json_object(
        id_field | {name: finite_or_null(value) for name, value in fields.items()}
    )
