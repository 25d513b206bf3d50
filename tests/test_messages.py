"""Check that message decoding matches Python's JSON parser on edge-case and corrupted payloads."""

import json
import math
import random
import sys

from pyspark.sql.functions import col

from hearthcast.operators.messages import decode, encode_request_payload
from tests.support import assert_same_rows, collect_rows

# Synthetic payloads, many of them intentionally malformed.
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "  ",
    "oops",
    "null",
    "5",
    '"text"',
    "{}",
    ' \n{"a": 1, "b": 2.5, "id": 3}\t ',
    '[{"a": 1, "b": 2}]',
    '{"a": 1, "b": 2} and more',
    '{"a": 1, "b": 2}{"a": 3}',
    '{"a": 1, "b": 2}, {"a": 3}',
    '{"a": 1, "b": 2}, {"end": true}]}',
    '{"a": 1, "b": 2}]}',
    '{"a": 1, "b": 2}}',
    "{ \n} ",
    "{}{}",
    '{"a": 1, "b": {}',
    '{"a": 1, "b": "2}',
    '{"a": 1, "b": 2, "end mark": 8391027465019283} and more}',
    '{"a": 1, "b": 2, "end mark": 8391027465019283}',
    '{"a": 8391027465019283, "b": 2, "end mark": "early", "broken text": "no"}',
    '{"a": 1, "b": 2, "end mark": 5} and more}',
    '{"a": 1, "b": 2',
    '{"a": 1, "b": 2,}',
    "{'a': 1, 'b': 2}",
    '{"a": 01, "b": 2}',
    '{"a": "1.5", "b": 2, "id": "7"}',
    '{"a": "NaN", "b": ""}',
    '{"a": NaN, "b": -Infinity, "id": Infinity}',
    '{"a": 1e999, "b": 1E-3, "id": 1e2}',
    '{"a": ' + "9" * 400 + ', "b": 123456789012345678901234567890}',
    '{"a": null, "b": true, "id": null}',
    '{"A": 1, "b": 2, "ID": 3}',
    '{" a": 1, "b": 2}',
    '{"\\u0061": 4, "b": -0.0}',
    '{"a": 1, "a": 2, "b": 3, "b": "last"}',
    '{"a": "first", "a": 2, "b": 3, "b": null}',
    '{"a": {"b": 1}, "b": [2], "inner": {"id": 3}}',
    '{"a": 1, "b": 2, "id": 1.0}',
    '{"a": 1, "b": 2, "id": 9223372036854775807}',
    '{"a": 1, "b": 2, "id": 9223372036854775808}',
    '{"a": 1, "b": 2, "note": "a \\"quoted\\": } 庭 🏡", "end": true, "broken": "no", "list": []}',
    '{"a": 1, "b": 2, "note": "line\nbreak"}',
    '{"a": "bad \\q escape", "b": 2}',
    '{"a": 1, "b": 2, "note": "' + "long " * 20_000 + '"}',
]


def expected_row(payload):
    try:
        document = json.loads(payload)
    except (TypeError, ValueError):
        document = None
    fields = document if isinstance(document, dict) else {}

    def get_number(name):
        value = fields.get(name)
        return (
            float(value)
            if type(value) in (int, float) and abs(value) <= sys.float_info.max
            else None
        )

    raw_id = fields.get("id")
    if not isinstance(document, dict):
        reason = "not_object" if payload else "empty"
    elif fields.get("a") is None or fields.get("b") is None:
        reason = "missing_field"
    else:
        reason = "bad_value" if None in (get_number("a"), get_number("b")) else None
    return {
        "payload": payload,
        "is_object": isinstance(document, dict),
        "a": get_number("a"),
        "b": get_number("b"),
        "id": raw_id if type(raw_id) is int and -(2**63) <= raw_id < 2**63 else None,
        "reject_reason": reason,
    }


def assert_decodes_like_python(spark, payloads):
    messages_df = spark.createDataFrame(
        [(payload,) for payload in payloads], "payload string"
    )
    decoded_df = decode(messages_df, ["a", "b"], ["id"], required=["a", "b"])
    assert_same_rows(decoded_df, [expected_row(payload) for payload in payloads])


def test_edge_case_payloads(spark):
    assert_decodes_like_python(spark, EDGE_CASE_PAYLOADS)


def test_corrupted_payloads(spark):
    rng = random.Random(1)
    valid_payload = '{"id": 12, "a": -1.5e2, "x": {"a": [1, "s\\"]", null]}, "b": 30}'

    # Fuzz the payload with one or two random deletions, substitutions or insertions.
    def corrupt_payload():
        text = valid_payload
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",:\\ 0.e-'])
                + text[pos + rng.randint(0, 2) :]
            )
        return text

    assert_decodes_like_python(spark, list({corrupt_payload() for _ in range(6000)}))


def test_encoding_preserves_precision_and_omits_null_and_non_finite_values(spark):
    values = [
        0.1 + 0.2,
        -5e-324,
        1.7976931348623157e308,
        2.0e-3,
        None,
        math.nan,
        math.inf,
    ]
    df = spark.createDataFrame(list(enumerate(values)), "n long, x double")
    encoded_df = df.select(
        encode_request_payload({"a": "x"}, col("n")).alias("payload")
    )
    expected = [{"id": n, "a": x} if n < 4 else {"id": n} for n, x in enumerate(values)]
    assert [json.loads(row["payload"]) for row in collect_rows(encoded_df)] == expected
    assert [row["a"] for row in collect_rows(decode(encoded_df, ["a"]))] == [
        *values[:4],
        None,
        None,
        None,
    ]


def test_filter_does_not_duplicate_json_parsing(spark):
    messages_df = spark.range(3).select(col("id").cast("string").alias("payload"))
    decoded_df = decode(messages_df, ["a", "b"], required=["a", "b"]).filter(
        "reject_reason IS NULL AND a > b"
    )
    plan = decoded_df._jdf.queryExecution().optimizedPlan().toString()
    numeric_parse = "from_json(StructField(a,DoubleType"
    string_parse = "from_json(StructField( a,StringType"
    assert (
        plan.count("from_json"),
        plan.count(numeric_parse),
        plan.count(string_parse),
    ) == (2, 1, 1)
