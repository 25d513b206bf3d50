"""Every address, number and key in these tests is synthetic or a published example."""

import hashlib
import random
import re
from collections import Counter

import pytest

from hearthcast.llm import pii, queries
from tests.llm.support import (
    count_row_occurrences,
    documents,
    make_edge_case_documents,
    get_executed_plan,
)
from tests.support import read_rows


def extract_digits(text):
    return [int(character) for character in text if character in "0123456789"]


def is_luhn_valid(digits):
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_base_spans_match_reference_patterns(spark):
    rng = random.Random(3)
    fragments = [
        "a",
        "b.c",
        "@",
        "@x.y",
        "_",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "1",
        "25",
        "256",
        "0.0",
        "1.2.3",
        "🙂",
        "4111111111111111",
        "555 01",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=30))) for n in range(1500)
    ] + make_edge_case_documents()
    actual = count_row_occurrences(
        pii.find_personal_data(documents(spark, rows)), "doc_id", "spans"
    ).elements()
    base_spans = Counter(
        (doc_id, tuple(span[:3] for span in spans if span[0] in pii.BASE_KINDS))
        for doc_id, spans in actual
    )
    assert base_spans == Counter(
        (doc_id, reference_pii_spans(text)) for doc_id, text in rows
    )
    assert {span[0] for _, spans in base_spans for span in spans} == set(pii.BASE_KINDS)


def test_job_counts_and_hashes_base_spans(spark, tables):
    def build_expected_row(row):
        spans = reference_pii_spans(row["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{stop}" for kind, start, stop in spans
        )
        counts = (
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        )
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )

    result_df = queries.personal_data(spark, tables)
    assert count_row_occurrences(result_df.drop("spans")) == Counter(
        map(build_expected_row, read_rows(tables, "documents"))
    )


def test_redacts_extended_pii_kinds_using_validators_and_context(spark):
    redactions = {
        "Pay GB82 WEST 1234 5698 7654 32 now": "Pay <IBAN> now",
        "Pay BE68 5390 0754 7034 SOON": "Pay <IBAN> SOON",
        "Pay GB82 WEST 1234 5698 7654 33 now": None,
        "My SSN is 123-45-6789.": "My SSN is <SSN>.",
        "Item 123-45-6789.": None,
        "Call (202) 555-0143 today": "Call <LOCAL_PHONE> today",
        "Call about order 202-555-0143": None,
        "Phone +1 (202) 555-0143": "Phone <PHONE>",
        'token = "9f8e7d6c5b4a39281706f5e4"': 'token = "<SECRET>"',
        "commit 9f8e7d6c5b4a39281706f5e4": None,
        "🙂 +4111111111111111@example.com, 10.0.0.1": "🙂 <EMAIL>, <IP>",
        "4111111111111112 and 10.0.0.256": None,
    }
    docs_df = documents(spark, [*enumerate(redactions), (-1, None), (-2, "")])
    redacted_df = pii.redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [
        (n, after or before) for n, (before, after) in enumerate(redactions.items())
    ]
    assert count_row_occurrences(redacted_df, "doc_id", "text") == Counter(
        [*expected, (-1, None), (-2, "")]
    )


def test_context_adjusts_confidence_score(spark):
    texts = [
        "visa 4111111111111111",
        "it is 4111111111111111",
        "invoice 4111111111111111",
    ]
    result_df = pii.find_personal_data(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    )
    assert [row.spans[0].score for row in result_df.collect()] == [1.0, 0.85, 0.55]
    assert "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize("unit", ["a", "1", "999.", "+1 ", "a@", "1 "])
def test_scans_long_repetitive_input_in_linear_time(unit):
    assert pii._find_pii_spans(unit * 300_000 + "@", pii.MIN_SCORE) == []
