"""Detect and redact PII in text using pattern matching, validators and context-based scoring."""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, make_valid_utf8, when

from hearthcast.llm.arrays import values

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.3
MAX_SCORE = 1.0

# Words that make a nearby number less likely to be PII.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "invoice isbn order part serial sku tracking version".split()
)

_FINDINGS_SCHEMA = "struct<spans:array<struct<kind:string,start:int,stop:int,score:double>>,redacted:string>"
_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")
_CONTEXT_WORD_PATTERN = re.compile(r"[^\W\d_]+")


def passes_luhn(digits: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Validate the ISO 13616 checksum: with the first four characters moved to the end, the value mod 97 must be 1."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _is_ip(found: str) -> bool:
    return all(
        len(octet := raw_octet.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for raw_octet in found.split(".")
    )


def _is_card(found: str) -> bool:
    digits = _NON_DIGIT_PATTERN.sub("", found)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(found: str) -> bool:
    return 9 <= len(_NON_DIGIT_PATTERN.sub("", found)) <= 15


def _is_ssn(found: str) -> bool:
    area, group, serial = map(int, found.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_secret(found: str) -> bool:
    return (
        len(set(found)) >= 8
        and any(map(str.isdigit, found))
        and any(map(str.isalpha, found))
    )


SpanFinder = Callable[[str], Iterator[tuple[int, int]]]


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield leftmost local@domain spans, scanning back from the @ to keep the runtime linear on long words."""
    prev_end = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = domain.start()
        while start > prev_end and text[start - 1] in _LOCAL_PART_CHARS:
            start -= 1
        if start < domain.start():
            prev_end = domain.end()
            yield start, prev_end


def _make_regex_finder(
    pattern: str, is_valid: Callable[[str], bool] = bool
) -> SpanFinder:
    regex = re.compile(pattern)
    return lambda text: (
        match.span() for match in regex.finditer(text) if is_valid(match[0])
    )


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Yield IBAN spans. A match may include a trailing uppercase word, so trim groups until the checksum passes."""
    for match in re.finditer(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", text
    ):
        groups = match[0].split(" ")
        while len(candidate := "".join(groups)) >= 15:
            if passes_mod97(candidate):
                yield match.start(), match.start() + len(" ".join(groups))
                break
            groups.pop()


class Recognizer(NamedTuple):
    kind: str
    propose: SpanFinder
    score: float
    context: str


# A base score below MIN_SCORE needs a positive context word. One of 0.8 or more is reported despite negative context.
RECOGNIZERS = (
    Recognizer("email", _find_emails, 0.9, "contact email mail"),
    Recognizer(
        "ip",
        _make_regex_finder(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
        0.8,
        "address client host ip server",
    ),
    Recognizer(
        "card",
        _make_regex_finder(r"[0-9](?:[ -]?[0-9])++", _is_card),
        0.85,
        "amex card credit debit mastercard visa",
    ),
    Recognizer(
        "phone",
        _make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
        0.8,
        "call fax mobile phone tel",
    ),
    Recognizer("iban", _find_ibans, 0.85, "account bank iban konto transfer"),
    Recognizer(
        "ssn",
        _make_regex_finder(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])", _is_ssn),
        0.4,
        "security social ssn",
    ),
    Recognizer(
        "local_phone",
        _make_regex_finder(
            r"(?<![\w-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"
        ),
        0.4,
        "call fax mobile phone tel telephone",
    ),
    Recognizer(
        "secret",
        _make_regex_finder(r"(?<![\w/+-])[A-Za-z0-9_/+-]{20,}+", _is_secret),
        0.3,
        "apikey bearer key password secret token",
    ),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _score_span(recognizer: Recognizer, text: str, start: int, stop: int) -> float:
    context = f"{text[max(0, start - CONTEXT_CHARACTERS) : start]} {text[stop : stop + CONTEXT_CHARACTERS]}"
    words = set(_CONTEXT_WORD_PATTERN.findall(context.lower()))
    context_signal = bool(words.intersection(recognizer.context.split())) - bool(
        words & NEGATIVE_CONTEXT_WORDS
    )
    return round(min(MAX_SCORE, recognizer.score + CONTEXT_WEIGHT * context_signal), 2)


def _find_pii_spans(text: str, min_score: float) -> list[dict]:
    """Return spans sorted by start, then recognizer order. Skip non-base matches fully covered by earlier spans."""
    spans, coverage_mask = [], bytearray(len(text))
    for recognizer in RECOGNIZERS:
        for start, stop in recognizer.propose(text):
            score = _score_span(recognizer, text, start, stop)
            if recognizer.kind in BASE_KINDS or (
                score >= min_score and not all(coverage_mask[start:stop])
            ):
                spans.append(
                    {
                        "kind": recognizer.kind,
                        "start": start,
                        "stop": stop,
                        "score": score,
                    }
                )
                coverage_mask[start:stop] = b"\1" * (stop - start)
    return sorted(spans, key=lambda span: span["start"])


def _redact_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["stop"])
    return "".join([*parts, text[cursor:]])


def _detect_and_redact(min_score: float) -> Column:
    """Return spans and redacted text, or null if no PII is found. Only texts with a digit or @ are sent to Python."""

    @arrow_udf(_FINDINGS_SCHEMA)
    def scan_for_pii(texts: pa.Array) -> pa.Array:
        span_type = pa.struct(
            {
                "kind": pa.string(),
                "start": pa.int32(),
                "stop": pa.int32(),
                "score": pa.float64(),
            }
        )
        findings = (
            (text, _find_pii_spans(text, min_score) if text else [])
            for text in values(texts)
        )
        rows = [
            {"spans": spans, "redacted": _redact_spans(text, spans)} if spans else None
            for text, spans in findings
        ]
        return pa.array(
            rows, pa.struct({"spans": pa.list_(span_type), "redacted": pa.string()})
        )

    return scan_for_pii(when(col("text").rlike("[0-9@]"), make_valid_utf8("text")))


def find_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return the ``doc_id``, PII ``spans`` and ``redacted`` text of each document.

    Each span is (kind, start, stop, score), with offsets in code points. Spans are sorted by start, then
    by ``RECOGNIZERS`` order. Valid ``BASE_KINDS`` matches are always reported; other kinds must reach
    ``min_score``. Overlapping spans are replaced by a single ``<KIND>`` placeholder, using the first span's kind.
    Null or empty texts have no spans and are left unchanged. Duplicate rows get identical results. Long
    texts are scanned without chunking, using a few times their size in memory.
    """
    scanned = docs.select(
        "doc_id", "text", _detect_and_redact(min_score).alias("found")
    )
    spans = coalesce(
        "found.spans", array().cast(scanned.schema["found"].dataType["spans"].dataType)
    )
    return scanned.select(
        "doc_id",
        spans.alias("spans"),
        coalesce("found.redacted", "text").alias("redacted"),
    )


def redact(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Redact PII in ``text`` as ``find_personal_data`` does, preserving all other columns."""
    return docs.withColumn(
        "text", coalesce(_detect_and_redact(min_score)["redacted"], "text")
    )
