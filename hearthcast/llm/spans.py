"""Merge, read and remove half-open [start, stop) spans within documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_sort,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    length,
    lit,
    struct,
    substring,
    transform,
    zip_with,
)

from hearthcast.llm.rows import keyed_content, bloom_left_join, apply_bloom_filter

SPANS_SCHEMA = "array<struct<start:int,stop:int>>"


def merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``ranges`` into a sorted ``spans`` array for each ``row``."""
    window = Window.partitionBy("row").orderBy("start")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    deduplicated = ranges.groupBy("row", "start").agg(F.max("stop").alias("stop"))
    flagged = deduplicated.withColumn("opens", col("start") > prev_max_stop)
    runs = flagged.withColumn("run", count_if("opens").over(window)).groupBy(
        "row", "run"
    )
    span = struct(
        F.min("start").cast("int").alias("start"),
        F.max("stop").cast("int").alias("stop"),
    )
    return (
        runs.agg(span.alias("span"))
        .groupBy("row")
        .agg(array_sort(collect_list("span")).alias("spans"))
    )


def spans_or_empty(spans_column: str) -> Column:
    return coalesce(col(spans_column), array().cast(SPANS_SCHEMA))


def covered(spans_column: str) -> Column:
    """Return the total length of the spans in ``spans_column``, which must not overlap."""
    return aggregate(
        spans_column,
        lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )


def _slice_content(start: Column, stop: Column) -> Column:
    return substring("content", start + 1, stop - start)


def read_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Read the bytes of each span (``row``, ``start``, ``stop``) into ``content``. ``spans`` should be materialized."""
    return read_keyed_spans(keyed_content(docs), spans)


def read_keyed_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Read spans as ``read_spans`` does, from any DataFrame with ``row`` and ``content`` columns."""
    span_columns = [name for name in spans.columns if name != "row"]
    spans_by_row = spans.groupBy("row").agg(
        collect_list(struct(*span_columns)).alias("requests")
    )
    candidates = apply_bloom_filter(texts, spans, "row").dropDuplicates(["row"])
    slices = transform(
        "requests",
        lambda span: span.withField(
            "content", _slice_content(span["start"], span["stop"])
        ),
    )
    return candidates.join(spans_by_row, "row").select(inline(slices))


def remove_spans(docs: DataFrame, removals: DataFrame) -> DataFrame:
    """Apply the materialized ``removals``, returning each document's ``row``, ``content``, ``spans`` and ``kept``."""
    joined = bloom_left_join(keyed_content(docs), removals, "row").withColumn(
        "spans", spans_or_empty("spans")
    )
    starts = array_prepend(col("spans.stop"), 0)
    stops = array_append(col("spans.start"), length("content"))
    # array_join copies bytes without validating UTF-8, so splitting a multi-byte character is safe.
    parts = zip_with(
        starts, stops, lambda start, stop: _slice_content(start, stop).cast("string")
    )
    return joined.withColumn("kept", array_join(parts, "").cast("binary"))
