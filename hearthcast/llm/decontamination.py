"""Detect benchmark contamination in a corpus with a prefix-filtered set join, using only built-in Spark functions.

Each benchmark item is split into sliding windows of words, and each window is a set of shingles at known
offsets. A document can match a window only if it contains one of the window's rarest shingles, so only
those are joined. The corpus is scanned twice and never shuffled: once to count the frequency of the
benchmark's shingles, and once to match the prefixes.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    first,
    floor,
    get,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    translate,
    xxhash64,
    zip_with,
)

from hearthcast.llm.rows import keyed_records, bloom_left_join, row_key
from hearthcast.llm.spans import covered, merge_spans, spans_or_empty
from hearthcast.operators.frames import with_columns_evaluated_once
from hearthcast.storage import materialize, stored_result

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# The benchmark is split into blocks of this estimated size. Each is broadcast and requires its own corpus scans.
BLOCK_BYTES = 256 * 1024 * 1024
_BYTES_PER_WORD = 32


def extract_words(text_col: str) -> Column:
    lowercased = translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _hash_shingle(words_col: str, start: Column, width: int) -> Column:
    """Hash ``width`` words beginning at ``start``, or the remaining words if there are fewer."""
    return xxhash64(*(get(words_col, start + i) for i in range(width)))


def _build_item_windows(items: DataFrame, window_words: int) -> DataFrame:
    tokenized = items.select(
        col("item_id").cast("string").alias("item_id"),
        extract_words("text").alias("words"),
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    exploded = tokenized.filter(size("words") > 0).select(
        "item_id", "words", explode(starts).alias("start")
    )
    return exploded.select(
        "item_id", F.slice("words", "start", window_words).alias("window")
    ).distinct()


def _build_corpus_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return one shingle row per word position and width.

    Within a single whole-stage codegen stage, ``words`` is shared across rows rather than copied.
    """
    tokenized = with_columns_evaluated_once(
        docs.select("doc_id", "text"),
        {"row": row_key(), "words": extract_words("text")},
    )
    exploded = tokenized.select("row", "words", posexplode("words").alias("at", "word"))
    shingles = [_hash_shingle("words", col("at"), width) for width in widths]
    shingle = shingles[0] if len(shingles) == 1 else explode(array(*shingles))
    return exploded.select("row", "words", "at", shingle.alias("shingle"))


def _select_prefix_shingles(
    windows: DataFrame, corpus: DataFrame, shingle_words: int, max_mismatches: int
) -> DataFrame:
    """Select the rarest shingles of each window, such that every match must contain at least one.

    Each mismatched word affects at most ``shingle_words`` shingles, so the prefix needs one more shingle
    than all allowed mismatches can affect.
    """
    max_offset = greatest(size("window") - shingle_words, lit(0))
    allowed_mismatches = least(lit(max_mismatches), floor(max_offset / shingle_words))
    exploded = windows.select(
        "window",
        allowed_mismatches.alias("allowed"),
        explode(sequence(lit(0), max_offset)).alias("offset"),
    )
    shingles = exploded.withColumn(
        "shingle", _hash_shingle("window", col("offset"), shingle_words)
    )
    counts = (
        corpus.join(broadcast(shingles.select("shingle").distinct()), "shingle")
        .groupBy("shingle")
        .count()
    )
    by_frequency = Window.partitionBy("window").orderBy(
        col("count").asc_nulls_first(), "offset"
    )
    ranked = shingles.join(materialize(counts), "shingle", "left").withColumn(
        "rank", row_number().over(by_frequency)
    )
    prefixes = ranked.filter(col("rank") <= col("allowed") * shingle_words + 1)
    return materialize(
        prefixes.filter(col("count").isNotNull()).select(
            "shingle", "offset", "window", "allowed"
        )
    )


def _find_window_matches(corpus: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the ``row``, ``start`` and ``window`` of each verified match."""
    length = size("window")
    start = col("at") - col("offset")
    has_enough_words = length <= size("words")
    in_bounds = start.between(0, size("words") - length)
    candidates = corpus.join(broadcast(prefixes), "shingle").filter(
        has_enough_words & in_bounds
    )
    # Slice out the span before the aggregation, which would otherwise sort a copy of the document per candidate.
    candidate_spans = candidates.select(
        "row",
        start.alias("start"),
        "window",
        "allowed",
        F.slice("words", start + 1, length).alias("found"),
    )
    distinct_spans = candidate_spans.groupBy("row", "start", "window", "allowed").agg(
        first("found").alias("found")
    )
    num_mismatches = size(
        array_remove(
            zip_with("found", "window", lambda actual, expected: actual == expected),
            True,
        )
    )
    return distinct_spans.filter(num_mismatches <= col("allowed")).select(
        "row", "start", "window"
    )


@stored_result
def _hits(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    max_mismatches: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``row``, ``spans`` and ``item_ids`` of each contaminated document."""
    item_windows = materialize(_build_item_windows(items, window_words))
    windows = item_windows.select("window").distinct()
    window_bytes = octet_length(array_join("window", "")) + _BYTES_PER_WORD * size(
        "window"
    )
    width = least(size("window"), lit(shingle_words))
    total_bytes, widths = windows.agg(F.sum(window_bytes), collect_set(width)).first()
    num_blocks = math.ceil(
        (total_bytes or 1) * (max_mismatches * shingle_words + 1) / block_bytes
    )
    corpus = _build_corpus_shingles(docs, sorted(widths) or [shingle_words])

    def find_block_matches(block_id: int) -> DataFrame:
        block_windows = windows.filter(
            pmod(xxhash64("window"), lit(num_blocks)) == block_id
        )
        return materialize(
            _find_window_matches(
                corpus,
                _select_prefix_shingles(
                    block_windows, corpus, shingle_words, max_mismatches
                ),
            )
        )

    matches = reduce(DataFrame.unionByName, map(find_block_matches, range(num_blocks)))
    spans = merge_spans(matches.withColumn("stop", col("start") + size("window")))
    matched_items = (
        matches.select("row", "window").distinct().join(item_windows, "window")
    )
    return spans.join(
        matched_items.groupBy("row").agg(
            array_sort(collect_set("item_id")).alias("item_ids")
        ),
        "row",
    )


def find_contamination(
    docs: DataFrame, items: DataFrame, **search_options
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` for each document.

    ``items`` has ``item_id`` and ``text`` columns. A window is ``window_words`` (default 10) consecutive
    words of an item, or the whole item if it is shorter. ``spans`` holds the word ranges covered by any
    window match, ``n_hit`` counts the words in them, and ``item_ids`` lists the matched items as sorted
    strings. A match may differ in up to ``max_mismatches`` (default 0) words, capped so that at least
    one shingle of ``shingle_words`` (default 3) words is guaranteed to match exactly. ``block_bytes``
    limits the size of each broadcast.

    Null text has no words, and items without words match nothing. Items with a null id still match but
    are omitted from ``item_ids``. Duplicate items count once, and duplicate documents get identical
    results. Very long texts are searched in full, as a single array of words.
    """
    word_counts = docs.select(
        row_key().alias("row"), regexp_count("text", lit(WORD_PATTERN)).alias("n_words")
    )
    joined = bloom_left_join(
        word_counts, _hits(docs, items, **search_options), "row"
    ).withColumn("spans", spans_or_empty("spans"))
    return joined.select(
        col("row.id").alias("doc_id"),
        coalesce("n_words", lit(0)).cast("long").alias("n_words"),
        covered("spans").alias("n_hit"),
        "spans",
        coalesce("item_ids", array().cast("array<string>")).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **search_options) -> DataFrame:
    """Return the documents with no ``find_contamination`` matches, preserving all columns."""
    contaminated = _hits(docs, items, **search_options).select(
        "row", lit(True).alias("hit")
    )
    return (
        bloom_left_join(keyed_records(docs), contaminated, "row")
        .filter(col("hit").isNull())
        .select("record.*")
    )
