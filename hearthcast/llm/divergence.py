"""Term frequency divergence between the sources of a language, and each source's most distinctive terms.

Identical texts within a language are deduplicated into one row with per-source occurrence counts. That row
is tokenized once, and its term counts are weighted by the occurrences. Sources are then compared by the
triangular discrimination of their smoothed term frequencies, using integer arithmetic. Most terms are absent
from most sources, so each pair starts from an all-absent baseline that is corrected only for observed terms.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from hearthcast.llm.arrays import (
    flatten_bytes,
    to_list_array,
    offsets,
    slice_batches,
    split_words,
)
from hearthcast.llm.rows import split_by_bloom_filter
from hearthcast.operators.lookup import Lookup
from hearthcast.operators.ordering import number_rows
from hearthcast.storage import materialize, stored_result

# Fixed-point scale for frequencies, and the additive smoothing constant applied to every count.
SCALE = 1_000_000_000
SMOOTHING = 2

# Each join key pairs two tiles of this many sources.
SOURCES_PER_TILE = 128

# Terms are aggregated in hash buckets, with one bucket per this many bytes of text.
BYTES_PER_BUCKET = 1 << 20

_GROUP_COLUMNS = ["lang", "source"]
_COUNTS_HELD = 600_000
_COUNTS_SCHEMA = (
    "language long, term binary, documents long, groups array<long>, counts array<long>"
)

# Lowercases A-Z and maps non-alphabetic ASCII characters to 0, the term delimiter.
_CASE_FOLD_TABLE = np.array(
    [
        byte if byte > 127 else byte | 0x20 if chr(byte).isalpha() else 0
        for byte in range(256)
    ],
    np.uint8,
)


def deduplicate_texts(texts: DataFrame, duplicate_hashes: DataFrame) -> DataFrame:
    """Return one row per ``language`` and distinct ``text``, with ``copies``: an array of (``group``, ``n``).

    Texts are grouped by content. Those whose ``hash`` is not in ``duplicate_hashes`` are unique and skip the shuffle.
    """
    candidates, unique_texts = split_by_bloom_filter(texts, duplicate_hashes, "hash")
    group_counts = candidates.groupBy("hash", "language", "text", "group").agg(
        F.count("*").alias("n")
    )
    entry = struct("group", "n")
    deduplicated = (
        group_counts.groupBy("hash", "language", "text")
        .agg(collect_list(entry).alias("copies"))
        .drop("hash")
    )
    return deduplicated.union(
        unique_texts.withColumn("n", lit(1).cast("long")).select(
            "language", "text", F.array(entry)
        )
    )


def _sum_by_index(places: np.ndarray, values: np.ndarray) -> np.ndarray:
    sums = np.zeros(places.max(initial=-1) + 1, np.int64)
    np.add.at(sums, places, values)
    return sums


def _aggregate_by_term(
    words: pa.Array, keys: np.ndarray, documents: np.ndarray, entries: tuple
) -> pa.RecordBatch:
    """Sum document counts and (row, group, count) entries by key, encoded as ``language * len(words) + word_id``."""
    row_indices, groups, counts = entries
    keys, row_to_term = np.unique(keys, return_inverse=True)
    n_groups = groups.max(initial=0) + 1
    term_group_keys, entry_to_key = np.unique(
        row_to_term[row_indices] * n_groups + groups, return_inverse=True
    )
    term_offsets = np.searchsorted(term_group_keys, np.arange(len(keys) + 1) * n_groups)
    language_ids, word_ids = np.divmod(keys, max(len(words), 1))
    return pa.record_batch(
        {
            "language": language_ids,
            "term": words.take(word_ids).cast(pa.binary()),
            "documents": _sum_by_index(row_to_term, documents),
            "groups": to_list_array(term_group_keys % n_groups, term_offsets),
            "counts": to_list_array(_sum_by_index(entry_to_key, counts), term_offsets),
        }
    )


def _count_weighted_terms(texts: pa.RecordBatch) -> pa.RecordBatch:
    """Tokenize each text once and weight its term counts by the number of copies in each group."""
    data, text_offsets = flatten_bytes(texts["text"])
    normalized = _CASE_FOLD_TABLE.take(data)
    tokens, token_offsets = split_words(normalized, text_offsets, normalized == 0)
    vocab_size = max(len(tokens.dictionary), 1)
    token_to_text = np.repeat(np.arange(len(texts)), np.diff(token_offsets))
    text_term_keys, term_counts = np.unique(
        token_to_text * vocab_size + tokens.indices.to_numpy(), return_counts=True
    )
    key_offsets = np.searchsorted(
        text_term_keys, np.arange(len(texts) + 1) * vocab_size
    )

    copy_to_text = texts["copies"].value_parent_indices().to_numpy()
    sizes = np.diff(key_offsets)[copy_to_text]
    indices = np.arange(sizes.sum()) + np.repeat(
        key_offsets[copy_to_text] - offsets(sizes)[:-1], sizes
    )
    groups, weights = (
        np.repeat(field.to_numpy(), sizes)
        for field in texts["copies"].flatten().flatten()
    )
    keys = (
        np.repeat(texts["language"].to_numpy()[copy_to_text], sizes) * vocab_size
        + text_term_keys[indices] % vocab_size
    )
    return _aggregate_by_term(
        tokens.dictionary,
        keys,
        weights,
        (np.arange(len(indices)), groups, term_counts[indices] * weights),
    )


def _merged(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.concat_batches(batches)
    batches.clear()
    terms = rows["term"].dictionary_encode()
    keys = (
        rows["language"].to_numpy() * len(terms.dictionary) + terms.indices.to_numpy()
    )
    entries = (
        rows["groups"].value_parent_indices(),
        rows["groups"].flatten(),
        rows["counts"].flatten(),
    )
    return _aggregate_by_term(
        terms.dictionary,
        keys,
        rows["documents"].to_numpy(),
        tuple(array.to_numpy() for array in entries),
    )


def _merge_count_batches(counts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches, buffering about ``_COUNTS_HELD`` counts at a time."""
    buffer, n_buffered = [], 0
    for batch in counts:
        buffer.append(batch)
        n_buffered += len(batch["counts"].flatten())
        if n_buffered >= _COUNTS_HELD:
            yield _merged(buffer)
            n_buffered = 0
    if buffer:
        yield _merged(buffer)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for merged_batch in _merge_count_batches(
        map(_count_weighted_terms, slice_batches(batches, "text"))
    ):
        yield from pa.table(merged_batch).to_batches(20_000)


def _find_frequent_terms(
    texts: DataFrame, n_buckets: int, min_documents: int
) -> DataFrame:
    """Return the terms found in at least ``min_documents`` documents of a language, with per-group counts."""

    def merge_and_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = reduce(
            lambda *pair: _merged(list(pair)),
            _merge_count_batches(batch.drop_columns("bucket") for batch in batches),
        )
        yield total.filter(total["documents"].to_numpy() >= min_documents)

    partial_counts = texts.mapInArrow(_count_terms, _COUNTS_SCHEMA)
    bucketed = partial_counts.withColumn(
        "bucket", pmod(xxhash64("language", "term"), lit(n_buckets))
    )
    return bucketed.groupBy("bucket").applyInArrow(merge_and_filter, _COUNTS_SCHEMA)


def _smoothed_frequency(count: str, total: str) -> Column:
    """Return ``count / total``, scaled and smoothed over ``n_terms`` terms. Uses a decimal if a long would overflow."""
    numerator = f"({count} + {SMOOTHING}L)"
    denominator = f"({total} + {SMOOTHING} * n_terms)"
    decimal_expr = f"CAST({numerator} AS DECIMAL(20)) * {SCALE} div {denominator}"
    return expr(
        f"1 + if({numerator} <= {(2**63 - 1) // SCALE}, {numerator} * {SCALE} div {denominator}, {decimal_expr})"
    )


def _chi_square_term(p: str, q: str) -> Column:
    return expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _tiled_join(
    left_df: DataFrame, right_df: DataFrame, key: str, condition: str
) -> DataFrame:
    """Join on ``key`` and filter by ``condition``, prefixing the non-key columns of ``right_df`` with ``other_``.

    The groups of a language are partitioned into ``tiles``, and each pair of tiles gets its own join key.
    This avoids skew: no single task pairs all sources of a language or of a common term.
    """
    tile = col("group") % col("tiles")
    other_tile = explode(sequence(lit(0).cast("long"), col("tiles") - 1)).alias(
        "across"
    )
    renamed = [
        col(name).alias(f"other_{name}") for name in right_df.columns if name != key
    ]
    left = left_df.select("*", other_tile).withColumn(
        "cell", tile * col("tiles") + col("across")
    )
    right = right_df.select("*", other_tile).select(
        key, *renamed, (col("across") * col("tiles") + tile).alias("cell")
    )
    return left.join(right.hint("merge"), [key, "cell"]).filter(condition)


def _compute_pairwise_divergence(
    groups: DataFrame, term_frequencies: DataFrame
) -> DataFrame:
    """Sum the divergence of each (``group``, ``other_group``) over the vocabulary, from sparse ``term_frequencies``."""
    floors = groups.select("language", "group", "tiles", "floor")
    baseline = _chi_square_term("floor", "other_floor")
    group_pairs = _tiled_join(groups, floors, "language", "group < other_group")
    # Terms with the same frequency contribute equally against a source that lacks them.
    frequency_counts = term_frequencies.groupBy(*floors.columns, "p").agg(
        F.count("*").alias("n")
    )
    one_sided = _tiled_join(
        frequency_counts, floors, "language", "group != other_group"
    )
    postings = term_frequencies.select("term_id", "group", "tiles", "floor", "p")
    shared_terms = _tiled_join(postings, postings, "term_id", "group < other_group")
    correction = (
        _chi_square_term("p", "other_p")
        - _chi_square_term("p", "other_floor")
        - _chi_square_term("floor", "other_p")
        + baseline
    )

    def sum_by_pair(pairs: DataFrame, value: Column) -> DataFrame:
        pair_key = least("group", "other_group").alias("a"), greatest(
            "group", "other_group"
        ).alias("b")
        return pairs.groupBy(*pair_key).agg(F.sum(value).alias("value"))

    partial_sums = (
        sum_by_pair(group_pairs, col("n_terms") * baseline)
        .union(
            sum_by_pair(
                one_sided, col("n") * (_chi_square_term("p", "other_floor") - baseline)
            )
        )
        .union(sum_by_pair(shared_terms, correction))
    )
    symmetric_pairs = "stack(2, a, b, b, a) AS (group, other_group)"
    return (
        partial_sums.groupBy("a", "b")
        .agg(F.sum("value").alias("value"))
        .selectExpr(symmetric_pairs, "value")
    )


def _rank_values(df: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(Window.partitionBy("group").orderBy(desc("value"), "item"))
    return df.select(
        *_GROUP_COLUMNS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


@stored_result
def audit_sources(
    docs: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    sources_per_tile: int = SOURCES_PER_TILE,
) -> DataFrame:
    """Compute the pairwise divergence between sources and each source's most overrepresented terms.

    Reads ``lang``, ``source`` and ``text``. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Terms are runs of letters and non-ASCII characters, with A-Z lowercased. A language's vocabulary consists of
    the terms in at least ``min_documents`` of its documents. In part ``pair``, the items are the language's other
    sources, scored by divergence over the whole vocabulary. In part ``term``, they are the source's ``top_terms``
    most overrepresented terms relative to its language. Items are ranked by descending value, then by byte order.

    A null language, source or text is treated as empty. Duplicate texts and rows count once per occurrence.
    A source without terms is compared like any other; if a language's vocabulary is empty, all its pairs have
    value 0. Other columns are ignored, and empty input gives an empty result. A very long text is
    tokenized in one piece, using arrays of about ten times its size.
    """
    fields = [
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in (*_GROUP_COLUMNS, "text")
    ]
    hashed = docs.select(fields).withColumns(
        {"hash": xxhash64("lang", "text"), "text": col("text").cast("binary")}
    )
    doc_metadata = materialize(
        hashed.select(*_GROUP_COLUMNS, "hash", length("text").alias("n_bytes"))
    )
    n_buckets = (
        1 + (doc_metadata.agg(F.sum("n_bytes")).first()[0] or 0) // BYTES_PER_BUCKET
    )

    # From here on, groups use integer surrogate keys, and a language uses the key of its first group.
    group_ids = number_rows(doc_metadata.select(_GROUP_COLUMNS).distinct(), [], "group")
    n_tiles = ceil(F.count("*") / sources_per_tile).alias("tiles")
    source_lookup = Lookup(
        group_ids.join(
            group_ids.groupBy("lang").agg(F.min("group").alias("language"), n_tiles),
            "lang",
        ),
        _GROUP_COLUMNS,
    )
    duplicate_hashes = doc_metadata.groupBy("hash").count().filter("count > 1")
    texts = deduplicate_texts(
        source_lookup.attach(hashed, spread_by="hash"), duplicate_hashes
    )
    term_id = monotonically_increasing_id()
    frequent_terms = materialize(
        _find_frequent_terms(texts, n_buckets, min_documents).withColumn(
            "term_id", term_id
        )
    )

    lang_term_count = aggregate(
        "counts", lit(0).cast("long"), lambda total, count: total + count
    )
    exploded_counts = inline(arrays_zip("groups", "counts")).alias("group", "count")
    term_counts = frequent_terms.withColumn("in_lang", lang_term_count).select(
        "*", exploded_counts
    )
    group_totals = term_counts.groupBy("group").agg(F.sum("count").alias("total"))
    vocab_stats = frequent_terms.groupBy("language").agg(
        F.count("*").alias("n_terms"), F.sum(lang_term_count).alias("lang_total")
    )
    group_stats = (
        source_lookup.rows.join(group_totals, "group", "left")
        .join(vocab_stats, "language", "left")
        .fillna(0)
    )
    floor = when(col("n_terms") > 0, _smoothed_frequency("0", "total")).otherwise(1)
    group_lookup = Lookup(group_stats.withColumn("floor", floor), ["group"])

    frequency_columns = {
        "p": _smoothed_frequency("count", "total"),
        "q": _smoothed_frequency("in_lang", "lang_total"),
    }
    term_frequencies = group_lookup.attach(
        term_counts.drop("language"), spread_by="term_id"
    ).withColumns(frequency_columns)
    overrepresented = term_frequencies.filter("p > q").withColumns(
        {"item": col("term").cast("string"), "value": _chi_square_term("p", "q")}
    )
    ranked_terms = _rank_values(overrepresented, "term").filter(
        col("rank") <= top_terms
    )
    other_sources = source_lookup.rows.selectExpr(
        "group AS other_group", "source AS item"
    )
    pairs = (
        _compute_pairwise_divergence(group_lookup.rows, term_frequencies)
        .join(other_sources, "other_group")
        .join(source_lookup.rows, "group")
    )
    return _rank_values(pairs, "pair").union(ranked_terms)
