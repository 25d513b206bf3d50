"""Row keys and Bloom filter helpers for joining results back to input rows without shuffling the whole corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    nullif,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# The Bloom filter has at most this many rows of two longs regardless of input size, so it is safe to broadcast.
BLOOM_FILTER_WORDS = 1 << 20


def row_key(id_column: str = "doc_id", value_column: str = "text") -> Column:
    """Build a composite key that distinguishes rows with null or duplicate ids by value. It sorts by id, nulls last."""
    identifier = col(id_column)
    # nullif makes the fields nullable to match the schema when read back, avoiding a cast and extra shuffle in joins.
    is_null_id, value_hash = (
        nullif(field, lit(None))
        for field in (identifier.isNull(), xxhash64(value_column))
    )
    return struct(
        is_null_id.alias("unnamed"), identifier.alias("id"), value_hash.alias("hash")
    )


def content() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b""))


def keyed_content(docs: DataFrame) -> DataFrame:
    """Return the ``row`` key and binary ``content`` of each document."""
    return docs.select(row_key().alias("row"), content().alias("content"))


def keyed_records(docs: DataFrame) -> DataFrame:
    """Return the ``row`` key, with all input columns nested in a ``record`` struct to avoid name collisions."""
    return docs.select(row_key().alias("row"), struct("*").alias("record"))


def get_column_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that appear in more than one row."""
    return df.groupBy(key).count().filter("count > 1").select(key)


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, join_key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``join_key`` may be in ``keys`` and rows whose key definitely is not.

    Uses a broadcast Bloom filter, so ``df`` is not shuffled. Above roughly ten million keys the filter
    saturates and yields more false positives, which enlarges the downstream join but does not affect results.
    """
    key_hash = xxhash64(join_key)
    word_index = pmod(key_hash, lit(BLOOM_FILTER_WORDS))
    bit_positions = (
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (32, 48)
    )
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys.groupBy(word_index.alias("filter_word")).agg(
        bit_or(bitmask).alias("filter_bits")
    )
    joined = df.join(broadcast(bloom_filter), word_index == col("filter_word"), "left")
    might_match = coalesce(col("filter_bits"), lit(0)).bitwiseAND(bitmask) == bitmask
    return joined.filter(might_match).select(df.columns), joined.filter(
        ~might_match
    ).select(df.columns)


def apply_bloom_filter(df: DataFrame, keys: DataFrame, join_key: str) -> DataFrame:
    """Return all rows whose ``join_key`` is in ``keys``, plus any Bloom filter false positives."""
    return split_by_bloom_filter(df, keys, join_key)[0]


def bloom_left_join(
    left: DataFrame, right: DataFrame, join_key: str, keys: DataFrame | None = None
) -> DataFrame:
    """Left join with a Bloom filter so that rows that cannot match skip the shuffle.

    Pass ``keys`` if the ``join_key`` values of ``right`` are cheaper to read from another DataFrame.
    """
    candidates, unmatched = split_by_bloom_filter(
        left, right if keys is None else keys, join_key
    )
    # A shuffle hash join avoids sorting the texts. ``right`` grows with the corpus, so it is never broadcast.
    return candidates.join(right.hint("shuffle_hash"), join_key, "left").unionByName(
        unmatched, allowMissingColumns=True
    )
