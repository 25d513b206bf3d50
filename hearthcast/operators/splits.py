"""Deterministic random splits that are independent of partitioning.

``DataFrame.randomSplit`` samples per partition, so its result depends on the file layout and the cluster.
These splits hash a key instead.
"""

import math
import zlib
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from hearthcast.functions.names import column

SEED = 42
TEST_FRACTION = Fraction(1, 5)

# Number of additional hash bits examined in each pass of the exact holdout boundary search.
_BITS_PER_PASS = 16
COPIES_PER_CHUNK = 16_384


def draw(keys: Sequence[Column | str], salt: str, seed: int = SEED) -> Column:
    """Hash each key to a pseudo-random long. Different salts give independent values."""
    return xxhash64(
        lit(zlib.crc32(f"{salt}:{seed}".encode())).cast("long"), *map(column, keys)
    )


def uniform(keys: Sequence[Column | str], salt: str, seed: int = SEED) -> Column:
    """Hash each key to a pseudo-random double in [0, 1)."""
    return shiftrightunsigned(draw(keys, salt, seed), 11) / float(1 << 53)


def assign_split(
    keys: Sequence[Column | str],
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> Column:
    """Assign about ``test_fraction`` of the keys to ``'test'`` and the rest to ``'train'``."""
    return when(uniform(keys, "test", seed) < float(test_fraction), "test").otherwise(
        "train"
    )


def assign_fold(keys: Sequence[Column | str], n_folds: int, seed: int = SEED) -> Column:
    """Assign each key to a fold from 1 to ``n_folds``."""
    return (pmod(draw(keys, "fold", seed), lit(n_folds)) + 1).cast("int")


def exact_holdout(
    df: DataFrame,
    keys: Sequence[str],
    fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> Column:
    """Return a predicate matching exactly ``ceil(fraction * n)`` of the n rows in ``df``. ``keys`` must be unique.

    The rows with the smallest hashes are held out. The boundary is found from successively finer
    histograms of the hashes, so only the key columns are read and no input rows are shuffled.
    """
    key_hash = draw(keys, "holdout", seed)
    hashes = df.select(key_hash.alias("ticket"))
    target_count = None
    for shift in range(64 - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        prefix = shiftright("ticket", shift)
        histogram = (
            hashes.groupBy(prefix.alias("prefix")).count().toArrow().sort_by("prefix")
        )
        cumulative_counts = histogram["count"].to_numpy().cumsum()
        if not len(cumulative_counts):
            return lit(False)
        if target_count is None:
            target_count = math.ceil(fraction * int(cumulative_counts[-1]))
        if target_count == 0:
            return lit(False)
        bin_index = int(cumulative_counts.searchsorted(target_count))
        boundary = histogram["prefix"][bin_index].as_py()
        if cumulative_counts[bin_index] == target_count:
            return shiftright(key_hash, shift) <= boundary
        target_count -= int(cumulative_counts[bin_index - 1]) if bin_index else 0
        hashes = hashes.filter(prefix == boundary)
    raise ValueError(f"An exact holdout needs unique keys, but {list(keys)} repeat.")


def repartition_deterministically(
    df: DataFrame, partitions: int, duplicate_index_col: str
) -> DataFrame:
    """Repartition and sort rows based only on their values, numbering duplicates in ``duplicate_index_col``.

    This makes downstream random operations reproducible, even after task retries. Duplicates are
    counted before the shuffle and distributed in chunks to avoid skew.
    """
    columns = [column(name) for name in df.columns]
    counts = df.groupBy(*columns).agg(count("*").alias("_copies"))
    last_index = col("_copies") - 1
    chunks = counts.withColumn(
        "_first", explode(sequence(lit(0), last_index, lit(COPIES_PER_CHUNK)))
    )
    repartitioned = chunks.repartition(
        partitions, *columns, "_first"
    ).sortWithinPartitions(*columns, "_first")
    chunk_end = least(col("_first") + COPIES_PER_CHUNK - 1, last_index)
    return repartitioned.select(
        *columns, explode(sequence("_first", chunk_end)).alias(duplicate_index_col)
    )
