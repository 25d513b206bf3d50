"""Detect near-duplicate documents using SimHash fingerprints and a meet-in-the-middle Hamming distance search."""

import math
from collections.abc import Iterator
from itertools import batched, combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
)
from xxhash import xxh64_intdigest

from hearthcast.llm.arrays import values
from hearthcast.llm.components import component_labels, with_component_representatives
from hearthcast.llm.rows import content, keyed_records, row_key, split_by_bloom_filter
from hearthcast.storage import materialize, stored_result

BITS = 64
SEED = 42
MAX_DISTANCE = 4
_SHINGLES_PER_BATCH = 1 << 16


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the SimHash of ``text`` as a long. Each bit is a majority vote over the XXH64 hashes of its shingles.

    Words are split on ASCII whitespace, and A-Z is lowercased. Every occurrence of a shingle counts, and
    ties resolve to 0. A text shorter than a shingle is treated as one shingle; blank text has fingerprint 0.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.array(
                [_simhash(text, shingle_words) for text in values(texts)], np.uint64
            ).view(np.int64)
        )

    return compute_fingerprints(content())


def _shingles(words: list[bytes], width: int) -> Iterator[bytes]:
    return map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(min(width, len(words))))),
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    votes = np.zeros(BITS, np.int64)
    for shingles in batched(
        _shingles(text.lower().split(), shingle_words), _SHINGLES_PER_BATCH
    ):
        hashes = np.array(
            [xxh64_intdigest(shingle, SEED) for shingle in shingles], ">u8"
        )
        set_bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        votes += 2 * set_bit_counts - len(hashes)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "big")


def _hamming_ball_masks(radius: int) -> list[int]:
    """Return all bitmasks with at most ``radius`` bits set, as signed longs."""
    bit_combinations = (
        bits for count in range(radius + 1) for bits in combinations(range(BITS), count)
    )
    return (
        np.array(
            [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def find_hamming_edges(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all ``node`` values within Hamming distance ``max_distance``.

    Each distinct fingerprint is expanded into its variants within half that distance, so any matching pair
    shares a variant. A variant's group is bounded by the size of one Hamming ball (65 for distance 2).
    Members are linked to the fingerprint nearest the variant rather than pairwise, which yields the same
    connected components.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}, as the ball grows with its power."
        )
    masks = lit(_hamming_ball_masks(math.ceil(max_distance / 2))).cast("array<long>")
    # Use an explicit partition count so the explode stage is not coalesced into a few tasks.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct_nodes = fingerprints.select("node").distinct().repartition(num_partitions)
    exploded = distinct_nodes.select("node", explode(masks).alias("mask"))
    variants = exploded.select(
        col("node").bitwiseXOR(col("mask")).alias("variant"), "mask"
    )
    nearest_mask = first("mask").over(
        Window.partitionBy("variant").orderBy(bit_count("mask"), "mask")
    )
    edges = variants.select(
        *(
            col("variant").bitwiseXOR(mask).alias(name)
            for name, mask in (("a", col("mask")), ("b", nearest_mask))
        )
    )
    pairs = (
        edges.filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
    return pairs.filter(bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance)


@stored_result
def _grouped(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    nodes = materialize(
        docs.select(row_key().alias("row"), fingerprint(shingle_words).alias("node"))
    )
    return with_component_representatives(
        nodes, component_labels(find_hamming_edges(nodes, max_distance)), "row"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` for each document.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the smallest id
    in the connected component, and is null only if all its ids are null. Null and blank texts share
    fingerprint 0. Duplicate rows belong to the same group. Long texts are loaded in full, using
    roughly 20 times their size in memory during hashing.
    """
    return _grouped(docs, shingle_words, max_distance).select(
        col("row.id").alias("doc_id"),
        col("node").alias("fingerprint"),
        col("leader.id").alias("component_id"),
        col("size").alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicate_groups`` group, preserving all columns."""
    group_members = _grouped(docs, shingle_words, max_distance).filter("size > 1")
    candidates, singletons = split_by_bloom_filter(
        keyed_records(docs), group_members, "row"
    )
    deduplicated = candidates.dropDuplicates(["row"]).join(
        group_members.filter("row != leader"), "row", "left_anti"
    )
    return singletons.unionByName(deduplicated).select("record.*")
