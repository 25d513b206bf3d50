"""Remove exact and near-duplicate passages using MinHash LSH over paragraphs.

A paragraph is a line, or a run of shorter lines, with at least ``min_words`` words. Paragraphs that collide
in a band are compared by exact Jaccard similarity, similar ones are clustered, and only the first member
of each cluster is kept.

To catch passages that ignore paragraph boundaries, such as text pasted mid-line, sliding windows of
``min_words`` words are also banded and their collisions verified by edit distance; see ``passage_windows``.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from hearthcast.llm.arrays import (
    chain_hashes,
    to_list_array,
    mix64,
    offsets,
    rolling_hashes,
    find_run_starts,
    slice_batches,
    values,
)
from hearthcast.llm.components import component_labels
from hearthcast.llm.passage_windows import (
    EXCERPT_SCHEMA,
    Aligner,
    Excerpts,
    to_alignment_seeds,
    band_windows,
    collisions,
    to_excerpt_array,
)
from hearthcast.llm.rows import (
    keyed_content,
    apply_bloom_filter,
    find_duplicate_keys,
    split_by_bloom_filter,
    get_column_type,
)
from hearthcast.llm.spans import SPANS_SCHEMA, covered, read_spans
from hearthcast.storage import materialize, stored_result

_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_PARAGRAPH_SCHEMA = "struct<start:long,stop:long,node:long,buckets:array<long>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
_ROWS_PER_BATCH = 10_000


class PassageDedupSettings(NamedTuple):
    """Settings for passage deduplication.

    ``recall`` is the probability that two paragraphs with Jaccard similarity ``threshold`` collide, and
    ``tile`` is the approximate number of paragraphs compared as one group. A sliding-window match needs
    ``min_words`` words, plus ``words_per_edit`` for each word substitution, insertion or deletion.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99
    max_hashes: int = 40
    min_words: int = 25
    tile: int = 256
    words_per_edit: int = 15

    def bands(self) -> tuple[int, int]:
        """Return the band count and rows per band of the most selective banding that meets the target recall."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            for n_bands in range(1, self.max_hashes // rows_per_band + 1):
                if 1 - (1 - self.threshold**rows_per_band) ** n_bands >= self.recall:
                    return n_bands, rows_per_band
        raise ValueError("max_hashes is too small for this recall.")


def _tokenize_with_offsets(
    content: bytes,
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return the lowercased words with their start and stop byte offsets."""
    boundaries = np.flatnonzero(
        np.diff(
            _IS_SPACE.take(np.frombuffer(content, np.uint8)), prepend=True, append=True
        )
    )
    return content.lower().split(), boundaries[0::2], boundaries[1::2]


def _find_paragraph_bounds(
    line_numbers: np.ndarray, min_words: int
) -> list[tuple[int, int]]:
    """Return the [start, stop) word range of each paragraph, given each word's line number.

    Short lines are merged up to the next blank or long line. Runs that are still short are then merged
    across blank lines, to handle cases such as double-spaced text.
    """
    bounds = [*find_run_starts(line_numbers).tolist(), len(line_numbers)]
    blank_line_breaks = set((np.flatnonzero(np.diff(line_numbers) > 1) + 1).tolist())
    for breaks in (blank_line_breaks, ()):
        inner = [
            b
            for a, b, c in zip(bounds, bounds[1:], bounds[2:])
            if b in breaks or max(b - a, c - b) >= min_words
        ]
        bounds = [0, *inner, len(line_numbers)]
    return [(a, b) for a, b in pairwise(bounds) if b - a >= min_words]


def _extract_units(
    content: bytes, settings: PassageDedupSettings
) -> tuple[np.ndarray, list[np.ndarray], Excerpts]:
    """Return a text's paragraph metadata (rows of byte starts, stops and keys), paragraph shingles and excerpts."""
    words, word_starts, word_stops = _tokenize_with_offsets(content)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    line_numbers = np.searchsorted(
        np.flatnonzero(np.frombuffer(content, np.uint8) == 0x0A), word_starts
    )
    paragraphs = _find_paragraph_bounds(line_numbers, settings.min_words)
    shingles = rolling_hashes(hashes, settings.shingle_words)
    start_indices, stop_indices = np.array(paragraphs, np.int64).reshape(-1, 2).T
    keys = np.array(
        [xxh3_64_intdigest(hashes[a:b].tobytes()) for a, b in paragraphs], np.uint64
    )
    return (
        np.array(
            [
                word_starts[start_indices],
                word_stops[stop_indices - 1],
                keys.view(np.int64),
            ]
        ),
        [shingles[a : b - settings.shingle_words + 1] for a, b in paragraphs],
        band_windows(shingles, settings.min_words - settings.shingle_words + 1),
    )


def _compute_lsh_buckets(
    paragraphs: list[np.ndarray], n_bands: int, rows_per_band: int
) -> np.ndarray:
    """Hash each band of each paragraph's MinHash signature to a bucket ID."""
    if not paragraphs:
        return np.empty((0, n_bands), np.int64)
    shingles = mix64(np.concatenate(paragraphs))
    starts = offsets([len(paragraph) for paragraph in paragraphs])[:-1]
    multipliers = mix64(np.arange(1, n_bands * rows_per_band + 1, dtype=np.uint64)) | 1
    signatures = np.stack(
        [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in multipliers
        ]
    )
    return reduce(
        chain_hashes, mix64(signatures).reshape(rows_per_band, n_bands, -1)
    ).T.view(np.int64)


def _extract_unit_batches(
    batches: Iterator[pa.RecordBatch], settings: PassageDedupSettings
) -> Iterator[pa.RecordBatch]:
    n_bands, rows_per_band = settings.bands()
    for batch in slice_batches(batches, "content"):
        metadata, shingles, excerpts = zip(
            *(_extract_units(content, settings) for content in values(batch["content"]))
        )
        buckets = _compute_lsh_buckets(
            [paragraph for doc in shingles for paragraph in doc], n_bands, rows_per_band
        )
        fields = [
            *np.concatenate(metadata, axis=1),
            to_list_array(buckets.ravel(), np.arange(len(buckets) + 1) * n_bands),
        ]
        paragraphs = pa.StructArray.from_arrays(
            fields, ["start", "stop", "node", "buckets"]
        )
        yield pa.record_batch(
            {
                "row": batch["row"],
                "paragraphs": to_list_array(
                    paragraphs, offsets([len(doc) for doc in shingles])
                ),
                "excerpts": to_excerpt_array(excerpts),
            }
        )


def shingle_set(paragraph: bytes, shingle_words: int) -> set[tuple[bytes, ...]]:
    words = paragraph.lower().split()
    return set(zip(*(words[offset:] for offset in range(shingle_words))))


def _find_spanning_edges(
    members: list[dict], settings: PassageDedupSettings
) -> Iterator[tuple[int, int]]:
    """Yield spanning edges of the similarity graph, linking each member to its first match in each cluster."""
    clusters: list[list[tuple[int, set]]] = []
    for member in members:
        shingles = shingle_set(member["content"], settings.shingle_words)
        merged_cluster = [(member["node"], shingles)]
        unmatched_clusters = []
        for cluster in clusters:
            for node, other_shingles in cluster:
                n_common = len(shingles & other_shingles)
                if (
                    n_common / (len(shingles) + len(other_shingles) - n_common)
                    >= settings.threshold
                ):
                    yield member["node"], node
                    merged_cluster = cluster + merged_cluster
                    break
            else:
                unmatched_clusters.append(cluster)
        clusters = [*unmatched_clusters, merged_cluster]


def _verify_candidates(
    cells: DataFrame, paragraphs: DataFrame, settings: PassageDedupSettings
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting the similar paragraphs within each ``bucket`` and ``cell``."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                edge
                for members in values(batch["members"])
                for edge in _find_spanning_edges(members, settings)
            ]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T.copy()),
                names=["a", "b"],
            )

    members = array_sort(collect_set(struct("node", "content"))).alias("members")
    cell_members_df = (
        cells.join(paragraphs, "node").groupBy("bucket", "cell").agg(members)
    )
    return materialize(
        cell_members_df.select("members")
        .mapInArrow(verify_batches, "a long, b long")
        .distinct()
    )


def _tile_count(size: str, settings: PassageDedupSettings) -> Column:
    return ceil(col(size) / settings.tile)


def _tile_id(size: str, settings: PassageDedupSettings) -> Column:
    return pmod(xxhash64("node"), _tile_count(size, settings))


def _all_tile_ids(size: str, settings: PassageDedupSettings) -> Column:
    return sequence(lit(0).cast("long"), _tile_count(size, settings) - 1)


def _build_cross_tile_cells(
    members_df: DataFrame, labels_df: DataFrame, settings: PassageDedupSettings
) -> DataFrame:
    """Build cells that pair each member outside its bucket's largest cluster with every member of the bucket."""
    labelled_df = materialize(
        members_df.join(labels_df, "node", "left").withColumn(
            "label", coalesce("label", "node")
        )
    )
    cluster_sizes_df = labelled_df.groupBy("bucket", "label").count()
    bucket_stats_df = cluster_sizes_df.groupBy("bucket").agg(
        F.max(struct("count", "label")).alias("main"), F.sum("count").alias("total")
    )
    outlier_counts_df = bucket_stats_df.select(
        "bucket",
        col("main.label").alias("main"),
        expr("total - main.count").alias("strays"),
    )
    unresolved_df = labelled_df.join(
        materialize(outlier_counts_df.filter("strays > 0")), "bucket"
    )
    outlier_cells_df = unresolved_df.filter("label != main").withColumn(
        "i", _tile_id("strays", settings)
    )
    outlier_cells_df = outlier_cells_df.withColumn(
        "j", explode(_all_tile_ids("size", settings))
    )
    member_cells_df = unresolved_df.withColumn(
        "i", explode(_all_tile_ids("strays", settings))
    ).withColumn("j", _tile_id("size", settings))
    return outlier_cells_df.unionByName(member_cells_df).select(
        "bucket", struct("i", "j").alias("cell"), "node"
    )


def _cluster_paragraphs(
    docs: DataFrame, units_df: DataFrame, settings: PassageDedupSettings
) -> DataFrame:
    """Return the ``node`` and cluster ``label`` of each paragraph that has a non-identical near duplicate.

    Large buckets are split into tiles that all include the bucket's pivot, which clusters a large group of
    near duplicates in linear time. Only members outside the largest cluster are then compared across tiles.
    """
    banded_df = units_df.select(explode("buckets").alias("bucket"), "node")
    colliding_buckets_df = (
        banded_df.groupBy("bucket")
        .agg((F.min("node") != F.max("node")).alias("mixed"))
        .filter("mixed")
    )
    candidates_df = materialize(
        apply_bloom_filter(banded_df, colliding_buckets_df, "bucket").distinct()
    )
    bucket_stats_df = candidates_df.groupBy("bucket").agg(
        count("*").alias("size"),
        F.min("node").alias("pivot"),
        bit_xor(xxhash64("node")).alias("roster"),
    )
    # Similar paragraphs collide in several bands. Deduplicate buckets with the same members to compare them once.
    buckets_df = materialize(
        bucket_stats_df.filter("size > 1")
        .groupBy("size", "pivot", "roster")
        .agg(F.min("bucket").alias("bucket"))
    )
    members_df = materialize(candidates_df.join(buckets_df.drop("roster"), "bucket"))
    first_spans_df = (
        apply_bloom_filter(units_df, members_df, "node")
        .groupBy("node")
        .agg(F.min(struct("row", "start", "stop")).alias("first"))
    )
    paragraphs_df = materialize(
        read_spans(docs, materialize(first_spans_df.select("node", "first.*"))).select(
            "node", "content"
        )
    )
    cell_ids = when(
        col("node") == col("pivot"), _all_tile_ids("size", settings)
    ).otherwise(array(_tile_id("size", settings)))
    edges_df = _verify_candidates(
        members_df.select("bucket", explode(cell_ids).alias("cell"), "node"),
        paragraphs_df,
        settings,
    )
    tiled_df = members_df.filter(col("size") > settings.tile)
    if not tiled_df.isEmpty():
        edges_df = edges_df.union(
            _verify_candidates(
                _build_cross_tile_cells(tiled_df, component_labels(edges_df), settings),
                paragraphs_df,
                settings,
            )
        )
    return component_labels(edges_df)


@stored_result
def _later_paragraphs(
    docs: DataFrame, paragraphs: DataFrame, settings: PassageDedupSettings
) -> DataFrame:
    """Return the ``row`` and byte range of each ``paragraph`` that is not the first in its cluster."""
    labels_df = _cluster_paragraphs(docs, paragraphs, settings)
    clustered_df = materialize(
        apply_bloom_filter(paragraphs.drop("buckets"), labels_df, "node").join(
            labels_df, "node"
        )
    )
    position = struct("row", "start")
    first_occurrences_df = materialize(
        clustered_df.groupBy("label").agg(F.min(position).alias("first"))
    )
    duplicates_df = clustered_df.join(first_occurrences_df, "label").filter(
        position != col("first")
    )
    return duplicates_df.select("row", struct("start", "stop").alias("paragraph"))


@stored_result
def _findings(docs: DataFrame, settings: PassageDedupSettings) -> DataFrame:
    """Return each candidate ``row`` with a duplicate ``paragraph``, a ``seed``, or neither for a duplicated row."""
    texts_df = keyed_content(docs)
    schema = f"row {get_column_type(texts_df, 'row')}, paragraphs array<{_PARAGRAPH_SCHEMA}>, excerpts array<{EXCERPT_SCHEMA}>"
    units_df = materialize(
        texts_df.mapInArrow(partial(_extract_unit_batches, settings=settings), schema)
    )
    candidate_dfs = [
        _later_paragraphs(docs, units_df.select("row", inline("paragraphs")), settings),
        to_alignment_seeds(collisions(units_df.select("row", inline("excerpts")))),
        find_duplicate_keys(units_df, "row"),
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), candidate_dfs
    )


def _build_alignment_inputs(
    docs: DataFrame, candidates_df: DataFrame, aligner: Aligner
) -> DataFrame:
    """Collect the duplicate ``paragraphs``, and the ``seeds`` and ``blocks`` to align, for each candidate ``row``.

    The result is not materialized: it repeats a block for every text that needs it, and is already
    partitioned by the key used to join it to the texts.
    """
    blocks_df = aligner.blocks(
        keyed_content(docs), candidates_df.filter("seed is not null")
    )
    combined_df = candidates_df.unionByName(blocks_df, allowMissingColumns=True)
    aggregations = (
        collect_list(name).alias(f"{name}s") for name in ("paragraph", "seed", "block")
    )
    return combined_df.groupBy("row").agg(*aggregations)


def _structs_to_tuples(structs: pa.ListScalar) -> Iterator[tuple]:
    fields = structs.values.flatten() if structs.is_valid else ()
    return zip(*(field.to_numpy(zero_copy_only=False).tolist() for field in fields))


def _remove_words(
    content: bytes, starts: np.ndarray, stops: np.ndarray, removal_mask: np.ndarray
) -> tuple[list[tuple], bytes]:
    """Remove the runs of words flagged in ``removal_mask``, returning their byte spans and the remaining content."""
    boundaries = np.flatnonzero(np.diff(removal_mask, prepend=False, append=False))
    span_starts = starts[boundaries[0::2]].tolist()
    span_stops = stops[boundaries[1::2] - 1].tolist()
    return list(zip(span_starts, span_stops)), b"".join(
        content[a:b] for a, b in zip([0, *span_stops], [*span_starts, len(content)])
    )


def _deduplicate_passages(
    batch: pa.RecordBatch, aligner: Aligner
) -> Iterator[tuple[int, list[tuple], bytes]]:
    """Yield the index in ``batch``, removed spans and remaining content for each of a document's ``copies``."""
    columns = (batch[name] for name in ("paragraphs", "seeds", "blocks"))
    documents = zip(values(batch["content"]), values(batch["copies"]), *columns)
    for index, (content, n_copies, paragraphs, seeds, blocks) in enumerate(documents):
        words, starts, stops = _tokenize_with_offsets(content)
        removal_mask = np.zeros(len(words), bool)
        for start_index, stop_index in map(
            starts.searchsorted, _structs_to_tuples(paragraphs)
        ):
            removal_mask[start_index:stop_index] = True
        for start_index, stop_index in aligner.matches(
            words, _structs_to_tuples(seeds), _structs_to_tuples(blocks)
        ):
            removal_mask[start_index:stop_index] = True
        yield index, *_remove_words(content, starts, stops, removal_mask)
        if n_copies > 1:
            removal_mask[:] = len(words) >= aligner.min_words
            yield from repeat(
                (index, *_remove_words(content, starts, stops, removal_mask)),
                n_copies - 1,
            )


def _deduplicate_passage_batches(
    batches: Iterator[pa.RecordBatch], aligner: Aligner
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "content"):
        for results in batched(_deduplicate_passages(batch, aligner), _ROWS_PER_BATCH):
            indices, spans, contents = zip(*results)
            yield pa.record_batch(
                {
                    "row": batch["row"].take(list(indices)),
                    "spans": pa.array(spans, _SPANS_ARROW_TYPE),
                    "content": pa.array(contents),
                }
            )


def remove_repeated_passages(
    docs: DataFrame, settings: PassageDedupSettings = PassageDedupSettings()
) -> DataFrame:
    """Return each document's ``doc_id``, removed byte ``spans``, their total ``n_removed`` and deduplicated ``text``.

    The first occurrence of a passage is kept, ordered by ``doc_id`` (nulls last) and then by position.
    Exact duplicates of at least ``min_words`` words are removed in full regardless of their boundaries, and
    near duplicates almost always are. Words are split on ASCII whitespace and only A-Z is lowercased.

    Texts shorter than ``min_words`` are unchanged, null texts become empty, and other columns are ignored.
    Among rows with the same ID and text, one keeps its passages and the rest have all their words removed.
    Even very long texts are loaded whole, using about 20 times their size in memory during hashing or
    alignment. Only documents with a collision are shuffled.
    """
    if settings.min_words < settings.shingle_words:
        raise ValueError("min_words must be at least shingle_words.")
    aligner = Aligner(settings.min_words, settings.words_per_edit)
    candidates_df = _findings(docs, settings)
    alignment_inputs_df = _build_alignment_inputs(docs, candidates_df, aligner)
    candidate_docs_df, clean_df = split_by_bloom_filter(
        keyed_content(docs), candidates_df, "row"
    )
    distinct_docs_df = candidate_docs_df.groupBy("row").agg(
        first("content").alias("content"), count("*").alias("copies")
    )
    deduplicated_df = distinct_docs_df.join(
        alignment_inputs_df.hint("merge"), "row", "left"
    ).mapInArrow(
        partial(_deduplicate_passage_batches, aligner=aligner),
        f"row {get_column_type(clean_df, 'row')}, spans {SPANS_SCHEMA}, content binary",
    )
    return deduplicated_df.unionByName(
        clean_df.withColumn("spans", array().cast(SPANS_SCHEMA))
    ).select(
        col("row.id").alias("doc_id"),
        "spans",
        covered("spans").alias("n_removed"),
        col("content").cast("string").alias("text"),
    )
