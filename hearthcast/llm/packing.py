"""Pack tokenized pieces into as few training sequences as possible, without splitting any piece.

The packing plan is built from a histogram of piece lengths computed in Spark. A distributed sort then
assigns row numbers, which are enough to look up each piece's sequence and offset in the plan. This packs
the corpus globally while each task processes only its own partition.
"""

from itertools import accumulate, groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    monotonically_increasing_id,
    struct,
    when,
)

from hearthcast.llm.packing_plan import NUM_SIZE_GROUPS, Placement, plan_packing
from hearthcast.operators.frames import create_small_df
from hearthcast.operators.lookup import Lookup, with_count_below
from hearthcast.operators.ordering import number_rows
from hearthcast.storage import materialize, stored_result

_PLAN_SCHEMA = "length long, starts array<long>, places array<struct<first_sequence:long,each:long,offset:long>>"


def _group_placements_by_length(placements: list[Placement]) -> list[dict]:
    """Group placements by length, with the index of each one's first piece among all pieces sorted by length."""
    sorted_placements = sorted(placements, key=lambda p: p.length)
    starts = accumulate((p.n_sequences * p.each for p in sorted_placements), initial=0)
    rows = []
    for length, group in groupby(
        zip(sorted_placements, starts), key=lambda pair: pair[0].length
    ):
        group_placements, group_starts = zip(*group)
        rows.append(
            {
                "length": length,
                "starts": group_starts,
                "places": [p._asdict() for p in group_placements],
            }
        )
    return rows


@stored_result
def pack_pieces(
    pieces: DataFrame, max_tokens: int, groups: int = NUM_SIZE_GROUPS
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which must have ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0, hold at most ``max_tokens`` and have no gaps. Large lengths are rounded
    up to ``groups`` sizes for planning; more groups pack tighter but take longer to plan. Pieces of equal
    length are assigned in order of ``doc_id`` (nulls first) and ``piece``, and each duplicate row gets its
    own position. A length that is null, under 1 or over ``max_tokens`` raises ``ValueError``. Existing
    ``sequence_id`` and ``offset`` columns are replaced and others are preserved. Empty input gives empty output.
    """
    # The tiebreaker lets the sort spread heavily duplicated rows across partitions.
    tiebreaker = monotonically_increasing_id().alias("tie")
    sort_keys = [
        col("length").cast("long").alias("length"),
        "doc_id",
        "piece",
        tiebreaker,
    ]
    keyed_df = materialize(
        pieces.drop("sequence_id", "offset").select(
            *sort_keys, struct("*").alias("record")
        )
    )
    length_or_zero = when(
        col("length").between(1, max_tokens), col("length")
    ).otherwise(0)
    counts = np.zeros(max_tokens + 1, np.int64)
    for length, count in keyed_df.groupBy(length_or_zero).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(
            f"{counts[0]} pieces do not have a length from 1 to {max_tokens}."
        )

    plan_rows = _group_placements_by_length(plan_packing(counts, groups))
    plan = Lookup(
        create_small_df(pieces.sparkSession, plan_rows, _PLAN_SCHEMA), ["length"]
    )
    numbered_df = plan.attach(
        number_rows(keyed_df, ["length", "doc_id", "piece", "tie"], "number"),
        spread_by="number",
    )
    max_placements = max((len(row["starts"]) for row in plan_rows), default=0)
    assigned_df = with_count_below(
        numbered_df, "entry", "starts", "number", max_placements
    ).selectExpr(
        "record",
        "length",
        "places[entry - 1] AS place",
        "number - 1 - starts[entry - 1] AS rank",
    )
    return assigned_df.selectExpr(
        "record.*",
        "place.first_sequence + rank div place.each AS sequence_id",
        "place.offset + rank % place.each * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate ``ids`` for each ``sequence_id``, with ``doc_ids`` and ``lengths`` for attention masking.

    Every piece has at least one token, so group size is bounded by the sequence length.
    """
    parts = array_sort(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    # Casting to string is safe because array_join copies the bytes without UTF-8 validation.
    ids = (
        array_join(col("parts.ids").cast("array<string>"), "")
        .cast("binary")
        .alias("ids")
    )
    mask_cols = col("parts.doc_id").alias("doc_ids"), col("parts.length").alias(
        "lengths"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", ids, *mask_cols)
    )
