"""Compute connected components of an edge list using iterative graph contraction."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, coalesce, col, collect_set, count, explode

from hearthcast.llm.arrays import union_find_roots, mix64
from hearthcast.storage import materialize, stored_result

EDGES_PER_TASK = 500_000


@stored_result
def component_labels(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with a ``label``, the representative node of its connected component.

    ``links`` is an edge list with long columns ``a`` and ``b``. In each iteration, tasks contract up to
    ``links_per_task`` edges at a time into star graphs. A node that appears in several stars connects
    their roots, and those edges form the smaller graph for the next iteration. Edges are never grouped
    by node, so a high-degree node's edges are spread across tasks without skew. Every iteration is
    materialized to shared storage.
    """
    labels_by_iteration = []
    links = materialize(links.select("a", "b"))
    while num_edges := links.count():
        contract = partial(
            _contract_edges, limit=links_per_task, salt=len(labels_by_iteration)
        )
        star_edges = links.coalesce(math.ceil(num_edges / links_per_task)).mapInArrow(
            contract, "node long, root long"
        )
        node_roots = materialize(
            star_edges.groupBy("node").agg(
                array_sort(collect_set("root")).alias("roots")
            )
        )
        labels_by_iteration.append(
            node_roots.select("node", col("roots")[0].alias("label"))
        )
        root_edges = node_roots.select(
            col("roots")[0].alias("a"), explode("roots").alias("b")
        ).filter("a != b")
        links = materialize(root_edges.distinct())
    labels = (
        labels_by_iteration.pop()
        if labels_by_iteration
        else links.toDF("node", "label")
    )
    for prev_labels in reversed(labels_by_iteration):
        label_mapping = labels.toDF("label", "final")
        labels = materialize(
            prev_labels.join(label_mapping, "label", "left").select(
                "node", coalesce("final", "label").alias("label")
            )
        )
    return labels


def with_component_representatives(
    df: DataFrame, labels: DataFrame, order_col: str
) -> DataFrame:
    """Add the ``size`` and ``leader`` (minimum ``order_col`` value) of the component containing each row's ``node``.

    Both sides of each join are materialized so adaptive query execution can split skewed nodes or components.
    """
    labelled_df = materialize(
        df.join(labels, "node", "left").withColumn("label", coalesce("label", "node"))
    )
    representatives = materialize(
        labelled_df.groupBy("label").agg(
            F.min(order_col).alias("leader"), count("*").alias("size")
        )
    )
    return labelled_df.join(representatives, "label").drop("label")


def _contract_edges(
    batches: Iterator[pa.RecordBatch], limit: int, salt: int
) -> Iterator[pa.RecordBatch]:
    edge_buffer = np.empty((0, 2), np.int64)
    for batch in batches:
        edge_buffer = np.concatenate(
            [
                edge_buffer,
                np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()]),
            ]
        )
        while len(edge_buffer) >= limit:
            yield _build_star_edges(edge_buffer[:limit], salt)
            edge_buffer = edge_buffer[limit:]
    if len(edge_buffer):
        yield _build_star_edges(edge_buffer, salt)


def _build_star_edges(edges: np.ndarray, salt: int) -> pa.RecordBatch:
    """Map each node to its union-find root.

    Roots are chosen in salted hash order, so long chains of increasing ids contract as fast as any others.
    """
    endpoints = edges.ravel()
    _, first_indices, node_indices = np.unique(
        mix64(endpoints.view(np.uint64) + salt), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    return pa.record_batch(
        {
            "node": nodes,
            "root": nodes[
                union_find_roots(len(nodes), node_indices[0::2], node_indices[1::2])
            ],
        }
    )
