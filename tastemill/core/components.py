"""Distributed connected components for graphs of any size and topology."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.core.groups import join_lookup
from tastemill.core.scratch import Snapshot, materialize
from tastemill.settings import EDGES_PER_TASK


def connected_components(edges: DataFrame) -> Snapshot:
    """Return each non-isolated ``node`` with the lowest reachable node id as its ``component``.

    ``edges`` must have two integer columns. Each node is merged into the node with the lowest hash within
    two hops, and the contracted graph is solved recursively (Łącki et al., 2018). A star contracts in one
    round, a path by a constant factor per round. Once the edge count is small enough, a single task finishes.
    """
    return _compute_components(edges, depth=0)


def _compute_components(edges: DataFrame, depth: int) -> Snapshot:
    a = F.col("a").cast("long")
    b = F.col("b").cast("long")
    non_loop_edges = edges.toDF("a", "b").filter(a != b)
    snapshot = Snapshot(
        non_loop_edges.select(
            F.least(a, b).alias("a"), F.greatest(a, b).alias("b")
        ).distinct()
    )
    if snapshot.count <= EDGES_PER_TASK.of(edges.sparkSession):
        return snapshot.advance(
            snapshot.rows.coalesce(1).mapInArrow(
                _compute_local_components, "node long, component long"
            )
        )
    symmetric_edges = snapshot.rows.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbor")
    )

    def select_parents(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy("node").agg(
            F.min_by("parent", F.xxhash64(F.lit(depth), "parent")).alias("parent")
        )

    one_hop = select_parents(
        symmetric_edges.withColumn("parent", F.explode(F.array("node", "neighbor")))
    )
    parents = materialize(
        select_parents(
            join_lookup(symmetric_edges, one_hop.toDF("neighbor", "parent"), "neighbor")
        )
    )
    contracted_edges = snapshot.rows.join(parents.toDF("a", "new_a"), "a").join(
        parents.toDF("b", "new_b"), "b"
    )
    labels = _compute_components(contracted_edges.select("new_a", "new_b"), depth + 1)
    labelled_df = join_lookup(
        parents,
        labels.rows.toDF("parent", "label"),
        "parent",
        "left",
        lookup_rows=labels.count,
    )
    labelled_df = labelled_df.select(
        "node", F.coalesce("label", "parent").alias("label")
    )
    component_ids = labelled_df.groupBy("label").agg(F.min("node").alias("component"))
    return snapshot.advance(
        join_lookup(labelled_df, component_ids, "label").drop("label")
    )


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        nodes, (left, right) = np.unique(np.hstack(endpoints), return_inverse=True)
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes[union_sets(np.arange(len(nodes)), left, right)],
            }
        )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the pairs ``(left[i], right[i])``. ``roots`` maps each element to its set's minimum."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
