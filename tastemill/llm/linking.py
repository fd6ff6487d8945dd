"""Connected components of a similarity graph within groups of any size, without materialising all pairs.

Tasks compare members within size-bounded tiles, skip pairs that are already connected, and emit only
edges that merge components. That is sufficient for a group that fits in one tile. An oversized group
takes two passes:

1. Its members are bucketed into tiles by two different hashes, which connects a large cluster of
   near-duplicates at linear cost.
2. Members outside its largest component are compared with all members, block by block, so that no
   edge is missed.

Only oversized groups of dissimilar members need quadratic work, and that work is evenly distributed.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.core.components import connected_components, union_sets
from tastemill.core.groups import join_lookup, hash_bucket, spread
from tastemill.core.scratch import Snapshot
from tastemill.functions.ragged import (
    bounded_slices,
    list_sums,
    parent_indices,
    run_offsets,
)
from tastemill.llm.settings import COMPARISON_BLOCK_SIZE

# Returns whether rows ``left[i]`` and ``right[i]`` of the same tile match.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Builds a pair predicate from a record batch and its tile offsets.
TestMaker = Callable[[pa.RecordBatch, np.ndarray], PairPredicate]

# Small tiles are batched together, up to this total weight.
_BATCH_WEIGHT = 2_048


def components_within_groups(members: DataFrame, make_predicate: TestMaker) -> Snapshot:
    """Map each linked ``node`` to its ``component`` (the lowest node ID), comparing only nodes that share a group.

    ``members`` needs ``group``, ``node``, ``weight`` (at least 1, based on row size in bytes) and any
    columns the predicate reads. It is scanned several times. A node may belong to many groups.
    """
    block_size = COMPARISON_BLOCK_SIZE.of(members.sparkSession)
    # A member can't be split across blocks, so cap its weight at half a block.
    members = members.withColumn(
        "weight", F.least("weight", F.lit(max(1, block_size // 2)))
    )
    group_sizes = members.groupBy("group").agg(
        F.ceil(F.sum("weight") / block_size).alias("n_blocks")
    )
    oversized_groups = Snapshot(group_sizes.filter(F.col("n_blocks") > 1))
    tiled = join_lookup(
        members,
        oversized_groups.rows,
        "group",
        "left",
        lookup_rows=oversized_groups.count,
    )
    buckets = F.array(
        *(
            hash_bucket(F.col("n_blocks"), F.lit(salt), "group", "node")
            for salt in range(2)
        )
    )
    tiled = tiled.withColumn("place", F.explode(F.array_distinct(buckets))).drop(
        "n_blocks"
    )
    initial = connected_components(
        _find_spanning_edges(
            tiled.withColumn("component", F.col("node")), make_predicate
        )
    )
    if oversized_groups.count == 0:
        return initial
    oversized = join_lookup(
        members,
        oversized_groups.rows,
        "group",
        "left_semi",
        lookup_rows=oversized_groups.count,
    )
    labelled = join_lookup(
        oversized, initial.rows, "node", "left", lookup_rows=initial.count
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    unresolved = Snapshot(_find_multi_component_groups(labelled, block_size))
    if unresolved.count == 0:
        return initial
    remaining = _assign_block_pair_tiles(
        join_lookup(labelled, unresolved.rows, "group", lookup_rows=unresolved.count)
    )
    return connected_components(
        initial.rows.union(_find_spanning_edges(remaining, make_predicate))
    )


def _find_multi_component_groups(members: DataFrame, block_size: int) -> DataFrame:
    """Return each multi-component group with its largest component and the block counts inside and outside it."""
    component_weights = members.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    groups = component_weights.groupBy("group").agg(
        F.max_by("component", "weight").alias("largest"),
        F.ceil(F.max("weight") / block_size).alias("n_inside"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_size).alias("n_outside"),
    )
    return groups.filter(F.col("n_outside") > 0)


def _assign_block_pair_tiles(members: DataFrame) -> DataFrame:
    """Assign members to one tile per block pair, skipping pairs with both blocks in the largest component."""
    n_inside = F.col("n_inside")
    n_outside = F.col("n_outside")
    is_inside = F.col("component") == F.col("largest")
    block = F.when(is_inside, n_outside + hash_bucket(n_inside, "node")).otherwise(
        hash_bucket(n_outside, "node")
    )
    other_blocks = F.sequence(
        F.lit(0), F.when(is_inside, n_outside).otherwise(n_outside + n_inside) - 1
    )
    block_pairs = F.transform(
        other_blocks,
        lambda other: F.array(F.least(block, other), F.greatest(block, other)),
    )
    return members.withColumn("place", F.explode(block_pairs)).drop(
        "largest", "n_inside", "n_outside"
    )


def _find_spanning_edges(members: DataFrame, make_predicate: TestMaker) -> DataFrame:
    """Return edges between existing components. Each (group, place) tile yields fewer edges than it has rows."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            tile_offsets = run_offsets(batch["tile"].to_numpy())
            for chunk in bounded_slices(
                list_sums(batch["weight"].to_numpy(), tile_offsets), _BATCH_WEIGHT
            ):
                yield _merge_tiles(
                    batch[tile_offsets[chunk.start] : tile_offsets[chunk.stop]],
                    make_predicate,
                )

    tiled = members.withColumn("tile", F.xxhash64("group", "place")).drop(
        "group", "place", "node"
    )
    return (
        spread(tiled, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_edges, "a long, b long")
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile so that no tile spans multiple batches."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        last_tile_start = run_offsets(rows["tile"].to_numpy())[-2]
        carryover = [rows[last_tile_start:]]
        yield rows[:last_tile_start]
    yield from carryover


def _merge_tiles(batch: pa.RecordBatch, make_predicate: TestMaker) -> pa.RecordBatch:
    """Run union-find on each tile's row pairs at increasing gaps, skipping connected pairs and finished tiles."""
    offsets = run_offsets(batch["tile"].to_numpy())
    is_match = make_predicate(batch, offsets)
    tile_index = parent_indices(offsets)
    components, component_index = np.unique(
        batch["component"].to_numpy(), return_inverse=True
    )
    roots = np.arange(len(components))
    row_roots = component_index
    pending = np.arange(len(batch))
    for gap in count(1):
        pending = pending[pending + gap < offsets[tile_index[pending] + 1]]
        if len(pending) == 0:
            break
        left = pending[row_roots[pending] != row_roots[pending + gap]]
        left = left[is_match(left, left + gap)]
        if len(left):
            roots = union_sets(
                roots, component_index[left], component_index[left + gap]
            )
            row_roots = roots[component_index]
            is_unresolved = np.minimum.reduceat(
                row_roots, offsets[:-1]
            ) < np.maximum.reduceat(row_roots, offsets[:-1])
            pending = pending[is_unresolved[tile_index[pending]]]
    is_merged = roots != np.arange(len(components))
    return pa.record_batch(
        {"a": components[is_merged], "b": components[roots[is_merged]]}
    )
