"""Exact nearest-neighbour search for unit vectors, where norm-based pruning has no effect.

Vectors are grouped into cones around cluster centroids. The angle from a query to any member is at
least its angle to the cone's axis minus the cone's radius, so a query can prune cones, and whole
blocks, that are further away than its current k-th neighbour. The centroids are fitted on a bounded
sample; they affect performance but not results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.core.groups import join_lookup, count_by, top_k, deterministic_uniform
from tastemill.core.ordered import add_row_number
from tastemill.core.scratch import materialize
from tastemill.functions.arrow import to_matrix
from tastemill.functions.ragged import run_offsets
from tastemill.functions.ranking import SCORE_SCALE, score_desc_order, score_key
from tastemill.linalg.clusters import CLUSTERING_SAMPLE_SIZE, MAX_CLUSTERS, Clusters
from tastemill.linalg.score_tile import SAFETY_FACTOR, Candidates, ScoreTile
from tastemill.linalg.screen import MIN_NORM
from tastemill.linalg.search import (
    TOP_K_SCHEMA,
    BlockedCandidates,
    as_vectors,
    with_default_threshold,
)

SAMPLES_PER_CLUSTER = 40

# Approximate fraction of vectors, those furthest from their axes, moved to outlier cones to keep the rest narrow.
OUTLIER_FRACTION = 0.01

# Exceeds the rounding error of computing an angle from its cosine.
ANGLE_TOLERANCE = 1e-5

ROUTING_CHUNK_SIZE = 128


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _score_upper_bounds(
    queries: np.ndarray, axes: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the score key for each query and cone."""
    min_angles = np.maximum(
        _cosines_to_angles(queries @ axes.T) - radii - ANGLE_TOLERANCE, 0
    )
    return np.rint((np.cos(min_angles) + (SAFETY_FACTOR - 1)) * SCORE_SCALE)


@dataclass(frozen=True)
class Cones:
    """An inlier cone (within ``stray_angle``) and an outlier cone per axis. Inlier cones are numbered first."""

    axes: np.ndarray
    stray_angle: float

    @classmethod
    def fit(cls, vectors: np.ndarray, n_clusters: int) -> "Cones":
        centres = Clusters.fit(vectors, n_clusters).grouped().centres
        axes = centres / np.maximum(
            np.linalg.norm(centres, axis=1, keepdims=True), MIN_NORM
        )
        return cls(
            axes, np.quantile(cls(axes, np.pi).of(vectors)[1], 1 - OUTLIER_FRACTION)
        )

    def of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's cone ID and its angle to that cone's axis."""
        nearest = _find_nearest_axes(vectors, self.axes)
        angles = _cosines_to_angles(np.einsum("ij,ij->i", vectors, self.axes[nearest]))
        return nearest + len(self.axes) * (angles > self.stray_angle), angles

    def axes_of(self, cones: np.ndarray) -> np.ndarray:
        return self.axes[cones % len(self.axes)]


def _find_nearest_axes(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return Clusters(axes, np.zeros(len(axes))).of(vectors)


def _search_block(
    cones: Cones, k: int, candidates: Candidates, tiles: Iterator[ScoreTile]
) -> Iterator[dict]:
    cone_ids, angles = cones.of(candidates.vectors)
    order = np.lexsort((candidates.ids, cone_ids))
    candidates.reorder(order)
    offsets = run_offsets(cone_ids[order])
    axes = cones.axes_of(cone_ids[order[offsets[:-1]]])
    radii = np.maximum.reduceat(angles[order], offsets[:-1])

    def compute_upper_bounds(queries: np.ndarray, cone_index: int) -> np.ndarray:
        return _score_upper_bounds(queries, axes[cone_index], radii[cone_index])

    for tile in tiles:
        yield from tile.nearest(
            k, offsets, _find_nearest_axes(tile.queries, axes), compute_upper_bounds
        )


class DirectionIndex(BlockedCandidates):
    """Index of a non-empty set of unit vectors, ordered by cone. Input formats match ``VectorIndex``."""

    def __init__(self, unit_vectors: DataFrame, size: int):
        n_clusters = min(MAX_CLUSTERS, isqrt(size))
        sample_size = min(CLUSTERING_SAMPLE_SIZE, SAMPLES_PER_CLUSTER * n_clusters)
        sample = as_vectors(unit_vectors, "candidate").filter(
            deterministic_uniform(0, "candidate") * size <= sample_size
        )
        self._cones = Cones.fit(
            to_matrix(sample.toArrow().sort_by("candidate")["vector"]), n_clusters
        )
        super().__init__(unit_vectors, size)

    def _cut_into_blocks(self, candidates: DataFrame) -> DataFrame:
        cones = self._cones

        @F.arrow_udf("struct<cone: long, angle: double>")
        def assign_cone(vectors: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                cones.of(to_matrix(vectors)), ["cone", "angle"]
            )

        assignments = materialize(
            candidates.withColumn("seat", assign_cone("vector")).select(
                "candidate", "seat.*"
            )
        )
        numbered = add_row_number(
            assignments, [], ["cone", "candidate"], "place", start=0, stored=True
        )
        return self._in_blocks(
            join_lookup(candidates, numbered, "candidate", lookup_rows=self.size)
        )

    def neighbors(self, k: int) -> DataFrame:
        """Return each vector's ``k`` nearest neighbours, excluding itself, as ``query, candidate, rank, score``."""
        if k < 1:
            raise ValueError(f"the list length must be positive, not {k}")

        kernel = partial(_search_block, self._cones, k)
        self_pairs = self._candidates.withColumn("query", F.col("candidate"))
        block_sizes = [
            min(self._block_size, self.size - start)
            for start in range(0, self.size, self._block_size)
        ]
        local_results = self._scan(
            with_default_threshold(self_pairs),
            self_pairs,
            block_sizes,
            kernel,
            TOP_K_SCHEMA,
        )
        if self._n_blocks == 1:
            return local_results

        local_results = materialize(local_results)
        routed_queries = self._visits(
            self_pairs, local_results.filter(F.col("rank") == k)
        )
        counts_by_block = dict(count_by(routed_queries, "block").collect())
        if not counts_by_block:
            return local_results
        query_counts = [
            counts_by_block.get(block, 0) for block in range(self._n_blocks)
        ]
        cross_block_results = self._scan(
            routed_queries, self._locate(None), query_counts, kernel, TOP_K_SCHEMA
        )
        return top_k(
            local_results.unionByName(cross_block_results),
            ["query"],
            score_desc_order("score", "candidate"),
            k,
            "rank",
        )

    def _visits(self, queries: DataFrame, kth_neighbors: DataFrame) -> DataFrame:
        """Return one row per query and ``block``, other than its own, that could improve on its k-th neighbour."""
        cone_radii = (
            self._candidates.groupBy("block", "cone")
            .agg(F.max("angle"))
            .toArrow()
            .sort_by("block")
        )
        block_ids, cone_ids, radii = (
            column.to_numpy() for column in cone_radii.columns
        )
        axes = self._cones.axes_of(cone_ids)
        block_starts = run_offsets(block_ids)[:-1]

        @F.arrow_udf("array<long>")
        def find_candidate_blocks(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
            candidate_blocks = []
            for start in range(0, len(thresholds), ROUTING_CHUNK_SIZE):
                chunk = slice(start, start + ROUTING_CHUNK_SIZE)
                upper_bounds = np.maximum.reduceat(
                    _score_upper_bounds(to_matrix(vectors[chunk]), axes, radii),
                    block_starts,
                    axis=1,
                )
                candidate_blocks.extend(
                    map(
                        np.flatnonzero,
                        upper_bounds >= thresholds[chunk].to_numpy()[:, None],
                    )
                )
            return pa.array(candidate_blocks, pa.list_(pa.int64()))

        query_thresholds = kth_neighbors.select(
            "query", score_key("score").alias("bar"), F.col("candidate").alias("rival")
        )
        other_blocks = F.array_remove(
            find_candidate_blocks("vector", "bar").cast("array<int>"), F.col("block")
        )
        routed_queries = materialize(
            join_lookup(queries, query_thresholds, "query", "left", self.size)
            .fillna({"bar": float("-inf"), "rival": 0})
            .select("query", "vector", "bar", "rival", other_blocks.alias("blocks"))
        )
        return routed_queries.withColumn("block", F.explode("blocks"))
