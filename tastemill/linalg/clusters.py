"""Approximate maximum inner-product search with an inverted file (IVF) index.

Clusters are fitted with k-means on a bounded sample of the candidates. Each query probes only its
top clusters, ranked by centroid score plus a bonus for cluster spread. Clusters are stored in blocks
of bounded size, with similar clusters co-located, and a query is routed only to the blocks that
contain a cluster it probes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.core.groups import join_lookup, count_by, top_k, deterministic_uniform
from tastemill.core.ordered import add_row_number
from tastemill.core.scratch import Snapshot, materialize
from tastemill.functions.arrow import from_matrix, to_matrix
from tastemill.functions.ranking import score_desc_order
from tastemill.functions.vectors import array_literal, is_nonzero
from tastemill.linalg.score_tile import Candidates, ScoreTile
from tastemill.linalg.search import (
    TOP_K_SCHEMA,
    BlockedCandidates,
    VectorIndex,
    as_vectors,
    with_default_threshold,
)

# Centroids are serialized with each task and both samples are processed in memory, so cap all three.
MAX_CLUSTERS = 4_096
CLUSTERING_SAMPLE_SIZE = 100_000
CALIBRATION_SAMPLE_SIZE = 1_000

LLOYD_ITERATIONS = 8

# Standard deviations of member scores added to the centroid score when ranking clusters.
OPTIMISM_FACTOR = 2.0

_CHUNK_SIZE = 1_024


@dataclass(frozen=True)
class Clusters:
    """K-means centroids and each cluster's spread (per-dimension RMS deviation from its centroid)."""

    centres: np.ndarray
    spreads: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, n_clusters: int) -> "Clusters":
        centres = np.random.default_rng(0).permutation(np.unique(vectors, axis=0))[
            :n_clusters
        ]
        for _ in range(LLOYD_ITERATIONS):
            _, labels, sizes = np.unique(
                _find_nearest_centroids(vectors, centres),
                return_inverse=True,
                return_counts=True,
            )
            centres = np.column_stack(
                [np.bincount(labels, values) / sizes for values in vectors.T]
            )
        return cls(
            centres,
            np.sqrt(
                np.bincount(labels, np.mean((vectors - centres[labels]) ** 2, axis=1))
                / sizes
            ),
        )

    def grouped(self) -> "Clusters":
        """Return the clusters reordered so that similar ones have adjacent IDs."""
        coarse = Clusters.fit(self.centres, isqrt(len(self.centres)))
        order = np.argsort(coarse.of(self.centres), kind="stable")
        return Clusters(self.centres[order], self.spreads[order])

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return _find_nearest_centroids(vectors, self.centres)

    def most_promising(self, queries: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the top ``n_probes`` cluster IDs for each query, best first."""

        def rank_clusters(chunk: np.ndarray) -> np.ndarray:
            cluster_scores = chunk @ self.centres.T + OPTIMISM_FACTOR * np.outer(
                np.linalg.norm(chunk, axis=1), self.spreads
            )
            return np.argsort(-cluster_scores, axis=1)[:, :n_probes].astype(np.int32)

        return np.vstack(
            [rank_clusters(chunk) for chunk in _split_into_chunks(queries)]
        )


def _split_into_chunks(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, ceil(len(vectors) / _CHUNK_SIZE))


def _find_nearest_centroids(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half_squared_norms = np.sum(centres**2, axis=1) / 2
    return np.concatenate(
        [
            np.argmax(chunk @ centres.T - half_squared_norms, axis=1)
            for chunk in _split_into_chunks(vectors)
        ]
    )


def _sample_vectors(vectors: DataFrame, n_rows: int, sample_size: int) -> DataFrame:
    return vectors.filter(
        deterministic_uniform(0, vectors.columns[0]) * n_rows <= sample_size
    )


class ClusteredIndex(BlockedCandidates):
    """Index of a non-empty set of candidate vectors, ordered by cluster. Input formats match ``VectorIndex``."""

    def __init__(self, candidates: DataFrame):
        self._exact = VectorIndex(candidates)
        sample = _sample_vectors(
            as_vectors(candidates, "candidate"),
            self._exact.size,
            CLUSTERING_SAMPLE_SIZE,
        )
        vectors = to_matrix(sample.toArrow().sort_by("candidate")["vector"])
        self.clusters = Clusters.fit(
            vectors, min(MAX_CLUSTERS, 2 * isqrt(self._exact.size))
        ).grouped()
        super().__init__(candidates, self._exact.size)

    def _cut_into_blocks(self, candidates: DataFrame) -> DataFrame:
        clusters = self.clusters

        @F.arrow_udf("long")
        def assign_cluster(vectors: pa.Array) -> pa.Array:
            return pa.array(clusters.of(to_matrix(vectors)))

        clustered = candidates.withColumn("cluster", assign_cluster("vector"))
        return self._in_blocks(
            add_row_number(clustered, [], ["cluster", "candidate"], "place", start=0)
        )

    def probes_for(
        self, queries: DataFrame, exclusions: DataFrame, k: int, target_recall: float
    ) -> int:
        """Estimate the number of probes needed to reach ``target_recall`` at ``k`` from a sample of queries."""
        queries = as_vectors(queries, "query").filter(is_nonzero(F.col("vector")))
        sample = _sample_vectors(queries, queries.count(), CALIBRATION_SAMPLE_SIZE)
        sample_exclusions = join_lookup(
            exclusions.toDF("query", "candidate"),
            sample,
            "query",
            "semi",
            CALIBRATION_SAMPLE_SIZE,
        )
        exact_top_k = self._exact.top_k(sample, sample_exclusions, k).select(
            "query", "candidate"
        )
        top_k_vectors = join_lookup(
            self._candidates,
            exact_top_k,
            "candidate",
            lookup_rows=k * CALIBRATION_SAMPLE_SIZE,
        )
        pairs = join_lookup(
            top_k_vectors,
            sample.toDF("query", "asking"),
            "query",
            lookup_rows=CALIBRATION_SAMPLE_SIZE,
        ).toArrow()
        if len(pairs) == 0:
            return 1
        probe_order = self.clusters.most_promising(
            to_matrix(pairs["asking"]), MAX_CLUSTERS
        )
        cluster_ranks = np.argmax(
            probe_order == self.clusters.of(to_matrix(pairs["vector"]))[:, None], axis=1
        )
        return 1 + int(np.quantile(cluster_ranks, target_recall, method="higher"))

    def top_k(
        self, queries: DataFrame, exclusions: DataFrame, k: int, n_probes: int
    ) -> DataFrame:
        """Return each query's top ``k`` candidates from its top ``n_probes`` clusters, in ``VectorIndex`` format.

        Queries with fewer than ``k`` results fall back to exact search over all candidates.
        """
        clusters = self.clusters
        queries = as_vectors(queries, "query")

        def kernel(
            candidates: Candidates, tiles: Iterator[ScoreTile]
        ) -> Iterator[dict]:
            labels = clusters.of(candidates.vectors)
            for tile in tiles:
                yield from tile.best_among(
                    k, labels, clusters.most_promising(tile.queries, n_probes)
                )

        n_queries = queries.count()
        if self._n_blocks == 1:
            routed_queries = with_default_threshold(queries).withColumn(
                "block", F.lit(0)
            )
            results = self._scan(
                routed_queries,
                self._locate(exclusions),
                [n_queries],
                kernel,
                TOP_K_SCHEMA,
            )
        else:
            routed_queries = self._visits(with_default_threshold(queries), n_probes)
            counts_by_block = dict(count_by(routed_queries, "block").collect())
            query_counts = [
                counts_by_block.get(block, 0) for block in range(self._n_blocks)
            ]
            block_results = self._scan(
                routed_queries,
                self._locate(exclusions),
                query_counts,
                kernel,
                TOP_K_SCHEMA,
            )
            results = top_k(
                block_results,
                ["query"],
                score_desc_order("score", "candidate"),
                k,
                "rank",
            )
        results = Snapshot(results)
        if results.count == k * n_queries:
            return results.rows
        fallback_queries = Snapshot(
            queries.join(results.rows.filter(F.col("rank") == k), "query", "anti")
        )
        fallback_ids = fallback_queries.rows.select("query")
        fallback_exclusions = join_lookup(
            exclusions.toDF("query", "candidate"),
            fallback_ids,
            "query",
            "semi",
            fallback_queries.count,
        )
        complete_results = join_lookup(
            results.rows, fallback_ids, "query", "anti", fallback_queries.count
        )
        return complete_results.unionByName(
            self._exact.top_k(fallback_queries.rows, fallback_exclusions, k)
        )

    def _visits(self, queries: DataFrame, n_probes: int) -> DataFrame:
        """Return one row per query and ``block`` containing a cluster that the query probes."""
        clusters = self.clusters
        blocks_by_cluster = dict(
            self._candidates.groupBy("cluster").agg(F.collect_set("block")).collect()
        )
        block_lookup = array_literal(
            [
                blocks_by_cluster.get(cluster, [])
                for cluster in range(len(clusters.centres))
            ],
            "array<array<int>>",
        )

        @F.arrow_udf("array<int>")
        def select_probes(vectors: pa.Array) -> pa.Array:
            return from_matrix(clusters.most_promising(to_matrix(vectors), n_probes))

        blocks = F.array_distinct(
            F.flatten(
                F.transform("probes", lambda cluster: F.get(block_lookup, cluster))
            )
        )
        routed_queries = materialize(
            queries.withColumn("probes", select_probes("vector"))
            .withColumn("blocks", blocks)
            .drop("probes")
        )
        return routed_queries.withColumn("block", F.explode("blocks"))
