"""Distributed inner products of query vectors with candidate vectors, reduced per query.

Neither side is broadcast or collected, and the cross join is never materialized. Candidates are split
into blocks of bounded size by descending norm. Each task gets one block, a bounded group of queries
and the excluded pairs between them, so even a query with a huge history is spread across tasks. A task
keeps its block in memory and streams the queries and their exclusions in small slices.

A top-k search scores the first block and then sends a query only to the blocks that can still
improve its results, using the bound ``score <= |query| * |candidate|`` (Teflioudi et al., 2015). With
long-tailed popularity, this prunes most of the catalogue without changing the result.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.core.groups import join_lookup, hash_bucket, count_by, top_k
from tastemill.core.ordered import add_row_number
from tastemill.core.scratch import Snapshot, materialize
from tastemill.functions.ranking import SCORE_SCALE, score_desc_order, score_key
from tastemill.functions.vectors import array_literal, dot, norm
from tastemill.linalg.score_tile import (
    NUM_LOWEST_IDS,
    SAFETY_FACTOR,
    Candidates,
    ScoreTile,
)
from tastemill.linalg.tasks import stream_per_task
from tastemill.settings import BROADCAST_ROWS, SCORING_BLOCK_SIZE, choose_task_count

MIN_QUERY_GROUP_SIZE = 500

# Each query group needs its own copy of a block, so a group may be as large as this many blocks.
BLOCKS_PER_GROUP = 4

# Approximate limit on a task's excluded pairs, per vector of a full block.
EXCLUSIONS_PER_VECTOR = 32

# A task processes about this many queries at a time, or fewer if they have many exclusions.
QUERIES_PER_SLICE = 4_096

TOP_K_SCHEMA = "query long, candidate long, rank long, score double"
_SCORE_SUMMARY_SCHEMA = "query long, n_scored long, n_positive long, total double, least double, most double"
_RANK_COUNTS_SCHEMA = (
    "query long, n_scored long, n_above long, n_level long, n_level_before long"
)


class BlockedCandidates(ABC):
    """Base class that splits candidate vectors into bounded blocks and scores queries against them."""

    def __init__(self, candidates: DataFrame, size: int | None = None):
        self._spark = candidates.sparkSession
        self._block_size = SCORING_BLOCK_SIZE.of(self._spark)
        self._vectors = candidates = as_vectors(candidates, "candidate")
        self.size: int = candidates.count() if size is None else size
        self._n_blocks = max(1, ceil(self.size / self._block_size))
        if self._n_blocks == 1:
            self._candidates = candidates.withColumn("block", F.lit(0))
        else:
            self._candidates = self._cut_into_blocks(candidates)

    @abstractmethod
    def _cut_into_blocks(self, candidates: DataFrame) -> DataFrame:
        """Return the materialized candidates with a ``block`` column. The ``vector`` column may be omitted."""

    def _in_blocks(self, numbered: DataFrame) -> DataFrame:
        block = F.floor(F.col("place") / self._block_size).cast("int")
        return materialize(numbered.withColumn("block", block).drop("place"))

    def _with_vectors(self, candidates: DataFrame, n_blocks: int) -> DataFrame:
        """Join vectors onto the candidates if missing. For a few blocks, no other vectors are shuffled."""
        if "vector" in candidates.columns:
            return candidates
        return join_lookup(
            self._vectors,
            candidates.drop("norm"),
            "candidate",
            lookup_rows=n_blocks * self._block_size,
        )

    def _locate(self, pairs: DataFrame | None) -> DataFrame:
        blocks = self._candidates.select("candidate", "block")
        if pairs is None:
            return blocks.withColumn("query", F.col("candidate")).filter(F.lit(False))
        if self._n_blocks == 1:
            return pairs.toDF("query", "candidate").join(
                F.broadcast(blocks), "candidate"
            )
        return join_lookup(pairs.toDF("query", "candidate"), blocks, "candidate")

    def _count_groups(
        self, query_counts: list[int], excluded: DataFrame
    ) -> tuple[list[int], list[int]]:
        """Return the number of query groups and slices per block, sized so that their exclusions also fit."""
        is_large = self._n_blocks > 1 or query_counts[0] > self._block_size // 4
        n_excluded = dict(count_by(excluded, "block").collect()) if is_large else {}
        # Allocate cores to blocks by query count; replicating every block to every core would be wasteful.
        total_queries = max(1, sum(query_counts))
        n_tasks = choose_task_count(
            self._spark,
            total_queries,
            MIN_QUERY_GROUP_SIZE,
            BLOCKS_PER_GROUP * self._block_size,
        )
        n_cores = self._spark.sparkContext.defaultParallelism
        n_groups, n_slices = [], []
        for block, n_queries in enumerate(query_counts):
            exclusion_load = n_excluded.get(block, 0) / EXCLUSIONS_PER_VECTOR
            groups_for_queries = ceil(n_tasks * n_queries / total_queries)
            # Replicating a block is cheap relative to a block's worth of queries, and more tasks balance the load.
            groups_for_queries = max(
                groups_for_queries, min(n_cores, n_queries // self._block_size)
            )
            group_count = min(
                n_queries,
                max(groups_for_queries, ceil(exclusion_load / self._block_size)),
            )
            n_groups.append(group_count)
            n_slices.append(
                group_count
                and group_count
                * ceil(max(n_queries, exclusion_load) / group_count / QUERIES_PER_SLICE)
            )
        return n_groups, n_slices

    def _scan(
        self,
        queries: DataFrame,
        excluded: DataFrame,
        query_counts: list[int],
        kernel: Callable[[Candidates, Iterator[ScoreTile]], Iterator[dict]],
        schema: str,
    ) -> DataFrame:
        """Run a kernel on each task's block and tiles. ``query_counts`` is the number of queries per block."""
        n_groups, n_slices = self._count_groups(query_counts, excluded)
        group_count = F.get(array_literal(n_groups, "array<int>"), "block")
        first_task = F.get(
            array_literal(accumulate(n_groups, initial=0), "array<int>"), "block"
        )
        query_task = (first_task + hash_bucket(group_count, "query")).alias("task")
        query_slice = hash_bucket(
            F.get(array_literal(n_slices, "array<int>"), "block"), "query"
        ).alias("slice")
        block_tasks = F.explode(
            F.sequence(first_task, first_task + group_count - 1)
        ).alias("task")
        # A range predicate lets the scans skip the blocks before and after the active ones.
        active_blocks = [block for block, n in enumerate(n_groups) if n]
        is_active = F.col("block").between(
            min(active_blocks, default=0), max(active_blocks, default=-1)
        ) & (group_count > 0)
        active_candidates = self._with_vectors(
            self._candidates.filter(is_active), len(active_blocks)
        )
        replicated_candidates = active_candidates.select(
            "candidate", "vector", block_tasks
        )
        streamed = [
            queries.select("query", "vector", "bar", "rival", query_task, query_slice),
            excluded.filter(is_active).select(
                "query", "candidate", query_task, query_slice
            ),
        ]

        def run_kernel(
            block: pa.Table, slices: Iterator[list[pa.Table]]
        ) -> Iterator[dict]:
            candidates = Candidates(block)
            return kernel(
                candidates,
                (
                    ScoreTile(batch, candidates, pairs)
                    for batch, pairs in slices
                    if len(batch)
                ),
            )

        return stream_per_task(
            replicated_candidates, streamed, max(1, sum(n_groups)), run_kernel, schema
        )


class VectorIndex(BlockedCandidates):
    """Index of candidate vectors for exact inner product search.

    Input columns are read by position: vectors as an id and an ``array<double>``, pairs as a query id
    and a candidate id. Scores are compared to nine decimal places, with ties going to the lower candidate id.
    """

    def _cut_into_blocks(self, candidates: DataFrame) -> DataFrame:
        norms = materialize(
            candidates.select("candidate", norm(F.col("vector")).alias("norm"))
        )
        lowest_ids = norms.select("candidate").orderBy("candidate").take(NUM_LOWEST_IDS)
        order = [F.col("candidate") > lowest_ids[-1][0], -F.col("norm"), "candidate"]
        return self._in_blocks(
            add_row_number(norms, [], order, "place", start=0, stored=True)
        )

    def top_k(
        self, queries: DataFrame, excluded: DataFrame | None, k: int
    ) -> DataFrame:
        """Return each query's top ``k`` candidates as ``query, candidate, rank, score``."""
        if k < 1:
            raise ValueError(f"the list length must be positive, not {k}")

        kernel = _make_tile_kernel(lambda tile: tile.best(k))
        queries, excluded = as_vectors(queries, "query"), self._locate(excluded)
        if self._n_blocks > 1:
            excluded = materialize(excluded)
        initial_results = self._scan(
            with_default_threshold(queries).withColumn("block", F.lit(0)),
            excluded.filter(F.col("block") == 0),
            [queries.count()],
            kernel,
            TOP_K_SCHEMA,
        )
        if self._n_blocks == 1:
            return initial_results

        initial_results = materialize(initial_results)
        # Norms are enough to tell which results are final, so only the pending queries' vectors are shuffled again.
        pending_ids = Snapshot(
            self._unfinished(queries, initial_results, k).select("query")
        )
        if pending_ids.count == 0:
            return initial_results
        pending_queries, pending_results = (
            join_lookup(df, pending_ids.rows, "query", "semi", pending_ids.count)
            for df in (queries, initial_results)
        )
        pending = materialize(self._unfinished(pending_queries, pending_results, k))
        last_block_counts = dict(count_by(pending, "last_block").collect())
        query_counts = list(
            accumulate(
                last_block_counts.get(b, 0)
                for b in range(max(last_block_counts), 0, -1)
            )
        )
        remaining_results = self._scan(
            pending.withColumn("block", F.explode(F.sequence(F.lit(1), "last_block"))),
            join_lookup(
                excluded,
                pending.select("query", "last_block"),
                "query",
                lookup_rows=pending_ids.count,
            ).filter(F.col("block").between(1, F.col("last_block"))),
            [0, *reversed(query_counts)],
            kernel,
            TOP_K_SCHEMA,
        )

        def merge_top_k(df: DataFrame) -> DataFrame:
            return top_k(
                df.unionByName(remaining_results),
                ["query"],
                score_desc_order("score", "candidate"),
                k,
                "rank",
            )

        if pending_ids.count > BROADCAST_ROWS.of(self._spark):
            return merge_top_k(initial_results)
        return join_lookup(
            initial_results, pending_ids.rows, "query", "anti", pending_ids.count
        ).unionByName(merge_top_k(pending_results))

    def _unfinished(self, queries: DataFrame, results: DataFrame, k: int) -> DataFrame:
        """Return the queries whose top-k a later block may improve, along with the last such block."""
        block_stats = self._candidates.groupBy("block").agg(
            F.max("norm").alias("longest"), F.min("candidate").alias("lowest")
        )
        block_bounds = array_literal(
            [row.asDict() for row in block_stats.collect()],
            "array<struct<block: int, longest: double, lowest: long>>",
        )
        kth_results = results.filter(F.col("rank") == k).select(
            "query", score_key("score").alias("bar"), F.col("candidate").alias("rival")
        )

        def may_improve(bounds: Column) -> Column:
            threshold = F.col("bar") + (bounds["lowest"] > F.col("rival")).cast("int")
            return F.rint(F.col("reach") * bounds["longest"]) >= threshold

        scaled_norm = norm(F.col("vector")) * (SAFETY_FACTOR * SCORE_SCALE)
        return (
            queries.withColumn("reach", scaled_norm)
            .join(kth_results, "query", "left")
            .fillna({"bar": float("-inf"), "rival": 0})
            .withColumn(
                "last_block", F.array_max(F.filter(block_bounds, may_improve)["block"])
            )
            .filter(F.col("last_block") > 0)
        )

    def summarize(self, queries: DataFrame, excluded: DataFrame) -> DataFrame:
        """Summarize each query's scores as ``n_scored, n_positive, min_score, max_score, mean_score``.

        Queries with no candidates are omitted.
        """
        queries = with_default_threshold(as_vectors(queries, "query"))
        partials = self._scan_all(
            queries, excluded, ScoreTile.summaries, _SCORE_SUMMARY_SCHEMA
        )
        return (
            partials.filter(F.col("n_scored") > 0)
            .groupBy("query")
            .agg(
                F.sum("n_scored").alias("n_scored"),
                F.sum("n_positive").alias("n_positive"),
                F.min("least").alias("min_score"),
                F.max("most").alias("max_score"),
                (F.sum("total") / F.sum("n_scored")).alias("mean_score"),
            )
        )

    def standings(
        self, queries: DataFrame, targets: DataFrame, excluded: DataFrame
    ) -> DataFrame:
        """Compute how each query's single target ranks among the other candidates.

        Returns ``query, target`` and counts of the other candidates: in total (``n_scored``),
        scoring higher (``n_above``), tied (``n_level``), and tied with a lower id
        (``n_level_before``). Targets that aren't candidates are omitted.
        """
        targets = targets.toDF("query", "candidate")
        target_vectors = self._vectors.select(
            "candidate", F.col("vector").alias("target")
        )
        scored_targets = materialize(
            join_lookup(targets, target_vectors, "candidate")
            .join(as_vectors(queries, "query"), "query")
            .withColumn("score", dot("vector", "target"))
            .select(
                "query",
                "vector",
                score_key("score").alias("bar"),
                F.col("candidate").alias("rival"),
            )
        )
        excluded = excluded.toDF("query", "candidate").unionByName(targets)
        partials = self._scan_all(
            scored_targets, excluded, ScoreTile.standings, _RANK_COUNTS_SCHEMA
        )
        counts = partials.groupBy("query").agg(
            *(F.sum(name).alias(name) for name in partials.columns[1:])
        )
        return scored_targets.select("query", F.col("rival").alias("target")).join(
            counts, "query"
        )

    def _scan_all(
        self, queries: DataFrame, excluded: DataFrame, kernel: Callable, schema: str
    ) -> DataFrame:
        blocks = F.explode(F.sequence(F.lit(0), F.lit(self._n_blocks - 1)))
        query_counts = [queries.count()] * self._n_blocks
        return self._scan(
            queries.withColumn("block", blocks),
            self._locate(excluded),
            query_counts,
            _make_tile_kernel(kernel),
            schema,
        )


def _make_tile_kernel(reduce_fn: Callable[[ScoreTile], Iterator[dict]]) -> Callable:
    return lambda _, tiles: (result for tile in tiles for result in reduce_fn(tile))


def as_vectors(vectors: DataFrame, id_col: str) -> DataFrame:
    return vectors.toDF(id_col, "vector").withColumn(id_col, F.col(id_col).cast("long"))


def with_default_threshold(queries: DataFrame) -> DataFrame:
    return queries.withColumns(
        {"bar": F.lit(float("-inf")), "rival": F.lit(0).cast("long")}
    )
