"""Score queries against candidate shortlists without creating a row or shuffling a vector per pair.

Each task keeps one large block of candidates in memory and streams a group of queries. A query's vector
is shuffled once to each block that contains any of its shortlisted candidates.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.core.groups import hash_bucket
from tastemill.functions.arrow import to_matrix
from tastemill.functions.ragged import list_offsets, parent_indices, to_list_array
from tastemill.functions.ranking import SCORE_SCALE
from tastemill.linalg.tasks import stream_per_task
from tastemill.settings import SCORING_BLOCK_SIZE, choose_task_count

# These tasks score only a few of their pairs, so each side can hold several scoring blocks' worth of vectors.
BLOCKS_PER_SIDE = 8
QUERIES_PER_SLICE = 256


def rank_targets_in_shortlists(
    queries: DataFrame, n_queries: int, candidates: DataFrame, n_candidates: int
) -> DataFrame:
    """Return each ``query`` and ``target`` with its sorted shortlist ids (``listed``) and the target's ``rank``.

    ``candidates`` has ``candidate, vector`` and a contiguous zero-based index ``place``. ``queries`` has
    ``query, vector, target``, the target's score key ``bar``, and the shortlist's candidate indices ``places``.
    """
    block_size = BLOCKS_PER_SIDE * SCORING_BLOCK_SIZE.of(queries.sparkSession)
    n_blocks = max(1, ceil(n_candidates / block_size))
    n_groups = ceil(
        choose_task_count(
            queries.sparkSession,
            n_queries * n_blocks,
            4 * QUERIES_PER_SLICE,
            block_size,
        )
        / n_blocks
    )
    n_slices = n_groups * max(
        1, ceil(n_queries / (n_groups * n_blocks * QUERIES_PER_SLICE))
    )

    first_task = (F.col("place") % n_blocks).cast("int") * n_groups
    replicated_candidates = candidates.withColumn(
        "task", F.explode(F.sequence(first_task, first_task + n_groups - 1))
    )
    blocks = F.array_distinct(
        F.transform("places", lambda index: (index % n_blocks).cast("int"))
    )
    routed_queries = (
        queries.withColumn("block", F.explode_outer(blocks))
        .withColumn(
            "places",
            F.filter("places", lambda index: index % n_blocks == F.col("block")),
        )
        .withColumn("slice", hash_bucket(n_slices, "query"))
        .withColumn(
            "task", F.zeroifnull("block") * n_groups + F.col("slice") % n_groups
        )
        .drop("block")
    )
    schema = "query long, target long, listed array<long>, n_ahead long"
    partials = stream_per_task(
        replicated_candidates,
        [routed_queries],
        n_blocks * n_groups,
        partial(_count_higher_ranked, n_blocks),
        schema,
    )
    return partials.groupBy("query", "target").agg(
        F.sort_array(F.flatten(F.collect_list("listed"))).alias("listed"),
        (F.sum("n_ahead") + 1).alias("rank"),
    )


def _count_higher_ranked(
    n_blocks: int, block: pa.Table, slices: Iterator[list[pa.Table]]
) -> Iterator[dict]:
    ids = block["candidate"].to_numpy()
    vectors = to_matrix(block["vector"])
    order = np.argsort(block["place"])
    del block
    for [batch] in slices:
        shortlists = batch["places"].combine_chunks()
        offsets = list_offsets(shortlists)
        rows = parent_indices(offsets)
        cols = order[shortlists.flatten().to_numpy() // n_blocks]
        keys = np.rint(
            np.einsum("ij,ij->i", to_matrix(batch["vector"])[rows], vectors[cols])
            * SCORE_SCALE
        )
        queries, targets, target_keys = (
            batch[name].to_numpy() for name in ("query", "target", "bar")
        )
        ranks_higher = (keys > target_keys[rows]) | (
            (keys == target_keys[rows]) & (ids[cols] < targets[rows])
        )
        n_higher = np.bincount(rows[ranks_higher], minlength=len(batch))
        yield {
            "query": queries,
            "target": targets,
            "listed": to_list_array(offsets, ids[cols]),
            "n_ahead": n_higher,
        }
