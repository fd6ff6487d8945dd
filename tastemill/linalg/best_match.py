"""Find the highest-scoring candidate for each query item within the same group."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.core.groups import join_lookup, hash_bucket, first_per_group
from tastemill.core.scratch import Snapshot, materialize
from tastemill.functions.arrow import to_matrix
from tastemill.functions.ranking import SCORE_SCALE, score_desc_order
from tastemill.linalg.tasks import apply_per_task
from tastemill.settings import SCORING_BLOCK_SIZE, choose_task_count

# Number of inner products a task holds in memory at a time.
SCORES_PER_CHUNK = 2**19

_WORK_UNIT_KEYS = ["group", "asked_piece", "owned_piece"]
_MATCH_SCHEMA = "group long, item long, match long, score double"


def find_best_matches(
    queries: DataFrame, candidates: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Return the best inner-product matches as ``group, item, match, score``, excluding self-matches.

    Columns are read by position: (group, item) for ``queries`` and ``candidates``, and (item, vector)
    for ``vectors``. Both sides of a large group are hashed into buckets of bounded size, and each
    bucket pair is scored as a matrix product in one task. Each required vector is sent to a task once.
    """
    spark = queries.sparkSession
    bucket_size = max(1, SCORING_BLOCK_SIZE.of(spark) // 8)
    vectors = vectors.toDF("item", "vector")
    is_query = F.col("is_asked")
    tagged_items = queries.select("*", F.lit(True)).union(
        candidates.select("*", F.lit(False))
    )
    tagged_items = tagged_items.toDF("group", "item", "is_asked")
    scorable_items = materialize(
        join_lookup(tagged_items, vectors.select("item"), "item", "left_semi")
    )

    n_query_buckets, n_candidate_buckets = (
        F.ceil(F.col(side) / bucket_size).cast("int") for side in ("asked", "owned")
    )
    group_sizes = Snapshot(
        scorable_items.groupBy("group")
        .agg(F.count_if(is_query).alias("asked"), F.count_if(~is_query).alias("owned"))
        .where(F.least("asked", "owned") > 0),
        work=F.sum(
            F.col("asked") * n_candidate_buckets + F.col("owned") * n_query_buckets
        ),
    )
    n_tasks = choose_task_count(
        spark,
        group_sizes.measures["work"] or 0,
        10_000,
        2 * SCORING_BLOCK_SIZE.of(spark),
    )

    def assign_buckets(n_buckets: Column, is_bucketed_side: Column) -> Column:
        hashed_bucket = F.array(hash_bucket(n_buckets, "item"))
        all_buckets = F.sequence(F.lit(0), n_buckets - 1)
        return F.explode(F.when(is_bucketed_side, hashed_bucket).otherwise(all_buckets))

    task_items = (
        join_lookup(scorable_items, group_sizes.rows, "group")
        .withColumn("asked_piece", assign_buckets(n_query_buckets, is_query))
        .withColumn("owned_piece", assign_buckets(n_candidate_buckets, ~is_query))
        .select(
            *_WORK_UNIT_KEYS,
            "item",
            "is_asked",
            hash_bucket(n_tasks, *_WORK_UNIT_KEYS).alias("task"),
        )
    )
    task_vectors = join_lookup(
        task_items.select("task", "item").distinct(), vectors, "item"
    )
    matches = apply_per_task(
        [task_items, task_vectors], n_tasks, _match_chunks, _MATCH_SCHEMA
    )
    return first_per_group(
        matches, ["group", "item"], score_desc_order("score", "match")
    )


def _match_chunks(table: pa.Table, needed: pa.Table) -> Iterator[dict]:
    vectors = to_matrix(needed["vector"])
    items_pdf = table.sort_by("item").to_pandas()
    items = items_pdf["item"].to_numpy()
    is_query = items_pdf["is_asked"].to_numpy()
    vector_indices = pd.Index(needed["item"].to_numpy()).get_indexer(items)
    matches = np.zeros_like(items)
    scores = np.full(len(items), -np.inf)
    for unit_indices in items_pdf.groupby(_WORK_UNIT_KEYS).indices.values():
        query_indices = unit_indices[is_query[unit_indices]]
        candidate_indices = unit_indices[~is_query[unit_indices]]
        if len(candidate_indices) == 0:
            continue
        candidate_matrix = vectors[vector_indices[candidate_indices]].T
        chunk_size = max(1, SCORES_PER_CHUNK // len(candidate_indices))
        for start in range(0, len(query_indices), chunk_size):
            chunk = query_indices[start : start + chunk_size]
            products = vectors[vector_indices[chunk]] @ candidate_matrix
            products[items[chunk, None] == items[candidate_indices]] = -np.inf
            best = np.rint(products * SCORE_SCALE).argmax(axis=1)
            matches[chunk], scores[chunk] = (
                items[candidate_indices[best]],
                products[np.arange(len(best)), best],
            )
    has_match = np.isfinite(scores)
    groups = items_pdf["group"].to_numpy()
    yield {
        "group": groups[has_match],
        "item": items[has_match],
        "match": matches[has_match],
        "score": scores[has_match],
    }
