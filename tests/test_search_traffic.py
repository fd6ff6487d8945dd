"""Test shuffle volume for exact vector search across multiple blocks."""

from pyspark.sql import functions as F

from tastemill import settings
from tastemill.core.scratch import materialize
from tastemill.functions.vectors import random_vector, zeros
from tastemill.linalg.search import VectorIndex
from tastemill.session import configured
from tests.support import assert_rows, total_shuffled_bytes, count_shuffled_rows


def test_completed_query_vectors_are_shuffled_once(spark):
    n_queries, dim, id_col = 2_000, 200, F.col("id")
    first_coord = F.when(id_col == 0, -50.0).otherwise(50.0)
    queries = spark.range(n_queries).select(
        id_col,
        F.concat(F.array(first_coord), random_vector(dim - 1, id_col)).alias("vector"),
    )
    candidates = spark.range(1_000).select(
        id_col, F.concat(F.array(1 / (id_col + 1)), zeros(dim - 1))
    )
    with configured(
        spark,
        {
            settings.SCORING_BLOCK_SIZE.key: 500,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        index, queries = VectorIndex(candidates), materialize(queries)
        bytes_before = total_shuffled_bytes(spark)
        assert_rows(
            index.top_k(queries, None, 1).groupBy("candidate").count(),
            [(0, n_queries - 1), (999, 1)],
        )
    assert (
        1 < (total_shuffled_bytes(spark) - bytes_before) / (8 * dim * n_queries) < 1.5
    )


def test_candidates_are_shuffled_only_to_tasks_that_score_them(spark):
    block_size, dim, id_col = 500, 200, F.col("id")
    queries = materialize(
        spark.range(400).select(
            id_col, F.concat(F.array(F.lit(1.0)), zeros(dim - 1)).alias("vector")
        )
    )
    vector = F.concat(
        F.array(1e4 / (id_col + 1)), random_vector(dim - 1, id_col)
    ).alias("vector")
    candidates = materialize(spark.range(10 * block_size).select(id_col, vector))
    with configured(
        spark,
        {
            settings.SCORING_BLOCK_SIZE.key: block_size,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        bytes_before = total_shuffled_bytes(spark)
        assert_rows(
            VectorIndex(candidates)
            .top_k(queries, None, 1)
            .groupBy("candidate")
            .count(),
            [(0, 400)],
        )
    assert total_shuffled_bytes(spark) - bytes_before < 2 * 8 * dim * block_size


def test_completed_top_k_lists_are_not_reranked(spark):
    id_col = F.col("id")
    queries = spark.range(1_000).select(
        id_col, F.array(F.when(id_col == 0, -1.0).otherwise(1.0))
    )
    with configured(spark, {settings.SCORING_BLOCK_SIZE.key: 500}):
        top_matches = VectorIndex(
            spark.range(1_000).select(id_col, F.array(1 / (id_col + 1)))
        ).top_k(queries, None, 2)
        assert count_shuffled_rows(top_matches) < 1_000
    expected = [(0, 1, 999), (1, 2, 999), (999, 1, 1), (998, 2, 1)]
    assert_rows(top_matches.groupBy("candidate", "rank").count(), expected)
