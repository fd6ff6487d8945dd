"""Test how much data a scoring task holds in memory at once."""

from pyspark.sql import functions as F

from tastemill.linalg.score_tile import ScoreTile
from tastemill.linalg.search import VectorIndex
from tests.support import assert_rows


def test_queries_with_exclusions_are_scored_in_small_batches(spark, monkeypatch):
    n_oversized = spark.sparkContext.accumulator(0)
    original_score = ScoreTile._score

    def instrumented_score(tile, rows, span) -> tuple:
        n_oversized.add(int(len(tile.query_ids) > 5_000))
        return original_score(tile, rows, span)

    monkeypatch.setattr(ScoreTile, "_score", instrumented_score)
    n_queries = 10_000 * spark.sparkContext.defaultParallelism
    query_ids = spark.range(n_queries)
    candidates = spark.range(4).select("id", F.array(F.col("id") * 1.0))
    excluded = query_ids.select("id", F.col("id") % 2 + 2)
    top_matches = VectorIndex(candidates).top_k(
        query_ids.select("id", F.array(F.lit(1.0))), excluded, 1
    )
    expected = [(0, 3, n_queries // 2), (1, 2, n_queries // 2)]
    assert_rows(top_matches.groupBy(F.col("query") % 2, "candidate").count(), expected)
    assert n_oversized.value == 0
