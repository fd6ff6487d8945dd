"""Tests that exact nearest-neighbor search prunes distant vectors without missing any neighbors."""

import numpy as np
import pyarrow as pa
import pytest

from tastemill import settings
from tastemill.functions.arrow import from_matrix
from tastemill.linalg.score_tile import ScoreTile
from tastemill.models.scoring import find_nearest_items
from tastemill.session import configured


def assert_exact_neighbors(spark, vectors: np.ndarray, block_size: int) -> None:
    vectors, ids = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.arange(
        len(vectors)
    )
    vectors_df = spark.createDataFrame(
        pa.table({"item_idx": ids, "vector": from_matrix(vectors)})
    )
    with configured(spark, {settings.SCORING_BLOCK_SIZE.key: block_size}):
        actual = (
            find_nearest_items(vectors_df)
            .toArrow()
            .sort_by([("item_idx", "ascending"), ("neighbor_rank", "ascending")])
        )
    scores = vectors @ vectors.T
    k = min(10, len(ids) - 1)
    np.fill_diagonal(scores, -np.inf)
    top_k = np.argsort(-np.rint(scores * 1e9), axis=1, kind="stable")[:, :k]
    np.testing.assert_array_equal(actual["item_idx"], np.repeat(ids, k))
    np.testing.assert_array_equal(
        actual["neighbor_rank"], np.tile(np.arange(k) + 1, len(ids))
    )
    np.testing.assert_array_equal(actual["neighbor_idx"], top_k.ravel())
    np.testing.assert_allclose(
        actual["similarity"], scores[ids[:, None], top_k].ravel(), rtol=0, atol=1e-14
    )


def test_search_prunes_distant_blocks(spark, monkeypatch):
    n_candidate_pairs = spark.sparkContext.accumulator(0)
    original_init = ScoreTile.__init__
    n_scored_pairs = spark.sparkContext.accumulator(0)
    original_score = ScoreTile._score

    def init_spy(tile, queries, candidates, excluded) -> None:
        n_candidate_pairs.add(len(queries) * len(candidates.ids))
        original_init(tile, queries, candidates, excluded)

    def score_spy(tile, rows: np.ndarray, span: slice) -> tuple:
        n_scored_pairs.add(len(rows) * int(span.stop - span.start))
        return original_score(tile, rows, span)

    monkeypatch.setattr(ScoreTile, "__init__", init_spy)
    monkeypatch.setattr(ScoreTile, "_score", score_spy)
    rng, n = np.random.default_rng(1), 3_000
    vectors = rng.choice(rng.normal(size=(12, 16)), n) + 0.15 * rng.normal(size=(n, 16))
    vectors[::200] = rng.normal(size=(n // 200, 16))
    assert_exact_neighbors(spark, vectors, 200)
    assert 0 < n_candidate_pairs.value < 0.5 * n**2
    assert 0 < n_scored_pairs.value < 0.2 * n**2


@pytest.mark.parametrize("block_vectors", [400, 65_536])
def test_neighbors_are_exact_for_duplicate_near_tied_and_uniform_vectors(
    spark, block_vectors
):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1_500, 6))
    vectors[:500], vectors[500:900] = vectors[0], vectors[500] + 2e-4 * vectors[500:900]
    assert_exact_neighbors(spark, rng.permutation(vectors), block_vectors)


@pytest.mark.parametrize(
    "vectors",
    [[[1.0, 0]], [[1.0, 0], [-1, 0]], [[1.0, 0], [-1, 0], [0, 1], [0, -1], [1, 0]]],
)
def test_returns_all_other_items_when_fewer_than_k(spark, vectors):
    assert_exact_neighbors(spark, np.array(vectors), 2)
