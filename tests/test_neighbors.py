"""Stress tests for item and user similarity search on synthetic data."""

import numpy as np
import pandas as pd
import pytest

from tastemill import settings
from tastemill.linalg.score_tile import ScoreTile
from tastemill.models.factors import FactorModel
from tastemill.models.scoring import recommend, recommend_approximately
from tastemill.operators.lookalikes import choose_lsh_bands, find_similar_users
from tastemill.schemas import PAIR_KEY
from tastemill.session import configured
from tests import brute_force
from tests.brute_force import Grid, to_pandas


def to_pairs_df(spark, rated: np.ndarray):
    return spark.createDataFrame(
        np.argwhere(rated).tolist(), "user_idx long, item_idx long"
    )


@pytest.mark.parametrize("block_vectors", [65_536, 700])
def test_clustering_prunes_most_scoring_for_equal_norm_vectors(
    spark, monkeypatch, block_vectors
):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(30, 16))
    users, items = (
        rng.choice(centroids, n) + 0.4 * rng.normal(size=(n, 16))
        for n in (6_000, 2_000)
    )
    items /= np.linalg.norm(items, axis=1, keepdims=True)
    factor_dfs = (
        spark.createDataFrame(
            list(enumerate(vectors.tolist())), f"{key} long, factors array<double>"
        )
        for key, vectors in zip(PAIR_KEY, (users, items))
    )
    model = FactorModel(next(factor_dfs), (1.0,) * 16, next(factor_dfs)).materialized()
    rated = np.zeros((6_000, 2_000), bool)
    rated[0] = users[0] @ items.T > 0
    n_scored = spark.sparkContext.accumulator(0)
    original_score = ScoreTile._score

    def score_spy(tile, rows: np.ndarray, span: slice) -> tuple:
        n_scored.add(len(rows) * int(span.stop - span.start))
        return original_score(tile, rows, span)

    monkeypatch.setattr(ScoreTile, "_score", score_spy)
    with configured(spark, {settings.SCORING_BLOCK_SIZE.key: block_vectors}):
        recs = to_pandas(recommend_approximately(model, to_pairs_df(spark, rated)))
    n_scored_approx = n_scored.value
    grid = Grid(pd.RangeIndex(6_000), pd.RangeIndex(2_000))
    assert (
        brute_force.check_lists_and_get_precision(
            recs, grid, np.where(rated, -np.inf, users @ items.T), 1e-9
        )
        >= 0.9
    )
    recommend(model, to_pairs_df(spark, rated)).count()
    assert n_scored_approx < 0.25 * (n_scored.value - n_scored_approx)


def test_finds_similar_users_at_low_jaccard_threshold(spark):
    assert choose_lsh_bands(0.6, 5) == (32, 3)
    rated = np.kron(np.eye(200), [[1] * 6 + [0] * 4, [0] * 3 + [1] * 7])
    assert find_similar_users(to_pairs_df(spark, rated), threshold=0.3).count() >= 196
