"""Tests for the shuffle volume of alternating least squares (ALS)."""

from contextlib import closing

import numpy as np
import pytest

from tastemill import settings
from tastemill.models import als
from tastemill.session import configured
from tests.brute_force import to_pandas
from tests.support import total_shuffled_bytes

N_FACTORS = 8


def collect_factor_matrix(factors_df) -> np.ndarray:
    return np.stack(to_pandas(factors_df).sort_values(factors_df.columns[0])["factors"])


def solve_least_squares(matrix: np.ndarray, fixed_factors: np.ndarray) -> np.ndarray:
    gram_matrices = np.einsum(
        "rc,ci,cj->rij", matrix != 0, fixed_factors, fixed_factors, optimize=True
    )
    return np.linalg.solve(
        gram_matrices + np.eye(N_FACTORS), (matrix @ fixed_factors)[..., None]
    )[..., 0]


def test_iterations_do_not_shuffle_matrix_entries_or_vectors_for_dense_rows(spark):
    rng, n_iterations = np.random.default_rng(0), 2
    matrix = rng.normal(size=(3_000, 60)) * (
        rng.random((3_000, 60)) < np.repeat([0.6, 0.005], [10, 50])
    )
    entries = [
        (user, item, float(matrix[user, item]))
        for user, item in np.argwhere(matrix).tolist()
    ]
    df = spark.createDataFrame(entries, "user_idx long, item_idx long, value double")
    with configured(spark, {settings.TILE_CELLS.key: 20_000}), closing(
        als.Factorization(df)
    ) as factorization:
        items = collect_factor_matrix(
            factorization.fit(als.AlsSettings(N_FACTORS, penalty=1.0, sweeps=0)).items
        )
        bytes_before = total_shuffled_bytes(spark)
        model = factorization.fit(
            als.AlsSettings(N_FACTORS, penalty=1.0, sweeps=n_iterations)
        )
        assert total_shuffled_bytes(spark) - bytes_before < n_iterations * 8 * len(
            entries
        )
    for _ in range(n_iterations):
        users = solve_least_squares(matrix, items)
        items = solve_least_squares(matrix.T, users)
    np.testing.assert_allclose(
        collect_factor_matrix(model.users), users, atol=1e-9, rtol=0
    )
    np.testing.assert_allclose(
        collect_factor_matrix(model.items), items, atol=1e-9, rtol=0
    )


@pytest.mark.parametrize("doubt, n_repeated", [(0.0, 0), (1e9, 2)])
def test_only_near_tied_trials_are_refit_at_full_precision(
    spark, monkeypatch, doubt, n_repeated
):
    original_fit = als.Factorization.fit
    precisions = []

    def fit_spy(factorization, trial, bits):
        precisions.append(bits)
        return original_fit(factorization, trial, bits)

    monkeypatch.setattr(als.Factorization, "fit", fit_spy)
    monkeypatch.setattr(als, "TRIAL_DOUBT", doubt)
    id_exprs = ("id DIV 10 AS user_idx", "id % 10 AS item_idx")
    rating_expr = "1d + 4 * ((id DIV 10 + id) % 2) AS rating"
    interactions = spark.range(200).selectExpr(
        "id AS seq", *id_exprs, rating_expr, "xxhash64(id) AS timestamp_ms"
    )
    assert als.tune_explicit_als(interactions, penalties=(500.0, 1.5)).penalty == 1.5
    assert precisions == [als.TRIAL_BITS] * 2 + [als.BITS] * n_repeated
