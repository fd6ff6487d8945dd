"""Test that prefiltering with approximate scores skips most exact scoring without changing results."""

import numpy as np
import pyarrow as pa
import pytest

from tastemill.functions.arrow import from_matrix
from tastemill.linalg.score_tile import Candidates, ScoreTile

N_QUERIES, N_CANDIDATES = 600, 12_000
VECTOR_DISTRIBUTIONS = [
    "spread",
    "closer than single precision",
    "tiny",
    "huge",
    "unequal",
]


class CountingTile(ScoreTile):
    n_exact = 0

    def _score(self, rows: np.ndarray, span: slice) -> tuple:
        self.n_exact += len(rows) * (span.stop - span.start)
        return super()._score(rows, span)


def make_scoring_inputs(distribution: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return queries, candidates and an exclusion mask. Values use few bits, so sums are exact in any order."""
    rng = np.random.default_rng(3)
    queries, candidates = (
        rng.integers(-512, 513, (n, 12)) / 512 for n in (N_QUERIES, N_CANDIDATES)
    )
    if distribution == "closer than single precision":
        candidates = candidates[0] + candidates * 2.0**-26
    if distribution == "unequal":
        candidates *= 2.0 ** rng.integers(-40, 40, (N_CANDIDATES, 1))
    candidates *= {"tiny": 2.0**-29, "huge": 2.0**200}.get(distribution, 1)
    queries[5], candidates[7::500], candidates[9::700] = 0, 0, candidates[9]
    excluded = rng.random((N_QUERIES, N_CANDIDATES)) < 1e-4
    excluded[0], excluded[1, 3:] = True, True
    return queries, candidates, excluded


def make_tile(
    queries: np.ndarray,
    candidates: np.ndarray,
    excluded: np.ndarray,
    thresholds: np.ndarray,
) -> CountingTile:
    query_ids = np.arange(len(queries))
    return CountingTile(
        pa.table(
            {
                "query": query_ids,
                "vector": from_matrix(queries),
                "bar": thresholds,
                "rival": query_ids,
            }
        ),
        Candidates(
            pa.table(
                {
                    "candidate": np.arange(len(candidates)),
                    "vector": from_matrix(candidates),
                }
            )
        ),
        pa.table(dict(zip(("query", "candidate"), np.nonzero(excluded)))),
    )


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_rank_counts_match_brute_force_with_few_exact_scores(shape):
    queries, candidates, excluded = make_scoring_inputs(shape)
    score_keys = np.rint(queries @ candidates.T * 1e9)
    thresholds = score_keys.diagonal().copy()
    np.fill_diagonal(excluded, True)
    tile = make_tile(queries, candidates, excluded, thresholds)
    actual = pa.concat_tables(map(pa.table, tile.standings()))
    tied = (score_keys == thresholds[:, None]) & ~excluded
    expected = {
        "n_scored": ~excluded,
        "n_above": (score_keys > thresholds[:, None]) & ~excluded,
        "n_level": tied,
        "n_level_before": np.tril(tied, -1),
    }
    for name, mask in expected.items():
        np.testing.assert_array_equal(actual[name], mask.sum(axis=1))
    assert shape != "spread" or tile.n_exact < 0.15 * score_keys.size


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_summaries_match_brute_force_with_few_exact_scores(shape):
    queries, candidates, excluded = make_scoring_inputs(shape)
    scores = np.where(excluded, np.nan, queries @ candidates.T)
    tile = make_tile(queries, candidates, excluded, np.full(N_QUERIES, -np.inf))
    actual = pa.concat_tables(map(pa.table, tile.summaries()))
    expected = {
        "n_scored": np.sum(~excluded, axis=1),
        "n_positive": np.sum(scores > 1e-9, axis=1),
        "least": np.nanmin(scores, axis=1, initial=np.inf),
        "most": np.nanmax(scores, axis=1, initial=-np.inf),
    }
    for name, values in expected.items():
        np.testing.assert_array_equal(actual[name], values)
    errors = np.abs(actual["total"].to_numpy() - np.nansum(scores, axis=1))
    assert np.all(errors <= 1e-14 * np.nansum(np.abs(scores), axis=1))
    assert shape != "spread" or tile.n_exact < 0.15 * scores.size
