"""Prefilters that use approximate single-precision scores to find where exact scores are needed.

Single precision halves the arithmetic cost and keeps the scores in CPU cache. Both sides are scaled to a
norm of at most 1, so the error has a fixed bound and any comparison decided by a larger margin is exact.
"""

from collections.abc import Iterator

import numpy as np

# Small enough that a count over one span of candidates fits in a uint8.
SPAN_SIZE = 248
QUERIES_PER_CHUNK = 512

# Norms are clamped to this minimum before scaling.
MIN_NORM = 1e-100


def rounding_error_bound(width: int) -> float:
    """Return the maximum comparison error from rounding the vectors, their products and a threshold."""
    accumulated_error = (width + 6) * 2.0**-24
    return accumulated_error / (1 - accumulated_error)


class ScorePrefilter:
    """Compares each query's scores with its ``low`` and ``high`` thresholds.

    Results have one row per span and one column per query. Where ``is_clear`` is true, the span is
    resolved: no score falls in ``[low, high]``, and ``n_above`` counts the scores above that range.
    """

    def __init__(self, queries: np.ndarray, vectors: np.ndarray, norms: np.ndarray):
        self._vectors = vectors
        self._starts = np.arange(0, len(vectors), SPAN_SIZE)
        self._lengths = np.maximum(np.linalg.norm(queries, axis=1), MIN_NORM)
        self._longest = np.maximum(np.maximum.reduceat(norms, self._starts), MIN_NORM)
        self._queries = (queries / self._lengths[:, None]).astype(np.float32)
        self._error = rounding_error_bound(vectors.shape[1])
        self.n_above = np.zeros((len(self._starts), len(queries)), np.uint8)
        self.is_clear = np.zeros(self.n_above.shape, bool)

    def compare(self, low: np.ndarray | float, high: np.ndarray | float) -> None:
        for span, max_norm in enumerate(self._longest):
            lower, upper = (
                np.clip(threshold / self._lengths / max_norm + margin, -2, 2).astype(
                    np.float32
                )
                for threshold, margin in ((low, -self._error), (high, self._error))
            )
            for chunk, scores in self._pieces(span):
                self._reduce(span, chunk, scores, lower[chunk], upper[chunk])

    def _pieces(self, span: int) -> Iterator[tuple[slice, np.ndarray]]:
        vectors = (
            self._vectors[span * SPAN_SIZE : (span + 1) * SPAN_SIZE]
            / self._longest[span]
        ).astype(np.float32)
        for start in range(0, len(self._queries), QUERIES_PER_CHUNK):
            chunk = slice(start, start + QUERIES_PER_CHUNK)
            yield chunk, vectors @ self._queries[chunk].T

    def _reduce(
        self,
        span: int,
        chunk: slice,
        scores: np.ndarray,
        lower: np.ndarray,
        upper: np.ndarray,
    ) -> None:
        self.n_above[span, chunk] = n_above = _count_true_per_column(scores > upper)
        self.is_clear[span, chunk] = n_above + _count_true_per_column(
            scores < lower
        ) == len(scores)

    def count_above(self) -> np.ndarray:
        """Count each query's scores above ``high`` in its resolved spans."""
        return (self.n_above * self.is_clear).sum(axis=0, dtype=np.int64)


class MinMaxPrefilter(ScorePrefilter):
    """A prefilter that also tracks each query's min and max approximate score per span."""

    def __init__(self, queries: np.ndarray, vectors: np.ndarray, norms: np.ndarray):
        super().__init__(queries, vectors, norms)
        self._least, self._most = np.zeros((2, *self.is_clear.shape), np.float32)

    def _reduce(
        self,
        span: int,
        chunk: slice,
        scores: np.ndarray,
        lower: np.ndarray,
        upper: np.ndarray,
    ) -> None:
        super()._reduce(span, chunk, scores, lower, upper)
        self._least[span, chunk], self._most[span, chunk] = scores.min(
            axis=0
        ), scores.max(axis=0)

    def doubt_extremes(self) -> None:
        """Mark for exact scoring any span that may hold the min or max score among a query's resolved spans."""
        max_norms = self._longest[:, None]
        margins = self._error * max_norms
        may_hold_extreme = np.zeros_like(self.is_clear)
        for approx_scores, scale in (
            (self._most, max_norms),
            (self._least, -max_norms),
        ):
            extremes = approx_scores * scale
            may_hold_extreme |= extremes + margins >= np.max(
                extremes - margins, axis=0, where=self.is_clear, initial=-np.inf
            )
        self.is_clear &= ~may_hold_extreme

    def vector_sums(self) -> np.ndarray:
        """Sum the candidate vectors in each query's resolved spans, in double precision."""
        return self.is_clear.T.astype(np.float64) @ np.add.reduceat(
            self._vectors, self._starts
        )


def _count_true_per_column(mask: np.ndarray) -> np.ndarray:
    return mask.view(np.uint8).sum(axis=0, dtype=np.uint8)
