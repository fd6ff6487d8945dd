"""Per-task kernels that score a block of queries against a block of candidates.

Scores are computed in small dense chunks and immediately reduced to a few values per query.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.functions.arrow import to_matrix
from tastemill.functions.ragged import positions_in_runs
from tastemill.functions.ranking import SCORE_SCALE
from tastemill.linalg.screen import (
    SPAN_SIZE,
    MinMaxPrefilter,
    ScorePrefilter,
    rounding_error_bound,
)

QUERY_CHUNK_SIZE = 512
INITIAL_SPAN_SIZE = 256
MAX_SPAN_SIZE = 2_048

# The lowest ids are scored first. They determine the top-k of queries whose scores all tie,
# such as zero vectors, which could otherwise never terminate early.
NUM_LOWEST_IDS = 64

# Widens bounds by more than the rounding error of a dot product.
SAFETY_FACTOR = 1 + 1e-12


class Candidates:
    """A block's candidate vectors, in scoring order."""

    def __init__(self, candidates: pa.Table):
        ids = candidates["candidate"].to_numpy()
        vectors = to_matrix(candidates["vector"])
        norms = np.linalg.norm(vectors, axis=1)
        order = np.lexsort((ids, -norms, ids > np.sort(ids)[:NUM_LOWEST_IDS][-1]))
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.norms = norms[order]

    def reorder(self, order: np.ndarray) -> None:
        """Reorder the candidates. Only tiles created afterwards are affected."""
        self.ids, self.vectors, self.norms = (
            self.ids[order],
            self.vectors[order],
            self.norms[order],
        )


class ScoreTile:
    """Scores a slice of queries against a block of candidates.

    A query's ``bar`` is the score key used as its threshold, and ``rival`` is the id that breaks ties at it.
    """

    def __init__(self, queries: pa.Table, candidates: Candidates, excluded: pa.Table):
        self.query_ids = queries["query"].to_numpy()
        self.queries = to_matrix(queries["vector"])
        self.bars, self.rivals = (
            queries[name].to_numpy().copy() for name in ("bar", "rival")
        )
        self.ids = candidates.ids
        self.vectors = candidates.vectors
        self.norms = candidates.norms

        rows = pc.index_in(excluded["query"], pa.array(self.query_ids))
        cols = pc.index_in(excluded["candidate"], pa.array(self.ids))
        matched = pa.table({"row": rows, "col": cols}).drop_null()
        matched = (
            matched.group_by(["row", "col"], use_threads=False)
            .aggregate([])
            .sort_by("row")
        )
        self.excluded_rows = matched["row"].to_numpy()
        self.excluded_cols = matched["col"].to_numpy()

    def _query_chunks(self) -> Iterator[np.ndarray]:
        for start in range(0, len(self.query_ids), QUERY_CHUNK_SIZE):
            yield np.arange(
                start,
                min(start + QUERY_CHUNK_SIZE, len(self.query_ids)),
                dtype=np.int32,
            )

    def _spans(self) -> Iterator[slice]:
        start = 0
        while start < len(self.ids):
            stop = min(
                start + min(max(start, INITIAL_SPAN_SIZE), MAX_SPAN_SIZE), len(self.ids)
            )
            yield slice(start, stop)
            start = stop

    def _score(self, rows: np.ndarray, span: slice) -> tuple[np.ndarray, tuple]:
        """Return the scores of sorted query rows against a span of candidates, and the excluded pairs' indices."""
        row_range = slice(
            *np.searchsorted(self.excluded_rows, np.array([rows[0], rows[-1] + 1]))
        )
        in_span = (self.excluded_cols[row_range] >= span.start) & (
            self.excluded_cols[row_range] < span.stop
        )
        excluded_rows = self.excluded_rows[row_range][in_span]
        excluded_cols = self.excluded_cols[row_range][in_span]
        indices = np.searchsorted(rows, excluded_rows)
        is_match = rows[indices] == excluded_rows
        masked = indices[is_match], excluded_cols[is_match] - span.start
        return self.queries[rows] @ self.vectors[span].T, masked

    def _in_doubt(
        self, prefilter: ScorePrefilter
    ) -> Iterator[tuple[np.ndarray, slice]]:
        """Yield the query rows and spans that still need exact scoring after prefiltering."""
        for start, is_resolved in zip(
            range(0, len(self.ids), SPAN_SIZE), prefilter.is_clear
        ):
            if len(rows := np.flatnonzero(~is_resolved)):
                yield rows, slice(start, min(start + SPAN_SIZE, len(self.ids)))

    def _n_scored(self) -> np.ndarray:
        return len(self.ids) - np.bincount(
            self.excluded_rows, minlength=len(self.query_ids)
        )

    def best(self, k: int) -> Iterator[dict]:
        """Yield each query's top ``k`` candidates, pruning those whose norm is too small to beat its threshold."""
        scaled_norms = (
            np.linalg.norm(self.queries, axis=1) * SAFETY_FACTOR * SCORE_SCALE
        )
        max_remaining_norm = np.maximum.accumulate(self.norms[::-1])[::-1]
        min_remaining_id = np.minimum.accumulate(self.ids[::-1])[::-1]
        for rows in self._query_chunks():
            top_entries = rows[:0], self.ids[:0], self.norms[:0]
            for span in self._spans():
                thresholds = self.bars[rows] + (
                    min_remaining_id[span.start] > self.rivals[rows]
                )
                rows = rows[
                    np.rint(scaled_norms[rows] * max_remaining_norm[span.start])
                    >= thresholds
                ]
                if len(rows) == 0:
                    break
                entries = map(
                    np.concatenate, zip(top_entries, self._contenders(rows, span, k))
                )
                top_entries = self._keep_best(*entries, k)
            yield self._as_lists(*top_entries)

    def best_among(
        self, k: int, clusters: np.ndarray, probes: np.ndarray
    ) -> Iterator[dict]:
        """Yield each query's top ``k`` candidates from the clusters in its row of ``probes``."""
        order = np.argsort(clusters, kind="stable")
        self.ids, self.vectors, self.norms = (
            self.ids[order],
            self.vectors[order],
            self.norms[order],
        )
        self.excluded_cols = np.argsort(order)[self.excluded_cols]
        offsets = np.searchsorted(clusters[order], np.arange(probes.max() + 2))
        for rows in self._query_chunks():
            entries = [(rows[:0], self.ids[:0], self.norms[:0])]
            for cluster in np.unique(probes[rows]):
                probing_rows = rows[(probes[rows] == cluster).any(axis=1)]
                for start in range(
                    offsets[cluster], offsets[cluster + 1], MAX_SPAN_SIZE
                ):
                    span = slice(
                        start, min(start + MAX_SPAN_SIZE, offsets[cluster + 1])
                    )
                    entries.append(self._contenders(probing_rows, span, k))
                    if (
                        sum(len(batch[0]) for batch in entries)
                        > 4 * k * QUERY_CHUNK_SIZE
                    ):
                        entries = [
                            self._keep_best(*map(np.concatenate, zip(*entries)), k)
                        ]
            yield self._as_lists(
                *self._keep_best(*map(np.concatenate, zip(*entries)), k)
            )

    def nearest(
        self,
        k: int,
        offsets: np.ndarray,
        query_groups: np.ndarray,
        upper_bound_fn: Callable,
    ) -> Iterator[dict]:
        """Like ``best``, but for unit vectors, with candidates grouped by ``offsets`` and sorted by id in each group.

        Each query searches its group in ``query_groups`` first. ``upper_bound_fn(queries, group)`` returns
        upper bounds on a group's score keys.
        """
        queries_f32 = self.queries.astype(np.float32)
        error_bound = rounding_error_bound(self.queries.shape[1])
        entries = [(query_groups[:0], self.ids[:0], self.norms[:0])]
        n_new = 0
        for is_own_group in (True, False):
            for group, (group_start, group_stop) in enumerate(pairwise(offsets)):
                rows = np.flatnonzero((query_groups == group) == is_own_group)
                upper_bounds = upper_bound_fn(self.queries, group)
                for start in range(group_start, group_stop, SPAN_SIZE):
                    rows = rows[
                        upper_bounds[rows]
                        >= self.bars[rows] + (self.ids[start] > self.rivals[rows])
                    ]
                    if len(rows) == 0:
                        break
                    span = slice(start, min(start + SPAN_SIZE, group_stop))
                    approx_max = (
                        self.vectors[span].astype(np.float32) @ queries_f32[rows].T
                    ).max(axis=0)
                    if len(
                        rescore_rows := rows[
                            approx_max
                            >= (self.bars[rows] - 1) / SCORE_SCALE - error_bound
                        ]
                    ):
                        entries.append(self._contenders(rescore_rows, span, k))
                        n_new += len(entries[-1][0])
                    if n_new > k * len(query_groups):
                        entries = [
                            self._keep_best(*map(np.concatenate, zip(*entries)), k)
                        ]
                        n_new = 0
            entries = [self._keep_best(*map(np.concatenate, zip(*entries)), k)]
            n_new = 0
        yield self._as_lists(*entries[0])

    def _as_lists(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> dict:
        return {
            "query": self.query_ids[rows],
            "candidate": ids,
            "rank": positions_in_runs(rows) + 1,
            "score": scores,
        }

    def _contenders(
        self, rows: np.ndarray, span: slice, k: int
    ) -> tuple[np.ndarray, ...]:
        scores, masked = self._score(rows, span)
        scores[masked] = -np.inf
        thresholds = self.bars[rows] + (self.ids[span].min() > self.rivals[rows])
        is_unset = np.isneginf(thresholds)
        if scores.shape[1] > k and is_unset.any():
            thresholds[is_unset] = np.rint(
                np.partition(scores[is_unset], -k)[:, -k] * SCORE_SCALE
            )
        cutoffs = (
            thresholds - 0.501 - np.abs(thresholds) * (SAFETY_FACTOR - 1)
        ) / SCORE_SCALE
        indices, cols = np.divmod(
            np.flatnonzero(scores > cutoffs[:, None]), scores.shape[1]
        )
        return rows[indices], self.ids[span][cols], scores[indices, cols]

    def _keep_best(self, rows, ids, scores, k: int) -> tuple[np.ndarray, ...]:
        """Keep the top ``k`` entries per query, and raise the thresholds of queries that have ``k`` entries."""
        keys = np.rint(scores * SCORE_SCALE)
        order = np.lexsort((ids, -keys, rows))
        ranks = positions_in_runs(rows[order])
        kth = order[ranks == k - 1]
        selected = order[ranks < k]
        self.bars[rows[kth]], self.rivals[rows[kth]] = keys[kth], ids[kth]
        return rows[selected], ids[selected], scores[selected]

    def summaries(self) -> Iterator[dict]:
        """Yield the count, sum, min, max and positive count of each query's scores."""
        prefilter = MinMaxPrefilter(self.queries, self.vectors, self.norms)
        prefilter.compare(1 / SCORE_SCALE, 1 / SCORE_SCALE)
        prefilter.is_clear[self.excluded_cols // SPAN_SIZE, self.excluded_rows] = False
        prefilter.doubt_extremes()
        n_positive = prefilter.count_above()
        total = np.einsum("ij,ij->i", self.queries, prefilter.vector_sums())
        min_scores, max_scores = (
            np.full(len(total), value) for value in (np.inf, -np.inf)
        )
        for rows, span in self._in_doubt(prefilter):
            scores, masked = self._score(rows, span)
            scores[masked] = 0.0
            total[rows] += scores.sum(axis=1)
            n_positive[rows] += _count_true_per_row(scores > 1 / SCORE_SCALE)
            scores[masked] = np.inf
            min_scores[rows] = np.minimum(min_scores[rows], scores.min(axis=1))
            scores[masked] = -np.inf
            max_scores[rows] = np.maximum(max_scores[rows], scores.max(axis=1))
        yield {
            "query": self.query_ids,
            "n_scored": self._n_scored(),
            "n_positive": n_positive,
            "total": total,
            "least": min_scores,
            "most": max_scores,
        }

    def standings(self) -> Iterator[dict]:
        """Count the candidates that score above, or tie with, each query's target (``rival``)."""
        prefilter = ScorePrefilter(self.queries, self.vectors, self.norms)
        prefilter.compare((self.bars - 1) / SCORE_SCALE, (self.bars + 1) / SCORE_SCALE)
        prefilter.is_clear[self.excluded_cols // SPAN_SIZE, self.excluded_rows] = False
        n_above = prefilter.count_above()
        n_tied, n_tied_lower_id = np.zeros((2, len(n_above)), np.int64)
        for rows, span in self._in_doubt(prefilter):
            keys, masked = self._score(rows, span)
            np.rint(np.multiply(keys, SCORE_SCALE, out=keys), out=keys)
            keys[masked] = np.nan
            is_tied = keys == self.bars[rows, None]
            n_above[rows] += _count_true_per_row(keys > self.bars[rows, None])
            n_tied[rows] += _count_true_per_row(is_tied)
            n_tied_lower_id[rows] += _count_true_per_row(
                is_tied & (self.ids[span] < self.rivals[rows, None])
            )
        yield {
            "query": self.query_ids,
            "n_scored": self._n_scored(),
            "n_above": n_above,
            "n_level": n_tied,
            "n_level_before": n_tied_lower_id,
        }


def _count_true_per_row(mask: np.ndarray) -> np.ndarray:
    return mask.view(np.uint8).sum(axis=1, dtype=np.uint16)
