"""Compute one tile of the sparse item co-occurrence matrix, keeping only each item's top neighbours."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tastemill.functions.ragged import (
    bounded_slices,
    list_offsets,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    positions_in_runs,
    concat_ranges,
    run_offsets,
)
from tastemill.functions.ranking import SCORE_SCALE

NEIGHBORS_SCHEMA = "item_idx long, neighbor_idx long, n_common long, similarity double"

# Number of matrix product terms summed per batch.
_TERMS_PER_BATCH = 2**20


@dataclass(frozen=True)
class _Side:
    """One side of a tile: its sorted distinct items and each history entry's index into them."""

    items: np.ndarray
    audiences: np.ndarray
    places: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, histories: pa.ChunkedArray) -> "_Side":
        histories = histories.combine_chunks()
        items, audiences = (field.to_numpy() for field in histories.flatten().flatten())
        unique_items, first_indices, inverse = np.unique(
            items, return_index=True, return_inverse=True
        )
        return cls(
            unique_items,
            audiences[first_indices].astype(float),
            inverse,
            list_offsets(histories),
        )

    def contenders(self, n: int) -> "_Side":
        """Select candidate neighbours: the ``n`` lowest item IDs per history and audience size."""
        history_idx = parent_indices(self.offsets)
        audience_rank = np.unique(self.audiences, return_inverse=True)[1][self.places]
        order = np.lexsort((self.places, audience_rank, history_idx))
        selected = order[
            positions_in_runs((history_idx << 32 | audience_rank)[order]) < n
        ]
        counts = np.bincount(history_idx[selected], minlength=len(self.offsets) - 1)
        return _Side(
            self.items,
            self.audiences,
            self.places[selected],
            lengths_to_offsets(counts),
        )

    def cells(
        self, rows: np.ndarray, histories: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat cell indices for each (row, history) pair, and the number of cells per pair."""
        lengths = np.diff(self.offsets)[histories]
        columns = self.places[concat_ranges(self.offsets[histories], lengths)]
        return np.repeat(rows * len(self.items), lengths) + columns, lengths


def find_neighbors_in_tile(tile: pa.Table, k: int) -> pa.Table:
    """For each item in a tile's ``items`` column, find its ``k`` nearest neighbours in ``others``.

    Both columns hold lists of (item, audience size), and ``n`` is the number of users with that history.
    An item's longest history is never fully expanded: on its own it can only contribute the candidates
    from ``contenders``, and its contribution to all other counts is looked up. This keeps the cost low
    even for a user who rated every item.
    """
    left = _Side.of(tile["items"])
    right = _Side.of(tile["others"])
    n_users = tile["n"].to_numpy()
    candidates = right.contenders(k + 1)
    n_cols = len(right.items)
    lengths = np.diff(right.offsets)
    entry_keys = np.sort(parent_indices(right.offsets) * n_cols + right.places)
    order = np.lexsort((-lengths[parent_indices(left.offsets)], left.places))
    row_idx = left.places[order]
    history_idx = parent_indices(left.offsets)[order]
    row_offsets = run_offsets(row_idx)
    longest = history_idx[row_offsets[:-1]]
    is_remaining = positions_in_runs(row_idx) > 0
    costs = list_sums(
        np.where(
            is_remaining, lengths[history_idx], np.diff(candidates.offsets)[history_idx]
        ),
        row_offsets,
    )

    def find_batch_neighbors(batch: slice) -> pa.RecordBatch:
        n_rows = batch.stop - batch.start
        span = slice(row_offsets[batch.start], row_offsets[batch.stop])
        remaining = history_idx[span][is_remaining[span]]
        term_cells, sizes = right.cells(
            row_idx[span][is_remaining[span]] - batch.start, remaining
        )
        candidate_cells, _ = candidates.cells(np.arange(n_rows), longest[batch])
        cells, counts = _sum_weights_by_cell(
            term_cells,
            np.repeat(n_users[remaining], sizes),
            candidate_cells,
            n_rows * n_cols,
        )
        rows, columns = np.divmod(cells + batch.start * n_cols, n_cols)
        lookup_keys = longest[rows] * n_cols + columns
        counts += n_users[longest[rows]] * (
            entry_keys.take(np.searchsorted(entry_keys, lookup_keys), mode="clip")
            == lookup_keys
        )
        similarity = counts / np.sqrt(left.audiences[rows] * right.audiences[columns])
        ranked = np.lexsort((-np.rint(similarity * SCORE_SCALE), rows))
        ranked = ranked[left.items[rows[ranked]] != right.items[columns[ranked]]]
        top_idx = ranked[positions_in_runs(rows[ranked]) < k]
        arrays = [
            left.items[rows[top_idx]],
            right.items[columns[top_idx]],
            counts[top_idx],
            similarity[top_idx],
        ]
        return pa.record_batch(
            arrays, ["item_idx", "neighbor_idx", "n_common", "similarity"]
        )

    return pa.Table.from_batches(
        map(find_batch_neighbors, bounded_slices(costs, _TERMS_PER_BATCH))
    )


def _sum_weights_by_cell(
    cells: np.ndarray, weights: np.ndarray, extra_cells: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted union of ``cells`` and ``extra_cells``, and the total weight of each cell."""
    if n_cells <= 8 * len(cells):
        totals = np.bincount(cells, weights, n_cells)
        is_present = totals > 0
        is_present[extra_cells] = True
        return np.flatnonzero(is_present), totals[is_present].astype(np.int64)
    unique_cells, inverse = np.unique(
        np.append(cells, extra_cells), return_inverse=True
    )
    return unique_cells, np.bincount(
        inverse[: len(cells)], weights, len(unique_cells)
    ).astype(np.int64)
