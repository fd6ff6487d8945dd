"""Task-local multi-index hash tables over binary codes (Norouzi, Punjani and Fleet, 2012)."""

from collections.abc import Iterator
from math import ceil, log2

import numpy as np

from tastemill.functions.ragged import (
    bounded_slices,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

# Number of table lookups or candidates processed per batch.
_STEP = 2**20

_NOTHING = np.iinfo(np.int64).max


class MultiIndex:
    """An index of equal-length codes, split into ``m`` segments with one direct-address table each.

    Two codes within Hamming distance ``m * r + j`` differ by at most ``r`` bits in one of the first ``j + 1``
    segments, or by fewer than ``r`` in another. Searching those radii therefore finds every code within
    that distance. Each segment is about log2(number of codes) bits wide.
    """

    def __init__(self, codes: np.ndarray):
        self._words = _to_uint64_words(codes)
        self._bits = 8 * codes.shape[1]
        n_segments = ceil(self._bits / max(4, log2(len(codes))))
        self._segments = np.array_split(np.arange(self._bits), n_segments)
        self._tables = [
            (
                np.argsort(values),
                lengths_to_offsets(np.bincount(values, minlength=2 ** len(bits))),
            )
            for bits, values in zip(self._segments, self._segment_values(codes))
        ]
        self.verified = 0

    def _segment_values(self, codes: np.ndarray) -> list[np.ndarray]:
        def get_bit(position: int) -> np.ndarray:
            return (codes[:, position // 8] >> int(position % 8) & 1).astype(np.int64)

        return [
            sum(get_bit(position) << shift for shift, position in enumerate(bits))
            for bits in self._segments
        ]

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return distances and row indices of each query's ``k`` nearest codes, sorted by distance, then row."""
        n_codes = len(self._words)
        words = _to_uint64_words(queries)
        values = self._segment_values(queries)
        top_k = np.full((len(queries), min(k, n_codes)), _NOTHING)
        pending = np.arange(len(queries))
        for search_distance in range(self._bits + 1):
            radius, segment = divmod(search_distance, len(self._segments))
            for pending_index, row in self._probe(
                segment, radius, values[segment][pending]
            ):
                query = pending[pending_index]
                sort_key = (
                    np.bitwise_count(words[query] ^ self._words[row]).sum(
                        axis=1, dtype=np.int64
                    )
                    * n_codes
                    + row
                )
                self.verified += len(row)
                is_better = sort_key < top_k[query, -1]
                _merge_top_k(top_k, query[is_better], sort_key[is_better])
            pending = pending[top_k[pending, -1] // n_codes > search_distance]
            if len(pending) == 0:
                break
        return np.divmod(top_k, n_codes)

    def _probe(
        self, segment: int, radius: int, values: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (value index, row) pairs that differ by exactly ``radius`` bits in the segment."""
        rows, offsets = self._tables[segment]
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(len(offsets) - 1)) == radius
        )
        for query_slice in bounded_slices(np.full(len(values), len(flip_masks)), _STEP):
            buckets = (values[query_slice, None] ^ flip_masks).ravel()
            starts = offsets[buckets]
            sizes = offsets[buckets + 1] - starts
            for chunk in bounded_slices(sizes, _STEP):
                lookup = chunk.start + parent_indices(lengths_to_offsets(sizes[chunk]))
                yield query_slice.start + lookup // len(flip_masks), rows[
                    concat_ranges(starts[chunk], sizes[chunk])
                ]


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)


def _merge_top_k(top_k: np.ndarray, query: np.ndarray, candidates: np.ndarray) -> None:
    """Merge candidates into each query's sorted row of ``top_k`` in place, dropping duplicates."""
    affected, k = np.unique(query), top_k.shape[1]
    query = np.append(np.repeat(affected, k), query)
    candidates = np.append(top_k[affected], candidates)
    order = np.lexsort((candidates, query))
    query = query[order]
    candidates = candidates[order]
    is_new = (
        (np.diff(query, prepend=-1) != 0)
        | (np.diff(candidates, prepend=-1) != 0)
        | (candidates == _NOTHING)
    )
    top_k[affected] = candidates[is_new][
        np.searchsorted(query[is_new], affected)[:, None] + np.arange(k)
    ]
