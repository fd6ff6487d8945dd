"""Word shingle sets for a batch of texts, stored as sorted 64-bit hashes."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tastemill.functions.ragged import (
    bounded_slices,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from tastemill.llm.texts import Words

# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Number of hashes permuted per chunk, sized to fit in the CPU cache.
_HASH_CACHE_SIZE = 2**15

# Number of set elements looked up per batch.
_LOOKUP_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class ShingleSets:
    """One set of hashed shingles per text."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build ``width``-word shingles from ASCII-lowercased texts. A shorter, non-empty text yields one shingle."""
        words = Words.of(pc.ascii_lower(texts))
        word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)
        n_words = np.diff(words.offsets)
        padded_offsets = lengths_to_offsets(n_words + width)
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], n_words)] = word_hashes[words.codes]
        window_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for i in range(width):
            window_hashes = (
                window_hashes + padded[i : i + len(window_hashes)]
            ) * _HASH_MULTIPLIER
            window_hashes ^= window_hashes >> np.uint64(29)
        counts = np.maximum(n_words - width + 1, n_words > 0)
        hashes = window_hashes[concat_ranges(padded_offsets[:-1], counts)]
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets):
            hashes[start:stop].sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = hashes[1:] != hashes[:-1]
        is_first[offsets[:-1][counts > 0]] = True
        return cls(hashes[is_first], lengths_to_offsets(list_sums(is_first, offsets)))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per set. Equal sets have equal digests."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start:stop])
            for start, stop in pairwise(self.offsets)
        ]

    def signatures(self, multipliers: np.ndarray) -> np.ndarray:
        """Return each set's MinHash signature, using one odd multiplier per permutation. Empty sets get zeros."""
        min_hashes = np.zeros((len(multipliers), len(self.sizes)), np.uint64)
        non_empty = np.flatnonzero(self.sizes)
        for chunk in bounded_slices(self.sizes[non_empty], _HASH_CACHE_SIZE):
            set_ids = non_empty[chunk]
            hashes = self.hashes[
                self.offsets[set_ids[0]] : self.offsets[set_ids[-1] + 1]
            ]
            starts, permuted = self.offsets[set_ids] - self.offsets[
                set_ids[0]
            ], np.empty_like(hashes)
            min_hashes[:, set_ids] = [
                np.minimum.reduceat(np.multiply(hashes, m, out=permuted), starts)
                for m in multipliers
            ]
        return min_hashes.T


class IntersectionCounter:
    """Compute exact intersection sizes between sets in the same group, optimized for groups of similar sets.

    Each set is encoded as its symmetric difference from the shingles found in a majority of its group.
    This preserves pairwise distances, and differences unique to one set need no lookup.
    """

    def __init__(self, sets: ShingleSets, group_offsets: np.ndarray):
        self._sizes = sets.sizes
        set_ids = parent_indices(sets.offsets)
        codes = pa.array(sets.hashes).dictionary_encode().indices.to_numpy()
        group_shingles = pa.array(
            parent_indices(group_offsets)[set_ids] << 32 | codes
        ).dictionary_encode()
        shingle_ids = group_shingles.indices.to_numpy()
        group_ids = group_shingles.dictionary.to_numpy() >> 32
        group_sizes = np.diff(group_offsets)[group_ids]
        majority_ids = np.flatnonzero(
            2 * np.bincount(shingle_ids, minlength=len(group_ids)) > group_sizes
        )
        majority_keys = concat_ranges(
            group_offsets[group_ids[majority_ids]], group_sizes[majority_ids]
        ) << 32 | np.repeat(majority_ids, group_sizes[majority_ids])
        differences = np.setxor1d(
            set_ids << 32 | shingle_ids, majority_keys, assume_unique=True
        )
        self._distances = np.bincount(differences >> 32, minlength=len(self._sizes))
        shingle_ids = differences & 0xFFFFFFFF
        self._keys = differences[np.bincount(shingle_ids)[shingle_ids] > 1]
        self._offsets = lengths_to_offsets(
            np.bincount(self._keys >> 32, minlength=len(self._sizes))
        )

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lengths = np.diff(self._offsets)[left]
        n_common = np.zeros(len(left), np.int64)
        for chunk in bounded_slices(lengths, _LOOKUP_BATCH_SIZE):
            left_keys = self._keys[
                concat_ranges(self._offsets[left[chunk]], lengths[chunk])
            ]
            probe_keys = left_keys + np.repeat(
                (right[chunk] - left[chunk]) << 32, lengths[chunk]
            )
            is_match = (
                self._keys.take(np.searchsorted(self._keys, probe_keys), mode="clip")
                == probe_keys
            )
            n_common[chunk] = list_sums(is_match, lengths_to_offsets(lengths[chunk]))
        distance = self._distances[left] + self._distances[right] - 2 * n_common
        return (self._sizes[left] + self._sizes[right] - distance) // 2
