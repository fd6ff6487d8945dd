"""Subword segmentation lattices for batches of words, and the forward-backward algorithm over them."""

import base64
from dataclasses import dataclass
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

from tastemill.functions.ragged import (
    get_bytes_and_offsets,
    parent_indices,
    run_offsets,
)


class PieceVocabulary:
    """Byte pieces in a trie of sorted (node, byte) keys. Includes all single bytes, so any text can be segmented."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))} - {b""})
        prefixes = {
            piece[:end] for piece in self.pieces for end in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        keys = [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in nodes if prefix]
        self._keys = np.array([-1, *keys, len(nodes) * 256])
        self._piece_at = np.full(len(nodes), -1)
        self._piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def from_rank_file(cls, path: str) -> "PieceVocabulary":
        """Load a vocabulary from a tokenizer file with one base64-encoded piece and its rank per line."""
        return cls(
            [
                base64.b64decode(line.split()[0])
                for line in Path(path).read_bytes().splitlines()
            ]
        )

    def lattice(self, words: pa.Array) -> "Lattice":
        """Build the lattice of piece matches in non-empty words, walking the trie from all byte offsets at once."""
        data, offsets = get_bytes_and_offsets(words)
        word = parent_indices(offsets)
        start = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        matches = []
        for length in count(1):
            keys = node * 256 + data[start + length - 1]
            node = np.searchsorted(self._keys, keys)
            is_prefix = self._keys[node] == keys
            start, node = start[is_prefix], node[is_prefix]
            piece = self._piece_at[node]
            matches.append(
                (start[piece >= 0], start[piece >= 0] + length, piece[piece >= 0])
            )
            has_next_byte = start + length < offsets[word[start] + 1]
            start = start[has_next_byte]
            node = node[has_next_byte]
            if len(start) == 0:
                start, end, piece = map(np.concatenate, zip(*matches))
                word = word[start]
                return Lattice(
                    start + word,
                    end + word,
                    piece,
                    word,
                    offsets + np.arange(len(offsets)),
                )


@dataclass(frozen=True)
class Lattice:
    """An edge list in which each edge, from ``source`` to ``target``, represents a ``piece`` of a ``word``.

    A word of n bytes has n + 1 nodes, and ``offsets`` delimits each word's node range.
    """

    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    word: np.ndarray
    offsets: np.ndarray

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood over all segmentations, given edge log probabilities in ``weights``."""
        return self._forward(weights)[self.offsets[1:] - 1]

    def edge_posteriors(self, weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each edge given its word."""
        forward = self._forward(weights)
        end_node = self.offsets[self.word + 1] - 1
        backward = self._sweep(
            self.target, self.source, end_node - self.source, weights
        )
        return np.exp(
            forward[self.source] + weights + backward[self.target] - forward[end_node]
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(
            self.source, self.target, self.target - self.offsets[self.word], weights
        )

    def _sweep(
        self, tail: np.ndarray, head: np.ndarray, depth: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute the log-sum-exp of all paths into each node, one depth at a time across all words."""
        order = np.argsort(depth * self.offsets[-1] + head)
        tail = tail[order]
        head = head[order]
        weights = weights[order]
        head_offsets = run_offsets(head)
        totals = np.zeros((self.offsets[-1], *weights.shape[1:]))
        for first, last in pairwise(run_offsets(depth[order[head_offsets[:-1]]])):
            edges = slice(head_offsets[first], head_offsets[last])
            starts = head_offsets[first:last]
            totals[head[starts]] = np.logaddexp.reduceat(
                totals[tail[edges]] + weights[edges], starts - edges.start
            )
        return totals
