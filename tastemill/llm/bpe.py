"""Byte-pair encoding and decoding with a pretrained tokenizer, using vectorized merge rounds.

Each task flattens the symbols of a batch's uncached words into one array. In each round, all words
merge their lowest-ranked pair simultaneously; ranks come from a binary search over the sorted pair keys.
No shuffle is needed, and the tokenizer's tables (a few megabytes) are serialized with the tasks.
"""

import json
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tastemill.functions.ragged import (
    bounded_slices,
    get_bytes_and_offsets,
    list_offsets,
    lengths_to_offsets,
    parent_indices,
    positions_in_runs,
    run_offsets,
    to_list_array,
)
from tastemill.llm.texts import (
    BATCH_BYTES,
    Kernel,
    MemoizedKernel,
    is_space,
    map_texts,
    to_string_array,
    to_struct_array,
    with_struct_fields,
)

NO_MERGE = np.iinfo(np.int32).max

# Byte-level vocabularies map these bytes to their own code points, and all others to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + i): byte
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}

# Possible second-to-last bytes in the UTF-8 encoding of a non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]

# Text segments that must pre-tokenize identically whether processed separately or concatenated.
_PROBE_TEXTS = [
    "It's",
    " 12345",
    "  spaces,",
    "\n\nlines.",
    "\r\n\tand",
    " more",
    " \n ",
]


class MergeTable:
    """Lookup table from sorted symbol-pair keys to BPE merge ranks and merged token ids."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        triples = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        left, right, self._merged = np.array(triples, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merges))
        creation_rank = np.full(max(vocabulary.values()) + 1, -1)
        np.maximum.at(creation_rank, self._merged, ranks)
        if (np.maximum(creation_rank[left], creation_rank[right]) >= ranks).any():
            raise ValueError(
                "every merge must rank after the merges that make its parts"
            )
        order = np.argsort(left << 32 | right)
        self._keys = np.append((left << 32 | right)[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, NO_MERGE).astype(np.int32)

    def _ranks_at(
        self, positions: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position, or ``NO_MERGE`` if it has none."""
        next_pos = np.minimum(positions + 1, len(symbols) - 1)
        keys = symbols[positions] << 32 | symbols[next_pos]
        key_idx = np.searchsorted(self._keys, keys)
        is_merge = (
            (self._keys[key_idx] == keys)
            & (word_ids[positions] == word_ids[next_pos])
            & (next_pos > positions)
        )
        return np.where(is_merge, self._ranks[key_idx], NO_MERGE)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges until no mergeable pair remains, and return the tokens and per-word offsets."""
        symbols = symbols.astype(np.int64)
        word_ids = parent_indices(offsets)
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, word_ids)
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            word_offsets = run_offsets(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_offsets[:-1]), np.diff(word_offsets)
            )
            is_active = min_ranks != NO_MERGE
            finished.append((symbols[~is_active], word_ids[~is_active]))
            merge_positions = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            is_active[merge_positions + 1] = False
            ranks[merge_positions] = ranks[np.maximum(merge_positions - 1, 0)] = -1
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
            stale_positions = np.flatnonzero(ranks < 0)
            ranks[stale_positions] = self._ranks_at(stale_positions, symbols, word_ids)
        tokens, word_ids = map(np.concatenate, zip(*finished))
        counts = np.bincount(word_ids, minlength=len(offsets) - 1)
        return tokens[np.argsort(word_ids, kind="stable")].astype(
            np.int32
        ), lengths_to_offsets(counts)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of consecutive positions (as in "aaaa"), starting from the left."""
    return positions[positions_in_runs(positions - np.arange(len(positions))) % 2 == 0]


class BytePairCodec:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file.

    The ``tokenizers`` library is used only to normalize and pre-tokenize distinct words, since those
    steps depend on its Unicode tables. Truncation, padding and BOS/EOS insertion are never applied.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        self._joins_bytes = spec["decoder"] is not None
        if (
            model["type"] != "BPE"
            or any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            )
            or any(
                token["normalized"] and spec["normalizer"] or " " in token["content"]
                for token in added_tokens
            )
            or (self._joins_bytes and spec["decoder"]["type"] != "ByteLevel")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._merges = MergeTable(
            vocabulary,
            [m.split(" ") if isinstance(m, str) else m for m in model["merges"]],
        )
        self._special = {token["content"]: token["id"] for token in added_tokens}
        self._rules = json.dumps(
            spec
            | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}
        )
        self._inner, self._final = np.zeros((2, ord(max(_CHAR_TO_BYTE)) + 1), np.int64)
        for char in _CHAR_TO_BYTE:
            self._inner[ord(char)], self._final[ord(char)] = (
                vocabulary[char],
                vocabulary[char + suffix],
            )
        id_to_bytes = {
            token_id: self._spell(token)
            for token, token_id in (vocabulary | self._special).items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
            pa.binary(),
        )
        pre_tokenize = self._splitter()
        if pre_tokenize("".join(_PROBE_TEXTS)) != [
            word for segment in _PROBE_TEXTS for word in pre_tokenize(segment)
        ]:
            raise ValueError(
                f"{path} must end a token wherever white space follows a word"
            )

    def _spell(self, token: str) -> bytes:
        is_byte_level = self._joins_bytes and all(
            char in _CHAR_TO_BYTE for char in token
        )
        return bytes(map(_CHAR_TO_BYTE.get, token)) if is_byte_level else token.encode()

    def _splitter(self) -> Callable[[str], list[str]]:
        tokenizer = Tokenizer.from_str(self._rules)
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        return lambda segment: [word for word, _ in pre_tokenize(normalize(segment))]

    def encoder(self) -> Kernel:
        """Return a kernel that encodes texts as lists of token ids and caches the encoded segments."""
        pre_tokenize = self._splitter()
        encode_cached = MemoizedKernel(
            lambda segments: self._encode_stretches(segments, pre_tokenize)
        )

        def encode(texts: pa.Array) -> pa.Array:
            segments, offsets = _split_on_whitespace(texts)
            ids = encode_cached(segments.dictionary).take(segments.indices)
            return to_list_array(list_offsets(ids)[offsets], ids.flatten())

        return encode

    def _encode_stretches(
        self, segments: pa.Array, pre_tokenize: Callable[[str], list[str]]
    ) -> pa.Array:
        """Return the token ids of each segment. Special tokens pass through merging as single-symbol words."""
        special_tokens = sorted(self._special, key=len, reverse=True)
        split_on_special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        ).split
        words = []
        word_offsets = [0]
        special_ids_by_index = {}
        for segment in segments.to_numpy(zero_copy_only=False):
            for part in split_on_special(segment):
                if part in self._special:
                    special_ids_by_index[len(words)] = self._special[part]
                    words.append("_")
                else:
                    words += pre_tokenize(part)
            word_offsets.append(len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        symbols = self._inner[code_points]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self._final[code_points[last_positions]]
        symbols[offsets[list(special_ids_by_index)]] = list(
            special_ids_by_index.values()
        )
        tokens, offsets = self._merges.apply(symbols, offsets)
        return to_list_array(offsets[word_offsets], tokens)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text. If the tokenizer has no decoder, tokens are joined with spaces."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        offsets = list_offsets(id_lists)
        if tokens.null_count:
            offsets = lengths_to_offsets(np.asarray(tokens.is_valid()))[offsets]
            tokens = tokens.drop_null()
        joined = pc.binary_join(
            to_list_array(offsets, tokens), b"" if self._joins_bytes else b" "
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _split_on_whitespace(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts wherever whitespace follows a word, which is always a token boundary.

    Returns the dictionary-encoded segments and each text's offsets into them.
    """
    data, text_starts = get_bytes_and_offsets(texts)
    is_whitespace = is_space(data)
    word_ends = np.flatnonzero(is_whitespace[1:] & ~is_whitespace[:-1]) + 1
    may_follow_space = (data[word_ends - 1] >= 0x80) & np.isin(
        data[word_ends - 2], _UNICODE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[word_ends[~may_follow_space]] = is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_string_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, text_starts
    )


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, text: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column with the token ids of each text, without truncation.

    Null and empty texts produce no tokens. A special token's literal in a text is encoded as that token.
    Rows are encoded independently, so duplicates are preserved and empty input gives empty output.
    """
    return docs.withColumn("token_ids", map_texts(text, codec.encoder, "array<int>"))


def decode_tokens(
    df: DataFrame, codec: BytePairCodec, ids: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text of each list of ids, including special tokens.

    Null and unknown ids are skipped, a null list is treated as empty, and invalid UTF-8 becomes U+FFFD.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for chunk in bounded_slices(
                np.diff(list_offsets(id_lists)), BATCH_BYTES // 4
            ):
                yield codec.decode(id_lists[chunk])

    return df.withColumn("decoded", decode(F.coalesce(ids, F.array())))


def round_trip_texts(
    docs: DataFrame, codec: BytePairCodec, text: str = "text"
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_tokens`` in one pass to show the text a model actually receives."""

    def make_kernel() -> Kernel:
        encode = codec.encoder()
        return lambda texts: to_struct_array(
            token_ids=(ids := encode(texts)), decoded=codec.decode(ids)
        )

    return with_struct_fields(
        docs, map_texts(text, make_kernel, "token_ids array<int>, decoded string")
    )
