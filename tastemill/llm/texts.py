"""Utilities for processing full texts in bounded batches and representing their words as flat arrays.

Word frequencies follow Zipf's law, so operators do the expensive work once per distinct word and map
the results back to each occurrence with array indexing.
"""

import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.ragged import (
    bounded_slices,
    get_bytes_and_offsets,
    lengths_to_offsets,
    to_list_array,
)

# A word is a run of any characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# Target bytes of text per batch. A longer text gets its own batch and is never split.
BATCH_BYTES = 2 * 2**20

# Size limit of a task's word cache, which is cleared once the limit is exceeded.
MEMO_BYTES = 32 * 2**20

# Letter runs longer than 256 characters are split to bound the work per run.
_LETTER_RUN = regex.compile(r"\p{L}[\p{L}\p{M}]{0,255}")

Kernel = Callable[[pa.Array], pa.Array]


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a public tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def sanitize_text(text: str) -> Column:
    """Cast the column to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text).cast("string"), F.lit("")))


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices of roughly equal byte size, none much larger than ``BATCH_BYTES`` unless a single text is."""
    lengths = pc.binary_length(texts).to_numpy()
    n_slices = max(1, round(lengths.sum() / BATCH_BYTES))
    return bounded_slices(lengths, lengths.sum() // n_slices + BATCH_BYTES // 16)


def map_texts(
    text: str, kernel_factory: Callable[[], Kernel], result_type: str
) -> Column:
    """Compute one value per text with a kernel that is created once per task and applied to bounded batches."""

    @F.arrow_udf(result_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for texts in batches:
            for chunk in text_slices(texts):
                yield kernel(texts[chunk])
            pa.default_memory_pool().release_unused()

    # The UDF is deterministic. Marking it nondeterministic only stops Spark from re-evaluating it for a filter.
    return apply_kernel.asNondeterministic()(sanitize_text(text))


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns of the same name."""
    temp_col = f"_{uuid.uuid4().hex}"
    rows = rows.withColumn(temp_col, struct)
    return rows.withColumns(
        {name: F.col(temp_col)[name] for name in rows.schema[temp_col].dataType.names}
    ).drop(temp_col)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts.

    ``data`` holds each text's bytes plus a line feed, at the offsets in ``text_starts``. Word ``w`` spans
    ``data[starts[w]:ends[w]]`` and has the value ``distinct[codes[w]]``. ``offsets`` groups the words by text.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_starts = get_bytes_and_offsets(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        )
        is_word_byte = ~is_space(data)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        encoded = to_string_array(
            data[is_word_byte], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        offsets = np.searchsorted(starts, text_starts)
        return cls(
            data,
            text_starts,
            starts,
            ends,
            offsets,
            encoded.indices.to_numpy(),
            encoded.dictionary,
        )


def extract_letter_runs(words: pa.Array) -> pa.ListArray:
    """Return the lowercased runs of letters in each word."""
    runs, offsets = [], [0]
    for word in words.to_numpy(zero_copy_only=False):
        runs += _LETTER_RUN.findall(word.lower())
        offsets.append(len(runs))
    return to_list_array(np.array(offsets), pa.array(runs, pa.string()))


class MemoizedKernel:
    """Cache a kernel's results for distinct words, so that it only processes cache misses."""

    def __init__(self, kernel: Kernel):
        self._kernel = kernel
        self._words = pa.array([], pa.string())
        self._answers = kernel(self._words)

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._answers.nbytes > MEMO_BYTES:
            self._words, self._answers = self._words[:0], self._answers[:0]
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._answers = pa.concat_arrays([self._answers, self._kernel(uncached_words)])
        return self._answers.take(cache_indices)
