"""Language identification with unigram models that marginalise over all segmentations.

Each language has its own distribution over the pieces of a fixed public vocabulary. A word's
likelihood is summed over all its segmentations with the forward algorithm, so scores are not biased
towards any one language's segmentation. Words are the lower-cased letter runs of a text.

Training uses expectation maximisation (Kudo, 2018) over the distinct words of each language. Spark
computes the word counts once, and each iteration only aggregates expected piece counts.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.core.scratch import Snapshot
from tastemill.functions.arrow import from_matrix
from tastemill.functions.ragged import (
    bounded_slices,
    list_offsets,
    list_sums,
    parent_indices,
)
from tastemill.llm.lattice import Lattice, PieceVocabulary
from tastemill.llm.texts import (
    Kernel,
    MemoizedKernel,
    Words,
    extract_letter_runs,
    map_texts,
    sanitize_text,
    to_struct_array,
    text_slices,
    with_struct_fields,
)

UNDETERMINED = "und"

# Fraction of each language's probability mass spread uniformly, so that no piece has zero probability.
SMOOTHING = 1e-3

# Bytes of words a task buffers before it aggregates and flushes their counts.
_MAX_PENDING_BYTES = 16 * 2**20

# Size limit for one lattice, measured as word bytes times number of languages.
_MAX_LATTICE_CELLS = 2**19


@dataclass(frozen=True)
class LanguageModel:
    """Log priors per language, and a matrix of log probabilities by piece (rows) and language (columns)."""

    vocabulary: PieceVocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def _build_lattices(
    vocabulary: PieceVocabulary, words: pa.Array, width: int
) -> Iterator[tuple[slice, Lattice]]:
    """Yield size-bounded lattices. Each word is prefixed with a space to match word-initial pieces."""
    prefixed = pc.binary_join_element_wise("", words.cast(pa.string()), " ")
    for chunk in bounded_slices(
        pc.binary_length(prefixed).to_numpy(), _MAX_LATTICE_CELLS // (width + 1)
    ):
        yield chunk, vocabulary.lattice(prefixed[chunk])


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full text, and ``lang_score``, its posterior.

    The result is "und" with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties resolve to the first language in code point order. Predictions depend only on
    the text, so duplicate rows get the same result. Does not shuffle.
    """
    n_languages = len(model.languages)
    labels = pa.array([*model.languages, UNDETERMINED])
    if n_languages == 0:
        return docs.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0)}
        )

    def score_words(words: pa.Array) -> pa.Array:
        runs = extract_letter_runs(words)
        encoded = runs.flatten().dictionary_encode()
        scores = np.zeros((len(encoded.dictionary), n_languages))
        for chunk, lattice in _build_lattices(
            model.vocabulary, encoded.dictionary, n_languages
        ):
            scores[chunk] = lattice.log_likelihoods(
                model.log_probabilities[lattice.piece]
            )
        return from_matrix(
            list_sums(scores[encoded.indices.to_numpy()], list_offsets(runs))
        )

    def make_kernel() -> Kernel:
        cached_scorer = MemoizedKernel(score_words)

        def identify(texts: pa.Array) -> pa.Array:
            words = Words.of(texts)
            word_scores = (
                cached_scorer(words.distinct)
                .flatten()
                .to_numpy()
                .reshape(-1, n_languages)
            )
            text_scores = np.stack(
                [
                    list_sums(column[words.codes], words.offsets)
                    for column in word_scores.T
                ],
                axis=1,
            )
            has_letters = text_scores[:, 0] < 0
            log_joint = text_scores + model.log_priors
            posterior = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            best_index = np.where(has_letters, log_joint.argmax(axis=1), n_languages)
            return to_struct_array(
                lang_pred=labels.take(best_index), lang_score=posterior * has_letters
            )

        return identify

    return with_struct_fields(
        docs, map_texts(text, make_kernel, "lang_pred string, lang_score double")
    )


def fit_languages(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    text: str = "text",
    label: str = "lang",
    passes: int = 3,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit per-language piece probabilities on the full text of every labelled row.

    Rows with a null label or no letters are ignored, and rows are not deduplicated. The model has one
    column per language and is serialised with tasks, so exceeding ``max_languages`` raises ValueError.
    """
    labelled = docs.select(
        F.col(label).cast("string").alias("lang"), sanitize_text(text).alias("text")
    ).dropna()
    partial_counts = labelled.mapInArrow(
        _count_words, "lang string, word string, n long"
    )
    word_counts = Snapshot(
        partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    )
    text_counts = sorted(
        word_counts.rows.filter(F.col("word").isNull())
        .select("lang", "n")
        .take(max_languages + 1)
    )
    if len(text_counts) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    languages = [row.lang for row in text_counts]
    n_texts = np.array([row.n for row in text_counts], float)
    expected_counts = np.ones((len(vocabulary.pieces), len(languages)))

    def build_model(piece_counts: np.ndarray) -> LanguageModel:
        probs = (1 - SMOOTHING) * piece_counts / piece_counts.sum(
            axis=0
        ) + SMOOTHING / len(piece_counts)
        return LanguageModel(
            vocabulary,
            languages,
            np.log(n_texts / n_texts.sum()),
            np.log(probs).astype(np.float32),
        )

    for _ in range(passes if languages else 0):
        expected_counts = _compute_expected_counts(
            word_counts.rows.dropna(), build_model(expected_counts)
        )
    word_counts.discard()
    return build_model(expected_counts)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts per language, buffered across batches. A null word holds the text count."""
    pending, n_bytes = defaultdict(list), 0
    for rows in (
        batch[chunk] for batch in batches for chunk in text_slices(batch["text"])
    ):
        rows = rows.filter(pc.match_substring_regex(rows["text"], r"\pL"))
        for language in rows["lang"].unique().to_pylist():
            texts = rows["text"].filter(pc.equal(rows["lang"], language))
            words = Words.of(texts)
            pending[language].append(
                (words.distinct, np.bincount(words.codes), len(texts))
            )
            n_bytes += words.distinct.nbytes
        if n_bytes > _MAX_PENDING_BYTES:
            yield from starmap(_build_word_count_batch, pending.items())
            pending, n_bytes = defaultdict(list), 0
    yield from starmap(_build_word_count_batch, pending.items())


def _build_word_count_batch(language: str, tallies: list[tuple]) -> pa.RecordBatch:
    raw_words, counts, n_texts = zip(*tallies)
    distinct_raw_words, totals = _sum_counts_by_word(raw_words, counts)
    runs = extract_letter_runs(distinct_raw_words)
    words, totals = _sum_counts_by_word(
        [runs.flatten()], [totals[parent_indices(list_offsets(runs))]]
    )
    words = pa.concat_arrays([words, pa.nulls(1, pa.string())])
    totals = np.append(totals, sum(n_texts))
    return pa.record_batch(
        {"lang": pa.repeat(language, len(totals)), "word": words, "n": totals}
    )


def _sum_counts_by_word(
    words: list[pa.Array], counts: list[np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    encoded = pa.concat_arrays(words).dictionary_encode()
    return encoded.dictionary, np.bincount(
        encoded.indices.to_numpy(), np.concatenate(counts)
    ).astype(np.int64)


def _compute_expected_counts(
    word_counts: DataFrame, model: LanguageModel
) -> np.ndarray:
    """Compute expected piece counts per language, weighting segmentations by their posterior (the E-step)."""
    shape = model.log_probabilities.shape
    languages = pa.array(model.languages)

    def e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(model.log_probabilities.size)
        for batch in batches:
            lang_index = pc.index_in(batch["lang"], languages).to_numpy()
            counts = batch["n"].to_numpy()
            for chunk, lattice in _build_lattices(
                model.vocabulary, batch["word"], width=1
            ):
                cells = lattice.piece * shape[1] + lang_index[chunk][lattice.word]
                posteriors = lattice.edge_posteriors(
                    model.log_probabilities.ravel()[cells]
                )
                np.add.at(sums, cells, posteriors * counts[chunk][lattice.word])
        yield pa.record_batch({"cell": np.flatnonzero(sums), "n": sums[sums != 0]})

    totals = (
        word_counts.mapInArrow(e_step, "cell long, n double")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(
        totals["cell"].to_numpy(), totals["n"].to_numpy(), shape[0] * shape[1]
    ).reshape(shape)
