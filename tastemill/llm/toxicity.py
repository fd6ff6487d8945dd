"""Toxicity scoring with multiple-instance learning: sentence scores learned from document-level labels.

A sentence's toxicity probability starts at 0 and follows a logistic curve in the sum of its term
weights. A document is toxic if any sentence is, so its score is the noisy-OR ``1 - Π(1 - p)``.
Maximizing the likelihood of the document labels identifies toxic sentences without sentence-level
labels. Non-toxic sentences neither lower nor raise the document score, however many there are.

Terms are lowercased letter sequences and their stems. Sentences are split at line breaks and after
words that end with a period, question mark or exclamation mark.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.core.groups import join_lookup, compact_partitions, deterministic_uniform
from tastemill.core.scratch import Snapshot
from tastemill.functions.ragged import (
    list_offsets,
    list_sums,
    parent_indices,
    run_offsets,
    to_list_array,
)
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

# Stems are fixed-length prefixes, so that inflections of a word share a weight.
STEM_LENGTH = 5

# Feature selection thresholds: minimum toxic-to-clean frequency ratio, and the G-test critical value at p = 0.01.
MIN_LIFT = 3.0
MIN_G_STATISTIC = 6.63

# Intercept of the logistic curve, in log odds.
BIAS = -4.5

# Noisy-OR leak: the hazard of a toxic label that no sentence explains. Prevents overfitting to label noise.
LEAK = 0.007

# Sentence dropout rate. One toxic sentence is enough to explain a label, so dropout forces learning the others too.
HIDDEN_SHARE = 0.4

_OPTIMIZER_STEPS = 400
_SENTENCE_END = r"[.!?…。！？][^\pL\pN]*$"
_SCORE_SCHEMA = "toxicity double, n_sentences long, offending array<struct<start: long, end: long, score: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Per-term contributions to the log odds that a sentence is toxic. Stems end in "-"."""

    weights: dict[str, float]


def _compute_hazards(weight_sums: np.ndarray) -> np.ndarray:
    """Compute each sentence's hazard ``-log(1 - p)`` from its summed term weights. Hazards sum over a document."""
    return np.logaddexp(0, BIAS + weight_sums) - np.logaddexp(0, BIAS)


def _extract_terms(words: pa.Array) -> pa.ListArray:
    """Return each word's letter sequences, each followed by its stem."""
    letter_runs = extract_letter_runs(words)
    tokens = letter_runs.flatten()
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(tokens, 0, STEM_LENGTH), "", "-"
    )
    interleaved_indices = np.arange(2 * len(tokens)).reshape(2, -1).T.ravel()
    return to_list_array(
        2 * list_offsets(letter_runs),
        pa.concat_arrays([tokens, stems]).take(interleaved_indices),
    )


def _make_term_lookup(vocabulary: list[str]) -> MemoizedKernel:
    """Build a memoized kernel that maps each distinct word to the vocabulary indices of its terms."""
    vocab_array = pa.array(vocabulary, pa.string())

    def lookup_term_ids(words: pa.Array) -> pa.Array:
        terms = _extract_terms(words)
        term_ids = pc.index_in(terms.flatten(), vocab_array).fill_null(-1).to_numpy()
        matched_indices = np.flatnonzero(term_ids >= 0)
        return to_list_array(
            np.searchsorted(matched_indices, list_offsets(terms)),
            term_ids[matched_indices],
        )

    return MemoizedKernel(lookup_term_ids)


@dataclass(frozen=True)
class _Sentences:
    """Sentence segmentation of a batch: word and term offsets per sentence, and sentence offsets per text."""

    words: Words
    word_offsets: np.ndarray
    terms: np.ndarray
    term_offsets: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, term_lookup: MemoizedKernel) -> "_Sentences":
        words = Words.of(texts)
        ends_sentence = np.asarray(
            pc.match_substring_regex(words.distinct, _SENTENCE_END)
        )
        is_boundary = np.append(True, ends_sentence[words.codes])
        is_boundary[
            np.searchsorted(
                words.starts,
                np.flatnonzero((words.data == 0x0A) | (words.data == 0x0D)),
            )
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        terms = term_lookup(words.distinct).take(words.codes)
        sentence_offsets = np.searchsorted(boundaries, words.offsets)
        return cls(
            words,
            boundaries,
            terms.flatten().to_numpy(),
            list_offsets(terms)[boundaries],
            sentence_offsets,
        )

    def spans(self, indices: np.ndarray) -> np.ndarray:
        """Return the start and end character offsets of the given sentences, relative to their texts."""
        words = self.words
        text_indices = np.searchsorted(self.per_text, indices, "right") - 1
        first_word = self.word_offsets[indices]
        last_word = self.word_offsets[indices + 1] - 1
        offsets = np.stack(
            [
                words.text_starts[text_indices],
                words.starts[first_word],
                words.ends[last_word],
            ]
        )
        offsets -= np.searchsorted(np.flatnonzero(words.data & 0xC0 == 0x80), offsets)
        return offsets[1:] - offsets[0]


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    sentence_threshold: float = 0.5,
) -> DataFrame:
    """Score each text in full, adding ``toxicity`` (0 to 1), ``n_sentences`` and ``offending`` columns.

    ``offending`` lists the sentences scoring at least ``sentence_threshold``, as zero-based character
    offsets ``start`` and ``end`` (exclusive). Null texts and texts without words score 0. Scores depend
    only on the text, so duplicate rows get the same score. Does not shuffle.
    """

    def make_kernel() -> Kernel:
        term_lookup = _make_term_lookup(list(model.weights))
        weights = np.array(list(model.weights.values()))

        def score_batch(texts: pa.Array) -> pa.Array:
            sentences = _Sentences.of(texts, term_lookup)
            hazards = _compute_hazards(
                list_sums(weights[sentences.terms], sentences.term_offsets)
            )
            probabilities = -np.expm1(-hazards)
            offending_indices = np.flatnonzero(probabilities >= sentence_threshold)
            start, end = sentences.spans(offending_indices)
            offending = to_struct_array(
                start=start, end=end, score=probabilities[offending_indices]
            )
            return to_struct_array(
                toxicity=-np.expm1(-list_sums(hazards, sentences.per_text)),
                n_sentences=np.diff(sentences.per_text),
                offending=to_list_array(
                    np.searchsorted(offending_indices, sentences.per_text), offending
                ),
            )

        return score_batch

    return with_struct_fields(docs, map_texts(text, make_kernel, _SCORE_SCHEMA))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Return the rows with toxicity below ``threshold``, unchanged. Null and empty texts are retained."""
    packed = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return (
        score_toxicity(packed, model)
        .filter(F.col("toxicity") < threshold)
        .select("row.*")
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_documents: int = 100_000,
    max_terms: int = 20_000,
    max_occurrences: int = 2_000_000,
    penalty: float = 2.0,
) -> ToxicityModel:
    """Fit a sentence-level toxicity model from document-level ``labels`` (1 for toxic, 0 for clean).

    Trains on a deterministic sample of about ``max_documents`` labeled documents, without truncation.
    Spark selects up to ``max_terms`` terms associated with the toxic class and encodes each document as its
    term occurrences. If these exceed ``max_occurrences``, the documents are downsampled further. The weights
    are then fitted in memory, each with an L1 penalty of ``penalty`` divided by its term's z-score.

    Null keys, null labels and texts without words are ignored. A key with conflicting labels is toxic.
    Duplicate texts count once. If there are no toxic examples, every text scores 0.
    """
    doc_labels = labels.select(
        F.col(key).alias("id"), (F.col(label).cast("double") > 0).alias("toxic")
    ).dropna()
    doc_labels = Snapshot(
        compact_partitions(
            doc_labels.groupBy("id").agg(F.max("toxic").alias("toxic")),
            doc_labels.count(),
        )
    )
    sampled_labels = doc_labels.rows.filter(
        deterministic_uniform(0, "id") * doc_labels.count <= max_documents
    )
    texts = docs.select(F.col(key).alias("id"), sanitize_text(text).alias("text"))
    examples = join_lookup(
        texts, sampled_labels, "id", lookup_rows=min(doc_labels.count, max_documents)
    ).drop("id")
    g_statistics = _select_toxic_terms(examples, max_terms)
    bags = Snapshot(
        compact_partitions(
            _build_term_bags(examples, list(g_statistics)), max_documents
        ),
        occurrences=F.sum(F.size("terms")),
    )
    train_bags = bags.rows.filter(
        deterministic_uniform(1, "digest") * (bags.measures["occurrences"] or 0)
        <= max_occurrences
    )
    l1_penalties = penalty / np.sqrt(list(g_statistics.values()))
    weights = _maximize_likelihood(train_bags.toArrow().sort_by("digest"), l1_penalties)
    return ToxicityModel(
        {
            term: float(weight)
            for term, weight in zip(g_statistics, weights)
            if weight > 0
        }
    )


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Return the terms most strongly associated with the toxic label, mapped to their G statistics."""
    partial_counts = examples.mapInArrow(
        _count_document_frequencies, "term string, toxic long, clean long"
    )
    is_total = F.col("term").isNull()
    counts = Snapshot(
        partial_counts.groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        ),
        toxic=F.max(F.when(is_total, F.col("toxic"))),
        clean=F.max(F.when(is_total, F.col("clean"))),
    )
    n_toxic, n_clean = (
        F.lit(float(counts.measures[name] or 0)) for name in ("toxic", "clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")

    def log_likelihood(*cells: Column) -> Column:
        return sum(
            F.when(cell > 0, cell * F.log(F.try_divide(cell, sum(cells)))).otherwise(0)
            for cell in cells
        )

    g_statistic = 2 * (
        log_likelihood(toxic, clean)
        + log_likelihood(n_toxic - toxic, n_clean - clean)
        - log_likelihood(n_toxic, n_clean)
    )
    candidates = counts.rows.filter(
        (toxic * n_clean >= MIN_LIFT * clean * n_toxic)
        & (g_statistic >= MIN_G_STATISTIC)
    )
    top_terms = counts.advance(
        candidates.orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
        .select("term", g_statistic.alias("g"))
    )
    return dict(sorted(top_terms.rows.collect()))


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch toxic and clean document frequencies for each term. The null term holds the class totals."""
    term_extractor = MemoizedKernel(_extract_terms)
    for chunk in (
        batch[text_slice]
        for batch in batches
        for text_slice in text_slices(batch["text"])
    ):
        words = Words.of(chunk["text"])
        is_toxic = np.asarray(chunk["toxic"])
        terms = term_extractor(words.distinct)
        encoded = terms.flatten().dictionary_encode()
        term_ids = to_list_array(list_offsets(terms), encoded.indices).take(words.codes)
        doc_terms = np.sort(
            parent_indices(list_offsets(term_ids)[words.offsets]) << 32
            | term_ids.flatten().to_numpy()
        )
        doc_terms = doc_terms[run_offsets(doc_terms)[:-1]]
        counts = {
            "term": pa.concat_arrays([encoded.dictionary, pa.nulls(1, pa.string())])
        }
        for label, mask in (("toxic", is_toxic), ("clean", ~is_toxic)):
            doc_freqs = np.bincount(
                doc_terms[mask[doc_terms >> 32]] & 0xFFFFFFFF,
                minlength=len(encoded.dictionary),
            )
            counts[label] = np.append(doc_freqs, mask.sum())
        yield pa.record_batch(counts)


def _build_term_bags(examples: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Encode each distinct example as its sentence count, in-vocabulary ``terms`` and their sentence indices."""

    def make_kernel() -> Kernel:
        term_lookup = _make_term_lookup(vocabulary)

        def encode_batch(texts: pa.Array) -> pa.Array:
            sentences = _Sentences.of(texts, term_lookup)
            offsets = sentences.term_offsets[sentences.per_text]
            sentence_indices = (
                parent_indices(sentences.term_offsets)
                - sentences.per_text[parent_indices(offsets)]
            )
            terms = to_list_array(offsets, sentences.terms)
            sentence_indices = to_list_array(offsets, sentence_indices)
            return to_struct_array(
                n_sentences=np.diff(sentences.per_text),
                terms=terms,
                places=sentence_indices,
            )

        return encode_batch

    bag = map_texts(
        "text", make_kernel, "n_sentences long, terms array<int>, places array<long>"
    )
    bags = examples.select(
        F.xxhash64("text", "toxic").alias("digest"), "toxic", bag.alias("bag")
    )
    return (
        bags.select("digest", "toxic", "bag.*")
        .filter(F.col("n_sentences") > 0)
        .dropDuplicates(["digest"])
    )


def _maximize_likelihood(bags: pa.Table, l1_penalties: np.ndarray) -> np.ndarray:
    """Fit non-negative term weights for the noisy-OR model using projected Adam."""
    is_toxic = bags["toxic"].to_numpy()
    terms = bags["terms"].combine_chunks()
    sentence_indices = bags["places"].combine_chunks()
    term_ids = terms.flatten().to_numpy()
    sentence_keys = (
        parent_indices(list_offsets(terms)) << 32
        | sentence_indices.flatten().to_numpy()
    )
    term_offsets = run_offsets(sentence_keys)
    rng = np.random.default_rng(0)
    sentence_ids = parent_indices(term_offsets)
    bag_ids = sentence_keys[term_offsets[:-1]] >> 32
    weights, momentum, variance = np.zeros((3, len(l1_penalties)))
    for step in range(_OPTIMIZER_STEPS):
        keep_mask = ~is_toxic[bag_ids] | (rng.random(len(bag_ids)) >= HIDDEN_SHARE)
        weight_sums = keep_mask * np.bincount(
            sentence_ids, weights[term_ids], len(bag_ids)
        )
        bag_hazards = LEAK + np.bincount(
            bag_ids, _compute_hazards(weight_sums), len(bags)
        )
        hazard_grad = np.where(
            is_toxic, np.exp(-bag_hazards) / np.expm1(-bag_hazards), 1.0
        )
        weight_sum_grad = (
            keep_mask * hazard_grad[bag_ids] / (1 + np.exp(-BIAS - weight_sums))
        )
        gradient = (
            np.bincount(term_ids, weight_sum_grad[sentence_ids], len(l1_penalties))
            + l1_penalties
        )
        momentum += 0.2 * (gradient - momentum)
        variance += 0.1 * (gradient**2 - variance)
        weights = np.maximum(
            weights
            - 0.5
            * (1 - step / _OPTIMIZER_STEPS)
            * momentum
            / (np.sqrt(variance) + 1e-3),
            0,
        )
    return weights
