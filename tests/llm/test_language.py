from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tastemill.llm import queries
from tastemill.llm.language import fit_languages, identify_languages
from tastemill.llm.lattice import PieceVocabulary
from tastemill.sources.tables import table
from tests.llm.support import (
    documents,
    executed_plan,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_rows, data_dir

# Syllables for three synthetic languages, two of which partially overlap.
SYLLABLES = {"aa": "ka lo mi ren tu", "bb": "ka lo zhu qe wy", "cc": "ша ло ми ту"}
VOCABULARY = PieceVocabulary(
    [
        piece.encode()
        for piece in "ka lo mi ren kalo alo zh ша ми".split() + [" k", " ka"]
    ]
)


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    prefixes = [
        (index, piece)
        for index, piece in enumerate(VOCABULARY.pieces)
        if word.startswith(piece)
    ]
    return [
        [index, *rest]
        for index, piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :])
    ] or [[]]


def test_lattice_marginalizes_over_all_segmentations():
    words = [" kalomi", "a", "шами", " kakalo"]
    probs = np.random.default_rng(0).random(len(VOCABULARY.pieces))
    lattice = VOCABULARY.lattice(pa.array(words))
    likelihoods = []
    counts = np.zeros(len(probs))
    for segmentations in (enumerate_segmentations(word.encode()) for word in words):
        likelihoods.append(sum(probs[piece_ids].prod() for piece_ids in segmentations))
        for piece_ids in segmentations:
            np.add.at(counts, piece_ids, probs[piece_ids].prod() / likelihoods[-1])
    weights = np.log(probs)[lattice.piece]
    assert np.exp(lattice.log_likelihoods(weights)) == pytest.approx(likelihoods)
    assert np.bincount(
        lattice.piece, lattice.edge_posteriors(weights), len(counts)
    ) == pytest.approx(counts)


@cache
def labelled_rows() -> list[tuple]:
    rng = Random(0)
    rows = [
        (lang, generate_text(rng, 30, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(30)
    ]
    return [
        *rows,
        *rows[:5],
        (None, "kalo"),
        ("aa", None),
        ("silent", "123"),
        ("silent", ""),
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs = spark.createDataFrame(labelled_rows(), "lang string, text string").coalesce(
        2
    )
    return fit_languages(with_colliding_columns(docs, "word"), VOCABULARY)


def test_fit_is_independent_of_batching(spark, model, tiny_limits):
    refitted = fit_languages(
        spark.createDataFrame(labelled_rows()[::-1], "lang string, text string"),
        VOCABULARY,
    )
    assert refitted.languages == model.languages == list(SYLLABLES)
    assert refitted.log_probabilities == pytest.approx(
        model.log_probabilities, rel=1e-4
    )
    assert np.exp(model.log_probabilities).sum(axis=0) == pytest.approx(1, abs=1e-5)


def test_identifies_language_of_regular_and_edge_case_texts(spark, model, tiny_limits):
    rng = Random(1)
    cases = [
        (generate_text(rng, 12, SYLLABLES[lang]), lang) for lang in [*SYLLABLES] * 20
    ]
    cases += [(text, "und") for text in (None, "", " \n", "12 + 3!")] * 2
    cases += [
        ("ZHUQE WYWY!!", "bb"),
        ("zhuqe" * 400_000, "bb"),
        (
            f"{generate_text(rng, 20_000, SYLLABLES['aa'])} {generate_text(rng, 300_000, SYLLABLES['cc'])}",
            "cc",
        ),
    ]
    docs = with_colliding_columns(
        documents(spark, [text for text, _ in cases]), "lang_pred", "lang_score"
    )
    predictions_df = identify_languages(docs, model)
    assert predictions_df.columns == docs.columns and "Exchange" not in executed_plan(
        predictions_df
    )
    rows = sorted(predictions_df.select("doc_id", "lang_pred", "lang_score").collect())
    assert [row.lang_pred for row in rows] == [lang for _, lang in cases]
    assert all(
        row.lang_score == 0 if row.lang_pred == "und" else 1 / 3 <= row.lang_score <= 1
        for row in rows
    )


def test_ties_empty_tables_and_too_many_languages(spark, model):
    tied_df = spark.createDataFrame(
        [("yy", "kalo"), ("xx", "kalo")], "lang string, text string"
    ).coalesce(1)
    for train_df, expected in (
        (tied_df, ("xx", 0.5)),
        (tied_df.limit(0), ("und", 0.0)),
    ):
        predictions_df = identify_languages(
            tied_df, fit_languages(train_df, VOCABULARY, passes=1)
        )
        assert_rows(predictions_df.select("lang_pred", "lang_score"), [expected] * 2)
    assert identify_languages(tied_df.limit(0), model).count() == 0
    with pytest.raises(ValueError):
        fit_languages(tied_df, VOCABULARY, max_languages=1)


def test_held_out_accuracy_on_sample_data(spark):
    data_path = data_dir("sf0.01")
    held_out_df = queries.document_languages(spark, data_path).filter("held_out")
    eval_df = held_out_df.join(table(spark, data_path, "documents"), "doc_id")
    n_total, n_correct = eval_df.agg(
        F.count("*"), F.count_if(F.col("lang") == F.col("lang_pred"))
    ).first()
    assert n_total > 150 and n_correct >= 0.98 * n_total
