from math import exp, prod
from random import Random

import pytest
from pyspark.sql import functions as F

from tastemill.llm import queries
from tastemill.llm.toxicity import (
    BIAS,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tastemill.sources.tables import table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    executed_plan,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_rows, data_dir

# Synthetic insults used as test data.
INSULTS = ["grubnax", "snörkel", "zwibble"]
HANDCRAFTED_MODEL = ToxicityModel({"grubnax": 9.0, "zwibb-": 3.0})


def make_labelled_corpus(
    seed: int, n_docs: int
) -> list[tuple[int, str, int, list[str]]]:
    """Generate (doc_id, text, label, toxic sentences) rows. Every fifth document has one or two toxic sentences."""
    rng, rows = Random(seed), []
    for doc_id in range(n_docs):
        sentences = [
            f"É{generate_text(rng, 6).replace('.', '')}."
            for _ in range(rng.randint(2, 12))
        ]
        toxic_indices = (
            sorted(rng.sample(range(len(sentences)), rng.randint(1, 2)))
            if doc_id % 5 == 0
            else []
        )
        for i in toxic_indices:
            sentences[i] = f"{rng.choice(INSULTS).capitalize()}, {sentences[i]}"
        rows.append(
            (
                doc_id,
                " ".join(sentences),
                int(bool(toxic_indices)),
                [sentences[i] for i in toxic_indices],
            )
        )
    return rows


def to_dataframe(spark, rows):
    return spark.createDataFrame(
        [row[:3] for row in rows], "doc_id long, text string, toxic int"
    ).coalesce(2)


@pytest.mark.parametrize("bounds", [{}, {"max_documents": 300, "max_occurrences": 200}])
def test_learns_toxic_sentences_from_document_labels(spark, tiny_limits, bounds):
    train_rows = make_labelled_corpus(0, 400)
    edge_cases = [
        (None, "grubnax", 0),
        (500, None, 1),
        (501, "", 0),
        (502, "grubnax", None),
        *train_rows[:9],
    ]
    train_df = with_colliding_columns(to_dataframe(spark, train_rows + edge_cases))
    model = fit_toxicity(train_df, train_df, **bounds)
    test_rows = make_labelled_corpus(1, 100)
    scored_rows = sorted(
        score_toxicity(to_dataframe(spark, test_rows), model).collect()
    )
    for row, (_, text, label, toxic_sentences) in zip(
        scored_rows, test_rows, strict=True
    ):
        assert (row.toxicity >= 0.5) == label
        assert [
            text[span.start : span.end] for span in row.offending
        ] == toxic_sentences


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    text = 'Zwibbles here!"  A zwibble and 1.5 more\nnothing. GRUBNAX?'
    [row] = score_toxicity(documents(spark, [text]), HANDCRAFTED_MODEL).collect()
    probs = [
        1 - (1 + exp(BIAS)) / (1 + exp(BIAS + weight_sum))
        for weight_sum in (3, 3, 0, 9)
    ]
    assert (row.n_sentences, row.toxicity) == (
        4,
        pytest.approx(1 - prod(1 - prob for prob in probs)),
    )
    assert_rows(row.offending, [(len(text) - 8, len(text), probs[-1])])


def test_handles_edge_case_and_long_texts(spark, tiny_limits):
    model = HANDCRAFTED_MODEL
    long_text = generate_text(Random(2), 300_000)
    texts = [*EDGE_CASE_TEXTS * 8, long_text, f"{long_text} grubnax"]
    docs = with_colliding_columns(documents(spark, texts), "toxicity")
    scores = [
        row.toxicity
        for row in sorted(
            score_toxicity(docs, model).select("doc_id", "toxicity").collect()
        )
    ]
    assert set(scores[:-1]) == {0} and scores[-1] == pytest.approx(0.989, abs=1e-3)
    filtered_df = drop_toxic(docs, model)
    assert_rows(filtered_df, docs.filter(F.col("doc_id") < len(texts) - 1))
    assert executed_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in executed_plan(filtered_df)
    assert drop_toxic(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("rows", [[], [(1, "Harmless words.", 0)]])
def test_score_is_zero_without_toxic_training_examples(spark, rows):
    model = fit_toxicity(to_dataframe(spark, rows), to_dataframe(spark, rows))
    assert score_toxicity(documents(spark, ["grubnax"]), model).first().toxicity == 0


def test_held_out_accuracy_on_sample_data(spark):
    data_path = data_dir("sf0.1")
    eval_df = (
        queries.toxicity_scores(spark, data_path)
        .filter("held_out")
        .join(table(spark, data_path, "labels"), "doc_id")
    )
    positive_rate_by_label = dict(
        eval_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.01
