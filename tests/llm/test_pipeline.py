from collections import Counter
from random import Random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tastemill.core.scratch import materialize
from tastemill.llm.queries import WORD_TOKENIZER
from tastemill.llm.texts import get_tokenizer_path
from tastemill.sources.tables import table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.llm.test_minhash import brute_force_dedup
from tests.support import assert_rows, data_dir


def run_stages(spark, docs, data_path: str) -> list[list]:
    """Run the pipeline and return the input rows followed by the output rows of each stage."""
    results = [docs.collect()]
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, data_path))
        assert docs.dtypes == input_dtypes or name == "bpe"
        results.append(docs.collect())
    return results


def test_each_stage_applies_its_transformation(spark):
    data_path = data_dir("sf0.001")
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    results = run_stages(spark, table(spark, data_path, "documents"), data_path)
    raw, filtered, deduped, masked, mixed, tokenized = map(sorted, results)
    labels = {
        row.doc_id: row.toxic for row in table(spark, data_path, "labels").collect()
    }
    dropped_counts = Counter(labels.get(row.doc_id) for row in set(raw) - set(filtered))
    assert (
        set(filtered) < set(raw)
        and dropped_counts[0] == 0
        and dropped_counts[1] > sum(labels.values()) / 2
    )

    clusters = brute_force_dedup([row.text for row in filtered], 5, 80)
    assert (
        deduped
        == [
            row
            for row, (*_, is_representative) in zip(filtered, clusters)
            if is_representative
        ]
        != filtered
    )

    assert [row.doc_id for row in masked] == [
        row.doc_id for row in deduped
    ] and masked != deduped
    assert all(
        "example.com" not in row.text and row.n_chars == len(row.text) for row in masked
    )

    assert set(mixed) < set(masked) and set(Counter(mixed).values()) == {1, 2, 3}
    n_words_before, n_words_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in (masked, mixed)
    )
    assert 0.95 * n_words_before < n_words_after <= n_words_before

    assert [row.token_ids for row in tokenized] == [
        tokenizer.encode(row.text).ids for row in mixed
    ]
    assert_rows(corpus_pipeline.run(spark, data_path), tokenized)


@pytest.mark.parametrize("is_empty", [False, True])
def test_all_stages_handle_edge_case_rows(spark, is_empty):
    data_path = data_dir("sf0.001")
    text = generate_text(Random(0), 50)
    rows = [
        (n, edge_case, None, "odd", None) for n, edge_case in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, None, None, None, None),
        (20, text, "en", None, 1),
        (20, text, "en", None, 1),
    ]
    docs = spark.createDataFrame(
        [] if is_empty else rows, table(spark, data_path, "documents").schema
    ).coalesce(1)
    raw, filtered, deduped, masked, mixed, tokenized = run_stages(
        spark, with_colliding_columns(docs, "entities"), data_path
    )
    assert filtered == raw and Counter(masked) == Counter(deduped) == Counter(set(raw))
    assert (
        set(mixed) <= set(masked)
        and len(tokenized) == len(mixed)
        and bool(mixed) != is_empty
    )
