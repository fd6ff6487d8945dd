import string
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastemill.llm import queries, queries_sql
from tastemill.llm.linking import components_within_groups
from tastemill.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from tastemill.llm.shingles import IntersectionCounter, ShingleSets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    connected_components,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.support import assert_matches_sql, assert_rows, data_dir


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_dedup(texts: list, width: int, percent: int) -> list[tuple]:
    sets = [get_shingles(text, width) for text in texts]
    pairs = combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    return [
        (n, len(sets[n]), root, n == root)
        for n, root in connected_components(range(len(sets)), edges).items()
    ]


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_near_duplicate_corpus() -> list[str | None]:
    """Generate duplicates, near-threshold variants, chained edits, shared boilerplate, long texts and edge cases."""
    rng = Random(2)
    base, boilerplate, long_text, revision = (
        generate_text(rng, n) for n in (120, 90, 20_000, 100)
    )
    revisions = [revision := apply_random_edits(rng, revision, 1) for _ in range(25)]
    texts = [
        *[base] * 20,
        base.upper(),
        *(apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(60)),
        *(f"{boilerplate} {generate_text(rng, rng.randint(5, 40))}" for _ in range(40)),
        *revisions,
        *(
            long_text,
            apply_random_edits(rng, long_text, 50),
            long_text[:20_000] + generate_text(rng, 17_000),
        ),
        *(generate_text(rng, 50) for _ in range(20)),
        *EDGE_CASE_TEXTS * 2,
        *("Two words", "two\twords ", "words two", "Été", "été"),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_clusters_match_brute_force(spark, any_limits, width, percent):
    texts = make_near_duplicate_corpus()
    docs = with_colliding_columns(documents(spark, texts), "kept")
    assert_rows(
        find_near_duplicate_clusters(docs, MinHash(width, percent / 100)),
        brute_force_dedup(texts, width, percent),
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(22)]
    texts = [" ".join(words), " ".join(words[:19]), " ".join(words[4:])]
    clusters_df = find_near_duplicate_clusters(
        documents(spark, texts), MinHash(3, 0.85)
    )
    assert_rows(clusters_df, [(0, 20, 0, True), (1, 17, 0, False), (2, 16, 2, True)])


def test_dedup_keeps_one_row_per_cluster_and_all_columns(spark):
    text = generate_text(Random(3), 80)
    other_text = generate_text(Random(4), 80)
    rows = [
        (7, text),
        (7, text),
        (9, text + " more"),
        (None, text),
        (3, other_text),
        (3, None),
        (4, None),
        (5, None),
    ]
    docs = with_colliding_columns(
        spark.createDataFrame(rows, "doc_id long, text string"), "kept", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "kept"),
        [(doc_id, "mine") for doc_id in (7, None, 3, 4, 5)],
    )
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_comparison_count_is_linear_for_duplicate_group(spark):
    n_members = 5_000
    n_comparisons = spark.sparkContext.accumulator(0)

    def make_counting_matcher(rows, tiles):
        return lambda left, right: n_comparisons.add(len(left)) or np.ones(
            len(left), bool
        )

    members_df = (
        spark.range(n_members)
        .toDF("node")
        .withColumns({"group": F.lit(0), "weight": F.lit(1)})
    )
    components = components_within_groups(members_df, make_counting_matcher)
    assert_rows(components.rows.groupBy("component").count(), [(0, n_members)])
    assert n_comparisons.value < 2 * n_members


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.lists(st.text("abAB \n", max_size=30), min_size=1, max_size=5),
        min_size=1,
        max_size=3,
    )
)
def test_intersection_counts_are_exact(groups):
    texts = sum(groups, [])
    offsets = np.cumsum([0, *map(len, groups)])
    sets = ShingleSets.of(pa.array(texts), 2)
    expected = [get_shingles(text, 2) for text in texts]
    pairs = [
        pair
        for start, stop in zip(offsets, offsets[1:])
        for pair in combinations(range(start, stop), 2)
    ]
    left, right = np.array(pairs, np.int64).reshape(-1, 2).T
    assert sets.sizes.tolist() == list(map(len, expected))
    assert IntersectionCounter(sets, offsets).between(left, right).tolist() == [
        len(expected[a] & expected[b]) for a, b in pairs
    ]


def test_signature_collisions_follow_binomial_distribution():
    minhash = MinHash(1, 0.8)
    word_lists = [[f"w{pair}x{n}" for n in range(100)] for pair in range(1_000)]
    sides = (
        [" ".join(words[window]) for words in word_lists]
        for window in (slice(90), slice(10, None))
    )
    left, right = (
        np.array(minhash.sketch(pa.array(texts)).field("signature").to_pylist())
        for texts in sides
    )
    collisions = (left == right).sum(axis=1)
    assert collisions.mean() == pytest.approx(0.8 * 128, abs=0.5)
    assert collisions.var() == pytest.approx(0.8 * 0.2 * 128, rel=0.15)
    assert collisions.min() >= minhash.min_collisions


def test_rejects_infeasible_parameters():
    with pytest.raises(ValueError):
        MinHash(similarity=0.5, coordinates=8)


def test_text_duplicates_query_matches_sql(spark):
    data_path = data_dir("sf0.01")
    assert_matches_sql(
        queries.text_duplicates(spark, data_path),
        queries_sql.TEXT_DUPLICATES,
        data_path,
    )
