from math import inf, nan

import numpy as np
import pytest

from tastemill.llm import queries, queries_sql
from tastemill.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.support import connected_components, with_colliding_columns
from tests.support import assert_matches_sql, assert_rows

EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0] * 12,
    [None] * 12,
    [nan] + [1.0] * 11,
    [inf] + [1.0] * 11,
    [1.0, 2.0],
    [2.0, 4.1],
]


def make_near_duplicate_vectors() -> list:
    """Generate random vectors, a borderline cluster, duplicates, and pairs just above and below the threshold."""
    rng = np.random.default_rng(0)
    centroid = rng.normal(size=12)
    boundary_vectors = []
    for cosine in 0.95 + np.array([-1e-3, -1e-5, -1e-6, 1e-6, 1e-5, 1e-3] * 4):
        a, b = np.linalg.qr(rng.normal(size=(12, 2)))[0].T
        boundary_vectors += [
            a * 1e-20,
            (cosine * a + np.sqrt(1 - cosine**2) * b) * 1e20,
        ]
    random_vectors = rng.normal(size=(80, 12))
    cluster = centroid + 0.25 * rng.normal(size=(60, 12))
    vectors = [*random_vectors, *cluster, *[centroid] * 30, *boundary_vectors]
    return [
        np.float32(vector).tolist() for vector in rng.permutation(vectors)
    ] + EDGE_CASE_VECTORS * 2


def brute_force_dedup(vectors: list, threshold: float) -> list[tuple]:
    arrays = {n: np.array(vector, float) for n, vector in enumerate(vectors) if vector}
    normed = {
        n: a / np.linalg.norm(a)
        for n, a in arrays.items()
        if np.isfinite(a).all() and a.any()
    }
    edges = [
        (m, n)
        for m, a in normed.items()
        for n, b in normed.items()
        if m != n and len(a) == len(b) and a @ b >= threshold
    ]
    components = connected_components(range(len(vectors)), edges)
    return [
        (n, sum(m == n for m, _ in edges), components[n], components[n] == n)
        for n in components
    ]


@pytest.mark.parametrize("threshold", [0.95, 0.6])
def test_near_duplicates_match_brute_force(spark, any_limits, threshold):
    vectors = make_near_duplicate_vectors()
    df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<float>"
    )
    result_df = find_near_duplicate_vectors(
        with_colliding_columns(df, "kept"), threshold
    )
    assert_rows(result_df, brute_force_dedup(vectors, threshold))


def test_handles_null_and_duplicate_keys_and_extreme_magnitudes(spark):
    rows = [(1, [1e300, 1e300]), (1, [1e300, 1e300]), (2, [1e-310, 1e-310])]
    rows += [(None, [1.0, 1.0]), (3, None), (3, [-1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert_rows(
        find_near_duplicate_vectors(df),
        [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)],
    )
    assert find_near_duplicate_vectors(df.limit(0)).count() == 0


def test_embedding_duplicates_query_matches_sql(spark, tmp_path):
    df = spark.createDataFrame(
        list(enumerate(make_near_duplicate_vectors())),
        "vec_id long, embedding array<float>",
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    data_path = str(tmp_path)
    assert_matches_sql(
        queries.embedding_duplicates(spark, data_path),
        queries_sql.EMBEDDING_DUPLICATES,
        data_path,
    )
