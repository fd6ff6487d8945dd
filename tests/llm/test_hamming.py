from math import nan

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastemill.llm import multi_index, queries, queries_sql
from tastemill.llm.hamming import hamming_top_k, sign_code
from tastemill.llm.multi_index import MultiIndex
from tests.llm.support import with_colliding_columns
from tests.support import assert_matches_sql, assert_rows, data_dir


def brute_force_top_k(
    code: bytes, corpus: dict[int, bytes], k: int
) -> list[tuple[int, int]]:
    same_length = {
        key: other for key, other in corpus.items() if len(other) == len(code)
    }
    return sorted(
        ((int.from_bytes(code) ^ int.from_bytes(c)).bit_count(), key)
        for key, c in same_length.items()
    )[:k]


@settings(max_examples=60, deadline=None)
@given(
    st.integers(1, 17),
    st.integers(1, 300),
    st.integers(1, 12),
    st.sampled_from([1, 3, 255]),
    st.integers(0, 99),
)
def test_multi_index_matches_brute_force(n_bytes, n_codes, k, max_byte_value, seed):
    rng = np.random.default_rng(seed)
    codes = rng.integers(0, max_byte_value + 1, (n_codes, n_bytes), np.uint8)
    query_codes = np.vstack(
        [codes[:3], ~codes[:1], rng.integers(0, 256, (3, n_bytes), np.uint8)]
    )
    corpus = dict(enumerate(map(bytes, codes)))
    for query, distances, indices in zip(
        query_codes, *MultiIndex(codes).nearest(query_codes, k)
    ):
        assert list(zip(distances, indices)) == brute_force_top_k(
            bytes(query), corpus, k
        )


def test_search_terminates_early_for_close_neighbors(monkeypatch):
    monkeypatch.setattr(multi_index, "_STEP", 50)
    rng = np.random.default_rng(0)
    bits = np.repeat(rng.random((2_000, 64)) < 0.5, 10, axis=0) ^ (
        rng.random((20_000, 64)) < 0.03
    )
    codes = np.packbits(bits, axis=1)
    index = MultiIndex(codes)
    _, neighbors = index.nearest(codes[::200], 5)
    assert (neighbors // 10 == np.arange(0, 2_000, 20)[:, None]).all()
    assert index.verified < 0.01 * len(neighbors) * len(codes)


def test_top_k_handles_ties_skew_and_invalid_rows(spark, any_limits):
    rng = np.random.default_rng(1)
    corpus = dict(
        enumerate([*(rng.bytes(4) for _ in range(300)), *[b"same"] * 150, b"ab", b"ac"])
    )
    query_codes = {key: code for key, code in corpus.items() if key % 15 == 0} | {
        900: b"other length"
    }
    edge_cases = [
        (None, b"same"),
        (700, None),
        (701, b""),
        (0, corpus[0]),
        (0, b"\xff" * 4),
    ]
    query_df, corpus_df = (
        with_colliding_columns(
            spark.createDataFrame(
                [*codes.items(), *edge_cases], "id long, code binary"
            ),
            "distance",
        )
        for codes in (query_codes, corpus)
    )
    expected = [
        (key, rank, neighbor, distance)
        for key, code in query_codes.items()
        for rank, (distance, neighbor) in enumerate(
            brute_force_top_k(code, corpus, 7), start=1
        )
    ]
    assert_rows(hamming_top_k(query_df, corpus_df, 7), expected)


def test_empty_queries_or_corpus_return_no_rows(spark):
    df = spark.createDataFrame([(1, b"a")], "id long, code binary")
    assert (
        hamming_top_k(df.limit(0), df, 3).count()
        == hamming_top_k(df, df.limit(0), 3).count()
        == 0
    )


def test_sign_codes(spark):
    vectors = [
        [1.0, -1.0, 0.0, 2.0, -0.0, 1.0, 1.0, -3.0, 5.0],
        None,
        [],
        [1.0, None],
        [nan],
    ]
    df = spark.createDataFrame([(vector,) for vector in vectors], "v array<float>")
    assert [code for [code] in df.select(sign_code(F.col("v"))).collect()] == [
        b"\x96\x80",
        None,
        None,
        None,
        None,
    ]


def test_nearest_sign_codes_query_matches_sql(spark):
    data_path = data_dir("sf0.1")
    assert_matches_sql(
        queries.nearest_sign_codes(spark, data_path),
        queries_sql.NEAREST_SIGN_CODES,
        data_path,
    )
