"""Unit tests for individual operators on small datasets that can be verified by hand."""

import pytest
from pyspark.sql import functions as F

from tastemill.models.factors import FactorModel
from tastemill.models.scoring import recommend, score_pairs
from tastemill.operators import lists, prepare, split
from tastemill.schemas import PAIR_KEY, RATINGS_SCHEMA, RAW_PAIR_KEY
from tastemill.sources.tables import table
from tests.support import assert_rows

NEW_YEAR_2020 = 1_577_836_800_000
NEW_YEAR_2021 = 1_609_459_200_000
NEW_YEAR_2022 = 1_640_995_200_000


@pytest.fixture(scope="module")
def ratings(spark):
    rows = [
        (0, "u2", "B", 5.0, NEW_YEAR_2021),
        (1, "u10", "A", 4.0, NEW_YEAR_2021 - 1),
        (2, "u2", "B", 1.0, NEW_YEAR_2020),
        (3, "u2", "B", float("nan"), NEW_YEAR_2022),
        (4, "u2", "A", 6.0, NEW_YEAR_2021),
        (5, "u10", "C", None, NEW_YEAR_2020),
        (6, "u3", "0700", 0.0, NEW_YEAR_2022),
    ]
    return spark.createDataFrame(rows, RATINGS_SCHEMA)


def test_encoding_and_split_follow_file_order(ratings):
    users, items = (
        prepare.build_id_dictionary(ratings, column) for column in RAW_PAIR_KEY
    )
    interactions = prepare.build_interactions(ratings, users, items)
    assert_rows(
        split.holdout_last(interactions).select("seq", *PAIR_KEY),
        [(1, 0, 1), (4, 1, 1), (6, 2, 0)],
    )
    assert_rows(
        split.train_split(interactions).select("seq", *PAIR_KEY), [(0, 1, 2), (5, 0, 3)]
    )
    decoded = prepare.decode_ids(interactions, users, items).select(ratings.columns)
    assert_rows(decoded, ratings.filter("seq NOT IN (2, 3)"))


def test_lists_are_truncated_by_position(spark, awkward_dir):
    recs = table(spark, awkward_dir, "recommendations")
    assert_rows(
        lists.truncate_lists(lists.collect_ranked_lists(recs, 20), 3),
        lists.collect_ranked_lists(recs, 3),
    )


def test_pruned_search_matches_brute_force_ranking(spark, any_limits):
    def make_factors(n: int, id_col: str):
        scale = F.pow(0.5, F.pmod(F.xxhash64("id"), F.lit(9))) * F.sign(F.col("id") % 7)
        values = (
            scale * (F.pmod(F.xxhash64("id", F.lit(id_col), F.lit(f)), F.lit(5)) - 2)
            for f in range(4)
        )
        return spark.range(n).select(
            F.col("id").alias(id_col), F.array(*values).alias("factors")
        )

    model = FactorModel(
        make_factors(20, "user_idx"),
        (4.0, 3.0, 2.0, 1.0),
        make_factors(700, "item_idx"),
    )
    pairs = spark.range(20 * 700).selectExpr(
        "id div 700 AS user_idx", "id % 700 AS item_idx"
    )
    seen = pairs.filter("item_idx % 20 < user_idx OR (user_idx = 7 AND item_idx > 3)")
    expected = lists.top_k_per_user(lists.exclude_seen(score_pairs(model, pairs), seen))
    assert_rows(recommend(model, seen), expected)
