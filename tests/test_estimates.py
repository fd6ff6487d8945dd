"""Tests that sketches, sampling and bootstrap estimates stay within their stated error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tastemill.operators import prepare, sketches
from tastemill.queries import datasets, profiling, runs, runs_sql, saved_model
from tastemill.queries.shared_sql import HAS_IDS, HAS_VALID_TIMESTAMP
from tastemill.sources.tables import table
from tests import brute_force
from tests.brute_force import to_pandas, load, split
from tests.support import assert_rows, connect_duckdb, data_dir

EXACT_COUNTS = f"""count(*), count(DISTINCT user_id), count(DISTINCT parent_asin),
    count(DISTINCT (user_id, parent_asin)) FILTER ({HAS_IDS})"""


def test_distinct_profile(spark, folder):
    exact = connect_duckdb(folder).sql(f"""
        SELECT CASE WHEN {HAS_VALID_TIMESTAMP} THEN year(epoch_ms(timestamp_ms))::VARCHAR ELSE 'unknown' END,
               {EXACT_COUNTS} FROM ratings GROUP BY 1
        UNION ALL SELECT 'all', {EXACT_COUNTS} FROM ratings""")
    estimated = sorted(profiling.approx_distinct_profile(spark, folder).collect())
    for actual, expected in zip(estimated, sorted(exact.fetchall()), strict=True):
        assert actual[:2] == expected[:2] and actual[2:] == pytest.approx(
            expected[2:], rel=0.02
        )


def test_yearly_sketches_estimate_distinct_counts_for_a_year_range(spark):
    folder = data_dir("sf0.01")
    estimated = sketches.estimate_distinct_counts(
        sketches.yearly_sketches(table(spark, folder, "ratings")), 2017, 2021
    )
    year_filter = "year(epoch_ms(timestamp_ms)) BETWEEN 2017 AND 2021"
    [exact] = (
        connect_duckdb(folder)
        .sql(f"SELECT {EXACT_COUNTS} FROM ratings WHERE {year_filter}")
        .fetchall()
    )
    assert tuple(estimated.first()) == pytest.approx(exact, rel=0.03)


def test_activity_quantiles(spark, folder):
    ratings = load(folder, "ratings").sort_values("timestamp_ms")
    measures = {
        "rows_per_user": ratings["user_id"].value_counts(),
        "rows_per_item": ratings["parent_asin"].value_counts(),
        "gap_ms": ratings.dropna(subset="timestamp_ms")
        .groupby("user_id")["timestamp_ms"]
        .diff()
        .dropna(),
    }
    rows = profiling.approx_activity_quantiles(spark, folder).collect()
    assert len(rows) == 15
    for measure, pct, n_values, estimate in rows:
        ranks = np.flatnonzero(np.sort(measures[measure]) == estimate) + 1
        assert n_values == len(measures[measure])
        assert np.abs(ranks - pct / 100 * n_values).min() <= 1 + n_values / 1000


def test_heavy_hitters(spark, folder):
    ratings = load(folder, "ratings")
    actual = to_pandas(profiling.approx_heavy_hitters(spark, folder))
    for kind, column in (("user", "user_id"), ("item", "parent_asin")):
        counts = ratings[column].value_counts()
        reported = actual[actual["kind"] == kind].set_index("raw_id")
        shares = counts / counts.sum()
        assert (
            set(shares.index[shares >= 0.002])
            <= set(reported.index)
            <= set(shares.index[shares >= 0.001])
        )
        assert (reported["total_rows"] == counts.sum()).all()
        assert (
            reported["approx_rows"] - counts[reported.index]
        ).abs().max() <= counts.sum() / 1000


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    user = F.when(F.col("id") < 450, "busy").otherwise(F.col("id").cast("string"))
    ratings = spark.range(200_000).select(
        user.alias("user_id"), F.lit(None).cast("string").alias("parent_asin")
    )
    [row] = sketches.find_heavy_hitters(ratings).collect()
    assert (row.kind, row.raw_id, row.total_rows) == ("user", "busy", 200_000)
    assert abs(row.approx_rows - 450) <= 200


def test_user_sample_keeps_full_histories_and_depends_only_on_user_id(spark):
    folder = data_dir("sf0.01")
    ratings = load(folder, "ratings")
    sample = datasets.sample_user_histories(spark, folder)
    sampled_ids = set(to_pandas(sample)["user_id"])
    n_users = ratings["user_id"].nunique()
    assert (
        abs(len(sampled_ids) - n_users / 10) <= 1 + 1.2 * n_users**0.5
        and None not in sampled_ids
    )
    assert sorted(to_pandas(sample)["seq"]) == sorted(
        ratings["seq"][ratings["user_id"].isin(sampled_ids)]
    )
    filtered_df = table(spark, folder, "ratings").where("rating = 5").repartition(3)
    assert_rows(prepare.sample_users(filtered_df), sample.where("rating = 5"))


def test_bootstrap_intervals(spark, folder):
    hits = connect_duckdb(folder).sql(runs_sql.HELD_OUT_HIT_POSITIONS).df()
    intervals = runs.bootstrap_metric_intervals(spark, folder)
    assert intervals.count() == 2 * hits["run_id"].nunique()
    for row in intervals.collect():
        values = hits["gain" if row.metric == "ndcg_at_10" else "hit"][
            hits["run_id"] == row.run_id
        ]
        std_error = np.std(values) / len(values) ** 0.5
        assert (row.users_evaluated, row.estimate) == (
            len(values),
            pytest.approx(values.mean()),
        )
        normal_ci = [row.estimate - 1.96 * std_error, row.estimate + 1.96 * std_error]
        assert [row.lower_bound, row.upper_bound] == pytest.approx(
            normal_ci, abs=std_error / 2 + 1 / len(values)
        )
    assert_rows(intervals, runs.bootstrap_metric_intervals(spark, folder), tolerance=0)


def test_approximate_recommendations_meet_precision_threshold(spark, folder):
    grid, scores = brute_force.load_scores(folder)
    unseen_scores = grid.masked(scores, split(load(folder, "interactions"))[0])
    recs = to_pandas(saved_model.approx_recommend(spark, folder))
    assert (
        brute_force.check_lists_and_get_precision(recs, grid, unseen_scores, 1e-9)
        >= 0.9
    )


def test_sampled_ranks_are_exact_among_negative_samples(spark, folder):
    (grid, scores), interactions = brute_force.load_scores(folder), load(
        folder, "interactions"
    )
    candidate_mask = np.isfinite(grid.masked(scores, interactions))
    actual = to_pandas(saved_model.sampled_candidate_evaluation(spark, folder))
    assert set(zip(*grid.cells(actual))) == set(
        zip(*grid.cells(split(interactions)[1]))
    )
    for user, item, negatives, rank in zip(
        *grid.cells(actual), actual["rivals"], actual["sampled_rank"]
    ):
        neg_indices = grid.items.get_indexer(negatives)
        assert (
            len(neg_indices) == min(99, candidate_mask[user].sum())
            and candidate_mask[user, neg_indices].all()
        )
        assert np.all(np.diff(neg_indices) > 0)
        assert rank == 1 + sum(
            (-scores[user, neg], neg) < (-scores[user, item], item)
            for neg in neg_indices
        )
