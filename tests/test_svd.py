import numpy as np
import pandas as pd
import pytest
from tastemill.models.factors import FactorModel
from tastemill.models.scoring import recommend
from tastemill.plans import train
from tastemill.queries import training
from tastemill.queries.histories_sql import ITEM_KNN_RECOMMENDER, POPULARITY_RECOMMENDER
from tastemill.queries.runs_sql import MODEL_LEADERBOARD
from tastemill.sources.records import scan_runs
from tastemill.sources.tables import table_path
from tests import brute_force
from tests.brute_force import Grid, to_pandas, load, low_rank_approximation, split
from tests.support import connect_duckdb, data_dir


def assert_quality(row, grid: Grid, scores: np.ndarray, targets) -> None:
    """Assert that hit rate and NDCG lie between their values under worst-case and best-case tie-breaking."""
    worst, best = (
        np.array(grid.quality(scores, targets, tolerance))
        for tolerance in (-1e-6, 1e-6)
    )
    actual = np.array([row.hit_rate_at_10, row.ndcg_at_10])
    assert row.users_evaluated == len(targets)
    assert np.all(worst - 1e-12 <= actual) and np.all(actual <= best + 1e-12)


def test_recommendations_and_saved_model_match_dense_svd(
    spark, folder, tmp_path, reports
):
    interactions = load(folder, "interactions")
    grid, (train_df, _) = Grid.of(interactions), split(interactions)
    matrix = grid.ratings(train_df)
    recs = train.train_recommender(
        spark,
        table_path(folder, "interactions"),
        str(tmp_path),
        str(tmp_path / "lists"),
    )
    scores = grid.masked(low_rank_approximation(matrix, 50), train_df)
    assert (
        brute_force.check_lists_and_get_precision(to_pandas(recs), grid, scores, 1e-6)
        == 1
    )

    saved_grid, user_factors, sigma, item_factors = brute_force.load_model(tmp_path)
    assert list(saved_grid.users) == list(grid.users) and list(
        saved_grid.items
    ) == list(grid.items)
    rank = min(50, np.linalg.matrix_rank(matrix))
    np.testing.assert_allclose(sigma, np.linalg.svd(matrix, compute_uv=False)[:rank])
    np.testing.assert_allclose(matrix @ item_factors, user_factors * sigma, atol=1e-9)
    for factors in (user_factors, item_factors):
        np.testing.assert_allclose(factors.T @ factors, np.eye(rank), atol=1e-9)
    assert dict(reports())["training matrix"]["n_train"] == len(train_df)


@pytest.mark.parametrize(
    ("query", "tolerance"),
    [(training.fit_svd_factors, 1e-9), (training.approx_svd_factors, 0.05)],
)
def test_spectrum_matches_dense_svd(spark, query, tolerance):
    interactions = load(data_dir("sf0.01"), "interactions")
    sigma = np.linalg.svd(
        Grid.of(interactions).ratings(split(interactions)[0]), compute_uv=False
    )
    spectrum = to_pandas(query(spark, data_dir("sf0.01")))
    assert list(spectrum["factor"]) == list(range(50))
    np.testing.assert_allclose(spectrum["sigma"], sigma[:50], rtol=tolerance)
    energy_shares = np.cumsum(sigma[:50] ** 2) / np.sum(sigma**2)
    np.testing.assert_allclose(spectrum["energy_share"], energy_shares, rtol=tolerance)


def test_model_with_mismatched_factor_counts_is_rejected(spark):
    model = FactorModel.load(spark, data_dir("sf0.001"))
    with pytest.raises(ValueError, match="do not have the 49 factors"):
        FactorModel(model.users, model.sigma[:49], model.items).shape()


def test_tuning_validates_on_second_to_last_interaction(spark, tmp_path):
    interactions = load(data_dir("sf0.01"), "interactions")
    grid, (train_df, validation_df) = Grid.of(interactions), split(
        split(interactions)[0]
    )
    trials = train.tune_factors(
        spark, table_path(data_dir("sf0.01"), "interactions"), str(tmp_path)
    ).collect()
    for trial in trials:
        assert_quality(
            trial,
            grid,
            grid.masked(
                low_rank_approximation(grid.ratings(train_df), trial.n_factors),
                train_df,
            ),
            validation_df,
        )
    assert [trial for trial in trials if trial.chosen] == [
        max(trials, key=lambda trial: trial.ndcg_at_10)
    ]
    logged_factor_counts = {
        int(run.parameters["n_factors"])
        for run in scan_runs(spark, str(tmp_path)).collect()
    }
    assert logged_factor_counts == {10, 25, 50, 100}


def test_backtest_trains_only_on_data_up_to_cutoff(spark):
    events = load(data_dir("sf0.001"), "interactions").dropna(subset="timestamp_ms")
    events = events.sort_values(["timestamp_ms", "seq"])
    trials = training.rolling_backtest_svd(spark, data_dir("sf0.001")).collect()
    assert sorted(trial.pct for trial in trials) == [70, 80, 90]
    for trial in trials:
        assert (
            trial.cutoff_ms
            == events["timestamp_ms"].iloc[-(-trial.pct * len(events) // 100) - 1]
        )
        is_train = events["timestamp_ms"] <= trial.cutoff_ms
        train_df = events[is_train]
        grid = Grid.of(events[is_train])
        targets = events[
            ~is_train & events["user_idx"].isin(grid.users)
        ].drop_duplicates("user_idx")
        known_targets = targets[targets["item_idx"].isin(grid.items)]
        scores = grid.masked(
            low_rank_approximation(grid.ratings(train_df), 50), train_df
        )
        expected = (
            np.array(grid.quality(scores, known_targets, 0))
            * len(known_targets)
            / len(targets)
        )
        assert trial.users_evaluated == len(targets)
        np.testing.assert_allclose(
            [trial.hit_rate_at_10, trial.ndcg_at_10], expected, rtol=0.02
        )


def test_report_from_raw_ratings(spark):
    deduped = brute_force.first_ratings(load(data_dir("sf0.001"), "ratings"))
    deduped = deduped.rename(columns={"user_id": "user_idx", "parent_asin": "item_idx"})
    grid, (train_df, test_df) = Grid.of(deduped), split(deduped)
    [row] = training.raw_ratings_to_report(spark, data_dir("sf0.001")).collect()
    assert_quality(
        row,
        grid,
        grid.masked(low_rank_approximation(grid.ratings(train_df), 50), train_df),
        test_df,
    )
    assert (row.model_name, row.factors) == ("SVD", 50)
    assert (
        row.recall_at_10
        == row.hit_rate_at_10
        == pytest.approx(10 * row.precision_at_10)
    )


def test_recommendations_use_raw_ids(spark, awkward_dir):
    column_mapping = {"user_id": "user_idx", "parent_asin": "item_idx"}
    deduped = brute_force.first_ratings(load(awkward_dir, "ratings")).rename(
        columns=column_mapping
    )
    grid, (train_df, _) = Grid.of(deduped), split(deduped)
    recs = to_pandas(training.recommend_in_shop_ids(spark, awkward_dir)).rename(
        columns=column_mapping
    )
    scores = grid.masked(low_rank_approximation(grid.ratings(train_df), 50), train_df)
    assert brute_force.check_lists_and_get_precision(recs, grid, scores, 1e-6) == 1


def test_compared_models_use_same_metric_denominator(spark):
    input_dir = data_dir("sf0.001")
    interactions = load(input_dir, "interactions")
    grid, (train_df, test_df) = Grid.of(interactions), split(interactions)
    metrics = {
        row.model_name: row
        for row in training.compare_trained_models(spark, input_dir).collect()
    }
    assert_quality(
        metrics["svd"],
        grid,
        grid.masked(low_rank_approximation(grid.ratings(train_df), 50), train_df),
        test_df,
    )
    for name, statement in (
        ("popularity", POPULARITY_RECOMMENDER),
        ("item-knn", ITEM_KNN_RECOMMENDER),
    ):
        recs = connect_duckdb(input_dir).sql(statement).df()
        hits = brute_force.pairs(recs) & brute_force.pairs(test_df)
        assert metrics[name].hit_rate_at_10 == pytest.approx(len(hits) / len(test_df))
        assert metrics[name].n_items == recs["item_idx"].nunique()


def test_leaderboard_ranks_new_runs_with_existing_runs(spark):
    input_dir = data_dir("sf0.001")
    interactions = load(input_dir, "interactions")
    prior_runs = connect_duckdb(input_dir).sql(MODEL_LEADERBOARD).df()
    grid, (train_df, test_df) = Grid.of(interactions), split(interactions)
    leaderboard = to_pandas(
        training.register_trained_runs(spark, input_dir)
    ).sort_values("run_id")
    assert list(leaderboard["run_name"][-2:]) == ["popularity", "svd-50"]
    popularity = np.bincount(
        grid.cells(train_df)[1], minlength=len(grid.items)
    ) - 1e-3 * np.arange(len(grid.items))
    _, popularity_ndcg = grid.quality(
        grid.masked(np.tile(popularity, (len(grid.users), 1)), train_df), test_df, 0
    )
    scores = grid.masked(low_rank_approximation(grid.ratings(train_df), 50), train_df)
    np.testing.assert_allclose(
        leaderboard["ndcg_at_10"][:-1],
        [*prior_runs.sort_values("run_id")["ndcg_at_10"], popularity_ndcg],
    )
    worst, best = (
        grid.quality(scores, test_df, tolerance)[1] for tolerance in (-1e-6, 1e-6)
    )
    assert worst <= leaderboard["ndcg_at_10"].iloc[-1] <= best
    np.testing.assert_array_equal(
        leaderboard["place"],
        leaderboard["ndcg_at_10"].rank(ascending=False, method="min"),
    )
    assert leaderboard["n_list_rows"].sum() == len(
        load(input_dir, "recommendations")
    ) + 20 * len(grid.users)


def test_retraining_is_evaluated_on_updated_test_set(spark):
    ratings, new_ratings = (
        load(data_dir("sf0.01"), name) for name in ("ratings", "new_ratings")
    )
    logs = [
        ratings,
        pd.concat([ratings, new_ratings.assign(seq=new_ratings["seq"] + 10**9)]),
    ]
    column_mapping = {"user_id": "user_idx", "parent_asin": "item_idx"}
    versions = [
        brute_force.first_ratings(log).rename(columns=column_mapping) for log in logs
    ]
    targets = split(versions[1])[1].merge(versions[0][["user_idx"]].drop_duplicates())
    rows = sorted(training.retrain_after_delivery(spark, data_dir("sf0.01")).collect())
    for version_no, (row, deduped) in enumerate(
        zip(rows, versions, strict=True), start=1
    ):
        grid = Grid.of(deduped)
        train_df = split(deduped)[0]
        assert row[:5] == (
            version_no,
            len(grid.users),
            len(grid.items),
            len(train_df),
            len(targets),
        )
        known_targets = targets[targets["item_idx"].isin(grid.items)]
        tie_order = np.argsort(
            np.argsort(~grid.items.isin(versions[0]["item_idx"]), kind="stable")
        )
        scores = np.rint(
            low_rank_approximation(grid.ratings(train_df), 50) * 1e9
        ) - tie_order / len(tie_order)
        metrics = grid.quality(grid.masked(scores, train_df), known_targets, 0)
        np.testing.assert_allclose(
            row[5:], np.array(metrics) * len(known_targets) / len(targets), rtol=0.02
        )
