"""Tests for models with no unique expected output, based on their invariants and held-out accuracy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tastemill.core.scratch import materialize
from tastemill.models import als, refresh, reranker, segments
from tastemill.models.factors import FactorModel
from tastemill.models.scoring import recommend
from tastemill.plans import train
from tastemill.queries import saved_model, training
from tastemill.schemas import INTERACTIONS_SCHEMA, RECOMMENDATIONS_SCHEMA
from tastemill.session import configured
from tastemill.settings import TILE_CELLS
from tastemill.sources.records import scan_runs
from tastemill.sources.tables import table, table_path
from tests import brute_force
from tests.brute_force import Grid, to_pandas, load, pairs, split
from tests.support import assert_rows, data_dir


@pytest.fixture(scope="module")
def tastes() -> str:
    """Return the path to a dataset large enough to train meaningful models."""
    return data_dir("sf0.01")


def test_biases_match_regularized_least_squares_solution(spark, folder):
    interactions = load(folder, "interactions")
    grid = Grid.of(interactions)
    train_df = split(interactions)[0].query("1 <= rating <= 5")
    users, items = grid.cells(train_df)
    design = np.hstack([np.eye(len(grid.users))[users], np.eye(len(grid.items))[items]])
    mean = train_df["rating"].mean()
    biases = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]),
        design.T @ (train_df["rating"] - mean),
    )
    actual = to_pandas(training.rating_biases(spark, folder)).sort_values(
        ["kind", "idx"], ascending=[False, True]
    )
    np.testing.assert_allclose(
        actual["adjusted_rating"], mean + biases, atol=1e-8, rtol=0
    )
    np.testing.assert_array_equal(actual["n_ratings"], design.sum(axis=0))


def test_implicit_als_beats_random_baseline(spark, tastes, tmp_path):
    train_df, test_df = split(load(tastes, "interactions"))
    recs = to_pandas(
        train.train_interest_model(
            spark, table_path(tastes, "interactions"), str(tmp_path)
        )
    )
    grid, scores = brute_force.load_scores(tmp_path)
    assert set(grid.users) == set(train_df["user_idx"]) and set(grid.items) == set(
        train_df["item_idx"]
    )
    assert (
        brute_force.check_lists_and_get_precision(
            recs, grid, grid.masked(scores, train_df), 1e-9
        )
        == 1
    )
    assert (
        recs.sort_values("rec_rank")
        .groupby("user_idx")["predicted_score"]
        .diff()
        .dropna()
        <= 0
    ).all()
    np.testing.assert_allclose(
        recs["predicted_score"], scores[grid.cells(recs)], rtol=1e-9
    )
    hit_rate = len(pairs(recs) & pairs(test_df)) / len(grid.users)
    assert hit_rate > 5 * 10 / len(grid.items)
    [run] = scan_runs(spark, str(tmp_path / "runs")).collect()
    assert (
        run.metrics["hit_rate_at_10"] == pytest.approx(hit_rate)
        and run.parameters["factors"] == "50"
    )


@pytest.mark.parametrize("confidence", [None, 5.0])
def test_splitting_a_hot_item_does_not_change_factors(spark, confidence):
    entries = [
        (user, item, 2.0 - user % 2)
        for user in range(150)
        for item in (2**40, user % 7)
    ]
    df = spark.createDataFrame(entries, "user_idx long, item_idx long, value double")
    settings = als.AlsSettings(factors=3, penalty=0.5, sweeps=2, confidence=confidence)
    fits = []
    for conf in ({}, {TILE_CELLS.key: 200}):
        with configured(spark, conf):
            model = als.fit_als(df, settings)
        fits.append(
            [
                np.stack(to_pandas(side.sort(side[0]))["factors"])
                for side in (model.users, model.items)
            ]
        )
    for unsplit_factors, split_factors in zip(*fits):
        np.testing.assert_allclose(split_factors, unsplit_factors, atol=1e-9)
    (users, items), weight = fits[1], 1 + (confidence or 0)
    expected = np.linalg.solve(
        weight * users.T @ users + 0.5 * np.eye(3),
        weight * users.T @ (2.0 - np.arange(150) % 2),
    )
    np.testing.assert_allclose(items[-1], expected, atol=1e-9)


def test_explicit_als_beats_bias_baseline_on_synthetic_ratings(spark, tmp_path):
    rng = np.random.default_rng(0)
    ratings = (
        3
        + 0.7 * rng.choice([-1, 1], (150, 2)) @ rng.choice([-1, 1], (2, 60))
        + rng.normal(0, 0.2, (150, 60))
    )
    rated = rng.permutation(np.argwhere(rng.random(ratings.shape) < 0.4)).tolist()
    rows = [
        (seq, user, item, float(ratings[user, item]), seq)
        for seq, (user, item) in enumerate(rated)
    ]
    spark.createDataFrame(rows, INTERACTIONS_SCHEMA).coalesce(1).write.parquet(
        str(tmp_path / "log")
    )
    predictions = train.train_star_model(spark, str(tmp_path / "log"), str(tmp_path))
    biases = als.StarModel.load(spark, str(tmp_path)).biases
    df = to_pandas(biases.with_offset(predictions))
    model_error, baseline_error = (
        np.std(df["rating"] - pred) for pred in (df["predicted_rating"], df["offset"])
    )
    assert model_error < 0.5 * baseline_error


def test_explicit_als_beats_mean_baseline_and_predicts_the_same_after_reload(
    spark, tastes, tmp_path
):
    train_df, test_df = (
        df.query("1 <= rating <= 5") for df in split(load(tastes, "interactions"))
    )
    predictions = train.train_star_model(
        spark, table_path(tastes, "interactions"), str(tmp_path)
    )
    actual = to_pandas(predictions)
    assert (
        pairs(actual) == pairs(test_df)
        and actual["predicted_rating"].between(1, 5).all()
    )
    rmse = np.sqrt(np.mean((actual["predicted_rating"] - actual["rating"]) ** 2))
    assert rmse < np.sqrt(np.mean((train_df["rating"].mean() - test_df["rating"]) ** 2))
    assert scan_runs(spark, str(tmp_path / "runs")).first().metrics[
        "rmse"
    ] == pytest.approx(rmse)
    reloaded = als.StarModel.load(spark, str(tmp_path))
    assert_rows(reloaded.predict(predictions.drop("predicted_rating")), predictions)


def test_reranker_is_calibrated_and_beats_random_ranking(spark, tastes, tmp_path):
    train_df, test_df = split(load(tastes, "interactions"))
    recs = load(tastes, "recommendations")
    inputs = (table_path(tastes, name) for name in ("interactions", "recommendations"))
    ranked = to_pandas(train.train_reranker(spark, *inputs, str(tmp_path / "model")))
    assert pairs(ranked) == pairs(
        recs[recs["user_idx"].isin(test_df["user_idx"])]
    ) - pairs(train_df)
    ranked = ranked.sort_values(["probability", "item_idx"], ascending=[False, True])
    assert (ranked["rec_rank"] == ranked.groupby("user_idx").cumcount() + 1).all()
    targets = ranked[ranked["is_target"]]
    assert pairs(targets) == pairs(ranked) & pairs(test_df)
    random_mrr = (
        (1 / ranked["rec_rank"])
        .groupby(ranked["user_idx"])
        .mean()[targets["user_idx"]]
        .mean()
    )
    assert (1 / targets["rec_rank"]).mean() > 1.2 * random_mrr
    assert ranked["probability"].mean() == pytest.approx(
        ranked["is_target"].mean(), rel=0.1
    )
    assert (
        len(reranker.Reranker.load(spark, str(tmp_path / "model")).weights)
        == reranker.NUM_FOLDS
    )


def test_user_labels_do_not_leak_into_own_predictions(spark):
    rng = np.random.default_rng(0)
    rows = [
        (user, item, item == user % 3, rng.random(2).tolist())
        for user in range(60)
        for item in range(3)
    ]
    examples = spark.createDataFrame(
        rows, "user_idx long, item_idx long, is_target boolean, features array<double>"
    )
    examples = examples.withColumn("signals", F.create_map().cast("map<int, double>"))
    flipped = examples.withColumn(
        "is_target", F.col("is_target") != (F.col("user_idx") == 7)
    )
    user_predictions = [
        reranker.Reranker.fit(df, []).rank(examples).where("user_idx = 7")
        for df in (examples, flipped)
    ]
    assert_rows(*user_predictions)


def test_reranker_uses_signals_from_smallest_run_and_low_ranked_items(spark):
    """Sixteen runs have uninformative rankings; only the last position in the seventeenth identifies the target."""
    users, items = range(24), range(150)
    noise_rows = [
        (run, user, item, item, 1.0)
        for run in range(16)
        for user in users
        for item in range(151)
    ]
    signal_rows = [
        (16, user, (user + 1 + rank) % 150, rank, float(rank == 149))
        for user in users
        for rank in items
    ]
    recs = spark.createDataFrame(
        pd.DataFrame(noise_rows + signal_rows), RECOMMENDATIONS_SCHEMA
    )
    run_ids = reranker.get_candidate_run_ids(recs)
    candidates = reranker.build_candidate_features(
        recs, spark.createDataFrame([], INTERACTIONS_SCHEMA), run_ids
    )
    targets = spark.range(24).selectExpr("id AS user_idx", "id AS item_idx")
    examples = materialize(reranker.with_labels(candidates, targets))
    reciprocal_rank = F.col("signals")[16 * reranker.SIGNALS_PER_RUN + 1]
    assert_rows(examples.where("is_target").select(reciprocal_rank), [(1 / 150,)] * 24)
    ranked = reranker.Reranker.fit(examples, run_ids).rank(examples)
    assert_rows(ranked.where("is_target").select("rec_rank"), [(1,)] * 24)


def assert_segments(actual: pd.DataFrame, vectors: np.ndarray, n_segments: int) -> None:
    actual, norms = actual.sort_values("user_idx"), np.linalg.norm(vectors, axis=1)
    assert np.array_equal(actual["segment"].isna(), norms == 0)
    actual, points = actual[norms > 0], vectors[norms > 0] / norms[norms > 0, None]
    assert sorted(set(actual["segment"])) == list(range(n_segments))
    centroids = np.stack(
        [points[actual["segment"] == n].mean(axis=0) for n in range(n_segments)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[
        np.arange(len(points)), actual["segment"].astype(int)
    ]
    np.testing.assert_allclose(actual["distance"], assigned_distances, atol=1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95


def test_taste_segments(spark, folder):
    _, users, sigma, _ = brute_force.load_model(folder)
    assert_segments(
        to_pandas(saved_model.user_taste_segments(spark, folder)), users * sigma, 20
    )


def test_saved_centroids_equal_segment_means(spark, tmp_path):
    grid, users, sigma, _ = brute_force.load_model(data_dir("sf0.001"))
    assignments = to_pandas(
        train.segment_users(spark, data_dir("sf0.001"), str(tmp_path), k=4)
    ).dropna()
    points = (users * sigma)[grid.users.get_indexer(assignments["user_idx"])]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    means = [
        (n, points[assignments["segment"] == n].mean(axis=0).tolist()) for n in range(4)
    ]
    assert_rows(spark.read.parquet(str(tmp_path)).select("segment", "centre"), means)


@pytest.mark.parametrize(("n_groups", "noise"), [(3, 0.0), (20, 1e-3)])
def test_segments_recover_imbalanced_synthetic_clusters(spark, n_groups, noise):
    rng = np.random.default_rng(0)
    labels = np.repeat(np.arange(n_groups), [200, *range(2, n_groups + 1)])
    vectors = rng.normal(size=(n_groups, 12))[labels] + noise * rng.normal(
        size=(len(labels), 12)
    )
    users = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "user_idx long, factors array<double>"
    )
    assignments = to_pandas(segments.cluster_users(users, (1.0,) * 12)[0]).sort_values(
        "user_idx"
    )
    assert_segments(assignments, vectors, n_groups)
    assert len(set(zip(labels, assignments["segment"]))) == n_groups


def test_embeddings_predict_the_held_out_next_item(spark, tastes, tmp_path):
    train_df, test_df = split(load(tastes, "interactions"))
    embeddings = to_pandas(
        train.train_embeddings(spark, table_path(tastes, "interactions"), str(tmp_path))
    )
    eval_df = (
        split(train_df)[1]
        .merge(embeddings, on="item_idx")
        .merge(test_df, on="user_idx")
    )
    hit_rates = {
        kind: np.mean(
            [
                target in items
                for target, items in zip(
                    eval_df["item_idx_y"], eval_df[f"{kind}_item_idxs"]
                )
            ]
        )
        for kind in ("next", "related")
    }
    assert min(hit_rates.values()) > 5 * 10 / train_df["item_idx"].nunique()
    [run] = scan_runs(spark, str(tmp_path / "runs")).collect()
    assert run.metrics["hit_rate_at_10"] == pytest.approx(
        hit_rates["next"] * len(eval_df) / len(test_df)
    )


def test_every_item_has_embeddings_and_no_self_recommendations(spark, awkward_dir):
    embeddings = training.item_sequence_embeddings(spark, awkward_dir).collect()
    assert sorted(row.item_idx for row in embeddings) == list(
        Grid.of(load(awkward_dir, "interactions")).items
    )
    assert all(np.isfinite(row.before + row.after).all() for row in embeddings)
    assert all(
        row.item_idx not in row.next_item_idxs + row.related_item_idxs
        for row in embeddings
    )


def test_refresh_adds_new_ids_and_preserves_most_recommendations(
    spark, tastes, tmp_path
):
    interactions_pdf = load(tastes, "interactions")
    interactions_df = table(spark, tastes, "interactions")
    changes = train.refresh_model(
        spark, table_path(tastes, "interactions"), tastes, str(tmp_path)
    )
    old = FactorModel.load(spark, tastes)
    new = FactorModel.load(spark, str(tmp_path))
    old_grid = brute_force.load_model(tastes)[0]
    new_grid = brute_force.load_model(tmp_path)[0]
    assert set(new_grid.users) == set(old_grid.users) | set(
        interactions_pdf["user_idx"]
    )
    assert set(new_grid.items) == set(old_grid.items) | set(
        interactions_pdf["item_idx"]
    )
    assert (
        changes.where("kind = 'user' AND status = 'kept'")
        .select("idx", "factors")
        .subtract(old.users)
        .isEmpty()
    )
    old_recs, new_recs = (
        pairs(to_pandas(recommend(model, interactions_df))) for model in (old, new)
    )
    assert len(old_recs & new_recs) > 0.85 * len(old_recs)
    assert to_pandas(changes)["list_kept"].mean() == pytest.approx(
        len(old_recs & new_recs) / len(old_recs)
    )
