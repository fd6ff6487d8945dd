"""Jobs that train and save models and write their recommendations.

``interactions_path`` points to a Parquet table, an interaction store or a saved split. If ``register`` is
set, the job also adds its run and recommendations to the run registry in that directory.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.core.groups import union_by_kind
from tastemill.core.parallel import run_parallel
from tastemill.core.scratch import materialize, scratch_scope
from tastemill.functions.ratings import is_valid
from tastemill.linalg.svd import EXACT
from tastemill.models import als, embeddings, refresh, reranker, scoring, segments, svd
from tastemill.models.factors import FactorModel, load_singular_values
from tastemill.operators.evaluation import (
    compute_hit_positions,
    compute_list_quality,
    quality,
)
from tastemill.operators.matrix import matrix_stats
from tastemill.operators.popularity import popularity_recommender
from tastemill.plans.inputs import scan_interactions, scan_split
from tastemill.plans.register import RunRegister
from tastemill.schemas import NUM_FACTORS, PAIR_KEY, TOP_K
from tastemill.sources.formats import scan_recommendations, sink_parquet
from tastemill.sources.records import collect_as_dicts, record_run, report
from tastemill.sources.releases import get_current_release
from tastemill.sources.tables import table, table_path


@scratch_scope()
def fit_factors(
    spark: SparkSession,
    interactions_path: str,
    model_folder: str,
    factors: int = NUM_FACTORS,
    tolerance: float = EXACT,
) -> DataFrame:
    """Fit an SVD model on the training set, save it, and return its spectrum and saved shape."""
    split = scan_split(spark, interactions_path)
    svd_result = svd.fit_svd(split.train, split.rows, factors, tolerance)
    svd_result.model.save(model_folder)
    shape = FactorModel.load(spark, model_folder).shape()
    report("saved model", **shape)
    shape_cols = {
        name: F.lit(shape[name]).cast("long") for name in ("n_users", "n_items")
    }
    return svd_result.spectrum().withColumns(shape_cols)


@scratch_scope()
def train_recommender(
    spark: SparkSession,
    interactions_path: str,
    model_folder: str,
    lists_path: str,
    factors: int = NUM_FACTORS,
    k: int = TOP_K,
    register: str | None = None,
) -> DataFrame:
    """Hold out each user's last interaction, fit and save an SVD model, and write the top-k unseen items per user."""
    split = scan_split(spark, interactions_path)
    _, model = run_parallel(
        spark,
        lambda: report("training matrix", **matrix_stats(split.rows).first().asDict()),
        lambda: svd.fit_svd(split.train, split.rows, factors).model.save(model_folder),
    )
    recs_df = sink_parquet(scoring.recommend(model, split.train, k), lists_path)
    if register:
        RunRegister(spark, register).add(f"svd-{factors}", "SVD", factors, k, recs_df)
    return recs_df


@scratch_scope()
def train_popularity(
    spark: SparkSession,
    interactions_path: str,
    lists_path: str,
    k: int = TOP_K,
    register: str | None = None,
) -> DataFrame:
    """Write the popularity baseline: each user's top-k unseen items by training interaction count."""
    popular_df = popularity_recommender(scan_split(spark, interactions_path).rows, k)
    score = F.col("popularity").cast("double").alias("predicted_score")
    recs_df = sink_parquet(popular_df.select(*PAIR_KEY, "rec_rank", score), lists_path)
    if register:
        RunRegister(spark, register).add("popularity", "popularity", None, k, recs_df)
    return recs_df


@scratch_scope()
def recommend(
    spark: SparkSession,
    interactions_path: str,
    model_folder: str,
    lists_path: str,
    k: int = TOP_K,
) -> DataFrame:
    """Write a saved model's top-k recommendations without retraining, excluding each user's training items."""
    model = FactorModel.load(spark, model_folder)
    report("saved model", **model.shape())
    train_df = scan_split(spark, interactions_path, reused=False).train
    return sink_parquet(scoring.recommend(model, train_df, k), lists_path)


def tune_factors(
    spark: SparkSession,
    interactions_path: str,
    runs_path: str,
    sizes: Sequence[int] = (10, 25, 50, 100),
) -> DataFrame:
    """Evaluate several SVD ranks on one validation item per user, and record every trial."""
    trials_df = svd.tune_factors(scan_interactions(spark, interactions_path), sizes)
    for metrics in collect_as_dicts(trials_df):
        parameters = {name: metrics.pop(name) for name in ("n_factors", "chosen")}
        record_run(spark, runs_path, "svd-trial", parameters, metrics)
    return trials_df


@scratch_scope()
def train_interest_model(
    spark: SparkSession,
    interactions_path: str,
    output: str,
    register: str | None = None,
) -> DataFrame:
    """Fit implicit-feedback ALS and write the model, recommendations and run record to ``output``."""
    split = scan_split(spark, interactions_path)
    model = als.fit_implicit_als(split.train).save(output)
    recs_df = sink_parquet(
        scoring.recommend_with_rescaling(model, split.train),
        table_path(output, "recommendations"),
    )
    [metrics] = collect_as_dicts(
        compute_hit_positions(split.test, recs_df, by=()).agg(*quality())
    )
    record_run(spark, f"{output}/runs", "implicit-als", asdict(als.INTEREST), metrics)
    if register:
        RunRegister(spark, register).add(
            "implicit-als", "ALS", model.width, TOP_K, recs_df
        )
    return recs_df


@scratch_scope()
def train_star_model(
    spark: SparkSession, interactions_path: str, output: str
) -> DataFrame:
    """Tune and fit explicit-feedback ALS and write the model, test predictions and error metrics to ``output``."""
    split = scan_split(spark, interactions_path)
    best_params = als.tune_explicit_als(split.train)
    model = als.StarModel.fit(split.train, best_params).save(output)
    test_df = split.test.filter(is_valid()).select(*PAIR_KEY, "rating")
    predictions_df = sink_parquet(
        model.predict(test_df), table_path(output, "predictions")
    )
    error = F.col("predicted_rating") - F.col("rating")
    metrics_df = predictions_df.agg(
        F.sqrt(F.avg(error**2)).alias("rmse"), F.avg(F.abs(error)).alias("mae")
    )
    record_run(
        spark,
        f"{output}/runs",
        "biased-als",
        asdict(best_params),
        *collect_as_dicts(metrics_df),
    )
    return predictions_df


def train_reranker(
    spark: SparkSession, interactions_path: str, lists_path: str, model_path: str
) -> DataFrame:
    """Train and save a reranker, then rank all candidates by their probability of being the user's next item."""
    split = scan_split(spark, interactions_path, reused=False)
    candidates_df = scan_recommendations(spark, lists_path)
    run_ids = reranker.get_candidate_run_ids(candidates_df)
    labeled_df = materialize(
        reranker.with_labels(
            reranker.build_candidate_features(candidates_df, split.train, run_ids),
            split.test,
        )
    )
    model = reranker.Reranker.fit(labeled_df, run_ids)
    model.save(spark, model_path)
    return model.rank(labeled_df)


def segment_users(
    spark: SparkSession, model_folder: str, centres_path: str, k: int = 20
) -> DataFrame:
    """Cluster users by a saved model's latent factors and save the cluster centroids."""
    release = get_current_release(spark, model_folder)
    user_factors_df = table(spark, release, "user_factors")
    singular_values = load_singular_values(spark, release)
    assignments_df, centroids_df = segments.cluster_users(
        user_factors_df, singular_values, k
    )
    sink_parquet(centroids_df, centres_path)
    return assignments_df


@scratch_scope()
def train_embeddings(
    spark: SparkSession, interactions_path: str, output: str
) -> DataFrame:
    """Fit item embeddings on training sequences and write them with their suggested items to ``output``.

    The recorded metrics measure how well each user's last training item predicts their held-out item.
    """
    split = scan_split(spark, interactions_path)
    embeddings_df = materialize(embeddings.fit_embeddings(split.train, split.rows))
    saved_df = sink_parquet(
        embeddings.with_suggestions(embeddings_df), table_path(output, "embeddings")
    )
    [metrics] = collect_as_dicts(
        compute_list_quality(
            split.test, embeddings.next_item_lists(saved_df, split.train)
        )
    )
    parameters = {"dimensions": embeddings.DIMENSIONS, "window": embeddings.WINDOW}
    record_run(spark, f"{output}/runs", "sequence-embeddings", parameters, metrics)
    return saved_df


@scratch_scope()
def refresh_model(
    spark: SparkSession, interactions_path: str, model_folder: str, output: str
) -> DataFrame:
    """Save an updated copy of a model, and return the change status of each user and item.

    ``list_kept`` is the fraction of a user's previous top ten that the updated model still recommends.
    """
    old_model = FactorModel.load(spark, model_folder)
    interactions_df = scan_interactions(spark, interactions_path)
    new_model, changes_df = refresh.refresh(old_model, interactions_df)
    stability_df = union_by_kind(
        {"user_idx": refresh.list_stability(old_model, new_model, interactions_df)}
    )
    changes_df = sink_parquet(
        changes_df.join(stability_df, ["kind", "idx"], "left"),
        table_path(output, "changes"),
    )
    new_model.save(output)
    summary_df = changes_df.groupBy("kind", "status").agg(
        F.count("*").alias("n"), F.avg("list_kept").alias("list_kept")
    )
    report("refreshed model", changes=collect_as_dicts(summary_df))
    return changes_df
