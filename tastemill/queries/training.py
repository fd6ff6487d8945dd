"""Training queries for the SVD baseline and challenger models."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.core.scratch import new_scratch_path
from tastemill.linalg.svd import ROUGH
from tastemill.models import biases, comparison, svd
from tastemill.operators.split import train_split
from tastemill.plans import prepare, register, retrain, train
from tastemill.plans.deliveries import InteractionStore
from tastemill.plans.experiment import run_experiment, shop_lists
from tastemill.sources.tables import table, table_path


def train_svd_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 50-factor SVD, recommend ten unseen items to every user, and save both."""
    interactions_path = table_path(data_dir, "interactions")
    model_dir = new_scratch_path(spark, "svd")
    return train.train_recommender(
        spark, interactions_path, model_dir, table_path(model_dir, "recommendations")
    )


def raw_ratings_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare, train and evaluate in resumable stages, from raw ratings to metrics."""
    return run_experiment(
        spark, table_path(data_dir, "ratings"), new_scratch_path(spark, "experiment")
    )


def recommend_in_shop_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each user's top ten recommendations from raw ratings, mapped back to the original IDs."""
    return shop_lists(
        spark, table_path(data_dir, "ratings"), new_scratch_path(spark, "experiment")
    )


def compare_trained_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train popularity, item-neighbour and SVD models on one split, and evaluate them on all users."""
    return comparison.compare_recommenders(table(spark, data_dir, "interactions"))


def register_trained_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train popularity and SVD models on one saved split, register both runs, and rank them against earlier runs."""
    registry_dir = new_scratch_path(spark, "register")
    split_dir = f"{registry_dir}/split"
    register.start_register(
        spark,
        table_path(data_dir, "model_runs"),
        table_path(data_dir, "recommendations"),
        registry_dir,
    )
    prepare.split_last(spark, table_path(data_dir, "interactions"), split_dir)
    train.train_popularity(
        spark, split_dir, f"{registry_dir}/popularity", register=registry_dir
    )
    train.train_recommender(
        spark,
        split_dir,
        f"{registry_dir}/svd",
        f"{registry_dir}/svd/lists",
        register=registry_dir,
    )
    leaderboard = register.leaderboard(spark, split_dir, registry_dir)
    return leaderboard.select(
        "run_id", "run_name", "n_list_rows", "users_evaluated", "ndcg_at_10", "place"
    )


def retrain_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new ratings into the interaction store, retrain the SVD, and measure lift over the old recommendations."""
    work_dir = new_scratch_path(spark, "retraining")
    InteractionStore(spark, f"{work_dir}/store").merge(
        table(spark, data_dir, "ratings")
    )
    return retrain.retrain_after_delivery(
        spark, table_path(data_dir, "new_ratings"), f"{work_dir}/store", work_dir
    )


def fit_svd_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the 50 largest singular triplets, and report the spectrum."""
    return train.fit_factors(
        spark, table_path(data_dir, "interactions"), new_scratch_path(spark, "svd")
    )


def approx_svd_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an approximate 50-factor SVD in about a third of the passes."""
    interactions_path = table_path(data_dir, "interactions")
    model_dir = new_scratch_path(spark, "rough-svd")
    return train.fit_factors(spark, interactions_path, model_dir, tolerance=ROUGH).drop(
        "n_users", "n_items"
    )


def tune_svd_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the number of factors on one validation item per user, keeping the test item held out."""
    return train.tune_factors(
        spark, table_path(data_dir, "interactions"), new_scratch_path(spark, "runs")
    )


def rolling_backtest_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain at three time cutoffs, and evaluate each model on subsequent interactions."""
    return svd.rolling_backtest(table(spark, data_dir, "interactions"))


def rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and item biases, and return bias-adjusted ratings."""
    interactions = table(spark, data_dir, "interactions")
    return biases.fit_biases(train_split(interactions)).adjusted_ratings(interactions)


def implicit_feedback_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen items from an implicit-feedback factor model, ignoring rating values."""
    interactions_path = table_path(data_dir, "interactions")
    return train.train_interest_model(
        spark, interactions_path, new_scratch_path(spark, "interest-model")
    )


def predict_held_out_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's rating for their held-out item."""
    interactions_path = table_path(data_dir, "interactions")
    return train.train_star_model(
        spark, interactions_path, new_scratch_path(spark, "star-model")
    )


def learned_reranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank the candidates from all runs by their predicted probability of being the user's next item."""
    interactions_path, recs_path = (
        table_path(data_dir, name) for name in ("interactions", "recommendations")
    )
    return train.train_reranker(
        spark, interactions_path, recs_path, new_scratch_path(spark, "reranker")
    )


def item_sequence_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train item embeddings on rating sequences, and generate next-item and related-item recommendations."""
    interactions_path = table_path(data_dir, "interactions")
    return train.train_embeddings(
        spark, interactions_path, new_scratch_path(spark, "embeddings")
    )
