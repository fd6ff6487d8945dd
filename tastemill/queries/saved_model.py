"""Scoring, evaluation and update queries for the factor model saved in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.core.scratch import new_scratch_path
from tastemill.models import diagnostics, scoring
from tastemill.models.factors import FactorModel, to_unit_vectors, load_singular_values
from tastemill.operators.split import holdout_last, train_split
from tastemill.plans import train
from tastemill.sources.tables import table, table_path


def _load_train_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_split(table(spark, data_dir, "interactions"))


def _load_item_unit_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_unit_vectors(
        table(spark, data_dir, "item_factors"), load_singular_values(spark, data_dir)
    )


def recommend_from_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 unseen items for each user in the model and save the results."""
    interactions_path = table_path(data_dir, "interactions")
    return train.recommend(
        spark, interactions_path, data_dir, new_scratch_path(spark, "recommendations")
    )


def approx_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the approximate top 10 unseen items per user by scoring a subset of the catalogue."""
    model = FactorModel.load(spark, data_dir)
    return scoring.recommend_approximately(model, _load_train_split(spark, data_dir))


def score_all_unseen_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every user against every unseen item, and summarize each user's scores."""
    return diagnostics.score_summaries(
        FactorModel.load(spark, data_dir), _load_train_split(spark, data_dir)
    )


def rerank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank the unseen candidate items from all runs and keep the top 10 per user."""
    candidates = table(spark, data_dir, "recommendations")
    return scoring.rerank(
        FactorModel.load(spark, data_dir),
        candidates,
        _load_train_split(spark, data_dir),
    )


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each recommendation with the most similar item in the user's history."""
    recs = table(spark, data_dir, "recommendations")
    return scoring.explain(
        recs,
        _load_train_split(spark, data_dir),
        _load_item_unit_vectors(spark, data_dir),
    )


def similar_items_by_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's 10 exact nearest neighbors in factor space."""
    return scoring.find_nearest_items(_load_item_unit_vectors(spark, data_dir))


def item_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest-scoring users per item, excluding users who already rated it."""
    interactions = table(spark, data_dir, "interactions")
    return scoring.top_users_per_item(FactorModel.load(spark, data_dir), interactions)


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend items to users missing from the model by folding in their ratings."""
    user_factors = table(spark, data_dir, "user_factors")
    new_user_interactions = table(spark, data_dir, "interactions").join(
        user_factors, "user_idx", "left_anti"
    )
    return scoring.fold_in(
        new_user_interactions, table(spark, data_dir, "item_factors")
    )


def full_catalog_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each held-out item among all of the user's unseen items."""
    interactions = table(spark, data_dir, "interactions")
    return diagnostics.full_catalog_rank(
        FactorModel.load(spark, data_dir), interactions
    )


def sampled_candidate_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each held-out item against 99 negatives sampled from the user's unrated items."""
    interactions = table(spark, data_dir, "interactions")
    return diagnostics.sampled_ranks(FactorModel.load(spark, data_dir), interactions)


def saved_model_factor_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model truncated to its leading factors to determine how many are needed."""
    test = holdout_last(table(spark, data_dir, "interactions"))
    return diagnostics.factor_sweep(
        FactorModel.load(spark, data_dir), _load_train_split(spark, data_dir), test
    )


def saved_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure reconstruction error on the current ratings to help decide whether to retrain."""
    interactions = table(spark, data_dir, "interactions")
    return diagnostics.reconstruction_error(
        FactorModel.load(spark, data_dir), interactions
    )


def user_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into 20 segments by the direction of their factor vectors."""
    return train.segment_users(
        spark, data_dir, new_scratch_path(spark, "segment-centres")
    )


def refresh_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new users and items to the model, updating only the vectors that do not fit the ratings."""
    interactions_path = table_path(data_dir, "interactions")
    return train.refresh_model(
        spark, interactions_path, data_dir, new_scratch_path(spark, "refreshed-model")
    )
