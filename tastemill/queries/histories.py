"""User and item queries computed directly from interactions, without a trained model."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import (
    features,
    graph,
    lookalikes,
    neighbors,
    popularity,
    walks,
)
from tastemill.operators.split import train_split
from tastemill.sources.tables import table


def user_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build user features from training data: counts, rating statistics, timing, item popularity and recent items."""
    return features.build_user_history_features(table(spark, data_dir, "interactions"))


def item_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build item features from training data: counts, rating distribution, time range and user activity."""
    return features.build_item_history_features(table(spark, data_dir, "interactions"))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user and item statistics for each interaction using only earlier interactions."""
    return features.build_point_in_time_features(table(spark, data_dir, "interactions"))


def popularity_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the ten most popular unseen items as a baseline for personalized models."""
    return popularity.popularity_recommender(table(spark, data_dir, "interactions"))


def item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's twenty nearest neighbors by cosine similarity of their user sets."""
    return neighbors.item_neighbors(table(spark, data_dir, "interactions"))


def item_knn_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen items from the nearest neighbors of each user's training items."""
    return neighbors.knn_recommender(
        train_split(table(spark, data_dir, "interactions"))
    )


def next_item_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the items users most often rate immediately after each item."""
    return neighbors.next_items(table(spark, data_dir, "interactions"), stored=True)


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with near-duplicate histories without comparing all pairs."""
    return lookalikes.find_similar_users(table(spark, data_dir, "interactions"))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the core number of each user and item: the largest k whose k-core contains it."""
    return graph.compute_core_numbers(table(spark, data_dir, "interactions"))


def interaction_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-item graph, which share no collaborative filtering signal."""
    return graph.find_connected_components(table(spark, data_dir, "interactions"))


def item_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by PageRank over the transitions in users' rating sequences."""
    return walks.compute_item_pagerank(
        table(spark, data_dir, "interactions"), stored=True
    )


def related_items_by_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find related items by random walk on the user-item graph, including items not directly co-rated."""
    return walks.find_related_by_random_walk(table(spark, data_dir, "interactions"))
