"""Recommendations from a factor model. Scores are compared to nine decimals, with ties broken by lowest ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.core.groups import join_lookup, spread, top_k
from tastemill.core.parallel import run_parallel
from tastemill.core.scratch import Snapshot, materialize
from tastemill.functions.ratings import is_finite
from tastemill.functions.vectors import dot, norm
from tastemill.linalg import sparse
from tastemill.linalg.best_match import find_best_matches
from tastemill.linalg.clusters import ClusteredIndex
from tastemill.linalg.cones import DirectionIndex
from tastemill.linalg.search import VectorIndex
from tastemill.models.factors import FactorModel
from tastemill.operators.lists import exclude_seen, top_k_per_user
from tastemill.schemas import RECOMMENDATION_COLUMNS, PAIR_KEY, TOP_K

RESCALED_NORM = 1e6


def score_pairs(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Add ``predicted_score`` to the pairs whose user and item both have a vector."""
    with_user_vectors = join_lookup(
        spread(pairs, *PAIR_KEY), model.weighted_users(), "user_idx"
    )
    with_both_vectors = join_lookup(with_user_vectors, model.items, "item_idx")
    return with_both_vectors.select(
        *pairs.columns, dot("vector", "factors").alias("predicted_score")
    )


def recommend(model: FactorModel, seen: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each user's exact top ``k`` items not in ``seen``, or all of them if fewer exist."""
    recommendations = VectorIndex(model.items).top_k(
        model.weighted_users(), seen.select(PAIR_KEY), k
    )
    return recommendations.toDF(*RECOMMENDATION_COLUMNS)


def recommend_approximately(
    model: FactorModel, seen: DataFrame, k: int = TOP_K, recall: float = 0.95
) -> DataFrame:
    """Return approximate top ``k`` recommendations with a recall of about ``recall`` or higher.

    Lists are full length and scores are exact. Items are clustered, and only the most promising clusters
    are probed for each user. The number of probes is tuned on exact results for a fixed sample of users.
    """
    if model.width == 0 or model.items.isEmpty():
        return recommend(model, seen, k)
    users = model.weighted_users()
    index, seen = run_parallel(
        seen.sparkSession,
        lambda: ClusteredIndex(model.items),
        lambda: materialize(seen[PAIR_KEY]),
    )
    return index.top_k(users, seen, k, index.probes_for(users, seen, k, recall)).toDF(
        *RECOMMENDATION_COLUMNS
    )


def recommend_with_rescaling(
    model: FactorModel, seen: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Like ``recommend``, for models whose vector norms are so small that scores tie at nine decimals.

    User vectors are rescaled to ``RESCALED_NORM`` for the search, which preserves each user's ranking.
    """
    users = materialize(
        model.weighted_users().withColumn(
            "shrink", norm(F.col("vector")) / RESCALED_NORM
        )
    )
    rescaled_vector = F.transform(
        "vector", lambda value: F.zeroifnull(F.try_divide(value, F.col("shrink")))
    )
    top_items = VectorIndex(model.items).top_k(
        users.select("user_idx", rescaled_vector), seen.select(PAIR_KEY), k
    )
    recommendations = top_items.toDF(*RECOMMENDATION_COLUMNS).join(
        users.select("user_idx", "shrink"), "user_idx"
    )
    scored = recommendations.withColumn(
        "predicted_score", F.col("predicted_score") * F.col("shrink")
    )
    return top_k(
        scored, ["user_idx"], [F.desc("predicted_score"), "item_idx"], k, "rec_rank"
    ).select(RECOMMENDATION_COLUMNS)


def top_users_per_item(
    model: FactorModel, seen: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return each item's top ``k`` users among those who haven't rated it."""
    index = VectorIndex(model.weighted_users())
    top_users = index.top_k(model.items, seen.select("item_idx", "user_idx"), k)
    return top_users.select("query", "rank", "candidate", "score").toDF(
        "item_idx", "audience_rank", "user_idx", "predicted_score"
    )


def find_nearest_items(unit_vectors: DataFrame, k: int = TOP_K) -> DataFrame:
    """Find each item's ``k`` nearest other items by cosine similarity, given ``item_idx`` and a unit vector."""
    snapshot = Snapshot(unit_vectors)
    if snapshot.count:
        neighbors = DirectionIndex(snapshot.rows, snapshot.count).neighbors(k)
    else:
        neighbors = VectorIndex(snapshot.rows, 0).top_k(snapshot.rows, None, k)
    return neighbors.select("query", "rank", "candidate", "score").toDF(
        "item_idx", "neighbor_rank", "neighbor_idx", "similarity"
    )


def build_rating_profiles(
    interactions: DataFrame, items: DataFrame, n_factors: int
) -> DataFrame:
    """Sum each user's item vectors weighted by their finite ratings. Users with no such rows are omitted."""
    entries = interactions.filter(is_finite()).select(
        *PAIR_KEY, F.col("rating").alias("value")
    )
    return sparse.multiply(
        entries, items.toDF("item_idx", "vector"), "item_idx", "user_idx", n_factors
    )


def factor_count(vectors: DataFrame) -> int:
    """Return the length of the ``factors`` array, or 0 if the DataFrame is empty."""
    first_row = vectors.select(F.size("factors")).first()
    return first_row[0] if first_row else 0


def fold_in(interactions: DataFrame, items: DataFrame, k: int = TOP_K) -> DataFrame:
    """Recommend items to users without a vector by projecting their ratings onto the item vectors."""
    profiles = materialize(
        build_rating_profiles(interactions, items, factor_count(items))
    )
    return (
        VectorIndex(items)
        .top_k(profiles, interactions.select(PAIR_KEY), k)
        .toDF(*RECOMMENDATION_COLUMNS)
    )


def rerank(
    model: FactorModel, recommendations: DataFrame, seen: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Rescore the candidates from all runs and return each user's top ``k`` unseen items."""
    candidates = recommendations.groupBy(PAIR_KEY).agg(
        F.count_distinct("run_id").alias("n_runs")
    )
    reranked = top_k_per_user(score_pairs(model, exclude_seen(candidates, seen)), k)
    return reranked.select(*RECOMMENDATION_COLUMNS, "n_runs")


def explain(
    recommendations: DataFrame, history: DataFrame, item_unit_vectors: DataFrame
) -> DataFrame:
    """For each recommended pair, find the most similar other item in the user's history, if any."""
    pairs = recommendations.select(PAIR_KEY).distinct()
    matches = find_best_matches(pairs, history.select(PAIR_KEY), item_unit_vectors)
    return pairs.join(
        matches.toDF(*PAIR_KEY, "because_item_idx", "similarity"), PAIR_KEY, "left"
    )
