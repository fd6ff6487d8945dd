"""Recommendations based on a global item popularity ranking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.core.groups import join_lookup, count_by, spread, top_k, union_all
from tastemill.core.ordered import add_row_number
from tastemill.core.scratch import materialize
from tastemill.functions.ranking import collect_sorted_list
from tastemill.operators.lists import get_top_k_entries, exclude_seen, truncate_lists
from tastemill.operators.split import with_train_flag
from tastemill.schemas import PAIR_KEY, TOP_K

RANKS_PER_PAGE = 4_096


def rank_items(popularity: DataFrame) -> DataFrame:
    """Add each item's rank as ``place``, ordered by ``popularity`` descending, then index ascending."""
    return materialize(
        add_row_number(popularity, [], [-F.col("popularity"), "item_idx"], "place")
    )


def top_k_unseen(
    users: DataFrame, ranking: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """Return each user's ``k`` highest-ranked items not in ``seen``, numbered in ``rec_rank``.

    A user with n seen items only needs the top n + k ranks, so the candidate count equals seen pairs
    plus output rows. Long rank sequences are generated in pages.
    """
    seen_ranks = join_lookup(seen.select(PAIR_KEY), ranking, "item_idx").select(
        "user_idx", "place"
    )
    max_ranks = (
        union_all([users.select("user_idx"), seen_ranks])
        .groupBy("user_idx")
        .agg((F.count("place") + k).alias("depth"))
    )
    pages = max_ranks.withColumn(
        "page", F.explode(F.sequence(F.lit(1), "depth", F.lit(RANKS_PER_PAGE)))
    )
    page_ranks = F.sequence(
        "page", F.least(F.col("page") + RANKS_PER_PAGE - 1, F.col("depth"))
    )
    candidates = spread(pages, "user_idx", "page").select(
        "user_idx", F.explode(page_ranks).alias("place")
    )
    unseen_ranks = candidates.join(seen_ranks, ["user_idx", "place"], "left_anti")
    return join_lookup(
        top_k(unseen_ranks, ["user_idx"], ["place"], k, "rec_rank"), ranking, "place"
    )


def popularity_recommender(interactions: DataFrame, k: int = TOP_K) -> DataFrame:
    """Recommend each user's most popular unseen items. Only train rows count as seen or toward popularity."""
    flagged = with_train_flag(interactions)
    ranking = rank_items(
        flagged.groupBy("item_idx").agg(F.count_if("is_train").alias("popularity"))
    )
    recommendations = top_k_unseen(interactions, ranking, flagged.filter("is_train"), k)
    return recommendations.select(*PAIR_KEY, "rec_rank", "popularity")


def build_serving_lists(
    recommendations: DataFrame, interactions: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Build one list per user from a run, excluding rated items and backfilling with popular ones."""
    deduped = recommendations.groupBy(PAIR_KEY).agg(F.min("rec_rank").alias("rec_rank"))
    model_recs = materialize(
        get_top_k_entries(exclude_seen(deduped, interactions), k, by=())
    )
    users = (
        recommendations.select("user_idx")
        .union(interactions.select("user_idx"))
        .distinct()
    )
    ranking = rank_items(count_by(interactions, "item_idx", name="popularity"))
    excluded_pairs = interactions.select(PAIR_KEY).union(model_recs.select(PAIR_KEY))
    fallback_recs = top_k_unseen(users, ranking, excluded_pairs, k).select(
        *PAIR_KEY, (F.col("rec_rank") + k).alias("position")
    )
    items = F.array_compact(collect_sorted_list("item_idx", "position")).alias(
        "item_idxs"
    )
    per_user = union_all([model_recs, fallback_recs, users]).groupBy("user_idx")
    return truncate_lists(
        per_user.agg(items, F.count_if(F.col("position") <= k).alias("n_from_model")), k
    )
