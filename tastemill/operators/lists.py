"""Build, fuse, audit and summarize ranked recommendation lists.

``by`` lists the columns that identify a run; pass an empty sequence for a single run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.core.groups import join_lookup, count_by, top_k, union_all
from tastemill.functions.ranking import score_desc_order, collect_sorted_list
from tastemill.functions.ratings import is_finite
from tastemill.functions.vectors import squared_norm, vector_sum
from tastemill.operators.split import train_split
from tastemill.schemas import PAIR_KEY, TOP_K

RUN_KEY = ("run_id",)

# Standard rank constant for reciprocal rank fusion (Cormack, Clarke and Buettcher, 2009).
RRF_RANK_CONSTANT = 60


def exclude_seen(scores: DataFrame, seen: DataFrame) -> DataFrame:
    """Drop user-item pairs that appear in ``seen``."""
    return scores.join(seen.select(PAIR_KEY), PAIR_KEY, "left_anti").select(
        scores.columns
    )


def top_k_per_user(
    scores: DataFrame, k: int = TOP_K, score_col: str = "predicted_score"
) -> DataFrame:
    """Return each user's ``k`` highest-scoring items with a 1-based ``rec_rank``."""
    other_cols = [name for name in scores.columns if name not in PAIR_KEY]
    ranked = top_k(
        scores, ["user_idx"], score_desc_order(score_col, "item_idx"), k, "rec_rank"
    )
    return ranked.select(*PAIR_KEY, "rec_rank", *other_cols)


def get_top_k_entries(
    recommendations: DataFrame, k: int = TOP_K, by: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Return the top ``k`` rows of each list. Unlike stored ranks, ``position`` has no gaps or ties."""
    entries = recommendations.select(*by, *PAIR_KEY, "rec_rank")
    return top_k(
        entries, [*by, "user_idx"], ["rec_rank", "item_idx"], k, "position"
    ).drop("rec_rank")


def collect_ranked_lists(
    recommendations: DataFrame, k: int = TOP_K, by: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Aggregate the top ``k`` items of each list into the ordered array ``item_idxs``."""
    entries = get_top_k_entries(recommendations, k, by)
    return entries.groupBy(*by, "user_idx").agg(
        collect_sorted_list("item_idx", "position").alias("item_idxs")
    )


def truncate_lists(lists: DataFrame, k: int = TOP_K) -> DataFrame:
    """Truncate each ``item_idxs`` array to its first ``k`` items."""
    return lists.withColumn("item_idxs", F.slice("item_idxs", 1, k))


def collect_lists_with_lengths(recommendations: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each top-``k`` list with its row count before truncation."""
    lengths = count_by(recommendations, "run_id", "user_idx", name="n_rows")
    return collect_ranked_lists(recommendations, k).join(
        lengths, ["run_id", "user_idx"]
    )


def blend_runs(recommendations: DataFrame, k: int = TOP_K) -> DataFrame:
    """Merge all runs into one list per user using reciprocal rank fusion."""
    rrf_scores = (
        get_top_k_entries(recommendations, k)
        .groupBy("run_id", *PAIR_KEY)
        .agg((1 / (RRF_RANK_CONSTANT + F.min("position"))).alias("vote"))
    )
    blended_scores = rrf_scores.groupBy(PAIR_KEY).agg(
        F.sum("vote").alias("blend_score"), F.count("*").alias("n_runs")
    )
    return top_k_per_user(blended_scores, k, "blend_score")


def pair_runs(per_user: DataFrame, value_col: str) -> DataFrame:
    """Return each user's ``value_col`` for every pair of runs, as ``run_a, a, run_b, b``.

    A user has one row per run, so the cost per user depends only on the small number of runs.
    """
    sorted_runs = F.sort_array(F.collect_list(F.struct("run_id", value_col)))
    runs_by_user = per_user.groupBy("user_idx").agg(sorted_runs.alias("runs"))
    exploded = runs_by_user.select("runs", F.posexplode("runs").alias("place", "first"))
    later_runs = F.slice("runs", F.col("place") + 2, F.size("runs"))
    pairs = exploded.select("first", F.explode(later_runs).alias("second"))
    return pairs.select("first.*", "second.*").toDF("run_a", "a", "run_b", "b")


def compute_run_overlap(recommendations: DataFrame, k: int = TOP_K) -> DataFrame:
    """Compute mean Jaccard similarity and top-1 agreement per pair of runs, over their common users."""
    jaccard = F.size(F.array_intersect("a", "b")) / F.size(F.array_union("a", "b"))
    return (
        pair_runs(collect_ranked_lists(recommendations, k), "item_idxs")
        .groupBy("run_a", "run_b")
        .agg(
            F.count("*").alias("n_users"),
            F.avg(jaccard).alias("mean_jaccard"),
            F.avg((F.col("a")[0] == F.col("b")[0]).cast("int")).alias(
                "same_first_share"
            ),
        )
    )


def compute_list_diversity(
    recommendations: DataFrame, unit_vectors: DataFrame, dim: int, k: int = TOP_K
) -> DataFrame:
    """Compute intra-list diversity as one minus the mean pairwise cosine similarity.

    ``unit_vectors`` has ``item_idx`` and a unit-length ``vector``. The pairwise cosines of n unit
    vectors sum to ``|sum of vectors|^2 - n``, so no self-join is needed.
    """
    items = get_top_k_entries(recommendations, k).select("run_id", *PAIR_KEY).distinct()
    sums = (
        join_lookup(items, unit_vectors, "item_idx", "left")
        .groupBy("run_id", "user_idx")
        .agg(
            F.count("vector").alias("n_items"), vector_sum("vector", dim).alias("total")
        )
    )
    n = F.col("n_items")
    diversity = F.greatest(
        1 - (squared_norm(F.col("total")) - n) / (n * (n - 1)), F.lit(0.0)
    )
    return sums.withColumn(
        "diversity", F.when(n > 1, F.least(diversity, F.lit(2.0)))
    ).drop("total")


def compute_catalogue_exposure(
    recommendations: DataFrame, interactions: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Compute each run's catalogue coverage, mean item popularity and Gini index of exposure.

    The Gini index is summed over groups of items with equal exposure to avoid sorting the catalogue.
    """
    catalogue = count_by(interactions, "item_idx", name="popularity")
    catalogue_size = catalogue.agg(F.count("*")).scalar()
    item_exposure = count_by(
        get_top_k_entries(recommendations, k), "run_id", "item_idx", name="exposure"
    )
    exposure, n = F.col("exposure"), F.col("n")
    exposure_groups = (
        item_exposure.join(catalogue, "item_idx")
        .groupBy("run_id", "exposure")
        .agg(
            F.count("*").alias("n"),
            F.sum("popularity").cast("double").alias("popularity"),
        )
        .withColumn(
            "at_least",
            F.sum(n).over(Window.partitionBy("run_id").orderBy(exposure.desc())),
        )
        .withColumn(
            "weight", (catalogue_size - 2 * F.col("at_least") + n).cast("double")
        )
    )
    n_entries = F.sum(n * exposure)
    run_stats = exposure_groups.groupBy("run_id").agg(
        n_entries.alias("n_entries"),
        F.sum(n).alias("n_items"),
        (F.sum(exposure * F.col("popularity")) / n_entries).alias("mean_popularity"),
        (F.sum(n * exposure * F.col("weight")) / n_entries).alias("imbalance"),
    )
    return run_stats.select(
        "run_id",
        "n_entries",
        "n_items",
        (F.col("n_items") / catalogue_size).alias("coverage"),
        "mean_popularity",
        (F.col("imbalance") / catalogue_size).alias("gini"),
    )


def audit_lists(
    recommendations: DataFrame, interactions: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count data quality issues in each run's recommendations before evaluation or serving."""
    n = F.col("n")
    users, items = (
        count_by(interactions, key, name=f"known_{key}") for key in PAIR_KEY
    )
    is_unknown = F.isnull("known_user_idx") | F.isnull("known_item_idx")
    pairs = recommendations.groupBy("run_id", *PAIR_KEY).agg(
        F.count("*").alias("n"),
        F.count_if(~is_finite("predicted_score")).alias("bad_scores"),
    )
    pair_checks = join_lookup(
        join_lookup(pairs, users, "user_idx", "left"), items, "item_idx", "left"
    ).select(
        "run_id",
        n.alias("n_rows"),
        (n - 1).alias("repeated_rows"),
        F.when(is_unknown, n).alias("unknown_rows"),
        F.col("bad_scores").alias("bad_score_rows"),
    )
    seen = pairs.join(train_split(interactions), PAIR_KEY, "left_semi")

    lists = (
        count_by(recommendations, "run_id", "user_idx", "rec_rank")
        .groupBy("run_id", "user_idx")
        .agg(
            F.sum(n).alias("length"),
            (
                (F.max(n) == 1)
                & (F.min("rec_rank") == 1)
                & (F.max("rec_rank") == F.sum(n))
            ).alias("ok"),
        )
    )
    lists = join_lookup(
        lists.join(users, "user_idx", "left"),
        runs.select("run_id", "top_k"),
        "run_id",
        "left",
    )
    list_checks = lists.select(
        "run_id",
        (~F.col("ok")).cast("long").alias("bad_rank_lists"),
        (F.col("length") < F.coalesce("top_k", F.lit(TOP_K)))
        .cast("long")
        .alias("short_lists"),
        F.col("known_user_idx").isNotNull().cast("long").alias("served_users"),
    )

    checks = union_all(
        [
            runs.select("run_id"),
            seen.select("run_id", n.alias("seen_rows")),
            pair_checks,
            list_checks,
        ]
    )
    metric_cols = [
        "n_rows",
        "seen_rows",
        "repeated_rows",
        "unknown_rows",
        "bad_score_rows",
        "bad_rank_lists",
        "short_lists",
    ]
    totals = checks.groupBy("run_id").agg(
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in [*metric_cols, "served_users"]
        )
    )
    missing_users = users.agg(F.count("*")).scalar() - F.col("served_users")
    return totals.select("run_id", *metric_cols, missing_users.alias("missing_users"))
