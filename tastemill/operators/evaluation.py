"""Ranking metrics against one held-out item per user.

``compute_hit_positions`` does the joins; everything else aggregates its result. Users without
recommendations or without a held-out row aren't evaluated and are excluded from the denominator.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.core.groups import join_lookup, count_by
from tastemill.functions.ranking import discounted_gain, score_key
from tastemill.operators.lists import RUN_KEY, pair_runs, collect_ranked_lists
from tastemill.operators.split import holdout_last
from tastemill.schemas import NUM_FACTORS, PAIR_KEY, TOP_K

# Bucket labels for training row counts, keyed by inclusive lower bound.
COUNT_BUCKETS = {0: "0", 1: "1-4", 5: "5-19", 20: "20+"}


def filter_evaluable_users(test: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Return the held-out rows of users who have recommendations."""
    return test.join(
        recommendations.select("user_idx").distinct(), "user_idx", "left_semi"
    )


def with_hit_position(test: DataFrame, ranked_lists: DataFrame) -> DataFrame:
    """Join held-out rows to their users' ranked lists and add the item's first ``hit_position``."""
    position = F.nullif(F.array_position("item_idxs", F.col("item_idx")), F.lit(0))
    return (
        ranked_lists.join(test, "user_idx")
        .withColumn("hit_position", position)
        .drop("item_idxs")
    )


def compute_hit_positions(
    test: DataFrame,
    recommendations: DataFrame,
    k: int = TOP_K,
    by: Sequence[str] = RUN_KEY,
) -> DataFrame:
    """Compute ``hit``, ``hit_position`` and ``gain`` at cutoff ``k`` for each run and user."""
    position = F.col("hit_position")
    hits = with_hit_position(test, collect_ranked_lists(recommendations, k, by))
    return hits.withColumns(
        {"hit": position.isNotNull(), "gain": discounted_gain(position)}
    )


def hit_rate_at_k(k: int = TOP_K) -> Column:
    """Return the hit rate aggregate: the fraction of users whose held-out item was recommended."""
    return F.avg(F.col("hit").cast("int")).alias(f"hit_rate_at_{k}")


def precision_at_k(k: int = TOP_K) -> Column:
    """Return the precision aggregate, dividing by ``k`` even for shorter lists."""
    return (hit_rate_at_k(k) / k).alias(f"precision_at_{k}")


def recall_at_k(k: int = TOP_K) -> Column:
    """Return the recall aggregate, which equals the hit rate with one relevant item per user."""
    return hit_rate_at_k(k).alias(f"recall_at_{k}")


def ndcg_at_k(k: int = TOP_K) -> Column:
    """Return the NDCG aggregate, which is the mean discounted gain because the ideal DCG is 1."""
    return F.avg("gain").alias(f"ndcg_at_{k}")


def quality(k: int = TOP_K) -> list[Column]:
    """Return the aggregates that most comparisons use: users evaluated, hit rate and NDCG."""
    return [F.count("hit").alias("users_evaluated"), hit_rate_at_k(k), ndcg_at_k(k)]


def compute_list_quality(
    targets: DataFrame, recommendations: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Compute one run's ``quality`` row over all targets. Users without recommendations count as misses."""
    hits = compute_hit_positions(targets.select(PAIR_KEY), recommendations, k, by=())
    all_users = targets.select("user_idx").join(hits, "user_idx", "left")
    return all_users.fillna({"hit": False, "gain": 0.0}).agg(*quality(k))


def compute_ranking_metrics(
    test: DataFrame,
    recommendations: DataFrame,
    k: int = TOP_K,
    by: Sequence[str] = RUN_KEY,
) -> DataFrame:
    """Compute precision, recall, hit rate and NDCG for each run with at least one evaluated user."""
    metrics = [
        metric(k) for metric in (precision_at_k, recall_at_k, hit_rate_at_k, ndcg_at_k)
    ]
    hits = compute_hit_positions(test, recommendations, k, by)
    return (
        hits.groupBy(*by)
        .agg(F.count("*").alias("users_evaluated"), *metrics)
        .where("users_evaluated > 0")
    )


def build_evaluation_report(
    test: DataFrame, recommendations: DataFrame, runs: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return the ranking metrics, labelled with each run's model name and factor count."""
    labels = ["run_id", "model_name", "factors"]
    metrics = compute_ranking_metrics(test, recommendations, k)
    return metrics.join(runs.select(labels), "run_id", "left").select(
        *labels, *metrics.columns[1:]
    )


def build_single_run_report(
    test: DataFrame,
    recommendations: DataFrame,
    k: int = TOP_K,
    model_name: str = "SVD",
    factors: int = NUM_FACTORS,
) -> DataFrame:
    """Return one model's ranking metrics, labelled with ``model_name`` and ``factors``."""
    labels = [
        F.lit(model_name).alias("model_name"),
        F.lit(factors).cast("long").alias("factors"),
    ]
    by = [name for name in RUN_KEY if name in recommendations.columns]
    return compute_ranking_metrics(test, recommendations, k, by).select(*labels, "*")


def leaderboard(
    test: DataFrame, recommendations: DataFrame, runs: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Rank the registered runs by NDCG and compare each with the baseline (the lowest ``run_id``)."""
    ndcg = F.col(f"ndcg_at_{k}")
    metrics = (
        compute_hit_positions(test, recommendations, k)
        .groupBy("run_id")
        .agg(*quality(k))
    )
    run_metrics = runs.select("run_id", "run_name").join(metrics, "run_id", "left")
    # Both windows are unpartitioned, but process only one row per registered run.
    baseline = F.first(ndcg).over(Window.orderBy("run_id"))
    rank = F.rank().over(Window.orderBy(score_key(f"ndcg_at_{k}").desc())).cast("long")
    return run_metrics.fillna({"users_evaluated": 0}).withColumns(
        {"ndcg_change": ndcg - baseline, "place": F.when(ndcg.isNotNull(), rank)}
    )


def compute_metrics_by_cutoff(
    test: DataFrame, recommendations: DataFrame, cutoffs: Sequence[int] = (1, 5, 10, 20)
) -> DataFrame:
    """Compute each run's metrics at several cutoffs from a single histogram of hit positions."""
    k, n = F.col("k"), F.col("n")
    position = F.when(F.col("hit_position") <= k, F.col("hit_position"))

    def weighted_mean(value: Column) -> Column:
        return F.sum(n * F.coalesce(value, F.lit(0.0))) / F.sum(n)

    hit_rate = weighted_mean(position.isNotNull().cast("double"))
    return (
        count_by(
            compute_hit_positions(test, recommendations, max(cutoffs)),
            "run_id",
            "hit_position",
        )
        .withColumn("k", F.explode(F.lit(list(cutoffs)).cast("array<long>")))
        .groupBy("run_id", "k")
        .agg(
            F.sum(n).alias("users_evaluated"),
            hit_rate.alias("hit_rate"),
            (hit_rate / k).alias("precision_at_k"),
            weighted_mean(discounted_gain(position)).alias("ndcg"),
            weighted_mean(1 / position).alias("mrr"),
        )
    )


def compute_metrics_by_segment(
    interactions: DataFrame, recommendations: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Compute each run's metrics, bucketed by the training row counts of the user and the held-out item."""
    test = holdout_last(interactions).select(PAIR_KEY)
    signed_counts = interactions.select(*PAIR_KEY, F.lit(1).alias("n")).union(
        test.withColumn("n", F.lit(-1))
    )
    dimensions = {"user_history": "user_idx", "item_popularity": "item_idx"}
    for dimension, key in dimensions.items():
        labels = (
            F.when(F.sum("n") >= min_count, label)
            for min_count, label in reversed(COUNT_BUCKETS.items())
        )
        test = join_lookup(
            test,
            signed_counts.groupBy(key).agg(F.coalesce(*labels).alias(dimension)),
            key,
        )
    return (
        compute_hit_positions(test, recommendations, k)
        .unpivot(["run_id", "hit", "gain"], list(dimensions), "dimension", "band")
        .groupBy("run_id", "dimension", "band")
        .agg(*quality(k))
    )


def compare_run_pairs(
    test: DataFrame, recommendations: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Compute the mean gain difference and its standard error for each pair of runs, over shared users."""
    gain_a, gain_b = F.col("a"), F.col("b")
    return (
        pair_runs(compute_hit_positions(test, recommendations, k), "gain")
        .groupBy("run_a", "run_b")
        .agg(
            F.count("*").alias("n_users"),
            F.count_if((gain_a > 0) & (gain_b == 0)).alias("only_a_hits"),
            F.count_if((gain_b > 0) & (gain_a == 0)).alias("only_b_hits"),
            F.avg(gain_b - gain_a).alias("mean_difference"),
            (F.stddev_samp(gain_b - gain_a) / F.sqrt(F.count("*"))).alias(
                "standard_error"
            ),
        )
    )


def compute_bootstrap_intervals(
    test: DataFrame,
    recommendations: DataFrame,
    k: int = TOP_K,
    resamples: int = 1_000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute percentile bootstrap confidence intervals for each run's hit rate and NDCG.

    Users differ only in their hit position. Resampling them with replacement is therefore a
    multinomial draw over at most ``k + 1`` counts, regardless of the number of users.
    """
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def resample(histogram: pd.DataFrame) -> pd.DataFrame:
        histogram = histogram.sort_values("gain")
        run_id = histogram["run_id"].iloc[0]
        n_users = histogram["n"].sum()
        probabilities = histogram["n"].to_numpy() / n_users
        gains = histogram["gain"].to_numpy()
        samples = (
            np.random.default_rng(seed).multinomial(n_users, probabilities, resamples)
            / n_users
        )
        metrics = {f"hit_rate_at_{k}": np.sign(gains), f"ndcg_at_{k}": gains}
        return pd.DataFrame(
            (
                run_id,
                name,
                n_users,
                probabilities @ values,
                *np.quantile(samples @ values, quantiles),
            )
            for name, values in metrics.items()
        )

    schema = (
        "run_id long, metric string, users_evaluated long, "
        "estimate double, lower_bound double, upper_bound double"
    )
    histograms = count_by(
        compute_hit_positions(test, recommendations, k), "run_id", "gain"
    )
    return histograms.groupBy("run_id").applyInPandas(resample, schema)
