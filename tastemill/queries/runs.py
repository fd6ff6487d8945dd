"""Queries that evaluate, compare, blend and publish recommendations from training runs."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.core.scratch import new_scratch_path
from tastemill.models.factors import to_unit_vectors, load_singular_values
from tastemill.operators import evaluation, lists
from tastemill.operators.split import holdout_last
from tastemill.plans import evaluate
from tastemill.schemas import PAIR_KEY
from tastemill.sources.tables import table, table_path

_INPUT_TABLES = ("interactions", "recommendations", "model_runs")


def _load_test_and_recommendations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    test = holdout_last(table(spark, data_dir, "interactions")).select(PAIR_KEY)
    return test, table(spark, data_dir, "recommendations")


def evaluate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's precision, recall, hit rate and NDCG as a CSV report."""
    interactions_path, recs_path, runs_path = (
        table_path(data_dir, name) for name in _INPUT_TABLES
    )
    return evaluate.evaluate_lists(
        spark,
        interactions_path,
        recs_path,
        new_scratch_path(spark, "report"),
        runs_path,
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all registered runs by NDCG and report each run's change from the baseline."""
    runs = table(spark, data_dir, "model_runs")
    return evaluation.leaderboard(
        *_load_test_and_recommendations(spark, data_dir), runs
    )


def recommendation_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect recommendations into an ordered top-10 list per run and user."""
    return lists.collect_lists_with_lengths(table(spark, data_dir, "recommendations"))


def evaluable_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out items of users who have recommendations in at least one run."""
    return evaluation.filter_evaluable_users(
        *_load_test_and_recommendations(spark, data_dir)
    )


def held_out_hit_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the held-out item was recommended and at what position, per run and user."""
    hits = evaluation.compute_hit_positions(
        *_load_test_and_recommendations(spark, data_dir)
    )
    return hits.select("run_id", *PAIR_KEY, "hit", "hit_position", "gain")


def metrics_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's ranking metrics at several top-k cutoffs."""
    return evaluation.compute_metrics_by_cutoff(
        *_load_test_and_recommendations(spark, data_dir)
    )


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's ranking metrics by user history length and by held-out item popularity."""
    recs = table(spark, data_dir, "recommendations")
    return evaluation.compute_metrics_by_segment(
        table(spark, data_dir, "interactions"), recs
    )


def paired_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of runs on shared users, reporting the mean NDCG difference and its standard error."""
    return evaluation.compare_run_pairs(
        *_load_test_and_recommendations(spark, data_dir)
    )


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each run's hit rate and NDCG."""
    return evaluation.compute_bootstrap_intervals(
        *_load_test_and_recommendations(spark, data_dir)
    )


def coverage_and_popularity_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each run's catalogue coverage and popularity bias."""
    recs = table(spark, data_dir, "recommendations")
    return lists.compute_catalogue_exposure(
        recs, table(spark, data_dir, "interactions")
    )


def list_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure intra-list diversity in the saved model's factor space."""
    sigma = load_singular_values(spark, data_dir)
    item_vectors = to_unit_vectors(table(spark, data_dir, "item_factors"), sigma)
    return lists.compute_list_diversity(
        table(spark, data_dir, "recommendations"), item_vectors, len(sigma)
    )


def run_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap of users' recommendation lists for each pair of runs."""
    return lists.compute_run_overlap(table(spark, data_dir, "recommendations"))


def audit_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's seen items, duplicates, unknown IDs, invalid scores and ranks, and missing users."""
    interactions, recs, runs = (table(spark, data_dir, name) for name in _INPUT_TABLES)
    return lists.audit_lists(recs, interactions, runs)


def blend_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend all runs into one top-10 list per user using reciprocal rank fusion."""
    return lists.blend_runs(table(spark, data_dir, "recommendations"))


def publish_serving_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the baseline run's lists, excluding already rated items and backfilling with popular items."""
    interactions_path, recs_path, runs_path = (
        table_path(data_dir, name) for name in _INPUT_TABLES
    )
    return evaluate.publish_lists(
        spark,
        interactions_path,
        recs_path,
        new_scratch_path(spark, "serving"),
        runs_path,
    )
