"""Profiling and data quality queries for the raw rating log."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.core.scratch import new_scratch_path
from tastemill.operators import profile, sketches, trends
from tastemill.plans import inspect
from tastemill.schemas import RAW_PAIR_KEY
from tastemill.sources.formats import sink_parquet
from tastemill.sources.rating_logs import sink_ratings_csv
from tastemill.sources.tables import table


def profile_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a gzip CSV export of the log: counts, rating distribution, activity, duplicates and timestamps."""
    path = new_scratch_path(spark, "ratings-csv")
    sink_ratings_csv(table(spark, data_dir, "ratings"), path)
    return inspect.profile_ratings(spark, path)


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, out-of-range ratings and duplicates."""
    return profile.validation_report(table(spark, data_dir, "ratings"))


def duplicate_pair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what keep-first deduplication discards for each duplicate user-item pair."""
    return profile.duplicate_pair_audit(table(spark, data_dir, "ratings"))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 10 rows in file order."""
    return profile.preview_rows(table(spark, data_dir, "ratings"))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column."""
    return profile.null_counts(table(spark, data_dir, "ratings"))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of users and items, excluding nulls."""
    counts = profile.distinct_counts(table(spark, data_dir, "ratings"), RAW_PAIR_KEY)
    return counts.toDF("n_users", "n_items")


def rating_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in the rating distribution, item distribution and share of new users."""
    return trends.compute_monthly_drift(table(spark, data_dir, "ratings"))


def popularity_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all items by distinct user count, with the cumulative share of interactions."""
    return trends.compute_long_tail(table(spark, data_dir, "ratings"))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, items and pairs per year and overall from saved sketches."""
    yearly_sketches = sketches.yearly_sketches(table(spark, data_dir, "ratings"))
    return sketches.build_distinct_profile(
        sink_parquet(yearly_sketches, new_scratch_path(spark, "yearly-sketches"))
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of user history length, item popularity and time between ratings."""
    return sketches.estimate_activity_quantiles(
        table(spark, data_dir, "ratings"), stored=True
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate heavy hitters among items and users in a single scan of the log."""
    return sketches.find_heavy_hitters(table(spark, data_dir, "ratings"))
