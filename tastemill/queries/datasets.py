"""Queries that prepare, split, incrementally load and version training datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.core.scratch import new_scratch_path
from tastemill.operators import matrix, prepare, split
from tastemill.plans import prepare as jobs
from tastemill.plans.deliveries import CurrentRatings, InteractionStore, MonthlyLog
from tastemill.plans.versioning import ArtifactStore
from tastemill.schemas import PAIR_KEY, RAW_PAIR_KEY
from tastemill.sources.formats import sink_parquet
from tastemill.sources.rating_logs import sink_ratings_csv
from tastemill.sources.tables import table, table_path

TRACKED_TABLES = (
    "ratings",
    "interactions",
    "user_factors",
    "item_factors",
    "singular_values",
)


def prepare_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the rating log's gzip CSV export into an interactions table with integer IDs."""
    output_dir = new_scratch_path(spark, "prepared")
    sink_ratings_csv(table(spark, data_dir, "ratings"), f"{output_dir}/export")
    return jobs.prepare_interactions(spark, f"{output_dir}/export", output_dir)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ratings by user-item pair, keeping the first row in file order."""
    return prepare.first_ratings(table(spark, data_dir, "ratings"))


def build_id_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the mappings from integer indices to raw user and item IDs."""
    ratings_path = table_path(data_dir, "ratings")
    return jobs.build_dictionaries(
        spark, ratings_path, new_scratch_path(spark, "dictionaries")
    )


def five_core_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the rating log until every user and item has at least five interactions."""
    return jobs.filter_core(
        spark, table_path(data_dir, "ratings"), new_scratch_path(spark, "five-core")
    )


def sample_user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a deterministic 10% sample of users with their complete histories."""
    sample_df = prepare.sample_users(table(spark, data_dir, "ratings"))
    return sink_parquet(sample_df, new_scratch_path(spark, "user-sample"))


def holdout_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test set: each user's last interaction."""
    return split.holdout_last(table(spark, data_dir, "interactions"))


def train_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set: all interactions except each user's last."""
    return split.train_split(table(spark, data_dir, "interactions"))


def split_leave_last_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each user's interactions chronologically, hold out the last, and save the train/test split."""
    interactions_path = table_path(data_dir, "interactions")
    return jobs.split_last(
        spark, interactions_path, new_scratch_path(spark, "split")
    ).drop("seq")


def split_by_time_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split interactions at a global time cutoff to prevent temporal leakage."""
    interactions_path = table_path(data_dir, "interactions")
    split_df = jobs.split_by_time(
        spark, interactions_path, new_scratch_path(spark, "time-split")
    )
    return split_df.select(*PAIR_KEY, "split_name", "cutoff_ms")


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure temporal leakage by counting the training rows later than each held-out row."""
    return split.audit_leakage(table(spark, data_dir, "interactions"))


def split_time_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and implausible timestamps and the held-out rows they affect."""
    return split.audit_timestamps(table(spark, data_dir, "interactions"))


def train_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse training matrix, one row per user."""
    interactions_df = table(spark, data_dir, "interactions")
    users_df = interactions_df.select("user_idx").distinct()
    return matrix.matrix_rows(split.train_split(interactions_df), users_df)


def train_matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size up the training matrix, and count the users and items that it never sees."""
    return matrix.matrix_stats(table(spark, data_dir, "interactions"))


def append_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a batch into the interactions table, preserving the indices that models rely on."""
    store = InteractionStore(spark, new_scratch_path(spark, "interaction-store"))
    store.merge(table(spark, data_dir, "ratings"))
    latest_version = store.merge(table(spark, data_dir, "new_ratings"))
    is_new = (F.col("delivery") == latest_version).alias("is_new")
    return store.table.read().select(
        *RAW_PAIR_KEY, *PAIR_KEY, "rating", "timestamp_ms", is_new
    )


def upsert_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a batch containing stale and duplicate rows into the current ratings table."""
    current_ratings = CurrentRatings(spark, new_scratch_path(spark, "current-ratings"))
    current_ratings.upsert(table(spark, data_dir, "ratings"))
    latest_version = current_ratings.upsert(table(spark, data_dir, "new_ratings"))
    return current_ratings.compared_with(latest_version)


def backfill_late_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late-arriving rows into a month-partitioned log, writing only to affected partitions."""
    log = MonthlyLog(spark, new_scratch_path(spark, "monthly-log"))
    log.add(table(spark, data_dir, "ratings"))
    added_counts_df = log.add(table(spark, data_dir, "new_ratings"))
    return log.summary(added_counts_df)


def diff_dataset_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who gain interactions from a new batch, and whether their test item changes."""
    return split.compute_split_changes(
        table(spark, data_dir, "ratings"), table(spark, data_dir, "new_ratings")
    )


def version_tracked_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version the data and model tables before and after a new batch, storing only changed tables."""
    store = ArtifactStore(spark, new_scratch_path(spark, "artifacts"))
    tables = {name: table(spark, data_dir, name) for name in TRACKED_TABLES}
    store.commit(tables)
    all_ratings_df = tables["ratings"].unionByName(
        table(spark, data_dir, "new_ratings")
    )
    latest_version = store.commit(tables | {"ratings": all_ratings_df})
    store.restore("ratings", latest_version)
    return store.history()
