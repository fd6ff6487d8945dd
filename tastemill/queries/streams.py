"""Queries that run the streaming jobs by replaying stored logs."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.core.scratch import new_scratch_path
from tastemill.sources.tables import table
from tastemill.streaming import activity, intake, modelling
from tastemill.streaming.replay import replay_logs


def stream_ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest an at-least-once stream with exactly-once semantics, flagging invalid values and missing IDs."""
    job = intake.IngestRatings(spark, new_scratch_path(spark, "ingest"))
    return replay_logs(job, table(spark, data_dir, "new_ratings"))


def stream_dedup_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, keeping the first rating for each user-item pair."""
    job = intake.DedupRatings(spark, new_scratch_path(spark, "dedup"))
    return replay_logs(job, table(spark, data_dir, "ratings"))


def stream_encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode incoming ratings with stable integer IDs."""
    job = intake.EncodeIds(spark, new_scratch_path(spark, "encode"))
    return replay_logs(job, table(spark, data_dir, "ratings"))


def stream_match_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incoming review to ratings for the same user-item pair within one day."""
    job = intake.MatchReviews(spark, new_scratch_path(spark, "match"))
    return replay_logs(
        job, table(spark, data_dir, "review_lines"), table(spark, data_dir, "ratings")
    )


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily volume and mean rating, counting rows more than a week late separately."""
    job = activity.DailyActivity(spark, new_scratch_path(spark, "daily"))
    return replay_logs(job, table(spark, data_dir, "ratings"))


def stream_trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the top 10 items by rating count in each four-week sliding window."""
    job = activity.TrendingItems(spark, new_scratch_path(spark, "trending"))
    return replay_logs(job, table(spark, data_dir, "ratings"))


def stream_current_item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each item's mean rating, using only the latest rating from each user."""
    job = activity.CurrentItemRatings(spark, new_scratch_path(spark, "item-ratings"))
    return replay_logs(
        job, table(spark, data_dir, "ratings"), table(spark, data_dir, "new_ratings")
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's ratings, starting a new session after a gap of more than 30 minutes."""
    job = activity.UserSessions(spark, new_scratch_path(spark, "sessions"))
    return replay_logs(job, table(spark, data_dir, "ratings"))


def stream_rolling_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a rolling train/test split: a newer interaction moves the user's previous test row to train."""
    job = modelling.RollingSplit(spark, new_scratch_path(spark, "rolling-split"))
    return replay_logs(job, table(spark, data_dir, "interactions"))


def stream_live_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously evaluate each run's hit rate and NDCG against each user's latest interaction."""
    recs = table(spark, data_dir, "recommendations")
    job = modelling.LiveEvaluation(
        spark, new_scratch_path(spark, "live-evaluation"), recs
    )
    return replay_logs(job, table(spark, data_dir, "interactions"))


def stream_refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a user's top 10 recommendations on each new rating, without retraining."""
    item_factors = table(spark, data_dir, "item_factors")
    job = modelling.RefreshRecommendations(
        spark, new_scratch_path(spark, "live-lists"), item_factors
    )
    return replay_logs(job, table(spark, data_dir, "interactions"))
