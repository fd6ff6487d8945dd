"""Monthly drift, long-tail analysis and sessionization of the raw rating log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.core.groups import join_lookup, count_by
from tastemill.core.ordered import running_sums
from tastemill.core.scratch import Snapshot, materialize
from tastemill.functions import times
from tastemill.functions.ratings import has_ids, is_valid
from tastemill.schemas import RAW_PAIR_KEY


def compute_monthly_drift(ratings: DataFrame) -> DataFrame:
    """Compute monthly row count, mean rating, new-user share, and rating and item distribution shifts."""
    valid_ratings = ratings.filter(
        has_ids() & is_valid() & times.is_in_timestamp_range()
    )
    valid_ratings = valid_ratings.withColumn("rating_month", times.utc_month())
    # The timestamp range spans under 100,000 months, which bounds this window and the broadcasts below.
    month_window = Window.orderBy("rating_month")
    monthly_stats = materialize(
        valid_ratings.groupBy("rating_month")
        .agg(F.count("*").alias("n_rows"), F.avg("rating").alias("mean_rating"))
        .withColumn("next_month", F.lead("rating_month").over(month_window))
        .withColumn("is_first", F.row_number().over(month_window) == 1)
    )
    user_months = valid_ratings.select("user_id", "rating_month").distinct()
    first_months = user_months.groupBy("user_id").agg(
        F.min("rating_month").alias("rating_month")
    )
    drift = monthly_stats
    for metric in (
        count_by(user_months, "rating_month", name="n_users"),
        count_by(first_months, "rating_month", name="n_new"),
        _compute_distribution_shift(
            valid_ratings, monthly_stats, F.floor("rating"), "star_shift"
        ),
        _compute_distribution_shift(
            valid_ratings, monthly_stats, F.col("parent_asin"), "item_shift"
        ),
    ):
        drift = drift.join(F.broadcast(metric), "rating_month", "left")
    return drift.select(
        "rating_month",
        "n_rows",
        "mean_rating",
        (F.coalesce("n_new", F.lit(0)) / F.col("n_users")).alias("new_user_share"),
        *(
            F.when(~F.col("is_first"), F.col(name)).alias(name)
            for name in ("star_shift", "item_shift")
        ),
    )


def _compute_distribution_shift(
    df: DataFrame, monthly_stats: DataFrame, value: Column, output_col: str
) -> DataFrame:
    """Compute the total variation distance of each month's ``value`` distribution from the previous one."""
    share = F.col("n") / F.col("n_rows")
    signed_shares = F.stack(F.lit(2), "rating_month", share, "next_month", -share)
    return (
        count_by(df, "rating_month", value.alias("value"))
        .join(F.broadcast(monthly_stats), "rating_month")
        .select("value", signed_shares.alias("rating_month", "share"))
        .groupBy("rating_month", "value")
        .agg(F.abs(F.sum("share")).alias("change"))
        .groupBy("rating_month")
        .agg(F.least(F.sum("change") / 2, F.lit(1.0)).alias(output_col))
    )


def compute_long_tail(ratings: DataFrame) -> DataFrame:
    """Rank items by descending distinct user count, with their cumulative share of user-item pairs."""
    n_users = F.col("n_users")
    pairs = ratings.filter(has_ids()).select(RAW_PAIR_KEY).distinct()
    items = Snapshot(
        count_by(pairs, "parent_asin", name="n_users"), n_pairs=F.sum(n_users)
    )
    sums = {"popularity_rank": F.lit(1), "reached": n_users}
    ranked = running_sums(items.rows, [], [-n_users, "parent_asin"], sums, stored=True)
    share = F.col("reached") / F.lit(items.measures["n_pairs"])
    return ranked.withColumn("cumulative_share", share).drop("reached")


def sessions(ratings: DataFrame, gap_ms: int = 30 * times.MINUTE_MS) -> DataFrame:
    """Sessionize each user's timestamped rows, splitting on inactivity gaps longer than ``gap_ms``.

    A time bucket of width ``gap_ms`` cannot contain such a gap, so only buckets are sorted. The number
    of buckets per user is bounded by the timestamp range, regardless of row count.
    """
    timestamp = F.col("timestamp_ms")
    bucket_key = ["user_id", "slot"]
    bucketed = ratings.withColumn("slot", times.floor_to(timestamp, gap_ms))
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_same_session = F.col("first") - F.lag("last").over(user_window) <= gap_ms
    session_starts = (
        bucketed.groupBy(bucket_key)
        .agg(F.min(timestamp).alias("first"), F.max(timestamp).alias("last"))
        .withColumn("opening", F.when(is_same_session, None).otherwise(F.col("first")))
        .select(*bucket_key, F.max("opening").over(user_window).alias("start_ms"))
    )
    return (
        join_lookup(bucketed, session_starts, bucket_key)
        .groupBy("user_id", "start_ms")
        .agg(
            F.max(timestamp).alias("end_ms"),
            F.count("*").alias("n_rows"),
            F.count_distinct("parent_asin").alias("n_items"),
        )
    )
