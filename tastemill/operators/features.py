"""User and item history features for downstream models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.core.groups import join_lookup, count_by, top_k
from tastemill.core.ordered import add_row_number, previous_values, running_sums
from tastemill.core.parallel import map_parallel
from tastemill.core.scratch import materialize
from tastemill.functions.ranking import collect_sorted_list
from tastemill.functions.ratings import MAX_STARS, MIN_STARS, valid_or_null
from tastemill.operators.split import reverse_history_order, train_split
from tastemill.schemas import KIND_BY_COLUMN, PAIR_KEY


def compute_time_gaps(df: DataFrame, user_col: str, stored: bool = False) -> DataFrame:
    """Compute ``gap_ms`` between each user's consecutive timestamped rows, with the later row's ``seq``."""
    timestamp = F.col("timestamp_ms")
    timestamped = df.select(user_col, timestamp, "seq").dropna()
    lagged = previous_values(
        timestamped, [user_col], [timestamp, "seq"], {"before": timestamp}, stored
    )
    return lagged.select(
        user_col, "seq", F.try_subtract(timestamp, F.col("before")).alias("gap_ms")
    ).dropna()


def _compute_median_gaps(train: DataFrame) -> DataFrame:
    """Compute exact median gaps from row numbers, since the built-in aggregate holds a whole group in memory."""
    gaps = materialize(compute_time_gaps(train, "user_idx", stored=True))
    ranked = add_row_number(gaps, ["user_idx"], ["gap_ms", "seq"], "place", stored=True)
    is_middle = (2 * F.col("place") - F.col("n")).between(0, 2)
    middle_rows = join_lookup(ranked, count_by(gaps, "user_idx"), "user_idx").filter(
        is_middle
    )
    return middle_rows.groupBy("user_idx").agg(F.avg("gap_ms").alias("median_gap_ms"))


def _summarize_histories(
    train: DataFrame, key: str, other_key: str, *extra_aggs: Column
) -> DataFrame:
    """Aggregate row count, mean rating and time range per ``key``. ``n`` is the row count per ``other_key``."""
    return (
        join_lookup(train, count_by(train, other_key), other_key)
        .groupBy(key)
        .agg(
            F.count("*").alias("n_train"),
            F.avg(valid_or_null()).alias("mean_rating"),
            F.min("timestamp_ms").alias("first_ms"),
            F.max("timestamp_ms").alias("last_ms"),
            *extra_aggs,
        )
    )


def build_user_history_features(
    interactions: DataFrame, n_recent: int = 5
) -> DataFrame:
    """Build each user's count, rating, timing, item popularity and recent item features from training rows."""
    train = materialize(train_split(interactions))
    summary = _summarize_histories(
        train,
        "user_idx",
        "item_idx",
        F.stddev_pop(valid_or_null()).alias("rating_stddev"),
        F.avg("n").alias("mean_item_popularity"),
    )
    recent_items = (
        top_k(train, ["user_idx"], reverse_history_order(), n_recent, "age")
        .groupBy("user_idx")
        .agg(collect_sorted_list("item_idx", "age").alias("recent_items"))
    )
    users = interactions.select("user_idx").distinct()
    for features in (summary, _compute_median_gaps(train), recent_items):
        users = users.join(features, "user_idx", "left")
    return users.fillna({"n_train": 0}).select(
        "user_idx",
        "n_train",
        "mean_rating",
        "rating_stddev",
        "first_ms",
        "last_ms",
        "median_gap_ms",
        "mean_item_popularity",
        F.coalesce("recent_items", F.array()).alias("recent_items"),
    )


def build_item_history_features(interactions: DataFrame) -> DataFrame:
    """Build each item's count, rating distribution, time range and user activity features from training rows."""
    stars = range(MIN_STARS, MAX_STARS + 1)
    summary = _summarize_histories(
        train_split(interactions),
        "item_idx",
        "user_idx",
        F.array(*(F.count_if(F.floor(valid_or_null()) == s) for s in stars)).alias(
            "star_counts"
        ),
        F.avg("n").alias("mean_user_activity"),
    )
    items = interactions.select("item_idx").distinct().join(summary, "item_idx", "left")
    return items.fillna({"n_train": 0}).select(
        "item_idx",
        "n_train",
        "mean_rating",
        F.coalesce("star_counts", F.array_repeat(F.lit(0), len(stars))).alias(
            "star_counts"
        ),
        "first_ms",
        "last_ms",
        "mean_user_activity",
    )


def build_point_in_time_features(interactions: DataFrame) -> DataFrame:
    """Compute each row's user and item statistics over valid ratings with strictly earlier timestamps."""
    has_timestamp = F.col("timestamp_ms").isNotNull()
    timestamped = interactions.filter(has_timestamp)

    def compute_prior_stats(key: str) -> DataFrame:
        totals_by_timestamp = timestamped.groupBy(key, "timestamp_ms").agg(
            F.count(valid_or_null()).alias("n"),
            F.zeroifnull(F.sum(valid_or_null())).alias("stars"),
        )
        sums = {"n_so_far": F.col("n"), "stars_so_far": F.col("stars")}
        n_prior = F.col("n_so_far") - F.col("n")
        return running_sums(totals_by_timestamp, [key], ["timestamp_ms"], sums).select(
            key,
            "timestamp_ms",
            n_prior.alias(f"{KIND_BY_COLUMN[key]}_prior_n"),
            F.try_divide(F.col("stars_so_far") - F.col("stars"), n_prior).alias(
                f"{KIND_BY_COLUMN[key]}_prior_mean"
            ),
        )

    features = timestamped.select(*PAIR_KEY, "timestamp_ms")
    for key, prior_stats in zip(
        PAIR_KEY, map_parallel(timestamped.sparkSession, compute_prior_stats, PAIR_KEY)
    ):
        features = join_lookup(features, prior_stats, [key, "timestamp_ms"])
    without_timestamp = interactions.filter(~has_timestamp).select(PAIR_KEY)
    return without_timestamp.unionByName(
        features.drop("timestamp_ms"), allowMissingColumns=True
    )
