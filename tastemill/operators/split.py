"""Train/test splits. Each is deterministic given the input rows, so every job derives the same split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.core.groups import join_lookup, count_by, first_per_group
from tastemill.core.ordered import exact_percentiles, add_row_number, running_sums
from tastemill.core.parallel import run_parallel
from tastemill.core.scratch import Snapshot
from tastemill.functions.ratings import has_ids
from tastemill.functions.times import LATEST_MS, EPOCH_SECONDS_THRESHOLD
from tastemill.operators.prepare import dedup_keep_first
from tastemill.schemas import PAIR_KEY


def history_order(*tiebreakers: str) -> list[Column]:
    """Return sort columns for timestamp (nulls last), then ``tiebreakers`` (file order by default)."""
    return [
        F.isnull("timestamp_ms"),
        F.col("timestamp_ms"),
        *map(F.col, tiebreakers or ["seq"]),
    ]


def reverse_history_order() -> list[Column]:
    """Return the reverse of ``history_order``, with null timestamps first."""
    return [column.desc() for column in history_order()]


def holdout_last(interactions: DataFrame) -> DataFrame:
    """Return each user's last interaction."""
    return first_per_group(interactions, ["user_idx"], reverse_history_order())


def train_split(interactions: DataFrame) -> DataFrame:
    """Drop each user's last interaction. Joining on ``seq`` avoids skew from long histories."""
    return interactions.join(
        holdout_last(interactions).select("seq"), "seq", "left_anti"
    )


def with_train_flag(interactions: DataFrame) -> DataFrame:
    """Add ``is_train``, which is false for each user's last row. No-op if the column already exists."""
    if "is_train" in interactions.columns:
        return interactions
    held_out = holdout_last(interactions).select("seq", F.lit(False).alias("is_train"))
    return interactions.join(held_out, "seq", "left").fillna({"is_train": True})


def with_history_position(interactions: DataFrame, stored: bool = False) -> DataFrame:
    """Add ``history_pos``, the row's 1-based position in the user's history."""
    return add_row_number(
        interactions, ["user_idx"], history_order(), "history_pos", stored=stored
    )


def leave_last_out(interactions: DataFrame, stored: bool = False) -> DataFrame:
    """Add ``history_pos`` and ``split_name`` (``test`` for a user's last row, otherwise ``train``)."""
    history_lengths = count_by(interactions, "user_idx")
    is_last = F.col("history_pos") == F.col("n")
    return (
        join_lookup(
            with_history_position(interactions, stored), history_lengths, "user_idx"
        )
        .withColumn("split_name", F.when(is_last, "test").otherwise("train"))
        .select(*interactions.columns, "history_pos", "split_name")
    )


def split_by_time(interactions: DataFrame, train_percent: int = 90) -> DataFrame:
    """Split the log at the ``train_percent`` percentile of its non-null timestamps.

    ``split_name`` is ``train`` up to and including the cutoff and ``undated`` for null timestamps. Later
    rows are ``test`` if both the user and the item appear in the train set, and ``cold`` otherwise.
    """
    [cutoff] = exact_percentiles(interactions, "timestamp_ms", [train_percent])
    cutoff_ms = F.lit(cutoff).cast("long")
    is_after_cutoff = F.coalesce(F.col("timestamp_ms") > cutoff_ms, F.lit(False))
    train = interactions.filter(F.col("timestamp_ms") <= cutoff_ms)
    held_out = interactions.filter(is_after_cutoff)
    for key in PAIR_KEY:
        held_out = join_lookup(
            held_out, count_by(train, key, name=f"{key}_rows"), key, "left"
        )
    is_warm = F.col("user_idx_rows").isNotNull() & F.col("item_idx_rows").isNotNull()
    holdout_label = F.when(is_warm, "test").otherwise("cold")
    non_holdout_label = F.when(F.isnull("timestamp_ms"), "undated").otherwise("train")
    return (
        interactions.filter(~is_after_cutoff)
        .withColumn("split_name", non_holdout_label)
        .unionByName(
            held_out.select(*interactions.columns, holdout_label.alias("split_name"))
        )
        .withColumn("cutoff_ms", cutoff_ms)
    )


def audit_leakage(interactions: DataFrame) -> DataFrame:
    """For each held-out row, count later train rows overall, and later and earlier ones for its item.

    Train and held-out rows are sorted together by time, so a running count replaces a range join.
    """
    is_dated_train = (F.col("is_train") & F.col("timestamp_ms").isNotNull()).cast(
        "long"
    )
    flagged = Snapshot(
        with_train_flag(interactions.drop("rating")), dated=F.sum(is_dated_train)
    )
    time_order = ["timestamp_ms", ~F.col("is_train"), "seq"]

    def count_earlier_train_rows(keys: list[str], output_col: str) -> DataFrame:
        running_counts = running_sums(
            flagged.rows, keys, time_order, {output_col: is_dated_train}, stored=True
        )
        return running_counts.filter(~F.col("is_train"))

    overall, per_item = run_parallel(
        interactions.sparkSession,
        lambda: count_earlier_train_rows([], "earlier").select("user_idx", "earlier"),
        lambda: count_earlier_train_rows(["item_idx"], "earlier_item_rows"),
    )
    item_totals = flagged.rows.groupBy("item_idx").agg(
        F.sum(is_dated_train).alias("item_rows")
    )
    counts = {
        "later_train_rows": F.lit(flagged.measures["dated"]) - F.col("earlier"),
        "later_item_rows": F.col("item_rows") - F.col("earlier_item_rows"),
        "earlier_item_rows": F.col("earlier_item_rows"),
    }
    has_timestamp = F.col("timestamp_ms").isNotNull()
    return (
        join_lookup(per_item, item_totals, "item_idx")
        .join(overall, "user_idx")
        .select(
            *PAIR_KEY,
            *(
                F.when(has_timestamp, count).alias(name)
                for name, count in counts.items()
            ),
        )
    )


def audit_timestamps(interactions: DataFrame) -> DataFrame:
    """Count rows, distinct users and held-out rows per timestamp quality category.

    The split does not validate timestamps. Nulls sort last and are held out, while zero or
    epoch-second values almost always end up in train, even for the user's true last interaction.
    """
    timestamp = F.col("timestamp_ms")
    category = (
        F.when(timestamp.isNull(), "missing")
        .when(timestamp <= 0, "not_positive")
        .when(timestamp < EPOCH_SECONDS_THRESHOLD, "in_seconds")
        .when(timestamp > LATEST_MS, "beyond_calendar")
        .otherwise("plausible")
    )
    return (
        with_train_flag(interactions)
        .groupBy(category.alias("time_kind"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("user_idx").alias("n_users"),
            F.count_if(~F.col("is_train")).alias("n_held_out"),
        )
    )


def compute_split_changes(ratings: DataFrame, new_batch: DataFrame) -> DataFrame:
    """Return the users who gain interactions from ``new_batch`` and whether their held-out item changes."""
    is_new = F.col("is_new")
    combined = ratings.withColumn("is_new", F.lit(False)).unionByName(
        new_batch.withColumn("is_new", F.lit(True))
    )
    deduped = dedup_keep_first(combined.filter(has_ids()), order=["is_new", "seq"])
    sort_key = F.struct(*history_order("is_new", "seq"))
    users = deduped.groupBy("user_id").agg(
        F.count_if(~is_new).alias("n_before"),
        F.count("*").alias("n_after"),
        F.max_by("parent_asin", F.when(~is_new, sort_key)).alias("old_test_item"),
        F.max_by("parent_asin", sort_key).alias("new_test_item"),
    )
    status = (
        F.when(F.col("n_before") == 0, "new_user")
        .when(F.col("old_test_item") != F.col("new_test_item"), "test_changed")
        .otherwise("train_grew")
    )
    return users.filter(F.col("n_after") > F.col("n_before")).withColumn(
        "status", status
    )
