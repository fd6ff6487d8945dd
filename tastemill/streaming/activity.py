"""Streaming jobs that monitor user activity."""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.core.groups import join_lookup, first_per_group, top_k, union_all
from tastemill.core.ordered import prior_maxima
from tastemill.core.scratch import materialize
from tastemill.functions.ratings import has_ids, is_valid, valid_or_null
from tastemill.functions.times import DAY_MS, MINUTE_MS, floor_to, is_in_timestamp_range
from tastemill.operators.prepare import newest_first_order
from tastemill.operators.trends import sessions
from tastemill.schemas import RATING_COLUMNS, RATINGS_SCHEMA, RAW_PAIR_KEY, TOP_K
from tastemill.streaming.job import StreamJob
from tastemill.streaming.mirrors import SnapshotLookupJob, filter_by_keys

# Maximum ranges in a pushed-down time filter. Above this limit, the closest ranges are merged.
MAX_PERIODS = 32


class DailyActivity(StreamJob):
    """Track daily row counts and mean rating for a stream that arrives in ``seq`` order.

    A row is late if its event time is more than ``lateness_ms`` behind that of an earlier row. Watermarks
    advance only between micro-batches, so each row is checked against a running maximum instead.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, lateness_ms: int = 7 * DAY_MS
    ):
        super().__init__(spark, job_dir)
        self.lateness_ms = lateness_ms
        self.late_rows = self.table("late_rows", RATINGS_SCHEMA)
        self.days = self.table(
            "days",
            "day_start_ms bigint, n_on_time bigint, n_late bigint, n_rated bigint, "
            "stars double, latest_ms bigint",
        )

    def transform(self, ratings: DataFrame) -> DataFrame:
        return ratings.filter(is_in_timestamp_range())

    def process(self, batch: DataFrame, version: int) -> None:
        event_time = F.col("timestamp_ms")
        previous_totals = self.days.read(before=version)
        [latest_ms] = previous_totals.agg(F.max("latest_ms")).first()
        rows = materialize(
            prior_maxima(batch, [], ["seq"], {"front": event_time}, stored=True)
        )
        is_late = (
            F.greatest("front", F.lit(latest_ms), event_time) - event_time
            > self.lateness_ms
        )
        on_time_rating = F.when(~is_late, valid_or_null())
        increments = {
            "n_on_time": (~is_late).cast("long"),
            "n_late": is_late.cast("long"),
            "n_rated": on_time_rating.isNotNull().cast("long"),
            "stars": on_time_rating,
        }
        deltas = rows.withColumns(
            {
                "day_start_ms": floor_to(event_time, DAY_MS),
                "latest_ms": event_time,
                **increments,
            }
        )
        totals = (
            previous_totals.unionByName(deltas.select(previous_totals.columns))
            .groupBy("day_start_ms")
            .agg(
                *(F.sum(name).alias(name) for name in increments),
                F.max("latest_ms").alias("latest_ms"),
            )
        )
        self.late_rows.commit(version, rows.filter(is_late))
        self.days.replace(version, totals)

    def result(self) -> DataFrame:
        mean_rating = F.try_divide("stars", "n_rated").alias("mean_rating")
        return self.days.read().select(
            "day_start_ms", "n_on_time", "n_late", mean_rating
        )


class TrendingItems(StreamJob):
    """Track the top-k items by rating count in each sliding window.

    Counts only increase, so only a window's previous top-k and the items updated in this batch need ranking.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        k: int = TOP_K,
        length: str = "28 days",
        slide: str = "7 days",
    ):
        super().__init__(spark, job_dir)
        self.k, self.length, self.slide = k, length, slide
        self.trends = self.table(
            "trends",
            "window_start_ms bigint, trend_rank bigint, parent_asin string, n_rows bigint",
            key=["window_start_ms", "trend_rank"],
        )

    def transform(self, ratings: DataFrame) -> DataFrame:
        event_time = F.timestamp_millis(
            F.when(is_in_timestamp_range(), F.col("timestamp_ms"))
        )
        return (
            ratings.filter(F.isnotnull("parent_asin"))
            .groupBy(F.window(event_time, self.length, self.slide), "parent_asin")
            .agg(F.count("*").alias("n_rows"))
            .select(
                F.unix_millis("window.start").alias("window_start_ms"),
                "parent_asin",
                "n_rows",
            )
        )

    def process(self, batch: DataFrame, version: int) -> None:
        previous_top_k = self.trends.read(
            before=version, matching=batch.select("window_start_ms").distinct()
        )
        candidates = (
            union_all([batch, previous_top_k])
            .groupBy("window_start_ms", "parent_asin")
            .agg(F.max("n_rows").alias("n_rows"))
        )
        order = [F.desc("n_rows"), "parent_asin"]
        self.trends.commit(
            version, top_k(candidates, ["window_start_ms"], order, self.k, "trend_rank")
        )

    def result(self) -> DataFrame:
        return self.trends.read()


class CurrentItemRatings(SnapshotLookupJob):
    """Track each item's mean rating, using the latest rating from each user.

    On timestamp ties, the stream passed later takes precedence. A superseded rating is subtracted
    from its item's totals, which use decimals to avoid accumulating rounding error.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        totals_schema = (
            "parent_asin string, n_users bigint, stars decimal(38, 18), last_ms bigint"
        )
        self.pairs = self.mirrored(
            self.table("pairs", f"{RATINGS_SCHEMA}, source int", key=RAW_PAIR_KEY),
            RAW_PAIR_KEY,
        )
        self.items = self.mirrored(
            self.table("items", totals_schema, key=["parent_asin"]), ["parent_asin"]
        )

    def arrivals(self, *streams: DataFrame) -> DataFrame:
        tagged = [
            stream.select(*RATING_COLUMNS, F.lit(i).alias("source"))
            for i, stream in enumerate(streams)
        ]
        return union_all(tagged).filter(has_ids() & is_valid())

    def update(
        self, batch: DataFrame, state_dfs: list[DataFrame], version: int
    ) -> None:
        pairs, items = state_dfs
        previous_ratings = materialize(filter_by_keys(batch, pairs, RAW_PAIR_KEY))
        order = newest_first_order("source", "seq")
        latest_ratings = materialize(
            first_per_group(previous_ratings.unionByName(batch), RAW_PAIR_KEY, order)
        )
        previous_totals = filter_by_keys(batch, items, ["parent_asin"])
        totals = (
            union_all(
                [
                    previous_totals,
                    self._contribution(latest_ratings, 1),
                    self._contribution(previous_ratings, -1),
                ]
            )
            .groupBy("parent_asin")
            .agg(
                F.sum("n_users").alias("n_users"),
                F.sum("stars").alias("stars"),
                F.max("last_ms").alias("last_ms"),
            )
        )
        self.commit(version, {self.pairs: latest_ratings, self.items: totals})

    @staticmethod
    def _contribution(ratings: DataFrame, sign: int) -> DataFrame:
        return ratings.select(
            "parent_asin",
            F.lit(sign).alias("n_users"),
            (sign * F.col("rating")).cast("decimal(38, 18)").alias("stars"),
            F.col("timestamp_ms").alias("last_ms"),
        )

    def result(self) -> DataFrame:
        mean_rating = (F.col("stars").cast("double") / F.col("n_users")).alias(
            "mean_rating"
        )
        return self.items.read().select(
            "parent_asin", "n_users", mean_rating, "last_ms"
        )


class UserSessions(StreamJob):
    """Sessionize user events, splitting on inactivity gaps longer than ``gap_ms``.

    Spark's session windows emit only closed sessions and drop late rows. Here each micro-batch recomputes
    only the sessions near its events, so a late event can merge two sessions.
    Both tables are written in event-time order and read only for time ranges near the batch.
    """

    KEY = ("user_id", "start_ms")

    def __init__(self, spark: SparkSession, job_dir: str, gap_ms: int = 30 * MINUTE_MS):
        super().__init__(spark, job_dir)
        self.gap_ms = gap_ms
        self.events = self.table(
            "events", "user_id string, parent_asin string, timestamp_ms bigint"
        )
        self.sessions = self.table(
            "sessions",
            "user_id string, start_ms bigint, end_ms bigint, n_rows bigint, n_items bigint",
            key=self.KEY,
        )

    def transform(self, ratings: DataFrame) -> DataFrame:
        valid_events = ratings.filter(F.isnotnull("user_id") & is_in_timestamp_range())
        return valid_events.select(*RAW_PAIR_KEY, "timestamp_ms")

    def process(self, batch: DataFrame, version: int) -> None:
        min_time = F.col("low")
        max_time = F.col("high")
        event_time = F.col("timestamp_ms")
        start, end = F.col("start_ms"), F.col("end_ms")
        user_ranges = _spans(batch, "timestamp_ms", "timestamp_ms")
        batch_ranges = _covering_time_ranges(
            batch, event_time - self.gap_ms, event_time + self.gap_ms
        )
        existing = self.sessions.read(
            version,
            user_ranges.select("user_id"),
            _overlaps_any_range(batch_ranges, start, end),
        )
        is_within_gap = (end >= min_time - self.gap_ms) & (
            start <= max_time + self.gap_ms
        )
        affected = materialize(
            join_lookup(existing, user_ranges, "user_id").filter(is_within_gap)
        )
        past_events = self.events.read(
            version,
            where=_overlaps_any_range(
                _covering_time_ranges(affected, start, end), event_time, event_time
            ),
        )
        days = F.explode(
            F.sequence(floor_to(start, DAY_MS), floor_to(end, DAY_MS), F.lit(DAY_MS))
        ).alias("day")
        events_with_day = past_events.withColumn("day", floor_to(event_time, DAY_MS))
        candidate_events = join_lookup(
            events_with_day,
            affected.select("user_id", start, end, days),
            ["user_id", "day"],
        )
        session_events = candidate_events.filter(event_time.between(start, end)).select(
            batch.columns
        )
        recomputed = materialize(sessions(session_events.union(batch), self.gap_ms))
        superseded = affected.select(*self.KEY, end).join(
            recomputed, list(self.KEY), "left_anti"
        )
        self.events.commit(version, batch.sortWithinPartitions(event_time))
        self.sessions.commit(
            version, recomputed.sortWithinPartitions(start), removed=superseded
        )

    def result(self) -> DataFrame:
        return self.sessions.read()


def _spans(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    return df.groupBy("user_id").agg(
        F.min(start_col).alias("low"), F.max(end_col).alias("high")
    )


def _covering_time_ranges(
    df: DataFrame, start: Column, end: Column
) -> list[tuple[int, int]]:
    """Return up to ``MAX_PERIODS`` ranges covering every row's interval. Collects at most one row per calendar day."""
    daily_ranges = (
        df.groupBy(floor_to(start, DAY_MS)).agg(F.min(start), F.max(end)).collect()
    )
    if not daily_ranges:
        return []
    _, starts, ends = np.array(sorted(daily_ranges)).T
    ends = np.maximum.accumulate(ends)
    split_indices = np.sort(np.argsort(ends[:-1] - starts[1:])[: MAX_PERIODS - 1])
    return list(
        zip(
            starts[[0, *split_indices + 1]].tolist(),
            ends[[*split_indices, -1]].tolist(),
        )
    )


def _overlaps_any_range(
    time_ranges: list[tuple[int, int]], start: Column, end: Column
) -> Column:
    return reduce(
        lambda acc, bounds: acc | ((end >= bounds[0]) & (start <= bounds[1])),
        time_ranges,
        F.lit(False),
    )
