"""Streaming jobs that incrementally update train/test splits, metrics and recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.core.groups import join_lookup, count_by, top_k
from tastemill.core.scratch import Snapshot, materialize
from tastemill.functions.ranking import discounted_gain, collect_sorted_list
from tastemill.linalg.search import VectorIndex
from tastemill.models.scoring import factor_count, build_rating_profiles
from tastemill.operators.evaluation import with_hit_position
from tastemill.operators.lists import collect_ranked_lists
from tastemill.operators.split import holdout_last
from tastemill.schemas import (
    INTERACTIONS_SCHEMA,
    RECOMMENDATION_COLUMNS,
    PAIR_KEY,
    TOP_K,
)
from tastemill.streaming.job import StreamJob
from tastemill.streaming.last_rows import with_previous_last_rows
from tastemill.streaming.mirrors import SnapshotLookupJob, filter_by_keys


class RollingSplit(StreamJob):
    """Maintains a leave-last-out split: each user's latest row is in ``test`` and the rest are in ``train``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.test = self.table("test", INTERACTIONS_SCHEMA, key=["user_idx"])
        self.train = self.table("train", INTERACTIONS_SCHEMA)

    def transform(self, interactions: DataFrame) -> DataFrame:
        return with_previous_last_rows(interactions)

    def process(self, batch: DataFrame, version: int) -> None:
        latest = materialize(holdout_last(batch))
        train_rows = batch.join(latest, "seq", "left_anti")
        self.commit(
            version, {self.test: latest.filter("NOT is_former"), self.train: train_rows}
        )

    def result(self) -> DataFrame:
        train_counts = count_by(self.train.read(), "user_idx", name="n_train")
        return (
            self.test.read()
            .drop("seq")
            .join(train_counts, "user_idx", "left")
            .fillna({"n_train": 0})
        )


class LiveEvaluation(StreamJob):
    """Computes hit rate and NDCG per run, using each user's latest item as the target.

    Users are counted per run and hit position. A new target retracts the previous target's count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        recommendations: DataFrame,
        k: int = TOP_K,
    ):
        super().__init__(spark, folder)
        self.k = k
        self.lists = materialize(collect_ranked_lists(recommendations, k))
        self.tally = self.table("tally", "run_id bigint, hit_position bigint, n bigint")
        self.metrics = self.table(
            "metrics",
            f"run_id bigint, users_evaluated bigint, hits bigint, hit_rate_at_{k} double, ndcg_at_{k} double",
        )

    def transform(self, interactions: DataFrame) -> DataFrame:
        return with_previous_last_rows(interactions)

    def process(self, batch: DataFrame, version: int) -> None:
        n, position = F.col("n"), F.col("hit_position")
        previous = batch.filter("is_former")
        latest = holdout_last(batch)
        deltas = latest.withColumn("n", F.lit(1)).unionByName(
            previous.withColumn("n", F.lit(-1))
        )
        previous_counts = self.tally.read(before=version)
        counts = previous_counts.union(
            with_hit_position(deltas, self.lists).select(previous_counts.columns)
        )
        self.tally.replace(
            version, counts.groupBy("run_id", position).agg(F.sum(n).alias("n"))
        )

        hits = F.sum(F.when(position.isNotNull(), n).otherwise(0))
        metrics = [
            F.sum(n).alias("users_evaluated"),
            hits.alias("hits"),
            (hits / F.sum(n)).alias(f"hit_rate_at_{self.k}"),
            (F.sum(n * discounted_gain(position)) / F.sum(n)).alias(
                f"ndcg_at_{self.k}"
            ),
        ]
        self.metrics.replace(version, self.tally.read().groupBy("run_id").agg(*metrics))

    def result(self) -> DataFrame:
        return self.metrics.read()


class RefreshRecommendations(SnapshotLookupJob):
    """Recomputes recommendations for the users in each batch, using fixed item factors.

    A user's profile stores their vector and at most ``held_items`` rated items, which bounds its size.
    Additional items spill to ``overflow``, which is only read for batches containing such a user.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        item_factors: DataFrame,
        k: int = TOP_K,
        held_items: int = 1_000,
    ):
        super().__init__(spark, folder)
        self.k, self.held_items = k, held_items
        self.items = item_factors.select("item_idx", "factors")
        self.width, self.index = factor_count(self.items), VectorIndex(self.items)
        profile_schema = "user_idx bigint, vector array<double>, seen array<bigint>, overflows boolean"
        self.profiles = self.mirrored(
            self.table("profiles", profile_schema, key=["user_idx"]), ["user_idx"]
        )
        self.overflow = self.table("overflow", "user_idx bigint, item_idx bigint")
        self.lists = self.table(
            "lists",
            "user_idx bigint, "
            "entries array<struct<item_idx: bigint, rec_rank: bigint, predicted_score: double>>",
            key=["user_idx"],
        )

    def update(
        self, batch: DataFrame, snapshots: list[DataFrame], version: int
    ) -> None:
        previous = Snapshot(
            filter_by_keys(batch, *snapshots, ["user_idx"]),
            overflowing=F.count_if("overflows"),
        )
        seen = (
            previous.rows.select("user_idx", F.explode("seen").alias("item_idx"))
            .union(batch.select(PAIR_KEY))
            .distinct()
        )
        profiles = materialize(self._profiles(batch, previous.rows, seen))
        cutoffs = profiles.filter("overflows").select(
            "user_idx", F.array_max("seen").alias("last_held")
        )
        overflow_items = join_lookup(seen, cutoffs, "user_idx").filter(
            F.col("item_idx") > F.col("last_held")
        )
        if previous.measures["overflowing"]:
            seen = seen.union(
                self.overflow.read(before=version, matching=cutoffs.select("user_idx"))
            )

        vectors = profiles.select("user_idx", "vector").dropna()
        entries = (
            self.index.top_k(vectors, seen, self.k)
            .toDF(*RECOMMENDATION_COLUMNS)
            .withColumn("entry", F.struct(RECOMMENDATION_COLUMNS[1:]))
            .groupBy("user_idx")
            .agg(collect_sorted_list("entry", "rec_rank").alias("entries"))
        )
        # A user who has now rated every item gets null entries, overwriting their stale recommendations.
        recommendations = vectors.join(entries, "user_idx", "left")
        self.commit(
            version,
            {
                self.overflow: overflow_items,
                self.profiles: profiles,
                self.lists: recommendations,
            },
        )

    def _profiles(
        self, batch: DataFrame, previous_profiles: DataFrame, seen: DataFrame
    ) -> DataFrame:
        """Build updated profiles for the batch's users. Users with no usable rating get a null vector."""
        capped_items = top_k(seen, ["user_idx"], ["item_idx"], self.held_items, "place")
        capped_items = capped_items.groupBy("user_idx").agg(
            F.sort_array(F.collect_list("item_idx")).alias("seen")
        )
        previous_vectors = previous_profiles.select(
            "user_idx", F.col("vector").alias("former"), "overflows"
        )
        vector_deltas = build_rating_profiles(batch, self.items, self.width)
        joined = capped_items.join(previous_vectors, "user_idx", "left").join(
            vector_deltas, "user_idx", "left"
        )
        updated_vector = F.coalesce(
            F.zip_with("former", "vector", lambda a, b: a + b), "former", "vector"
        )
        has_overflow = F.coalesce("overflows", F.lit(False)) | (
            F.size("seen") == self.held_items
        )
        return joined.select(
            "user_idx",
            updated_vector.alias("vector"),
            "seen",
            has_overflow.alias("overflows"),
        )

    def result(self) -> DataFrame:
        return self.lists.read().select("user_idx", F.inline("entries"))
