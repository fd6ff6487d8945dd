"""Streaming jobs that ingest, deduplicate, encode and join incoming ratings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.core.groups import hash_bucket, count_by, union_all
from tastemill.core.parallel import map_parallel
from tastemill.core.scratch import materialize
from tastemill.functions.ratings import has_ids, is_missing, is_out_of_range
from tastemill.functions.times import DAY_MS
from tastemill.operators.prepare import INDEX_COLUMN_BY_ID, index_new_ids, encode_ids
from tastemill.operators.reviews import parse_reviews
from tastemill.plans.deliveries import IdDictionaries
from tastemill.schemas import PAIR_KEY, RATING_COLUMNS, RATINGS_SCHEMA, RAW_PAIR_KEY
from tastemill.sources.versioned import VersionedTable
from tastemill.streaming.job import StreamJob
from tastemill.streaming.mirrors import SnapshotLookupJob


class IngestRatings(StreamJob):
    """Ingests an at-least-once stream, deduplicating on ``seq``. Rows with a missing ID are quarantined."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.landed = self.table("landed", f"{RATINGS_SCHEMA}, problem string")
        self.quarantine = self.table("quarantine", f"{RATINGS_SCHEMA}, problem string")

    def transform(self, ratings: DataFrame) -> DataFrame:
        validation_error = (
            F.when(~has_ids(), "missing_id")
            .when(is_missing(), "missing_rating")
            .when(is_out_of_range(), "invalid_rating")
            .when(F.isnull("timestamp_ms"), "missing_timestamp")
        )
        return ratings.dropDuplicates(["seq"]).withColumn("problem", validation_error)

    def process(self, batch: DataFrame, version: int) -> None:
        self.commit(
            version,
            {
                self.landed: batch.filter(has_ids()),
                self.quarantine: batch.filter(~has_ids()),
            },
        )

    def result(self) -> DataFrame:
        return (
            self.landed.read()
            .union(self.quarantine.read())
            .withColumn("quarantined", ~has_ids())
        )


class DedupRatings(StreamJob):
    """Keeps the first row per user-item pair: the one with the lowest ``seq`` in the pair's earliest batch.

    ``dropDuplicates`` would keep an arbitrary row within a batch. Instead, the state holds a running
    count per pair, and a pair is new if that count equals its row count in the current batch.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.passed = self.table("passed", RATINGS_SCHEMA)

    def transform(self, ratings: DataFrame) -> DataFrame:
        valid_ratings = ratings.filter(has_ids())
        return union_all(
            [valid_ratings, count_by(valid_ratings, *RAW_PAIR_KEY, name="n_ever")]
        )

    def process(self, batch: DataFrame, version: int) -> None:
        first_row = F.min_by(F.struct("seq", "rating", "timestamp_ms"), "seq").alias(
            "first"
        )
        pairs = batch.groupBy(RAW_PAIR_KEY).agg(
            first_row, (F.count("seq") == F.max("n_ever")).alias("is_new")
        )
        self.passed.commit(
            version, pairs.filter("is_new").select(*RAW_PAIR_KEY, "first.*")
        )

    def result(self) -> DataFrame:
        return self.passed.read().select(*RAW_PAIR_KEY, "seq", "rating", "timestamp_ms")


class EncodeIds(SnapshotLookupJob):
    """Assigns user and item indices in order of first appearance and appends the encoded rows."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.dictionaries = IdDictionaries(spark, folder)
        self.users = self.mirrored(self.dictionaries.users, ["user_id"])
        self.items = self.mirrored(self.dictionaries.items, ["parent_asin"])
        self.encoded = self.table(
            "encoded", f"{RATINGS_SCHEMA}, user_idx bigint, item_idx bigint"
        )

    def arrivals(self, ratings: DataFrame) -> DataFrame:
        return ratings.select(RATING_COLUMNS).filter(has_ids())

    def update(
        self, batch: DataFrame, snapshots: list[DataFrame], version: int
    ) -> None:
        def extend_dictionary(
            dictionary: VersionedTable, existing_ids: DataFrame, id_column: str
        ) -> DataFrame:
            [next_index] = existing_ids.agg(
                F.zeroifnull(F.max(INDEX_COLUMN_BY_ID[id_column]) + 1)
            ).first()
            new_ids = materialize(
                index_new_ids(
                    batch, existing_ids, id_column, next_index, by_arrival=True
                )
            )
            dictionary.commit(version, new_ids)
            return existing_ids.unionByName(new_ids)

        users, items = map_parallel(
            self.spark,
            extend_dictionary,
            [self.users, self.items],
            snapshots,
            RAW_PAIR_KEY,
        )
        self.encoded.commit(version, encode_ids(batch, users, items))

    def result(self) -> DataFrame:
        return self.encoded.read().select("seq", *RAW_PAIR_KEY, *PAIR_KEY)


class MatchReviews(StreamJob):
    """Joins reviews to ratings of the same user-item pair within ``within_ms``, in either arrival order.

    The join key includes a time bucket, so rows of a hot pair are only compared with rows close in time.
    Within a bucket, ratings are salted across ``shards`` and reviews are replicated to every shard.
    """

    def __init__(
        self, spark: SparkSession, folder: str, within_ms: int = DAY_MS, shards: int = 4
    ):
        super().__init__(spark, folder)
        self.within_ms, self.shards = within_ms, shards
        self.matches = self.table(
            "matches",
            "line_id bigint, seq bigint, user_id string, parent_asin string, "
            "lag_ms bigint, verified_purchase boolean",
        )

    def transform(self, review_lines: DataFrame, ratings: DataFrame) -> DataFrame:
        def time_bucket(offset_ms: int) -> Column:
            return F.expr(
                f"(CAST(timestamp_ms AS decimal(20)) + {offset_ms}) div {2 * self.within_ms + 1}"
            )

        is_valid = has_ids() & F.isnotnull("timestamp_ms")
        reviews = (
            parse_reviews(review_lines)
            .filter(is_valid)
            .select("line_id", *RAW_PAIR_KEY, "verified_purchase", "timestamp_ms")
            .withColumn(
                "period",
                F.explode(
                    F.sequence(
                        time_bucket(-self.within_ms), time_bucket(self.within_ms)
                    )
                ),
            )
            .withColumn("shard", F.explode(F.lit(list(range(self.shards)))))
            .withColumnRenamed("timestamp_ms", "review_ms")
        )
        bucket_columns = {
            "period": time_bucket(0),
            "shard": hash_bucket(self.shards, "seq"),
        }
        salted_ratings = (
            ratings.filter(is_valid).drop("rating").withColumns(bucket_columns)
        )
        lag = F.try_subtract("review_ms", "timestamp_ms")
        candidates = reviews.join(
            salted_ratings, [*RAW_PAIR_KEY, *bucket_columns]
        ).withColumn("lag_ms", lag)
        return candidates.filter(
            F.col("lag_ms").between(-self.within_ms, self.within_ms)
        )

    def process(self, batch: DataFrame, version: int) -> None:
        self.matches.commit(version, batch)

    def result(self) -> DataFrame:
        return self.matches.read()
