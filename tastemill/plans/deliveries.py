"""Persistent tables for incrementally loading rating batches. All merges are idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.core import files
from tastemill.core.groups import count_by
from tastemill.core.parallel import map_parallel
from tastemill.core.scratch import Snapshot, materialize, scratch_scope
from tastemill.functions.times import utc_month
from tastemill.operators import prepare
from tastemill.schemas import RATING_COLUMNS, RATINGS_SCHEMA, RAW_PAIR_KEY
from tastemill.sources.formats import create_empty_table
from tastemill.sources.versioned import VersionedTable


class IdDictionaries:
    """Persistent ID-to-index mappings for users and items. Assigned indices never change."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.users = VersionedTable(
            spark, f"{base_path}/users", "user_id string, user_idx bigint"
        )
        self.items = VersionedTable(
            spark, f"{base_path}/items", "parent_asin string, item_idx bigint"
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Assign and persist indices for new IDs, then add ``user_idx`` and ``item_idx``."""

        def extend_mapping(table: VersionedTable, id_col: str) -> DataFrame:
            version = table.next_version()
            existing_df = materialize(table.read(matching=df.select(id_col).distinct()))
            start_idx = table.read().count()
            table.commit(
                version, prepare.index_new_ids(df, existing_df, id_col, start_idx)
            )
            return existing_df.union(
                table.read(where=F.col(prepare.INDEX_COLUMN_BY_ID[id_col]) >= start_idx)
            )

        users_df, items_df = map_parallel(
            df.sparkSession, extend_mapping, [self.users, self.items], RAW_PAIR_KEY
        )
        return prepare.encode_ids(df, users_df, items_df)


class InteractionStore:
    """Stores the first rating per user-item pair, with stable indices so saved models stay valid."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.dictionaries = IdDictionaries(spark, base_path)
        schema = f"{RATINGS_SCHEMA}, user_idx bigint, item_idx bigint, delivery bigint"
        self.table = VersionedTable(spark, f"{base_path}/interactions", schema)

    @scratch_scope()
    def merge(self, batch_df: DataFrame) -> int:
        """Append the batch's new user-item pairs and return their ``delivery`` version number.

        The ID mappings are committed first. If the job fails before the interactions are
        committed, a retry reuses those mappings and appends the missing pairs.
        """
        version = self.table.next_version()
        existing_df = self.table.read(matching=batch_df.select(RAW_PAIR_KEY).distinct())
        inserts = Snapshot(
            prepare.first_ratings(batch_df).join(
                existing_df, RAW_PAIR_KEY, "left_anti"
            ),
            first=F.min("seq"),
        )
        # A batch may restart its sequence numbers. Offset them to keep ``seq`` unique and in arrival order.
        [next_seq] = self.table.read().agg(F.max("seq") + 1).first()
        seq_offset = F.greatest(
            F.lit(next_seq) - F.lit(inserts.measures["first"]).cast("long"), F.lit(0)
        )
        metadata_cols = {"seq": F.col("seq") + seq_offset, "delivery": F.lit(version)}
        self.table.commit(
            version, self.dictionaries.encode(inserts.rows).withColumns(metadata_cols)
        )
        return version


class CurrentRatings:
    """Stores the latest valid rating per user-item pair."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, RATINGS_SCHEMA, key=RAW_PAIR_KEY)

    def upsert(self, batch_df: DataFrame) -> int:
        """Upsert rows that are at least as recent as the stored ones and return the new version."""
        version = self.table.next_version()
        existing_df = _as_previous_values(
            self.table.read(matching=batch_df.select(RAW_PAIR_KEY).distinct())
        )
        existing_ts = F.col("before.timestamp_ms")
        should_upsert = existing_ts.isNull() | (F.col("timestamp_ms") >= existing_ts)
        incoming_df = prepare.get_latest_ratings(batch_df).join(
            existing_df, RAW_PAIR_KEY, "left"
        )
        self.table.commit(version, incoming_df.filter(should_upsert))
        return version

    def compared_with(self, version: int) -> DataFrame:
        """Return the current rows with their change type (``outcome``) relative to the table before ``version``."""
        before = F.col("before")
        outcome = (
            F.when(before.isNull(), "inserted")
            .when(before == F.struct("rating", "timestamp_ms"), "unchanged")
            .otherwise("updated")
        )
        joined_df = self.table.read().join(
            _as_previous_values(self.table.read(before=version)), RAW_PAIR_KEY, "left"
        )
        return joined_df.select(
            *RAW_PAIR_KEY, "seq", "rating", "timestamp_ms", outcome.alias("outcome")
        )


def _as_previous_values(ratings_df: DataFrame) -> DataFrame:
    return ratings_df.select(
        *RAW_PAIR_KEY, F.struct("rating", "timestamp_ms").alias("before")
    )


class MonthlyLog:
    """Append-only raw rating log, partitioned by UTC month."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def read(self) -> DataFrame:
        schema = f"{RATINGS_SCHEMA}, rating_month string"
        if not files.exists(self._spark, self._path):
            return create_empty_table(self._spark, schema)
        return self._spark.read.schema(schema).parquet(self._path)

    def add(self, batch_df: DataFrame) -> DataFrame:
        """Append rows with a new ``seq`` to their month partitions and return the count added per month."""
        incoming_df = prepare.dedup_keep_first(batch_df.select(RATING_COLUMNS), ["seq"])
        existing_df = self.read().select("seq").join(incoming_df, "seq", "left_semi")
        month = F.coalesce(utc_month(), F.lit("unknown"))
        new_df = materialize(
            incoming_df.join(existing_df, "seq", "left_anti").withColumn(
                "rating_month", month
            )
        )
        # Rebalance to avoid small files while still splitting months that are too large for one task.
        writer = new_df.hint("rebalance", "rating_month").write.partitionBy(
            "rating_month"
        )
        writer.parquet(self._path, mode="append")
        return count_by(new_df, "rating_month", name="rows_added")

    def summary(self, added_counts_df: DataFrame) -> DataFrame:
        """Return each partition's row count before and after an append, given the counts from ``add``."""
        aggregations = [
            F.count("*").alias("rows_after"),
            F.count_distinct("user_id").alias("n_users"),
        ]
        return (
            self.read()
            .groupBy("rating_month")
            .agg(*aggregations)
            .join(added_counts_df, "rating_month", "left")
            .fillna({"rows_added": 0})
            .select(
                "rating_month",
                (F.col("rows_after") - F.col("rows_added")).alias("rows_before"),
                "rows_added",
                "rows_after",
                "n_users",
                (F.col("rows_added") > 0).alias("touched"),
            )
        )
