"""Partition and cache a large table so that it can be joined repeatedly without being reshuffled."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.core.groups import join_lookup, hash_bucket, count_by
from tastemill.core.scratch import Snapshot, cached
from tastemill.settings import TILE_CELLS, choose_task_count

MIN_PARTITION_SIZE = 50_000

# Keys exceeding this fraction of a partition's rows are salted. The salt count is capped at the partition count.
CHUNK_FRACTION = 0.125


@contextmanager
def pinned(table: Snapshot, key: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Shuffle and cache a table once, and yield a function that joins it to a lookup with one row per ``key``."""
    spark = table.rows.sparkSession
    n_partitions = max(
        2,
        choose_task_count(spark, table.count, MIN_PARTITION_SIZE, TILE_CELLS.of(spark)),
    )
    n_salts = F.least(
        F.ceil(F.col("n") / max(1.0, CHUNK_FRACTION * table.count / n_partitions)),
        F.lit(n_partitions),
    ).cast("int")
    hot_keys = Snapshot(
        count_by(table.rows, key)
        .select(key, n_salts.alias("_pieces"))
        .filter("_pieces > 1")
    )

    def add_salt_count(df: DataFrame) -> DataFrame:
        if hot_keys.count == 0:
            return df.withColumn("_pieces", F.lit(1))
        return join_lookup(df, hot_keys.rows, key, "left", hot_keys.count).fillna(
            {"_pieces": 1}
        )

    def repartition_salted(df: DataFrame) -> DataFrame:
        return df.drop("_pieces").repartition(n_partitions, key, "_piece")

    def join(lookup_df: DataFrame) -> DataFrame:
        replicated_df = add_salt_count(lookup_df).withColumn(
            "_piece", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
        )
        return salted_df.join(
            repartition_salted(replicated_df).hint("shuffle_hash"), [key, "_piece"]
        ).drop("_piece")

    salted_df = repartition_salted(
        add_salt_count(table.rows).withColumn(
            "_piece", hash_bucket(F.col("_pieces"), *table.rows.columns)
        )
    )
    with cached(salted_df):
        # The planner only uses a cached DataFrame's partitioning once the cache is materialized.
        salted_df.count()
        yield join
