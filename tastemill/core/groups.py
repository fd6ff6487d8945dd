"""Grouping, join and partitioning helpers that tolerate key skew."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.schemas import KIND_BY_COLUMN
from tastemill.settings import BROADCAST_ROWS, get_shuffle_partitions, choose_task_count

SortOrder = Sequence[Column | str]


def top_k(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark applies the limit before and after the shuffle, so a hot key shuffles only ``k`` rows per
    input partition. This holds for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("long")
    )


def first_per_group(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row of each group in the given order."""
    return top_k(df, keys, order, 1, "_place").drop("_place")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str],
    how: str = "inner",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Adaptive query execution broadcasts the lookup if it is small and otherwise splits skewed
    partitions, but only in joins fed directly by two shuffles. A lookup just grouped by the join key
    would skip its shuffle and prevent this, so ``coalesce`` is used to clear its output partitioning.
    Iterative callers can pass a known ``lookup_rows`` to broadcast small lookups without the initial shuffle.
    """
    if lookup_rows is not None and lookup_rows <= BROADCAST_ROWS.of(df.sparkSession):
        return df.join(F.broadcast(lookup_df), on, how)
    return df.join(
        lookup_df.coalesce(max(2, get_shuffle_partitions(df.sparkSession))), on, how
    )


def estimate_lookup_rows(*columns: str) -> Column:
    """Return an aggregate estimating ``lookup_rows`` for text data: one per row, plus one per 64 bytes in the row."""
    return F.zeroifnull(
        F.sum(1 + F.floor(F.octet_length(F.struct(*columns).cast("string")) / 64))
    )


def count_by(df: DataFrame, *keys: Column | str, name: str = "n") -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash keys deterministically and uniformly into buckets 0 to ``n_buckets - 1``."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")


def deterministic_uniform(seed: int, key: str) -> Column:
    """Return a pseudorandom value between 0 and 1 that depends only on the seed and the key."""
    return F.xxhash64(F.lit(seed), key) / 2.0**64 + 0.5


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    combined_df = union_all(summaries)
    return combined_df.agg(*(F.max(name).alias(name) for name in combined_df.columns))


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a small DataFrame across all shuffle partitions before an operation that multiplies its rows."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def compact_partitions(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce a DataFrame of about ``n_rows`` narrow rows to avoid writing small files."""
    return df.coalesce(
        max(
            2,
            choose_task_count(df.sparkSession, n_rows, smallest=5_000, largest=20_000),
        )
    )


def union_by_kind(dfs_by_key: dict[str, DataFrame]) -> DataFrame:
    """Union user-keyed and item-keyed DataFrames into one with the columns ``kind, idx, ...``."""
    return union_all(
        [
            df.select(
                F.lit(KIND_BY_COLUMN[key]).alias("kind"), F.col(key).alias("idx"), "*"
            ).drop(key)
            for key, df in dfs_by_key.items()
        ]
    )
