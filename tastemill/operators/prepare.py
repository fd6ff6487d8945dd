"""Convert a raw rating log with string ids into interactions with integer ids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.core.groups import (
    SortOrder,
    join_lookup,
    first_per_group,
    deterministic_uniform,
)
from tastemill.core.ordered import add_row_number
from tastemill.functions.ratings import has_ids, is_valid
from tastemill.schemas import INTERACTION_COLUMNS, PAIR_KEY, RAW_PAIR_KEY

INDEX_COLUMN_BY_ID = {"user_id": "user_idx", "parent_asin": "item_idx"}


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str] = RAW_PAIR_KEY, order: SortOrder = ("seq",)
) -> DataFrame:
    """Keep the first row per key. Defaults to file order, which may differ from timestamp order."""
    return first_per_group(df, keys, order)


def first_ratings(ratings: DataFrame) -> DataFrame:
    """Return the first row per user-item pair with both ids. Invalid ratings and timestamps are kept."""
    return dedup_keep_first(ratings.filter(has_ids()))


def newest_first_order(*tiebreakers: str) -> list[Column]:
    """Return sort columns for timestamp descending (nulls last), then ``tiebreakers`` descending."""
    return [F.desc_nulls_last("timestamp_ms"), *map(F.desc, tiebreakers)]


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per user-item pair, breaking ties by highest ``seq``."""
    return first_per_group(
        ratings.filter(has_ids() & is_valid()), RAW_PAIR_KEY, newest_first_order("seq")
    )


def build_id_dictionary(df: DataFrame, id_col: str) -> DataFrame:
    """Assign contiguous 0-based indices to the distinct non-null ids, in code point order."""
    ids = df.select(id_col).dropna().distinct()
    return add_row_number(ids, [], [id_col], INDEX_COLUMN_BY_ID[id_col], start=0)


def index_new_ids(
    df: DataFrame,
    known_ids: DataFrame,
    id_col: str,
    start: int,
    by_arrival: bool = False,
) -> DataFrame:
    """Assign indices from ``start`` to ids not in ``known_ids``, in code point or arrival order."""
    new_ids = (
        df.groupBy(id_col)
        .agg(F.min("seq").alias("seq"))
        .join(known_ids, id_col, "left_anti")
    )
    order = ["seq", id_col] if by_arrival else [id_col]
    return add_row_number(new_ids, [], order, INDEX_COLUMN_BY_ID[id_col], start).drop(
        "seq"
    )


def encode_ids(df: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``user_idx`` and ``item_idx``, dropping rows whose ids are not in the dictionaries."""
    return join_lookup(join_lookup(df, users, "user_id"), items, "parent_asin")


def decode_ids(df: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Replace ``user_idx`` and ``item_idx`` with the original string ids."""
    other_cols = [name for name in df.columns if name not in PAIR_KEY]
    return join_lookup(join_lookup(df, users, "user_idx"), items, "item_idx").select(
        *RAW_PAIR_KEY, *other_cols
    )


def build_interactions(
    ratings: DataFrame, users: DataFrame, items: DataFrame
) -> DataFrame:
    """Deduplicate a raw log, encode it with the id dictionaries and drop the string ids.

    Joining a large user dictionary co-locates each pair's rows, so deduplication runs after the join.
    """
    with_items = join_lookup(ratings.filter(has_ids()), items, "parent_asin")
    encoded = join_lookup(with_items, users, "user_id")
    return dedup_keep_first(encoded, ["user_id", "item_idx"]).select(
        INTERACTION_COLUMNS
    )


def sample_users(ratings: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Sample a fraction of users and keep all their rows. Selection depends only on the id and seed."""
    return ratings.filter(
        F.isnotnull("user_id") & (deterministic_uniform(seed, "user_id") < fraction)
    )
