"""Find users with near-duplicate histories using locality-sensitive hashing (LSH)."""

from math import ceil, comb, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.core.groups import join_lookup, count_by, spread, union_all
from tastemill.core.ordered import add_row_number
from tastemill.core.scratch import Snapshot, materialize
from tastemill.schemas import PAIR_KEY
from tastemill.settings import BUCKET_SKEW_THRESHOLD

# Each band's bucket key is derived from the user's smallest item hashes. These belong to distinct
# items, so a few popular items alone cannot create a skewed bucket.
MAX_ITEMS_PER_BAND = 3

# Maximum probability that a pair exactly at the threshold shares no bucket in any band.
MAX_FALSE_NEGATIVE_RATE = 0.003

# Only a user's smallest few dozen hashes matter for bucket keys, so the rest are not collected.
HASHES_COLLECTED = 32


def find_similar_users(
    interactions: DataFrame, threshold: float = 0.6, min_items: int = 5
) -> DataFrame:
    """Find user pairs whose item sets have a Jaccard similarity of at least ``threshold``.

    LSH candidates are verified exactly, so there may be a few false negatives but no false positives.
    Identical histories are deduplicated for the search and expanded back to all users in the result.
    """
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(-seed), "item_idx")) for seed in (1, 2))
    )
    users = materialize(
        interactions.groupBy("user_idx")
        .agg(F.count("*").alias("n"), fingerprint.alias("history"))
        .filter(F.col("n") >= min_items)
    )
    canonical_users = users.groupBy("history", "n").agg(
        F.min("user_idx").alias("user_idx")
    )
    user_items = materialize(
        join_lookup(
            interactions.select(PAIR_KEY), canonical_users.drop("history"), "user_idx"
        )
    )

    buckets = materialize(
        _compute_lsh_buckets(user_items, *choose_lsh_bands(threshold, min_items))
    )
    matches = _compute_exact_jaccard(
        _candidates(buckets, user_items, threshold), user_items
    ).filter(F.col("jaccard") >= threshold)
    self_matches = canonical_users.select(
        "user_idx", F.col("user_idx").alias("b"), "n", F.lit(1.0)
    )
    members = join_lookup(
        users, canonical_users.withColumnRenamed("user_idx", "leader"), ["history", "n"]
    )
    members = members.select("leader", "user_idx")
    first, second = F.col("first"), F.col("second")
    return (
        matches.union(self_matches)
        .join(members.toDF("a", "first"), "a")
        .join(members.toDF("b", "second"), "b")
        .filter((F.col("a") != F.col("b")) | (first < second))
        .select(
            F.least(first, second).alias("user_a"),
            F.greatest(first, second).alias("user_b"),
            "n_common",
            "jaccard",
        )
    )


def choose_lsh_bands(threshold: float, min_items: int) -> tuple[int, int]:
    """Return the number of bands and items per band that satisfy ``MAX_FALSE_NEGATIVE_RATE``.

    Two different histories collide if the lowest-hashing items of their union are in their intersection.
    The band size is reduced until the collision probability reaches 0.1 for the worst-case union size.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must lie above 0 and up to 1, not {threshold}")
    for band_size in range(min(MAX_ITEMS_PER_BAND, max(1, min_items)), 0, -1):
        union_sizes = range(min_items + 1, min_items + 100)
        collision_prob = min(
            comb(ceil(threshold * n - 1e-9), band_size) / comb(n, band_size)
            for n in union_sizes
        )
        if collision_prob >= 0.1:
            break
    return (
        ceil(log(MAX_FALSE_NEGATIVE_RATE) / log(1 - min(collision_prob, 0.9))),
        band_size,
    )


def _compute_lsh_buckets(
    user_items: DataFrame, n_bands: int, band_size: int
) -> DataFrame:
    min_hash = F.least(
        *(F.xxhash64(F.lit(band), "item_idx") for band in range(n_bands))
    )
    is_within_cutoff = min_hash / 2.0**64 + 0.5 <= HASHES_COLLECTED / F.col("n")
    sketches = spread(user_items.filter(is_within_cutoff), "user_idx").groupBy(
        "user_idx", "n"
    )

    def hash_band(band: Column) -> Column:
        hashes = F.sort_array(F.transform("items", lambda item: F.xxhash64(band, item)))
        return F.xxhash64(F.slice(hashes, 1, band_size))

    buckets = F.explode(
        F.transform(F.sequence(F.lit(0), F.lit(n_bands - 1)), hash_band)
    )
    return sketches.agg(F.collect_list("item_idx").alias("items")).select(
        "user_idx", "n", buckets.alias("bucket")
    )


def _select_prefix_items(
    user_items: DataFrame, users: DataFrame, threshold: float
) -> DataFrame:
    """Select each user's rarest items for prefix filtering: matching users' prefixes must overlap."""
    histories = join_lookup(user_items, users, "user_idx", "left_semi")
    with_frequency = join_lookup(
        histories, count_by(user_items, "item_idx", name="audience"), "item_idx"
    )
    ranked = add_row_number(
        with_frequency, ["user_idx"], ["audience", "item_idx"], "place"
    )
    return ranked.filter(
        F.col("place") - 1 <= (1 - threshold) * F.col("n") + 1e-6
    ).select(PAIR_KEY)


def _candidates(
    buckets: DataFrame, user_items: DataFrame, threshold: float
) -> DataFrame:
    """Return user pairs that share a bucket. Skewed buckets are split by prefix item without losing matches."""
    is_skewed = F.col("size") > BUCKET_SKEW_THRESHOLD.of(user_items.sparkSession)
    skewed_keys = Snapshot(count_by(buckets, "bucket", name="size").filter(is_skewed))
    if skewed_keys.count:
        skewed, non_skewed = (
            join_lookup(buckets, skewed_keys.rows, "bucket", how)
            for how in ("semi", "anti")
        )
        prefixes = _select_prefix_items(
            user_items, skewed.select("user_idx").distinct(), threshold
        )
        sub_buckets = join_lookup(prefixes, skewed, "user_idx").withColumn(
            "bucket", F.xxhash64("bucket", "item_idx")
        )
        buckets = materialize(union_all([non_skewed, sub_buckets.drop("item_idx")]))
    bucket_users = buckets.select("bucket", "user_idx", "n")
    length_filter = F.least("n_a", "n_b") / F.greatest("n_a", "n_b") >= threshold
    return (
        bucket_users.toDF("bucket", "a", "n_a")
        .join(bucket_users.toDF("bucket", "b", "n_b"), "bucket")
        .filter((F.col("a") < F.col("b")) & length_filter)
        .drop("bucket")
        .distinct()
    )


def _compute_exact_jaccard(candidates: DataFrame, user_items: DataFrame) -> DataFrame:
    pairs = user_items.select(PAIR_KEY)
    n_common = F.col("n_common")
    common_items = candidates.join(pairs.toDF("a", "item_idx"), "a").join(
        pairs.toDF("b", "item_idx"), ["b", "item_idx"]
    )
    jaccard = n_common / (F.col("n_a") + F.col("n_b") - n_common)
    counts = count_by(common_items, "a", "b", "n_a", "n_b", name="n_common")
    return counts.select("a", "b", n_common, jaccard.alias("jaccard"))
