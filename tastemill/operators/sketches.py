"""Approximate profiling of a raw log using fixed-size, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.core.groups import count_by, union_all
from tastemill.functions import times
from tastemill.functions.ratings import has_ids
from tastemill.operators.features import compute_time_gaps
from tastemill.schemas import RAW_PAIR_KEY

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error of the quantile sketches is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

SKETCH_COLUMNS = ("users", "items", "pairs")


def yearly_sketches(ratings: DataFrame) -> DataFrame:
    """Compute the row count and HLL sketches of users, items and pairs per UTC year (null if unknown)."""
    # Hash ids first because the sketch ignores empty strings, which are valid ids here.
    hashes = [
        F.when(F.col(name).isNotNull(), F.xxhash64(name)) for name in RAW_PAIR_KEY
    ]
    hashes.append(F.when(has_ids(), F.xxhash64(*RAW_PAIR_KEY)))
    sketches = (
        F.hll_sketch_agg(h, HLL_LG_CONFIG_K).alias(name)
        for name, h in zip(SKETCH_COLUMNS, hashes)
    )
    return ratings.groupBy(times.utc_year().alias("year")).agg(
        F.count("*").alias("n_rows"), *sketches
    )


def _count_estimate_columns() -> list[Column]:
    estimates = {
        name: F.hll_sketch_estimate(F.hll_union_agg(name)) for name in SKETCH_COLUMNS
    }
    return [
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        *(estimate.alias(f"approx_{name}") for name, estimate in estimates.items()),
    ]


def estimate_distinct_counts(
    sketches: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Estimate distinct counts over an inclusive year range without rescanning the log."""
    return sketches.filter(F.col("year").between(first_year, last_year)).agg(
        *_count_estimate_columns()
    )


def build_distinct_profile(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per year, for rows with an unknown year, and overall."""
    period = F.coalesce(F.col("year").cast("string"), F.lit("unknown")).alias(
        "period_name"
    )
    overall = sketches.agg(
        F.lit("all").alias("period_name"), *_count_estimate_columns()
    )
    return sketches.groupBy(period).agg(*_count_estimate_columns()).unionByName(overall)


def estimate_activity_quantiles(
    ratings: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    stored: bool = False,
) -> DataFrame:
    """Estimate quantiles of rows per user, rows per item and time between a user's ratings."""
    metrics = {
        "rows_per_user": count_by(ratings.select("user_id").dropna(), "user_id"),
        "rows_per_item": count_by(
            ratings.select("parent_asin").dropna(), "parent_asin"
        ),
        "gap_ms": compute_time_gaps(ratings, "user_id", stored).withColumnRenamed(
            "gap_ms", "n"
        ),
    }
    quantiles = F.percentile_approx(
        "n", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    summaries = union_all(
        [
            values.agg(
                F.lit(name).alias("measure"),
                F.lit(list(percentiles)).cast("array<long>").alias("pct"),
                F.count("*").alias("n_values"),
                quantiles.alias("estimate"),
            )
            for name, values in metrics.items()
        ]
    )
    exploded = summaries.select(
        "measure", "n_values", F.inline(F.arrays_zip("pct", "estimate"))
    )
    return exploded.select(summaries.columns)


def find_heavy_hitters(ratings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all users and items with at least ``min_share`` of the rows, and none below half that share.

    A single scan builds two frequent-items sketches with an error below a fifth of ``min_share``.
    """
    k = round(2 / min_share)
    max_items_tracked = round(20 / min_share)
    top_k_aggs = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.expr(f"approx_top_k({id_col}, {k}, {max_items_tracked})").alias("top"),
            F.count(id_col).alias("total_rows"),
        )
        for kind, id_col in zip(("user", "item"), RAW_PAIR_KEY)
    ]
    return (
        ratings.agg(F.array(*top_k_aggs).alias("kinds"))
        .select(F.inline("kinds"))
        .select("kind", F.inline("top").alias("raw_id", "approx_rows"), "total_rows")
        .filter(F.col("raw_id").isNotNull())
        .filter(F.col("approx_rows") >= 0.75 * min_share * F.col("total_rows"))
    )
