"""Validation predicates for star ratings and IDs.

Spark orders NaN above every number, so each comparison here accounts for NaN.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive bounds of a valid rating.
MIN_STARS = 1
MAX_STARS = 5


def has_ids() -> Column:
    return F.col("user_id").isNotNull() & F.col("parent_asin").isNotNull()


def is_missing(column: str = "rating") -> Column:
    return F.isnull(column) | F.isnan(column)


def is_finite(column: str = "rating") -> Column:
    return F.col(column).isNotNull() & (F.abs(column) < float("inf"))


def is_valid(
    column: str = "rating", low: float = MIN_STARS, high: float = MAX_STARS
) -> Column:
    return F.col(column).isNotNull() & F.col(column).between(low, high)


def is_out_of_range(
    column: str = "rating", low: float = MIN_STARS, high: float = MAX_STARS
) -> Column:
    """Check whether a rating is outside the valid range. Null and NaN ratings are not flagged."""
    return ~is_missing(column) & ~is_valid(column, low, high)


def valid_or_null(column: str = "rating") -> Column:
    return F.when(is_valid(column), F.col(column))


def finite_or_zero(column: str = "rating") -> Column:
    return F.when(is_finite(column), F.col(column)).otherwise(0.0)
