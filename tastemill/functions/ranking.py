"""Column expressions for score ordering and ranking metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compare scores at nine decimal places so floating-point summation order cannot change a ranking.
SCORE_SCALE = 1e9


def score_key(score_col: str) -> Column:
    """Return the comparison key: the score scaled by ``SCORE_SCALE`` and rounded."""
    return F.rint(F.col(score_col) * SCORE_SCALE)


def score_desc_order(score_col: str, tie_break_col: str) -> list[Column]:
    """Return sort keys for rounded score descending, then ``tie_break_col`` ascending."""
    return [score_key(score_col).desc(), F.col(tie_break_col).asc()]


def discounted_gain(rank: Column) -> Column:
    """Return the NDCG for a single relevant item at 1-based ``rank``, or 0 if ``rank`` is null."""
    return F.coalesce(1 / F.log2(rank + 1), F.lit(0.0))


def collect_sorted_list(value_col: str, order_col: str) -> Column:
    """Aggregate values into an array in ascending ``order_col`` order. Limit group sizes first."""
    entries = F.collect_list(
        F.struct(F.col(order_col).alias("by"), F.col(value_col).alias("value"))
    )
    return F.sort_array(entries)["value"]
