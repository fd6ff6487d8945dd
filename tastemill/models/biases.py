"""Baseline rating predictor: a global mean plus per-user and per-item biases."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.core.groups import join_lookup, union_by_kind
from tastemill.core.parallel import run_parallel
from tastemill.core.scratch import Snapshot, cached, materialize
from tastemill.functions.ratings import is_valid
from tastemill.linalg import fixed_point
from tastemill.schemas import PAIR_KEY


@dataclass(frozen=True)
class Biases:
    """Global mean and biases. ``sides`` maps each id column to a table of that id, ``bias`` and ``n_ratings``."""

    mean: float | None
    sides: dict[str, DataFrame]

    def adjusted_ratings(self, pairs: DataFrame) -> DataFrame:
        """Return the global mean plus the bias for every user and item in ``pairs``."""
        rating = F.lit(self.mean).cast("double") + F.col("bias")
        filled_biases = {
            key: pairs.select(key).distinct().join(bias_table, key, "left").fillna(0)
            for key, bias_table in self.sides.items()
        }
        return union_by_kind(filled_biases).select(
            "kind", "idx", "n_ratings", rating.alias("adjusted_rating")
        )

    def with_offset(self, pairs: DataFrame) -> DataFrame:
        """Add ``offset``, the sum of the user and item biases. Unknown users and items have a bias of 0."""
        result = pairs.withColumn("offset", F.lit(0.0))
        for key, bias_table in self.sides.items():
            offset = F.col("offset") + F.coalesce("bias", F.lit(0.0))
            result = join_lookup(result, bias_table, key, "left").select(
                *pairs.columns, offset.alias("offset")
            )
        return result


def fit_biases(
    train: DataFrame, penalty: float = 5.0, tolerance: float = 1e-9
) -> Biases:
    """Fit user and item biases to valid ratings by least squares, with L2 regularization strength ``penalty``."""
    ratings = Snapshot(
        train.filter(is_valid()).select(*PAIR_KEY, "rating"), mean=F.avg("rating")
    )
    mean = ratings.measures["mean"]
    ids = {key: ratings.rows.select(key).distinct() for key in PAIR_KEY}
    n_ids = dict(
        zip(
            PAIR_KEY,
            run_parallel(train.sparkSession, *(df.count for df in ids.values())),
        )
    )

    def solve_biases(
        fixed_biases: DataFrame, join_key: str, group_key: str
    ) -> DataFrame:
        residual_sum = F.sum(F.col("rating") - F.lit(mean) - F.col("bias"))
        return (
            join_lookup(
                ratings.rows,
                fixed_biases.select(join_key, "bias"),
                join_key,
                lookup_rows=n_ids[join_key],
            )
            .groupBy(group_key)
            .agg(
                (residual_sum / (F.count("*") + penalty)).alias("bias"),
                F.count("*").alias("n_ratings"),
            )
        )

    def solve_user_biases(item_biases: DataFrame) -> DataFrame:
        return solve_biases(
            item_biases.toDF("item_idx", "bias"), "item_idx", "user_idx"
        )

    def update_item_biases(item_biases: DataFrame) -> DataFrame:
        return (
            solve_biases(solve_user_biases(item_biases), *PAIR_KEY)
            .drop("n_ratings")
            .toDF("node", "value")
        )

    initial_biases = ids["item_idx"].select("item_idx", F.lit(0.0))
    with cached(ratings.rows):
        user_biases = materialize(
            solve_user_biases(
                fixed_point.solve(initial_biases, update_item_biases, tolerance)
            )
        )
    return Biases(
        mean,
        {
            "user_idx": user_biases,
            "item_idx": materialize(solve_biases(user_biases, *PAIR_KEY)),
        },
    )
