"""Incremental updates to a saved factor model, without retraining."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.core.groups import union_by_kind
from tastemill.core.parallel import map_parallel
from tastemill.core.scratch import Snapshot, materialize
from tastemill.functions.ratings import is_finite
from tastemill.functions.vectors import (
    inner,
    is_nonzero,
    norm,
    multiply_elementwise,
    unit,
    zeros,
)
from tastemill.linalg import sparse
from tastemill.models.factors import FactorModel
from tastemill.models.scoring import recommend
from tastemill.schemas import PAIR_KEY


def refresh(
    model: FactorModel,
    interactions: DataFrame,
    min_similarity: float = 0.3,
    step_size: float = 0.75,
) -> tuple[FactorModel, DataFrame]:
    """Return the updated model and a table of ``status``, ``agreement`` and ``factors`` per user and item.

    Vectors are estimated by fold-in: current ratings are projected onto the opposite factors, users first
    and then items. Ids with missing or all-zero vectors take the estimate (``added``). ``agreement`` is the
    cosine similarity between a saved vector and its estimate. Vectors below ``min_similarity`` are rotated
    toward the estimate by the fraction ``step_size`` (``updated``). All others stay bit-identical (``kept``),
    so scores between them are unchanged. New ids without a usable rating get zero vectors (``cold``).
    """
    ratings = interactions.filter(is_finite()).select(
        *PAIR_KEY, F.col("rating").alias("value")
    )

    def refresh_factors(
        saved_factors: DataFrame, key: str, fixed_factors: DataFrame, join_key: str
    ) -> DataFrame:
        vectors = fixed_factors.select(join_key, F.col("factors").alias("vector"))
        projections = sparse.multiply(ratings, vectors, join_key, key, model.width)
        estimate = multiply_elementwise(
            F.col("vector"), [1 / sigma for sigma in model.sigma]
        ).alias("estimate")
        estimates = projections.filter(is_nonzero(F.col("vector"))).select(
            key, estimate
        )
        all_ids = interactions.select(key).distinct().join(saved_factors, key, "full")
        return _update_factors(
            all_ids.join(estimates, key, "left"),
            key,
            model.width,
            min_similarity,
            step_size,
        )

    users = refresh_factors(model.users, "user_idx", model.items, "item_idx")
    items = refresh_factors(model.items, "item_idx", users, "user_idx")
    updated_model = FactorModel(
        users.select("user_idx", "factors"),
        model.sigma,
        items.select("item_idx", "factors"),
    )
    return updated_model, union_by_kind({"user_idx": users, "item_idx": items})


def list_stability(
    old_model: FactorModel, new_model: FactorModel, seen: DataFrame
) -> DataFrame:
    """Compute ``list_kept``, the fraction of each user's old recommendations that the new model retains."""
    old_recs, new_recs = map_parallel(
        seen.sparkSession, lambda model: recommend(model, seen), [old_model, new_model]
    )
    joined = old_recs.select(PAIR_KEY).join(new_recs, PAIR_KEY, "left")
    return joined.groupBy("user_idx").agg(
        (F.count("rec_rank") / F.count("*")).alias("list_kept")
    )


def _update_factors(
    df: DataFrame, key: str, width: int, min_similarity: float, step_size: float
) -> DataFrame:
    """Merge the saved ``factors`` with each ``estimate`` and assign a ``status``.

    How a vector's norm grows with its ratings varies by model. A log-log regression over the existing
    ids calibrates the norms of new vectors, so their scores are comparable with those of saved ones.
    """
    saved = F.col("factors")
    estimate = F.col("estimate")
    similarity = F.col("agreement")
    log_norms = F.log(norm(saved)), F.log(norm(estimate))
    snapshot = Snapshot(
        df.withColumn(
            "agreement",
            F.try_divide(inner(saved, estimate), norm(saved) * norm(estimate)),
        ),
        slope=F.coalesce(F.regr_slope(*log_norms), F.lit(1.0)),
        intercept=F.coalesce(F.regr_intercept(*log_norms), F.lit(0.0)),
    )
    calibrated_norm = F.exp(
        snapshot.measures["intercept"] + snapshot.measures["slope"] * log_norms[1]
    )
    interpolated = F.zip_with(
        unit(saved), unit(estimate), lambda a, b: a + step_size * (b - a)
    )

    def scale_to_norm(vector: Column, target_norm: Column) -> Column:
        return F.zip_with(
            unit(vector),
            F.array_repeat(target_norm, width),
            lambda a, b: F.zeroifnull(a * b),
        )

    status = (
        F.when(saved.isNull() & estimate.isNull(), "cold")
        .when(estimate.isNotNull() & similarity.isNull(), "added")
        .when(similarity < min_similarity, "updated")
        .otherwise("kept")
    )
    factors = (
        F.when(status == "added", scale_to_norm(estimate, calibrated_norm))
        .when(status == "updated", scale_to_norm(interpolated, norm(saved)))
        .otherwise(F.coalesce(saved, zeros(width)))
    )
    updated_factors = snapshot.rows.select(
        key, status.alias("status"), similarity, factors.alias("factors")
    )
    return materialize(updated_factors)
