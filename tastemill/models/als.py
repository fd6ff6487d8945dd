"""Regularized matrix factorization with alternating least squares (ALS), as an alternative to the SVD."""

from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.core.parallel import run_parallel, map_parallel
from tastemill.core.scratch import Snapshot, materialize
from tastemill.functions.ratings import MAX_STARS, MIN_STARS, is_valid
from tastemill.functions.vectors import random_vector
from tastemill.linalg.least_squares import (
    BITS,
    Objective,
    PartitionedVectors,
    RowSolver,
)
from tastemill.models.biases import Biases, fit_biases
from tastemill.models.factors import FactorModel
from tastemill.models.scoring import score_pairs
from tastemill.operators.split import with_train_flag
from tastemill.schemas import NUM_FACTORS, KIND_BY_COLUMN, PAIR_KEY
from tastemill.sources.formats import sink_parquet, create_small_table
from tastemill.sources.releases import get_current_release, new_release
from tastemill.sources.tables import table, table_path


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. ``penalty`` is the L2 regularization strength. If ``confidence`` is set, missing
    entries count as 0 and observed entries get that much extra weight; otherwise missing entries are ignored.
    """

    factors: int
    penalty: float
    sweeps: int
    confidence: float | None = None
    seed: int = 0


# Implicit-feedback defaults, tuned on each user's second-to-last interaction.
INTEREST = AlsSettings(factors=NUM_FACTORS, penalty=100.0, sweeps=4, confidence=30.0)

# How strongly ratings depend on user preference varies by dataset, so each fit selects one of these penalties.
STARS = AlsSettings(factors=8, penalty=24.0, sweeps=4)
STAR_PENALTIES = (24.0, 6.0, 1.5)

# Tuning trials first transfer vectors at reduced precision (about five digits). Trials that could still be
# the best, given this relative score error, are then rerun at full precision.
TRIAL_BITS = 17
TRIAL_DOUBT = 2.0 ** (4 - TRIAL_BITS)


class Factorization:
    """A ``user_idx, item_idx, value`` matrix, partitioned for reuse across fits with about ``width`` factors."""

    def __init__(self, cells: DataFrame, width: int = NUM_FACTORS):
        cells = Snapshot(cells)
        orientations = [
            cells.rows.select(*keys, "value").toDF("row", "col", "value")
            for keys in (PAIR_KEY, PAIR_KEY[::-1])
        ]
        self._by_user, self._by_item, self._items = run_parallel(
            cells.rows.sparkSession,
            *(
                partial(RowSolver, matrix, cells.count, width)
                for matrix in orientations
            ),
            lambda: materialize(cells.rows.select("item_idx").distinct()),
        )
        self._is_empty = cells.count == 0

    def fit(self, settings: AlsSettings, bits: int = BITS) -> FactorModel:
        """Alternate user and item solves. Each iteration is checkpointed, so executor loss recomputes at most one."""
        random_factors = random_vector(
            settings.factors, F.lit(settings.seed), F.col("item_idx")
        )
        initial_items = self._items.withColumn("factors", random_factors)
        sigma = (1.0,) * settings.factors
        if self._is_empty or settings.sweeps < 1:
            return FactorModel(
                initial_items.limit(0).toDF("user_idx", "factors"), sigma, initial_items
            )
        solutions = [self._by_user.place(initial_items, settings.factors)]
        try:
            for _ in range(settings.sweeps):
                while len(solutions) > 1:
                    solutions.pop(0).close()
                for solver in (self._by_user, self._by_item):
                    solutions.append(
                        solver.solve_placed(
                            solutions[-1],
                            _build_objective(solutions[-1], settings),
                            bits,
                        )
                    )
                solutions[-1].checkpoint()
            users, items = map_parallel(
                initial_items.sparkSession, PartitionedVectors.table, solutions[-2:]
            )
        finally:
            for solution in solutions:
                solution.close()
        return FactorModel(
            users.toDF("user_idx", "factors"), sigma, items.toDF("item_idx", "factors")
        )

    def close(self) -> None:
        self._by_user.close()
        self._by_item.close()


def _build_objective(
    fixed_factors: PartitionedVectors, settings: AlsSettings
) -> Objective:
    ridge = settings.penalty * np.eye(settings.factors)
    if settings.confidence is None:
        return Objective(ridge)
    return Objective(
        ridge + fixed_factors.gram(), settings.confidence, 1 + settings.confidence
    )


def fit_als(cells: DataFrame, settings: AlsSettings) -> FactorModel:
    """Factorize a ``user_idx, item_idx, value`` matrix. The result is independent of partitioning."""
    with closing(Factorization(cells, settings.factors)) as factorization:
        return factorization.fit(settings)


def fit_implicit_als(train: DataFrame, settings: AlsSettings = INTEREST) -> FactorModel:
    """Fit implicit-feedback ALS, ignoring rating values (Hu, Koren and Volinsky, 2008)."""
    return fit_als(train.select(*PAIR_KEY, F.lit(1.0).alias("value")), settings)


def _compute_residuals(rows: DataFrame, biases: Biases) -> DataFrame:
    residual = F.col("rating") - F.lit(biases.mean) - F.col("offset")
    return biases.with_offset(rows.filter(is_valid())).select(
        *PAIR_KEY, residual.alias("value")
    )


def tune_explicit_als(
    train: DataFrame, penalties: Sequence[float] = STAR_PENALTIES
) -> AlsSettings:
    """Return the settings with the lowest validation error, holding out each user's last valid training rating."""
    ratings = materialize(with_train_flag(train.filter(is_valid())))
    biases = fit_biases(ratings.filter("is_train"), tolerance=0.01)
    factorization, validation = run_parallel(
        train.sparkSession,
        lambda: Factorization(
            _compute_residuals(ratings.filter("is_train"), biases), STARS.factors
        ),
        lambda: materialize(_compute_residuals(ratings.filter("NOT is_train"), biases)),
    )

    def evaluate_trial(bits: int, settings: AlsSettings) -> list[float]:
        """Return a trial's sum of squared errors and the margin of error due to reduced precision."""
        score = F.col("predicted_score")
        error = score - F.col("value")
        agg_exprs = F.sum(error**2), F.sum(2 * TRIAL_DOUBT * F.abs(error * score))
        return [
            total or 0.0
            for total in score_pairs(factorization.fit(settings, bits), validation)
            .agg(*agg_exprs)
            .first()
        ]

    trials = [replace(STARS, penalty=penalty) for penalty in penalties]
    with closing(factorization):
        errors, margins = np.transpose(
            map_parallel(
                train.sparkSession, partial(evaluate_trial, TRIAL_BITS), trials
            )
        )
        if (
            len(
                near_best_indices := np.flatnonzero(
                    errors - margins < np.min(errors + margins)
                )
            )
            > 1
        ):
            trials = [trials[i] for i in near_best_indices]
            errors, _ = np.transpose(
                map_parallel(train.sparkSession, partial(evaluate_trial, BITS), trials)
            )
    return trials[np.argmin(errors)]


@dataclass(frozen=True)
class StarModel:
    """Predicts ratings as the global mean plus user and item biases plus a factor model of the residuals."""

    biases: Biases
    tastes: FactorModel

    @classmethod
    def fit(cls, train: DataFrame, settings: AlsSettings = STARS) -> "StarModel":
        biases = fit_biases(train, tolerance=0.01)
        return cls(biases, fit_als(_compute_residuals(train, biases), settings))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating`` to distinct user-item pairs, including those with an unknown user or item."""
        mean = self.biases.mean or (MIN_STARS + MAX_STARS) / 2
        residual_scores = score_pairs(self.tastes, pairs.select(PAIR_KEY))
        prediction = mean + F.col("offset") + F.coalesce("predicted_score", F.lit(0.0))
        clipped = F.least(F.greatest(prediction, F.lit(MIN_STARS)), F.lit(MAX_STARS))
        scored = self.biases.with_offset(pairs).join(residual_scores, PAIR_KEY, "left")
        return scored.select(*pairs.columns, clipped.alias("predicted_rating"))

    def save(self, folder: str) -> "StarModel":
        spark = self.tastes.users.sparkSession
        mean = self.biases.mean
        with new_release(spark, folder) as release:
            sink_parquet(
                create_small_table(spark, [[mean]], "mean double"),
                table_path(release, "mean"),
            )
            bias_tables = {
                key: sink_parquet(
                    bias_table, table_path(release, f"{KIND_BY_COLUMN[key]}_biases")
                )
                for key, bias_table in self.biases.sides.items()
            }
            return StarModel(
                Biases(mean, bias_tables), self.tastes.write_tables(release)
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "StarModel":
        release = get_current_release(spark, folder)
        bias_tables = {
            key: table(spark, release, f"{kind}_biases")
            for key, kind in KIND_BY_COLUMN.items()
        }
        [mean] = table(spark, release, "mean").first()
        return cls(Biases(mean, bias_tables), FactorModel.load(spark, release))
