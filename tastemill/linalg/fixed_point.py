"""Fixed-point solver for ``x = update(x)``, where ``update`` is a linear contraction over a node table."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.core.scratch import Snapshot

HISTORY_SIZE = 8
MAX_ITERATIONS = 1_000

# Residuals below this fraction of the largest absolute value are treated as rounding error.
NOISE_FLOOR = 1e-13


def solve(
    initial_values: DataFrame,
    update: Callable[[DataFrame], DataFrame],
    tolerance: float,
) -> DataFrame:
    """Iterate on ``node, value`` DataFrames until no value changes by more than ``tolerance``.

    Uses Anderson acceleration (Anderson, 1965): each estimate combines recent results to minimize
    their combined residual, which greatly reduces the number of iterations. The required inner
    products are collected while each iteration is written. When an iteration stalls, the history
    shrinks, eventually falling back to plain fixed-point iteration, which is guaranteed to converge.
    """
    state = Snapshot(initial_values.toDF("node", "result_0"))
    weights, gram, max_history = np.ones(1), np.empty((0, 0)), HISTORY_SIZE
    for _ in range(MAX_ITERATIONS):
        history_size = min(len(gram) + 1, max_history)
        estimate = sum(
            float(weight) * F.col(f"result_{lag}") for lag, weight in enumerate(weights)
        )
        result = update(state.rows.select("node", estimate.alias("value")))
        lag_exprs = [
            f"{name}_{lag - 1} AS {name}_{lag}"
            for name in ("result", "residual")
            for lag in range(1, history_size)
        ]
        history = state.rows.join(result, "node").select(
            "node",
            F.col("value").alias("result_0"),
            (F.col("value") - estimate).alias("residual_0"),
            *map(F.expr, lag_exprs),
        )
        inner_products = {
            f"product_{lag}": F.expr(f"sum(residual_0 * residual_{lag})")
            for lag in range(history_size)
        }
        max_norms = {
            "worst": F.max(F.abs("residual_0")),
            "largest": F.max(F.abs("result_0")),
        }
        state = state.advance(history, **max_norms, **inner_products)
        metrics = state.measures
        if state.count == 0 or metrics["worst"] <= max(
            tolerance, NOISE_FLOOR * metrics["largest"]
        ):
            return state.rows.select("node", F.col("result_0").alias("value"))

        if len(gram) and metrics["product_0"] > 0.99 * gram[0, 0]:
            max_history = max(1, max_history - 1)
        gram = np.pad(gram[: history_size - 1, : history_size - 1], (1, 0))
        gram[0] = gram[:, 0] = [metrics[name] for name in inner_products]
        weights = _solve_mixing_weights(gram)
    raise RuntimeError(f"no fixed point was reached in {MAX_ITERATIONS} steps")


def _solve_mixing_weights(gram: np.ndarray) -> np.ndarray:
    """Return the weights, summing to 1, of the minimum-norm combination of vectors with this Gram matrix."""
    scale = 1 / np.sqrt(np.diag(gram))
    cosines = gram * np.outer(scale, scale) + 1e-10 * np.eye(len(gram))
    weights = np.linalg.solve(cosines, scale) * scale
    return weights / weights.sum()
