"""Vector arithmetic on ``array<double>`` columns."""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

from tastemill.functions.arrow import to_matrix


def array_literal(
    values: Sequence, data_type: DataType | str = "array<double>"
) -> Column:
    """Build an array literal of any length as a single expression that is constant-folded once."""
    return F.from_json(F.lit(json.dumps(list(values), default=str)), data_type)


def multiply_elementwise(vector: Column, weights: Sequence[float]) -> Column:
    """Multiply each vector element by the corresponding weight."""
    return F.zip_with(
        vector, array_literal(weights), lambda value, weight: value * weight
    )


def inner(left: Column, right: Column) -> Column:
    """Compute the dot product in the JVM, or null if either vector is null. See also ``dot``."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def squared_norm(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)


def norm(vector: Column) -> Column:
    return F.sqrt(squared_norm(vector))


def is_nonzero(vector: Column) -> Column:
    return F.exists(vector, lambda x: x * x > 0)


def is_finite(vector: Column) -> Column:
    """Check that no element is null, infinite or NaN. Relies on Spark ordering NaN above infinity."""
    return F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def unit(vector: Column) -> Column:
    """Normalize a non-zero vector to unit L2 norm."""
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda acc, x: acc + x * x,
        lambda sum_squares: F.transform(
            vector, lambda x: F.try_divide(x, F.sqrt(sum_squares))
        ),
    )


def dot(left_col: str, right_col: str) -> Column:
    """Compute the dot product of non-null vectors in Arrow batches, which is faster than a SQL lambda."""

    @F.arrow_udf(DoubleType())
    def rowwise_dot(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(np.einsum("ij,ij->i", to_matrix(a), to_matrix(b)))

    return rowwise_dot(left_col, right_col)


def vector_sum(vector_col: str, dim: int, weight_col: str | None = None) -> Column:
    """Sum optionally weighted vectors, using one ``sum`` per dimension to allow map-side aggregation."""
    weight_sql = f" * `{weight_col}`" if weight_col else ""
    sums_sql = ", ".join(f"sum(`{vector_col}`[{i}]{weight_sql})" for i in range(dim))
    return F.expr(f"array({sums_sql})").cast("array<double>")


def zeros(dim: int) -> Column:
    return F.array_repeat(F.lit(0.0), dim)


def random_vector(dim: int, *seeds: Column) -> Column:
    """Hash the seeds into a deterministic pseudorandom vector with values in [-1, 1]."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(dim)), lambda i: F.xxhash64(*seeds, i) / 2.0**63
    )
