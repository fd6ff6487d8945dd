import numpy as np
from pyspark.sql import functions as F

from tastemill.core.scratch import Snapshot
from tastemill.linalg import least_squares
from tests.support import assert_rows


def test_tasks_process_vectors_in_small_batches(spark, monkeypatch):
    n_oversized_batches = spark.sparkContext.accumulator(0)
    original_to_matrix = least_squares.to_matrix

    def to_matrix_spy(vectors) -> np.ndarray:
        n_oversized_batches.add(int(len(vectors) > 200))
        return original_to_matrix(vectors)

    monkeypatch.setattr(least_squares, "to_matrix", to_matrix_spy)
    ids = spark.range(1, 2_001)
    entries = ids.selectExpr(
        "id % 2 AS row", "id AS col", "double(id * (id % 2 + 1)) AS value"
    )
    col_vectors = Snapshot(ids.select("id", F.array(F.col("id") * 1.0).alias("vector")))
    solution = least_squares.RowSolver(entries, 2_000).solve(
        col_vectors, least_squares.Objective(np.zeros((1, 1)))
    )
    assert_rows(solution, [(0, [1.0]), (1, [2.0])])
    assert n_oversized_batches.value == 0
