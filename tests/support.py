"""Helpers for comparing Spark results with independent reference results."""

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from tastemill import settings
from tastemill.core import files

# Low thresholds that force small test tables through the large-table and hot-key code paths.
TINY_LIMITS = {
    settings.SLICE_ROWS.key: 5,
    settings.SCORING_BLOCK_SIZE.key: 24,
    settings.TILE_CELLS.key: 100,
    settings.BROADCAST_BYTES.key: 0,
    settings.LONG_HISTORY_THRESHOLD.key: 6,
    settings.TILE_ENTRIES.key: 24,
    settings.BUCKET_SKEW_THRESHOLD.key: 2,
    settings.EDGES_PER_TASK.key: 3,
    settings.BROADCAST_ROWS.key: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before(path_part: str) -> Iterator[None]:
    """Allow data writes, but simulate a crash before writing any marker whose path contains ``path_part``."""
    original_write = files.write_document

    def write_or_crash(spark: SparkSession, path: str, document: dict) -> None:
        if path_part in path:
            raise SimulatedCrash(path)
        original_write(spark, path, document)

    with patch.object(files, "write_document", write_or_crash):
        yield


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the number of shuffle records written by its own physical plan."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def total_shuffled_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6f}" for value in row if isinstance(value, float)
    ]


def assert_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs have the same rows, ignoring order; floats may differ by ``tolerance``."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert _values_match(
            left, right, tolerance
        ), f"{left} != {right} ({len(actual_rows)} rows, {len(expected_rows)} wanted)"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, query: str, folder: str) -> None:
    expected = connect_duckdb(folder).sql(query)
    types = [str(name).lower().replace("varchar", "string") for name in expected.types]
    types = [f"array<{name[:-2]}>" if name.endswith("[]") else name for name in types]
    assert df.dtypes == list(zip(expected.columns, types))
    assert_rows(df, expected.fetchall())
