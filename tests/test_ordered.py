import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tastemill.core import ordered
from tests.support import assert_rows

ORDER = ["time", "seq"]


@pytest.fixture(scope="module")
def rows(spark):
    """Build skewed data with two hot keys (one null), tied and null timestamps, and null values."""
    rng = random.Random(1)
    keys = ["hot"] * 10 + [None] * 8 + list("abcdefghijkl")
    records = [
        (
            rng.choice(keys),
            rng.choice([None, 5, 5, 5, rng.randint(-9, 9)]),
            seq,
            rng.choice([None, seq % 17]),
        )
        for seq in range(900)
    ]
    return spark.createDataFrame(records, "key string, time long, seq long, value long")


@pytest.mark.parametrize("keys", [[], ["key"]], ids=["whole table", "per key"])
def test_partitioned_scans_match_window_functions(rows, tiny_limits, keys):
    window = Window.partitionBy(*keys).orderBy(*ORDER)
    value = F.col("value")
    expected = {
        ordered.running_sums: F.coalesce(F.sum(value).over(window), F.lit(0)),
        ordered.prior_maxima: F.max(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        ordered.previous_values: F.lag(value).over(window),
    }
    for scan, window_expr in expected.items():
        assert_rows(
            scan(rows, keys, ORDER, {"result": value}),
            rows.withColumn("result", window_expr),
        )


def test_row_numbering_spreads_hot_key_across_partitions(spark, rows, tiny_limits):
    numbered = ordered.add_row_number(rows, ["key"], ORDER, "place").cache()
    hot_key_rows = (
        numbered.withColumn("task", F.spark_partition_id())
        .filter(F.col("key") == "hot")
        .collect()
    )
    numbered.unpersist()
    assert len({row.task for row in hot_key_rows}) > 1
    assert sorted(row.place for row in hot_key_rows) == list(
        range(1, len(hot_key_rows) + 1)
    )


@pytest.mark.parametrize("n_rows", [0, 1, 2])
def test_row_numbering_with_fewer_rows_than_partitions(spark, n_rows):
    numbered = ordered.add_row_number(
        spark.range(n_rows), [], [-F.col("id")], "place", start=0
    )
    assert_rows(numbered, [(n, n_rows - 1 - n) for n in range(n_rows)])


def test_exact_percentiles(spark):
    rng = random.Random(2)
    values = [
        rng.choice([7, 2**60 + rng.randint(0, 50), rng.randint(-(10**6), 10**6)])
        for _ in range(30_000)
    ]
    df = spark.createDataFrame([(value,) for value in [None, *values]], "value long")
    percents = [1, 20, 50, 60, 90, 100]
    expected = [
        sorted(values)[-(-percent * len(values) // 100) - 1] for percent in percents
    ]
    assert ordered.exact_percentiles(df, "value", percents) == expected
    assert ordered.exact_percentiles(df.filter(F.isnull("value")), "value", [50]) == [
        None
    ]
