"""Row numbers, running sums and lags over groups of any size, including the whole table.

A window function sorts each group in a single task. This module samples the input to find oversized
groups and splits them into slices of consecutive rows. The window is evaluated within each slice,
and one summary row per slice carries the state into the next. The sample and summaries scale with
the number of shuffle partitions rather than the data volume.

``order`` is ascending with nulls first and must uniquely identify each row within its group. The input
is read several times, so it is materialized first unless the caller passes ``stored=True``.
``slices`` is the setting for the minimum number of rows per slice.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tastemill.core.groups import SortOrder
from tastemill.core.scratch import Snapshot
from tastemill.functions.vectors import array_literal
from tastemill.settings import SLICE_ROWS, Setting, get_shuffle_partitions

SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class _ScanSpec:
    """Defines how a prefix scan is evaluated within a slice and how its state is merged across slices."""

    summarize: Callable[[Column, Column], Column]
    merge: Callable[[list], object]
    evaluate: Callable[[Column, WindowSpec, Column], Column]


_SUM_SCAN = _ScanSpec(
    summarize=lambda value, sort_key: F.sum(value),
    merge=lambda states: sum(state for state in states if state is not None),
    evaluate=lambda value, window, carry_in: (
        F.coalesce(carry_in, F.lit(0))
        + F.coalesce(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)),
            F.lit(0),
        )
    ),
)
_PRIOR_MAX_SCAN = _ScanSpec(
    summarize=lambda value, sort_key: F.max(value),
    merge=lambda states: max(
        (state for state in states if state is not None), default=None
    ),
    evaluate=lambda value, window, carry_in: F.greatest(
        carry_in, F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    ),
)
_LAG_SCAN = _ScanSpec(
    summarize=F.max_by,
    merge=lambda states: states[-1],
    evaluate=lambda value, window, carry_in: F.when(
        F.row_number().over(window) > 1, F.lag(value).over(window)
    ).otherwise(carry_in),
)


def running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    values: dict[str, Column],
    stored=False,
    slices=SLICE_ROWS,
) -> DataFrame:
    """Add each value's cumulative sum within the group, including the current row. Nulls count as 0."""
    return _run_scan(_SUM_SCAN, rows, keys, order, values, stored, slices)


def add_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    name: str,
    start: int = 1,
    stored=False,
    slices=SLICE_ROWS,
) -> DataFrame:
    """Add consecutive row numbers within each group, beginning at ``start``."""
    numbered_df = running_sums(rows, keys, order, {name: F.lit(1)}, stored, slices)
    return numbered_df.withColumn(name, F.col(name) + (start - 1))


def prior_maxima(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    values: dict[str, Column],
    stored=False,
) -> DataFrame:
    """Add each value's maximum over the preceding rows in the group, or null if there are none."""
    return _run_scan(_PRIOR_MAX_SCAN, rows, keys, order, values, stored)


def previous_values(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    values: dict[str, Column],
    stored=False,
) -> DataFrame:
    """Add each value lagged by one row within the group, or null for the first row."""
    return _run_scan(_LAG_SCAN, rows, keys, order, values, stored)


def _run_scan(
    scan: _ScanSpec,
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    values: dict[str, Column],
    stored: bool,
    slices: Setting = SLICE_ROWS,
) -> DataFrame:
    if stored:
        n_rows = rows.count()
    else:
        snapshot = Snapshot(rows)
        rows, n_rows = snapshot.rows, snapshot.count
    sort_key = F.struct(
        _fields(keys or [F.lit(0)]).alias("group"), _fields(order).alias("place")
    )
    bounds = _find_slice_boundaries(
        rows, n_rows, sort_key, slices, whole_table=not keys
    )
    if bounds:
        # The bounds have nullable fields. Cast the sort key to that type once to avoid a cast per comparison.
        sort_key_type = rows.select(sort_key).schema[0].dataType.toNullable()
        bounds_array = array_literal(bounds, ArrayType(sort_key_type))
        rows = _with_slice_id(
            rows.withColumn("_position", sort_key.cast(sort_key_type)),
            bounds_array,
            len(bounds),
        )
        carry_in = _compute_carry_in(scan, rows, values, bounds, bounds_array)
        keys = [*keys, "_slice"]
    else:
        carry_in = dict.fromkeys(values, F.lit(None))
    window = Window.partitionBy(*keys).orderBy(*order)
    result_cols = {
        name: scan.evaluate(value, window, F.col(f"_carried_{name}"))
        for name, value in values.items()
    }
    carry_cols = {f"_carried_{name}": carry_in[name] for name in values}
    return (
        rows.withColumns(carry_cols)
        .withColumns(result_cols)
        .drop("_position", "_slice", *carry_cols)
    )


def _fields(columns: SortOrder) -> Column:
    exprs = (F.col(column) if isinstance(column, str) else column for column in columns)
    return F.struct(*(column.alias(f"f{i}") for i, column in enumerate(exprs)))


def _find_slice_boundaries(
    rows: DataFrame, n_rows: int, sort_key: Column, slices: Setting, whole_table: bool
) -> list[dict]:
    """Estimate inclusive upper bounds of evenly sized slices for groups that span at least one full slice."""
    spark = rows.sparkSession
    n_slices = min(4 * get_shuffle_partitions(spark), n_rows // slices.of(spark))
    if n_rows == 0 or (n_slices < 3 and not whole_table):
        return []
    n_slices = max(n_slices, 3)
    sample_df = rows.sample(min(1.0, n_slices * SAMPLES_PER_SLICE / n_rows), seed=0)
    sorted_keys = F.col("ascending")
    slice_numbers = F.sequence(F.lit(1), F.lit(n_slices - 1))
    quantiles = F.transform(
        slice_numbers,
        lambda n: sorted_keys[(n / n_slices * F.size(sorted_keys)).cast("int")],
    )
    sorted_sample_df = sample_df.agg(
        F.sort_array(F.collect_list(sort_key)).alias("ascending")
    )
    bounds = json.loads(sorted_sample_df.select(F.to_json(quantiles)).first()[0])
    bounds_per_group = Counter(str(bound["group"]) for bound in bounds)
    return list(
        {
            str(bound): bound
            for bound in bounds
            if bounds_per_group[str(bound["group"])] > 1
        }.values()
    )


def _with_slice_id(rows: DataFrame, bounds_array: Column, n_bounds: int) -> DataFrame:
    """Add ``_slice``, the number of bounds below the row's sort key, using binary search."""
    rows = rows.withColumn("_slice", F.lit(0))
    slice_id = F.col("_slice")
    for bit in reversed(range(n_bounds.bit_length())):
        exceeds_bound = F.get(bounds_array, slice_id + (2**bit - 1)) < F.col(
            "_position"
        )
        rows = rows.withColumn(
            "_slice", F.when(exceeds_bound, slice_id + 2**bit).otherwise(slice_id)
        )
    return rows


def _compute_carry_in(
    scan: _ScanSpec,
    rows: DataFrame,
    values: dict[str, Column],
    bounds: list[dict],
    bounds_array: Column,
) -> Column:
    """Return a struct of the state accumulated over the group's preceding slices, or null if there are none."""
    sort_key = F.col("_position")
    # Aggregate rows of other groups under a null key, since a filter would re-evaluate the binary search.
    slice_id = F.when(
        sort_key["group"] == F.get(bounds_array, "_slice")["group"], F.col("_slice")
    )
    summary_df = rows.groupBy(slice_id.alias("_slice")).agg(
        *(scan.summarize(value, sort_key).alias(name) for name, value in values.items())
    )
    summary_by_slice = {row["_slice"]: row for row in summary_df.collect()}
    totals: list[dict] = []
    for i, bound in enumerate(bounds):
        is_same_group = i > 0 and bounds[i - 1]["group"] == bound["group"]
        states = (
            [totals[-1], summary_by_slice[i]]
            if is_same_group
            else [summary_by_slice[i]]
        )
        totals.append(
            {name: scan.merge([state[name] for state in states]) for name in values}
        )
    prev_slice_id = F.col("_slice") - 1
    totals_array = array_literal(totals, ArrayType(summary_df.drop("_slice").schema))
    return F.when(
        sort_key["group"] == F.get(bounds_array, prev_slice_id)["group"],
        F.get(totals_array, prev_slice_id),
    )


def exact_percentiles(
    rows: DataFrame, column: str, percents: Sequence[int]
) -> list[int | None]:
    """Return the exact nearest-rank percentiles of a column, ignoring nulls.

    A quantile sketch brackets each percentile. Values between brackets are aggregated into buckets,
    so only about 0.1% of the rows are shuffled and sorted per percentile.
    """
    value = F.col(column)
    non_null_df = rows.select(column).filter(value.isNotNull())
    margin = 0.0005
    probabilities = [
        min(1.0, max(0.0, p / 100 + offset))
        for p in percents
        for offset in (-margin, margin)
    ]
    sketch = F.percentile_approx(column, probabilities, round(5 / margin))
    total, bounds = non_null_df.agg(F.count("*"), sketch).first()
    if total == 0:
        return [None] * len(percents)
    in_bracket = F.lit(False)
    for low, high in zip(bounds[::2], bounds[1::2]):
        in_bracket |= value.cast("double").between(float(low), float(high))
    bucket = sum((value > bound).cast("int") for bound in bounds)
    counts_df = non_null_df.groupBy(
        bucket.alias("lump"), F.when(in_bracket, value).alias("exact")
    ).agg(F.max(column).alias(column), F.count("*").alias("n"))
    cumulative_df = running_sums(counts_df, [], [column], {"reached": F.col("n")})
    percentile_exprs = (
        F.min(F.when(F.col("reached") * 100 >= p * total, value)) for p in percents
    )
    return list(cumulative_df.agg(*percentile_exprs).first())
