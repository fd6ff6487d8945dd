"""Co-partition blocks from multiple DataFrames and process them with a per-task Arrow kernel."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.core.groups import union_all
from tastemill.functions.ragged import run_offsets


def apply_per_task(
    inputs: Sequence[DataFrame],
    n_tasks: int,
    kernel: Callable[..., Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Partition the inputs by their ``task`` column and apply ``kernel`` to each partition.

    The kernel receives one Arrow table per input and yields dictionaries of output columns. Callers
    must assign task ids that keep each partition bounded in size. Partition ids are explicit because
    these tasks are compute-heavy on little data: hash partitioning would cause collisions, and
    adaptive query execution would coalesce the partitions.
    """
    input_columns = [df.columns for df in inputs]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        if tables := _split_by_input(batches, input_columns):
            yield from kernel(*tables)

    return _map_tasks(_partition_by_task(inputs, n_tasks), process_partition, schema)


def stream_per_task(
    buffered: DataFrame,
    streamed: Sequence[DataFrame],
    n_tasks: int,
    kernel: Callable[..., Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Like ``apply_per_task``, but only the ``buffered`` rows stay in memory for the whole task.

    The kernel receives the buffered table and an iterator that yields one table per streamed input
    for each ``slice`` value, in ascending order from 0. A task with no buffered rows produces no output.
    """
    inputs = [buffered.withColumn("slice", F.lit(-1)), *streamed]
    input_columns = [df.columns for df in inputs]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        chunks = (
            batch[a:b]
            for batch in batches
            for a, b in pairwise(run_offsets(batch["slice"].to_numpy()))
        )
        slices = (
            _split_by_input(group, input_columns)
            for _, group in groupby(chunks, lambda c: c["slice"][0].as_py())
        )
        for buffered_table, *_ in slices:
            if len(buffered_table):
                return kernel(buffered_table, (tables[1:] for tables in slices))
        return iter(())

    return _map_tasks(
        _partition_by_task(inputs, n_tasks).sortWithinPartitions("slice"),
        process_partition,
        schema,
    )


def _partition_by_task(inputs: Sequence[DataFrame], n_tasks: int) -> DataFrame:
    tagged = union_all(
        [df.withColumn("_input", F.lit(i)) for i, df in enumerate(inputs)]
    )
    # Arrow's writer takes quadratic time on consecutive null arrays, so fill other inputs' rows with empty arrays.
    array_cols = [
        name for name, data_type in tagged.dtypes if data_type.startswith("array")
    ]
    return tagged.withColumns(
        {name: F.coalesce(name, F.array()) for name in array_cols}
    ).repartitionById(n_tasks, "task")


def _split_by_input(
    batches: Iterable[pa.RecordBatch], input_columns: list[list[str]]
) -> list[pa.Table]:
    """Return one table per input, splitting batches as they arrive to avoid buffering rows twice."""
    split_batches = [
        [
            batch.select(names).filter(pc.equal(batch["_input"], i))
            for i, names in enumerate(input_columns)
        ]
        for batch in batches
    ]
    return [
        pa.Table.from_batches(input_batches) for input_batches in zip(*split_batches)
    ]


def _map_tasks(
    df: DataFrame, process_partition: Callable[..., Iterator[dict]], schema: str
) -> DataFrame:
    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(pa.record_batch, process_partition(batches))
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run_and_release, schema)
