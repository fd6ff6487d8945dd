"""Regularized least squares for every row of a sparse matrix, given its column vectors.

Vectors are hash-partitioned by id. Matrix entries are partitioned once and reused, so both sender and
receiver know which vectors a task needs from each partition, and a solve shuffles only packed values.

A short row's entries are stored in the row's partition. The normal equations are a sum over a row's
entries, so a long row's entries are partitioned by column instead and only partial sums are shuffled.
The solution is the same as if the row were solved in a single task.
"""

from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.core.groups import join_lookup, hash_bucket, count_by
from tastemill.core.scratch import Snapshot, persist_and_checkpoint, release_rdds
from tastemill.functions.arrow import (
    compress_columns,
    decompress,
    pack_arrays,
    to_matrix,
    unpack,
)
from tastemill.linalg.placed import (
    exchanged,
    in_every_task,
    in_pieces,
    kept,
    sent,
    stored,
)
from tastemill.linalg.tasks import apply_per_task
from tastemill.schemas import NUM_FACTORS
from tastemill.settings import TILE_CELLS, choose_task_count

SMALLEST_TILE = 10_000

# Mantissa bits kept in a solve's input vectors: eleven decimal digits, leaving two bytes of each double zero.
BITS = 37

# Target number of values a task gathers for one batched matrix product.
_GATHERED = 2**19

# Number of slices in which a DataFrame's vectors are packed for each partition.
_SLICES = 32

# Ids, with a vector or a matrix of sums for each id.
Entries = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Objective:
    """A row ``x`` minimizes ``x @ base @ x + sum(weight * (x @ y)**2 - 2 * gain * value * (x @ y))``.

    The sum runs over the row's entries, where ``y`` is each entry's column vector.
    """

    base: np.ndarray
    weight: float = 1.0
    gain: float = 1.0

    def solve(self, sums: np.ndarray) -> np.ndarray:
        """Solve the normal equations for a batch of rows, given ``sum(outer(y, [y, value]))`` for each."""
        return np.linalg.solve(
            self.base + self.weight * sums[..., :-1], self.gain * sums[..., -1:]
        )[..., 0]


class PartitionedVectors:
    """The sorted ids and vectors of each partition, plus the intermediate RDDs they are computed from."""

    def __init__(self, spark: SparkSession, homes: RDD, *steps: RDD):
        self._spark = spark
        self.homes = kept(homes)
        self._steps = steps

    def checkpoint(self) -> None:
        """Materialize and checkpoint the vectors so that all upstream vectors can be closed."""
        persist_and_checkpoint(self._spark, self.homes).count()

    def gram(self) -> np.ndarray:
        """Return the Gram matrix: the sum of each vector's outer product with itself."""
        return (
            self.homes.values()
            .map(lambda entries: entries[1].T @ entries[1])
            .treeReduce(np.add)
        )

    def table(self) -> DataFrame:
        """Return a materialized DataFrame of ``id, vector``."""
        return stored(
            self._spark, self.homes.flatMapValues(lambda entries: in_pieces(*entries))
        ).toDF("id", "vector")

    def close(self) -> None:
        release_rdds([self.homes, *self._steps])


class RowSolver:
    """Solver that partitions ``row, col, value`` entries once and reuses them across repeated solves.

    The solvers of a matrix and its transpose are co-partitioned, so each uses the other's results without
    repartitioning. Any vector dimension works, but shuffle volume is minimized for ``width``.
    """

    def __init__(self, cells: DataFrame, n_cells: int, width: int = NUM_FACTORS):
        # A task also holds a vector for nearly every entry, so it gets fewer entries than a matrix tile.
        self._spark = cells.sparkSession
        max_cells = max(1, TILE_CELLS.of(cells.sparkSession) // 4)
        self._n_tasks = n_tasks = choose_task_count(
            self._spark, n_cells, SMALLEST_TILE, max_cells
        )
        # A row is long if it doesn't fit in one task, or its vectors are larger than one partial sum per task.
        long_rows = Snapshot(
            count_by(cells, "row").filter(
                F.col("n") > min(max_cells, n_tasks * (width + 1))
            )
        )
        with_counts = join_lookup(
            cells, long_rows.rows, "row", "left", lookup_rows=long_rows.count
        )
        is_long = F.isnotnull("n")
        row_partition = self._home("row")
        col_partition = self._home("col")
        assigned = with_counts.select(
            *(
                F.col(name).cast(dtype)
                for name, dtype in (
                    ("row", "long"),
                    ("col", "long"),
                    ("value", "double"),
                )
            ),
            F.when(is_long, col_partition).otherwise(row_partition).alias("task"),
            F.when(is_long, -1 - row_partition)
            .otherwise(col_partition)
            .alias("partner"),
        )
        packed = sent(
            apply_per_task(
                [assigned], n_tasks, _pack_cells, "task int, cells binary"
            ).rdd,
            n_tasks,
        )
        self._tiles = kept(
            in_every_task(lambda task, payloads: _MatrixTile(task, *payloads), packed)
        )
        requests = exchanged(self._tiles.mapValues(_MatrixTile.wanted), n_tasks)
        self._routes = kept(in_every_task(lambda _, pairs: dict(pairs), requests))
        self._routes.count()

    def _home(self, key: str) -> Column:
        return hash_bucket(self._n_tasks, F.col(key).cast("long"))

    def solve(self, columns: Snapshot, objective: Objective) -> DataFrame:
        """Return each row's ``id`` and optimal ``vector``, given the ids and vectors of the columns."""
        with (
            closing(self.place(columns.rows, len(objective.base))) as col_vectors,
            closing(self.solve_placed(col_vectors, objective)) as row_vectors,
        ):
            return row_vectors.table()

    def place(self, vectors: DataFrame, width: int) -> PartitionedVectors:
        """Hash-partition a DataFrame of ids and vectors by id."""
        slices = vectors.toDF("id", "vector").withColumns(
            {
                "task": self._home("id"),
                "slice": hash_bucket(_SLICES, F.lit("slice"), "id"),
            }
        )
        packed = slices.groupBy("task", "slice").applyInArrow(
            _pack_vectors, "task int, vectors binary"
        )
        partitions = in_every_task(
            lambda _, payloads: _merge_sorted_by_id(map(unpack, payloads), width),
            sent(packed.rdd, self._n_tasks),
        )
        return PartitionedVectors(self._spark, partitions)

    def solve_placed(
        self, columns: PartitionedVectors, objective: Objective, bits: int = BITS
    ) -> PartitionedVectors:
        """Solve for each row's vector, using the column vectors rounded to ``bits`` significant bits."""
        width = len(objective.base)

        def pack_requested_vectors(_: int, values: Iterator) -> dict[int, bytes]:
            routes, (ids, vectors) = values
            vectors = _round_mantissa(vectors, bits)
            return {
                dest: compress_columns(_lookup_vectors(ids, vectors, col_ids).ravel())
                for dest, col_ids in routes.items()
            }

        def solve_short_rows(
            _: int, values: Iterator
        ) -> tuple[Entries, dict[int, Entries]]:
            tile, (ids, vectors) = next(values), next(values)
            return tile.solve(
                objective, tile.gather(ids, _round_mantissa(vectors, bits), values)
            )

        def solve_long_rows(_: int, values: Iterator) -> Entries:
            (short_rows, _), *messages = values
            return (
                _merge_sorted_by_id(
                    [
                        short_rows,
                        _solve_from_partial_sums(
                            objective, [sums for _, sums in messages]
                        ),
                    ],
                    width,
                )
                if messages
                else short_rows
            )

        vectors = exchanged(
            in_every_task(pack_requested_vectors, self._routes, columns.homes),
            self._n_tasks,
        )
        solved = kept(
            in_every_task(solve_short_rows, self._tiles, columns.homes, vectors)
        )
        partial_sums = exchanged(solved.mapValues(itemgetter(1)), self._n_tasks)
        return PartitionedVectors(
            self._spark, in_every_task(solve_long_rows, solved, partial_sums), solved
        )

    def close(self) -> None:
        release_rdds([self._routes, self._tiles])


class _MatrixTile:
    """One task's matrix entries, sorted by row.

    An entry's ``partner`` is its column's partition, or ``-1 - row_partition`` for a long row.
    """

    def __init__(self, task: int, packed: bytes | None = None):
        rows, cols, self._values, partners = (
            decompress(packed) if packed else np.empty((4, 0), np.int64)
        )
        self._cols, first_indices, col_indices = np.unique(
            cols, return_index=True, return_inverse=True
        )
        self._senders = _group_indices_by_key(
            np.where(partners < 0, task, partners)[first_indices]
        )
        self._local = self._senders.pop(task, first_indices[:0])
        self._sources = col_indices.astype(np.int32)
        self._rows, self._starts, self._lengths = np.unique(
            rows, return_index=True, return_counts=True
        )
        self._partners = partners[self._starts]

    def wanted(self) -> dict[int, np.ndarray]:
        """Return the column ids needed from each remote partition."""
        return {
            partition: self._cols[indices]
            for partition, indices in self._senders.items()
        }

    def gather(
        self,
        ids: np.ndarray,
        local_vectors: np.ndarray,
        messages: Iterator[tuple[int, bytes]],
    ) -> np.ndarray:
        """Assemble the tile's column vectors from local vectors and those received from other partitions."""
        vectors = np.empty((len(self._cols), local_vectors.shape[1]))
        vectors[self._local] = _lookup_vectors(
            ids, local_vectors, self._cols[self._local]
        )
        for partition, packed in messages:
            vectors[self._senders[partition]] = decompress(packed)[0].reshape(
                -1, vectors.shape[1]
            )
        return vectors

    def solve(
        self, objective: Objective, vectors: np.ndarray
    ) -> tuple[Entries, dict[int, Entries]]:
        """Return the short rows' solutions, and the long rows' partial sums (upper triangles) by row partition."""
        width = vectors.shape[1]
        is_long = self._partners < 0
        short_rows = np.flatnonzero(~is_long)
        long_rows = np.flatnonzero(is_long)
        upper = np.triu_indices(width, m=width + 1)
        solutions = np.empty((len(short_rows), width))
        triangles = np.empty((len(long_rows), len(upper[0])))
        for indices, sums in self._sums(short_rows, vectors):
            solutions[indices] = objective.solve(sums)
        for indices, sums in self._sums(long_rows, vectors):
            triangles[indices] = sums[:, *upper]
        by_partition = _group_indices_by_key(-1 - self._partners[long_rows])
        partial_sums = {
            dest: (self._rows[long_rows[indices]], triangles[indices])
            for dest, indices in by_partition.items()
        }
        return (self._rows[short_rows], solutions), partial_sums

    def _sums(
        self, rows: np.ndarray, vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices into ``rows`` with their normal-equation sums, in batches of equal-length rows."""
        width = vectors.shape[1]
        for length, group_indices in _group_indices_by_key(self._lengths[rows]).items():
            n_batches = min(
                len(group_indices),
                1 + len(group_indices) * (length + width) * width // _GATHERED,
            )
            for indices in np.array_split(group_indices, n_batches):
                cells = self._starts[rows[indices], None] + np.arange(length)
                gathered = vectors[self._sources[cells]]
                yield indices, gathered.mT @ np.dstack([gathered, self._values[cells]])


def _solve_from_partial_sums(
    objective: Objective, partial_sums: list[Entries]
) -> Entries:
    """Solve the long rows by adding up the upper-triangular partial sums received from the tasks."""
    ids = np.unique(np.concatenate([row_ids for row_ids, _ in partial_sums]))
    width = len(objective.base)
    sums = np.zeros((len(ids), width, width + 1))
    upper = np.triu_indices(width, m=width + 1)
    for row_ids, triangles in partial_sums:
        sums[np.searchsorted(ids, row_ids)[:, None], *upper] += triangles
    sums[..., :-1] += np.triu(sums[..., :-1], 1).mT
    return ids, objective.solve(sums)


def _pack_cells(cells: pa.Table) -> Iterator[dict]:
    cells = cells.sort_by([("row", "ascending"), ("col", "ascending")])
    columns = (cells[name].to_numpy() for name in ("row", "col", "value", "partner"))
    yield {"task": pa.array([cells["task"][0]]), "cells": [compress_columns(*columns)]}


def _pack_vectors(rows: pa.Table) -> pa.Table:
    return pa.table(
        {
            "task": rows["task"][:1],
            "vectors": [pack_arrays(rows["id"].to_numpy(), to_matrix(rows["vector"]))],
        }
    )


def _merge_sorted_by_id(chunks: Iterable[Entries], width: int) -> Entries:
    ids, vectors = map(
        np.concatenate, zip((np.empty(0, np.int64), np.empty((0, width))), *chunks)
    )
    order = np.argsort(ids)
    return ids[order], vectors[order]


def _lookup_vectors(
    ids: np.ndarray, vectors: np.ndarray, requested_ids: np.ndarray
) -> np.ndarray:
    """Return the vectors for ``requested_ids``, using a zero vector for any missing id."""
    if len(ids) == 0:
        return np.zeros((len(requested_ids), vectors.shape[1]))
    indices = np.searchsorted(ids[:-1], requested_ids)
    return np.where((ids[indices] == requested_ids)[:, None], vectors[indices], 0.0)


def _group_indices_by_key(keys: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct key to the sorted indices at which it occurs."""
    order = np.argsort(keys, kind="stable").astype(np.int32)
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys.tolist(), np.split(order, starts[1:])))


def _round_mantissa(values: np.ndarray, bits: int) -> np.ndarray:
    mantissas, exponents = np.frexp(values)
    return np.ldexp(np.rint(mantissas * 2.0**bits), exponents - bits)
