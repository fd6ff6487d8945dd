"""Intermediate tables stored in the cluster's shared checkpoint directory.

Writing a table truncates lineage and survives executor loss. Unlike a checkpointed plan, the table also has
accurate size statistics and supports column pruning, so joins are planned well even after many iterations.
"""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tastemill.core import files
from tastemill.session import SharedSettings, is_local

# Without this, shuffle files from every iteration accumulate until the next garbage collection.
_EAGER_SHUFFLE_CLEANUP = SharedSettings(
    {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
)

_CURRENT_SCOPE: ContextVar["Scope"] = ContextVar("scratch tables")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tastemill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_scratch_root(spark).rstrip('/')}/tastemill-{app_id}/{prefix}-{uuid.uuid4().hex}"


class _ScratchTable:
    def __init__(self, rows: DataFrame, read_with: SparkSession | None = None):
        spark = read_with or rows.sparkSession
        path = new_scratch_path(spark, "snapshot")
        rows.write.parquet(path)
        self.rows: DataFrame = spark.read.schema(rows.schema).parquet(path)
        self._system, self._own_folder = files.resolve_hadoop_path(spark, path)
        self._system.deleteOnExit(self._own_folder)
        _CURRENT_SCOPE.get([]).append(self)

    def discard(self) -> None:
        self._system.cancelDeleteOnExit(self._own_folder)
        self._system.delete(self._own_folder, True)


def materialize(rows: DataFrame, read_with: SparkSession | None = None) -> DataFrame:
    """Materialize a DataFrame as a scratch table that lasts until the enclosing scope or the application ends."""
    return _ScratchTable(rows, read_with).rows


class Snapshot(_ScratchTable):
    """Materialized ``rows`` with their ``count`` and other aggregate metrics observed during the write."""

    def __init__(self, rows: DataFrame, **measures: Column):
        observation = Observation()
        aggregates = [column.alias(name) for name, column in measures.items()]
        super().__init__(
            rows.observe(observation, F.count("*").alias("rows"), *aggregates)
        )
        self.measures: dict = observation.get
        self.count: int = self.measures["rows"]

    def advance(self, rows: DataFrame, **measures: Column) -> "Snapshot":
        """Materialize the next iteration's snapshot, then discard this one."""
        with _EAGER_SHUFFLE_CLEANUP.held(rows.sparkSession):
            next_snapshot = Snapshot(rows, **measures)
        self.discard()
        return next_snapshot


def persist_and_checkpoint(spark: SparkSession, rdd: RDD) -> RDD:
    """Persist an RDD and mark it for checkpointing after the first job that computes it."""
    root = _get_scratch_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    rdd.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    return rdd


def release_rdds(rdds: Iterable[RDD]) -> None:
    """Unpersist RDDs and delete their shuffle files and checkpoints. The RDDs must not be read again."""
    for rdd in rdds:
        rdd.unpersist().cleanShuffleDependencies()
        if checkpoint_path := rdd.getCheckpointFile():
            fs, hadoop_path = files.resolve_hadoop_path(rdd.context, checkpoint_path)
            fs.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Cache a DataFrame for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


class Scope(list[_ScratchTable]):
    """Tracks the scratch tables created in a ``scratch_scope`` block."""

    def __init__(self) -> None:
        super().__init__()
        self._enclosing = _CURRENT_SCOPE.get([])

    def keep(self, table: Snapshot) -> Snapshot:
        """Move a table to the enclosing scope so that it outlives this one."""
        self.remove(table)
        self._enclosing.append(table)
        return table


@contextmanager
def scratch_scope() -> Iterator[Scope]:
    """Delete the scratch tables created in the block on exit. Results used afterwards must not depend on them."""
    token = _CURRENT_SCOPE.set(Scope())
    try:
        yield _CURRENT_SCOPE.get()
    finally:
        for table in _CURRENT_SCOPE.get():
            table.discard()
        _CURRENT_SCOPE.reset(token)
