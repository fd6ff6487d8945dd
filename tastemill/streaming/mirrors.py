"""Table snapshots in Spark's state store, so a batch can look up its keys without a table scan.

A job reads its own commits back as a stream and aggregates them together with the incoming keys. In
update mode, Spark then emits the stored row for every key in the batch. Commits that the stream has
not consumed yet, for example during a multi-batch catch-up run, are read directly from their files.
"""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.core.groups import join_lookup, first_per_group, union_all
from tastemill.core.parallel import map_parallel
from tastemill.core.scratch import materialize
from tastemill.sources.versioned import VersionedTable
from tastemill.streaming.job import StreamJob


class KeyedSnapshot:
    """Tracks the latest row per ``key`` of a table. Keys must never be deleted from the table."""

    def __init__(self, table: VersionedTable, key: Sequence[str]):
        self.table, self.key = table, list(key)

    def answers(self, incoming: DataFrame) -> DataFrame:
        """Stream the stored rows for a superset of the incoming keys, each with its source ``_step``."""
        # Every row is also grouped under a null key, which tells each batch the latest step in the snapshot.
        state_keys = F.explode(F.array(F.struct(*self.key), F.lit(None))).alias("slot")
        value_columns = [name for name in self.table.columns if name not in self.key]
        changes = self.table.follow().select(
            state_keys,
            F.struct("_version", "_step", *value_columns, *self.key).alias("row"),
        )
        latest = (
            union_all([changes, incoming.select(state_keys)])
            .groupBy("slot")
            .agg(F.max("row").alias("row"))
        )
        return _unpack_struct(latest, "row")

    def complete(self, lookup: DataFrame, version: int) -> DataFrame:
        """Merge a batch's lookup results with commits before ``version`` that the stream has not consumed."""
        [last_step] = lookup.agg(F.max("_step")).first()
        combined = union_all(
            [lookup, self.table.written_after(last_step, before=version)]
        )
        return materialize(
            first_per_group(combined, self.key, [F.desc("_version")]).select(
                self.table.columns
            )
        )


class SnapshotLookupJob(StreamJob):
    """A streaming job that looks up previously committed rows for the keys in each batch."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._mirrors: list[KeyedSnapshot] = []

    def mirrored(self, table: VersionedTable, key: Sequence[str]) -> VersionedTable:
        """Register a table for lookup by ``key`` in every batch, and return it."""
        self._mirrors.append(KeyedSnapshot(table, key))
        return table

    def arrivals(self, *streams: DataFrame) -> DataFrame:
        """Return the input rows to process, which must include the key columns of every snapshot."""
        return super().transform(*streams)

    @abstractmethod
    def update(
        self, batch: DataFrame, snapshots: list[DataFrame], version: int
    ) -> None:
        """Apply one batch of input rows to the job's tables.

        ``snapshots`` holds a subset of each registered table: the rows for the batch's keys plus some
        extra rows, including the one with the greatest values in the latest non-empty commit.
        """

    def transform(self, *streams: DataFrame) -> DataFrame:
        incoming = self.arrivals(*streams)
        parts = [incoming, *(snapshot.answers(incoming) for snapshot in self._mirrors)]
        return union_all(
            [
                part.select(F.struct("*").alias(f"part_{n}"))
                for n, part in enumerate(parts)
            ]
        )

    def process(self, batch: DataFrame, version: int) -> None:
        incoming, *lookups = (_unpack_struct(batch, name) for name in batch.columns)
        # Skip batches that only update the snapshots; committing them would retrigger the job indefinitely.
        if not incoming.isEmpty():
            snapshots = map_parallel(
                self.spark,
                lambda snapshot, lookup: snapshot.complete(lookup, version),
                self._mirrors,
                lookups,
            )
            self.update(incoming, snapshots, version)


def filter_by_keys(batch: DataFrame, snapshot: DataFrame, key: list[str]) -> DataFrame:
    """Return the rows of ``snapshot`` whose key appears in ``batch``."""
    return join_lookup(snapshot, batch.select(key).distinct(), key, "left_semi")


def _unpack_struct(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.isnotnull(column)).select(f"{column}.*")
