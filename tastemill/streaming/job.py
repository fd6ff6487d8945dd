"""Base class and state store defaults for streaming jobs.

Spark replays an interrupted micro-batch from its checkpoint with the same batch ID and rows. A job
uses that ID as the table version: it reads its tables as of before that version, and commits are
idempotent per version. This gives exactly-once results no matter where the job is interrupted.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tastemill.core.parallel import run_parallel
from tastemill.core.scratch import materialize, scratch_scope
from tastemill.session import set_defaults, tune
from tastemill.sources.versioned import VersionedTable

# Late data is never dropped, so there is no watermark and the unbounded state must stay off-heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report costs a lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder`` and resumes from them on restart."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = tune(spark), folder

    def table(self, name: str, schema: str, key: Sequence[str] = ()) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, key)

    def commit(self, version: int, changes: dict[VersionedTable, DataFrame]) -> None:
        """Append or upsert rows into multiple tables in parallel."""
        run_parallel(
            self.spark,
            *(partial(table.commit, version, df) for table, df in changes.items()),
        )

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan, including any stateful operators."""
        [stream] = streams
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, version: int) -> None:
        """Apply one micro-batch of the ``transform`` output to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start the query with the given trigger, defaulting to ``availableNow``."""
        set_defaults(self.spark, STATE_DEFAULTS)
        return (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self._on_batch)
            .start()
        )

    def _on_batch(self, batch: DataFrame, version: int) -> None:
        # Materialize the batch so the stateful plan runs exactly once and downstream queries are
        # planned by the job's own session, which has adaptive query execution enabled.
        with scratch_scope():
            self.process(materialize(batch, read_with=self.spark), version)
