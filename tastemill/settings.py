"""Size thresholds that control how work is partitioned into tasks. None of them affects exact results.

Each is a Spark config option, so it can be set with ``--conf`` or ``spark.conf.set``.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark setting and its default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Minimum rows per slice when splitting ordered groups.
SLICE_ROWS = Setting("spark.tastemill.ordered.sliceRows", 50_000)

# Number of vectors on each side of a scoring task.
SCORING_BLOCK_SIZE = Setting("spark.tastemill.scoring.blockVectors", 65_536)

# Stored entries per sparse matrix tile. Longer rows are split by column.
TILE_CELLS = Setting("spark.tastemill.matrix.tileCells", 1_000_000)

# Memory budget for a decomposition outside the executors. Above it, the basis is partitioned.
BROADCAST_BYTES = Setting("spark.tastemill.matrix.broadcastBytes", 256 * 2**20)

# Histories longer than this are never aggregated into one row, and random walks may split them into chunks.
LONG_HISTORY_THRESHOLD = Setting("spark.tastemill.pairs.longHistory", 1_000)

# History entries per task when counting item co-occurrences.
TILE_ENTRIES = Setting("spark.tastemill.pairs.tileEntries", 500_000)

# Similarity buckets with more users than this are split before pairwise comparison.
BUCKET_SKEW_THRESHOLD = Setting("spark.tastemill.pairs.crowdedBucket", 64)

# Maximum edges for a single task. Larger graphs are first reduced to this size in distributed passes.
EDGES_PER_TASK = Setting("spark.tastemill.graph.taskEdges", 250_000)

# A narrow numeric lookup table is broadcast if it is known to have at most this many rows.
BROADCAST_ROWS = Setting("spark.tastemill.join.broadcastRows", 500_000)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_task_count(
    spark: SparkSession, work_units: int, smallest: int, largest: int
) -> int:
    """Return a task count, targeting one per core with ``smallest`` to ``largest`` work units per task."""
    cores = spark.sparkContext.defaultParallelism
    return max(1, ceil(work_units / largest), min(cores, work_units // smallest))
