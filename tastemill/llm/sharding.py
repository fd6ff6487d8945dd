"""Sharding with fixed virtual slots and a versioned slot-to-shard map.

Each record hashes to a stable slot, one of a few thousand. Spark sums the bytes per slot, and only
that small aggregate is balanced. Rebalancing updates the map and moves whole slots, so most records
keep their shard, and applying a map needs neither a shuffle nor a join.
"""

from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.core import files
from tastemill.core.groups import hash_bucket
from tastemill.core.ordered import add_row_number
from tastemill.core.scratch import Snapshot
from tastemill.functions.vectors import array_literal

UNASSIGNED_SHARD = -1


@dataclass(frozen=True)
class RecordLayout:
    """SQL expressions for a record's key, its size in bytes, and the group to co-locate in one shard.

    Null is a valid key or group, and a null or negative size is treated as 0. Duplicate rows are each
    counted and are assigned to the same shard.
    """

    key: str = "doc_id"
    size: str = "coalesce(octet_length(text), 0) + 1"
    group: str = "text"

    def measures(self) -> list[Column]:
        size = F.greatest(F.expr(self.size).cast("long"), F.lit(0))
        return [F.xxhash64(F.expr(self.key)), F.xxhash64(F.expr(self.group)), size]


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard assignment, with each slot's measured size in bytes.

    Records are hashed to slots by group, so duplicates are co-located. Groups larger than an average
    shard are listed in ``scattered``, and their records are hashed by key instead to avoid skew.
    """

    version: int
    n_shards: int
    shards: list[int]
    slot_bytes: list[int]
    scattered: list[int]
    layout: RecordLayout

    @property
    def shard_bytes(self) -> list[int]:
        return (
            np.bincount(self.shards, self.slot_bytes, self.n_shards)
            .astype(np.int64)
            .tolist()
        )

    def slot_of(self, key: Column, group: Column) -> Column:
        is_oversized = F.array_contains(
            array_literal(self.scattered, "array<long>"), group
        )
        return hash_bucket(len(self.shards), F.when(is_oversized, key).otherwise(group))

    def shard_of(self, slot: Column) -> Column:
        return F.get(array_literal(self.shards, "array<int>"), slot)

    def save(self, spark: SparkSession, directory: str) -> "SlotMap":
        """Publish this version atomically. An existing version is never overwritten."""
        files.write_document(
            spark, f"{directory}/slots-{self.version:08d}.json", asdict(self)
        )
        return self

    @classmethod
    def load(
        cls, spark: SparkSession, directory: str, version: int | None = None
    ) -> "SlotMap":
        """Load a published version, defaulting to the latest."""
        paths = files.glob_paths(
            spark,
            f"{directory}/slots-{'*' if version is None else format(version, '08d')}.json",
        )
        if not paths:
            raise FileNotFoundError(f"no such slot map in {directory}")
        fields = files.read_json_file(spark, paths[-1])
        return cls(**fields | {"layout": RecordLayout(**fields["layout"])})


def plan_shards(
    records: DataFrame,
    n_shards: int,
    n_slots: int = 4_096,
    layout: RecordLayout = RecordLayout(),
) -> SlotMap:
    """Build version 1 of a slot map that balances shards by byte size. For empty input, slots are spread evenly."""
    empty_map = SlotMap(
        0, n_shards, [UNASSIGNED_SHARD] * n_slots, [0] * n_slots, [], layout
    )
    return rebalance(records, empty_map, tolerance=0.0)


def rebalance(
    records: DataFrame,
    current: SlotMap,
    n_shards: int | None = None,
    tolerance: float = 0.02,
) -> SlotMap:
    """Build the next slot map version from the current records, optionally changing the shard count.

    Slots are moved, large ones first, only until shard sizes differ by at most ``tolerance`` times their mean.
    """
    n_shards = current.n_shards if n_shards is None else n_shards
    n_slots = len(current.shards)
    if not 0 < n_shards <= n_slots:
        raise ValueError(
            f"{n_slots} slots can fill 1 to {n_slots} shards, not {n_shards}"
        )
    record_sizes = records.select(current.layout.measures()).toDF(
        "key", "group", "size"
    )
    record_sizes = Snapshot(record_sizes, total=F.sum("size"))
    group_sizes = record_sizes.rows.groupBy("group").agg(F.sum("size").alias("size"))
    # Safe to collect: fewer than n_shards groups can exceed the mean shard size.
    oversized_groups = group_sizes.filter(
        F.col("size") > (record_sizes.measures["total"] or 0) / n_shards
    ).collect()
    updated = replace(
        current,
        scattered=sorted(
            {*current.scattered, *(row.group for row in oversized_groups)}
        ),
    )
    bytes_by_slot = dict(
        record_sizes.rows.groupBy(updated.slot_of(F.col("key"), F.col("group")))
        .sum("size")
        .collect()
    )
    record_sizes.discard()
    slot_bytes = [bytes_by_slot.get(slot, 0) for slot in range(n_slots)]
    shards = _balance_slots(
        np.array(current.shards), np.array(slot_bytes, float), n_shards, tolerance
    )
    return replace(
        updated,
        version=current.version + 1,
        n_shards=n_shards,
        shards=shards,
        slot_bytes=slot_bytes,
    )


def _balance_slots(
    shards: np.ndarray, slot_bytes: np.ndarray, n_shards: int, tolerance: float
) -> list[int]:
    """Put unassigned slots in the smallest shard, then greedily make the moves that reduce imbalance most."""
    is_unassigned = (shards == UNASSIGNED_SHARD) | (shards >= n_shards)
    shard_bytes = np.bincount(
        shards[~is_unassigned], slot_bytes[~is_unassigned], n_shards
    ).astype(float)
    for i, slot in enumerate(
        sorted(np.flatnonzero(is_unassigned), key=lambda slot: -slot_bytes[slot])
    ):
        shards[slot] = shard_bytes.argmin() if slot_bytes[slot] else i % n_shards
        shard_bytes[shards[slot]] += slot_bytes[slot]
    while np.ptp(shard_bytes) > tolerance * shard_bytes.mean():
        smallest_shard = shard_bytes.argmin()
        gains = slot_bytes * (
            shard_bytes[shards] - shard_bytes[smallest_shard] - slot_bytes
        )
        slot = gains.argmax()
        if gains[slot] <= 0:
            break
        shard_bytes[shards[slot]] -= slot_bytes[slot]
        shard_bytes[smallest_shard] += slot_bytes[slot]
        shards[slot] = smallest_shard
    return shards.tolist()


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` to each record, including records added after the map was built."""
    with_slots = records.withColumn(
        "virtual_slot", slot_map.slot_of(*slot_map.layout.measures()[:2])
    )
    return with_slots.withColumn("shard", slot_map.shard_of(F.col("virtual_slot")))


def build_shard_index(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Apply ``assign_shards`` and add each record's 0-based ``position`` in its shard, ordered by slot and key.

    All columns go through the sort, so pass narrow records. Ties on slot and key are broken arbitrarily.
    """
    assigned = assign_shards(records, slot_map)
    sort_keys = [
        F.col("virtual_slot"),
        F.expr(slot_map.layout.key),
        F.monotonically_increasing_id(),
    ]
    packed = assigned.select(
        F.struct("*").alias("row"), "shard", F.struct(*sort_keys).alias("order")
    )
    numbered = add_row_number(packed, ["shard"], ["order"], "position", start=0)
    return numbered.select(
        F.col("row").withField("position", F.col("position")).alias("row")
    ).select("row.*")


def find_moved_records(
    records: DataFrame, old_map: SlotMap, new_map: SlotMap
) -> DataFrame:
    """Return the records whose shard differs between two map versions, with ``old_shard`` and ``shard``."""
    old_shard = old_map.shard_of(old_map.slot_of(*old_map.layout.measures()[:2]))
    assigned = assign_shards(records.withColumn("old_shard", old_shard), new_map)
    return assigned.filter(F.col("old_shard") != F.col("shard"))


def write_shards(records: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write a new Parquet table partitioned by shard. Spark splits large shards across multiple tasks."""
    assign_shards(records, slot_map).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)
