"""Neighbour averaging of sparse distributions by message passing on a bipartite graph.

Each side's nodes are hash-partitioned into tiles along with their edges. A node's distribution is
shuffled once to each tile that contains any of its neighbours, and averages below a minimum
probability are pruned in the task that computes them.

Hubs are nodes with too many edges for one tile. To handle this skew, their neighbours' tiles emit
partial sums instead, and each tile runs the final aggregation for a subset of the endpoints (the
nodes that a distribution assigns probability to).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.core.groups import hash_bucket, count_by
from tastemill.core.parallel import map_parallel
from tastemill.core.scratch import Snapshot, materialize
from tastemill.functions.arrow import compress_columns, decompress
from tastemill.functions.ragged import (
    bounded_slices,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from tastemill.linalg.tasks import apply_per_task, stream_per_task
from tastemill.settings import LONG_HISTORY_THRESHOLD, TILE_CELLS, choose_task_count

MIN_TILE_SIZE = 20_000

# Endpoints are aggregated independently, so a full tile processes them in this many bands.
NUM_BANDS = 8

# Round averages so floating-point summation order does not affect which entries are pruned.
RESOLUTION = 2**40

# Number of entries a task sorts at a time.
_CHUNK_SIZE = 2**17

_NO_PARTITION = -1


class Side:
    """One side of the graph, partitioned into tiles. ``hub_degrees`` is keyed by ID column, then hub ID."""

    def __init__(
        self,
        links: Snapshot,
        key: str,
        neighbor_key: str,
        hub_degrees: dict[str, dict[int, int]],
        n_tiles: int,
    ):
        spark = links.rows.sparkSession
        n_bands = max(1, ceil(NUM_BANDS * links.count / n_tiles / TILE_CELLS.of(spark)))
        self._shape = _GraphLayout(
            n_tiles,
            n_bands,
            *np.array(sorted(hub_degrees[key].items()), np.int64).reshape(-1, 2).T,
        )
        node_tile, neighbor_tile = (
            F.when(
                F.col(id_col).isin(list(hub_degrees[id_col])), _NO_PARTITION
            ).otherwise(hash_bucket(n_tiles, id_col))
            for id_col in (key, neighbor_key)
        )
        all_tiles = F.sequence(F.lit(0), F.lit(n_tiles - 1))
        tasks = F.when(node_tile != _NO_PARTITION, F.array(node_tile)).when(
            neighbor_tile == _NO_PARTITION, all_tiles
        )
        routed_edges = links.rows.select(
            key, neighbor_key, neighbor_tile, F.explode(tasks)
        ).toDF("node", "neighbor", "home", "task")
        self._numbers = spark.range(n_tiles, numPartitions=1).select(
            F.col("id").cast("int").alias("task")
        )
        self._tiles = materialize(
            apply_per_task(
                [self._numbers, routed_edges],
                n_tiles,
                _pack_tile_edges,
                "task int, links binary",
            )
        )

    @classmethod
    def both(cls, links: Snapshot) -> list["Side"]:
        """Build both sides from a materialized edge table with two ID columns."""
        spark = links.rows.sparkSession
        keys = links.rows.columns
        n_tiles = choose_task_count(
            spark, links.count, MIN_TILE_SIZE, TILE_CELLS.of(spark)
        )
        # This degree threshold limits each side to fewer than 4 * n_tiles hubs.
        is_hub = F.col("n") > max(
            LONG_HISTORY_THRESHOLD.of(spark), links.count // n_tiles // 4
        )
        hub_degrees = {
            key: dict(count_by(links.rows, key).filter(is_hub).collect())
            for key in keys
        }
        return map_parallel(
            spark,
            lambda key, neighbor_key: cls(
                links, key, neighbor_key, hub_degrees, n_tiles
            ),
            keys,
            keys[::-1],
        )

    def start(self, self_weight: float) -> DataFrame:
        """Return the initial messages, in which each node has only ``self_weight`` on its own ID."""
        bands = F.explode(F.sequence(F.lit(0), F.lit(self._shape.n_bands - 1)))
        null_payloads = dict.fromkeys(("lists", "sums"), F.lit(None).cast("binary"))
        return self.relay(
            self._numbers.withColumn("slice", bands).withColumns(null_payloads),
            0.0,
            self_weight,
        )

    def relay(
        self, messages: DataFrame, min_probability: float, self_weight: float = 0.0
    ) -> DataFrame:
        """Average incoming messages per node, mix in ``self_weight`` on its own ID, and return outgoing messages."""
        layout = self._shape

        def kernel(
            tile_data: pa.Table, bands: Iterator[list[pa.Table]]
        ) -> Iterator[dict]:
            tile = _GraphTile(layout, tile_data)
            for [incoming] in bands:
                yield from tile.messages(
                    tile.averages(incoming, min_probability),
                    incoming["slice"][0].as_py(),
                    self_weight,
                )

        schema = "task int, slice int, lists binary, sums binary"
        return stream_per_task(self._tiles, [messages], layout.n_tiles, kernel, schema)

    def finish(self, messages: DataFrame, min_probability: float) -> DataFrame:
        """Return each node's averaged distribution as ``node, end, probability`` rows."""
        layout = self._shape

        def kernel(
            tile_data: pa.Table, bands: Iterator[list[pa.Table]]
        ) -> Iterator[dict]:
            tile = _GraphTile(layout, tile_data)
            return (
                vars(tile.averages(incoming, min_probability)) for [incoming] in bands
            )

        schema = "node long, end long, probability double"
        return stream_per_task(self._tiles, [messages], layout.n_tiles, kernel, schema)


@dataclass(frozen=True)
class _GraphLayout:
    n_tiles: int
    n_bands: int
    hubs: np.ndarray
    hub_degrees: np.ndarray


@dataclass
class _Entries:
    """Sparse distributions in coordinate (COO) format, sorted by node. Endpoint IDs start at 0."""

    node: np.ndarray
    end: np.ndarray
    probability: np.ndarray

    @classmethod
    def merged(cls, parts: Iterable[Iterable[np.ndarray]]) -> "_Entries":
        entries = cls(
            *map(
                np.concatenate,
                zip(
                    (np.empty(0, dtype) for dtype in (np.int64, np.int64, float)),
                    *parts,
                ),
            )
        )
        return entries[np.argsort(entries.node, kind="stable")]

    @classmethod
    def received(cls, payloads: pa.ChunkedArray) -> "_Entries":
        parts = map(decompress, payloads.drop_null().to_pylist())
        return cls.merged(
            (np.cumsum(node_deltas), *rest) for node_deltas, *rest in parts
        )

    def __getitem__(self, places: np.ndarray) -> "_Entries":
        return _Entries(self.node[places], self.end[places], self.probability[places])

    def spans(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and entry count for each node."""
        starts = np.searchsorted(self.node, nodes)
        return starts, np.searchsorted(self.node, nodes, "right") - starts

    def packed(self) -> pa.Array:
        payload = (
            compress_columns(np.diff(self.node, prepend=0), self.end, self.probability)
            if len(self.node)
            else None
        )
        return pa.array([payload], pa.binary())


class _Edges:
    """Directed edges grouped by target, used to sum the source distributions at each target."""

    def __init__(self, targets: np.ndarray, sources: np.ndarray):
        self.targets, self.degrees = np.unique(targets, return_counts=True)
        self._sources, self._places = np.unique(
            sources[np.argsort(targets, kind="stable")], return_inverse=True
        )

    def sums(
        self, entries: _Entries
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield indices into ``targets``, endpoints and summed probabilities for each chunk of targets."""
        starts, lengths = (
            values[self._places] for values in entries.spans(self._sources)
        )
        offsets = lengths_to_offsets(self.degrees)
        endpoint_bits = int(entries.end.max(initial=0)).bit_length()
        entry_counts = list_sums(lengths, offsets)
        for chunk in bounded_slices(entry_counts, _CHUNK_SIZE):
            edge_slice = slice(offsets[chunk.start], offsets[chunk.stop])
            entry_indices = concat_ranges(starts[edge_slice], lengths[edge_slice])
            keys = (
                np.repeat(
                    np.arange(chunk.start, chunk.stop) << endpoint_bits,
                    entry_counts[chunk],
                )
                | entries.end[entry_indices]
            )
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            entry_indices = entry_indices[order]
            run_starts = run_offsets(keys)[:-1]
            totals = np.add.reduceat(entries.probability[entry_indices], run_starts)
            yield keys[run_starts] >> endpoint_bits, keys[run_starts] & (
                2**endpoint_bits - 1
            ), totals


class _GraphTile:
    """A graph partition containing all edges of its non-hub nodes, plus the replicated hub-to-hub edges."""

    def __init__(self, layout: _GraphLayout, tile_data: pa.Table):
        nodes, neighbors, neighbor_tiles = decompress(tile_data["links"][0].as_py())
        is_local = ~np.isin(nodes, layout.hubs)
        is_to_hub = neighbor_tiles == _NO_PARTITION
        self._shape = layout
        self._inward = _Edges(nodes[is_local], neighbors[is_local])
        self._to_hubs = _Edges(neighbors[is_to_hub], nodes[is_to_hub])
        self._wanted = [
            np.union1d(nodes[indices], layout.hubs)
            for indices in _group_indices_by_tile(neighbor_tiles, layout.n_tiles)
        ]
        self._nodes = np.append(
            self._inward.targets,
            layout.hubs[layout.hubs % layout.n_tiles == tile_data["task"][0].as_py()],
        )

    def averages(self, incoming: pa.Table, min_probability: float) -> _Entries:
        def average_and_prune(
            links: _Edges, degrees: np.ndarray, payloads: pa.ChunkedArray
        ) -> Iterator[tuple]:
            for target_indices, endpoints, totals in links.sums(
                _Entries.received(payloads)
            ):
                means = (
                    np.rint(totals / degrees[target_indices] * RESOLUTION) / RESOLUTION
                )
                keep_indices = np.flatnonzero(means >= min_probability)
                yield links.targets[target_indices[keep_indices]], endpoints[
                    keep_indices
                ], means[keep_indices]

        local_averages = average_and_prune(
            self._inward, self._inward.degrees, incoming["lists"]
        )
        hub_averages = average_and_prune(
            _Edges(self._shape.hubs, self._shape.hubs),
            self._shape.hub_degrees,
            incoming["sums"],
        )
        return _Entries.merged([*local_averages, *hub_averages])

    def messages(
        self, entries: _Entries, band: int, self_weight: float
    ) -> Iterator[dict]:
        n_tiles = self._shape.n_tiles
        n_bands = self._shape.n_bands
        if self_weight:
            nodes = self._nodes[self._nodes % n_bands == band]
            scaled_entries = (
                entries.node,
                entries.end,
                (1 - self_weight) * entries.probability,
            )
            entries = _Entries.merged(
                [scaled_entries, (nodes, nodes, np.full(len(nodes), self_weight))]
            )
        hub_sums = _Entries.merged(
            (self._to_hubs.targets[indices], *rest)
            for indices, *rest in self._to_hubs.sums(entries)
        )
        for tile_id, (nodes, sum_indices) in enumerate(
            zip(
                self._wanted,
                _group_indices_by_tile(hub_sums.end // n_bands % n_tiles, n_tiles),
            )
        ):
            tile_entries = entries[concat_ranges(*entries.spans(nodes))]
            routing_keys = {"task": np.int32([tile_id]), "slice": np.int32([band])}
            yield {
                **routing_keys,
                "lists": tile_entries.packed(),
                "sums": hub_sums[sum_indices].packed(),
            }


def _group_indices_by_tile(tile_ids: np.ndarray, n_tiles: int) -> list[np.ndarray]:
    """Return the indices into ``tile_ids`` for each tile in order, ignoring negative IDs."""
    order = np.argsort(tile_ids, kind="stable")
    return np.split(order, np.searchsorted(tile_ids[order], np.arange(n_tiles)))[1:]


def _pack_tile_edges(number: pa.Table, links: pa.Table) -> Iterator[dict]:
    links = links.sort_by([("node", "ascending"), ("neighbor", "ascending")])
    payload = compress_columns(
        *(links[name].to_numpy() for name in ("node", "neighbor", "home"))
    )
    yield {"task": number["task"].to_numpy(), "links": [payload]}
