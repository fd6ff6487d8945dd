"""Exact near-duplicate vector detection using int8 dot products with rigorous error bounds.

1. Deduplicate identical vectors, normalize them and quantize to int8, recording the norm ``e`` of the
   quantization error. A quantized dot product is then within ``(1 + e₁)(1 + e₂) - 1`` of the cosine.
2. Assign each vector to the cell of its nearest sampled centroid (as a "resident"), and probe every cell
   that the triangle inequality cannot rule out (as a "visitor"). Residents and visitors are compared in
   tiles of bounded size. This large shuffle moves only the codes, and the error bound selects candidates.
3. Join only the candidates back to their full vectors and verify their pairs in double precision. Each tile
   emits edge counts and a spanning forest, so large duplicate clusters are never materialized as pairs.
"""

from collections.abc import Iterator
from functools import partial
from math import acos

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.core.components import connected_components, union_sets
from tastemill.core.groups import (
    join_lookup,
    hash_bucket,
    spread,
    deterministic_uniform,
)
from tastemill.core.scratch import Snapshot, materialize
from tastemill.functions.arrow import to_matrix
from tastemill.functions.ragged import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    to_list_array,
)
from tastemill.functions.vectors import is_finite
from tastemill.llm.settings import TILE_VECTORS

# Centroids are serialized with tasks, so cap their total size. Fewer centroids only reduce pruning.
MAX_CENTROID_VALUES = 2**22

# Cosine and angle (radian) tolerances, both far larger than any floating-point rounding error here.
_COSINE_SLACK, _ANGLE_SLACK = 1e-5, 1e-5

# Up to this many dimensions, int8 dot products are exact in single precision.
_MAX_FLOAT32_WIDTH = 2**24 // 127**2

# Number of vectors multiplied against a block in one matrix multiplication.
_STRIP_SIZE = 128

_TILE_KEYS = ["cell", "resident_block", "visitor_block"]
_QUANTIZED_SCHEMA = "id long, code binary, scale double, error double, angle double, home long, visits array<long>"


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate vectors by linking pairs with cosine similarity of at least ``threshold``.

    Returns one row per integer ``key``: ``n_links`` counts its direct neighbors, ``component_id`` is the
    lowest key in its connected component, and ``kept`` flags that key. There are no false negatives.
    Vectors that are null, empty or zero, or contain a null or non-finite element, match nothing, and vectors
    of different dimensions never match. Rows with a null key are dropped, duplicate rows count once, and
    a key with multiple vectors uses the maximum.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    raw_vector = F.col(vector)
    valid_vector = F.when(
        is_finite(raw_vector) & F.exists(raw_vector, lambda value: value != 0),
        raw_vector,
    )
    keyed = vectors.select(
        F.col(key).cast("long").alias("member"), valid_vector.alias("vector")
    ).dropna(subset="member")
    members = materialize(keyed.groupBy("member").agg(F.max("vector").alias("vector")))
    deduplicated = (
        members.dropna()
        .groupBy("vector")
        .agg(F.min("member").alias("id"), F.count("*").alias("copies"))
    )
    distinct = Snapshot(deduplicated, width=F.max(F.size("vector")))

    quantize = partial(
        _quantize_and_assign_cells,
        centres=_sample_centroids(distinct),
        reach=acos(threshold) + _ANGLE_SLACK,
    )
    tiles = _tiles(
        materialize(
            distinct.rows.select("id", "vector").mapInArrow(quantize, _QUANTIZED_SCHEMA)
        )
    )
    candidates = (
        spread(tiles, *_TILE_KEYS)
        .groupBy(_TILE_KEYS)
        .applyInArrow(lambda t: _prefilter_tile(t, threshold), tiles.schema)
    )
    candidate_tiles = spread(
        join_lookup(candidates, distinct.rows, "id"), *_TILE_KEYS
    ).groupBy(_TILE_KEYS)
    edges = materialize(
        candidate_tiles.applyInArrow(
            lambda t: _verify_tile_edges(t, threshold), "id long, root long, links long"
        )
    )

    components = connected_components(edges.select("id", "root")).rows.toDF(
        "id", "component"
    )
    link_counts = (
        edges.groupBy("id").agg(F.sum("links").alias("links")).join(components, "id")
    )
    with_copies = join_lookup(
        members, distinct.rows.filter(F.col("copies") > 1), "vector", "left"
    )
    with_copies = with_copies.select(
        "member", F.coalesce("id", "member").alias("id"), "copies"
    )
    result = join_lookup(with_copies, link_counts, "id", "left").fillna(
        {"links": 0, "copies": 1}
    )
    component = F.coalesce("component", "id")
    return result.select(
        F.col("member").alias(key),
        (F.col("links") + F.col("copies") - 1).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("member")).alias("kept"),
    )


def _group_by_width(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    widths = pc.list_value_length(rows["vector"])
    return (
        (width, rows.filter(pc.equal(widths, width)))
        for width in widths.unique().to_pylist()
    )


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to float64, scaling each by a power of two to avoid overflow or underflow when squared."""
    matrix = to_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = _rescale_vectors(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _sample_centroids(distinct: Snapshot) -> dict[int, np.ndarray]:
    """Sample unit-length centroids in proportion to the number of vector blocks, keyed by vector width.

    The choice of centroids affects performance only, never the result.
    """
    max_centroids = MAX_CENTROID_VALUES // (distinct.measures["width"] or 1)
    sample_size = min(
        max_centroids, 2 * distinct.count // TILE_VECTORS.of(distinct.rows.sparkSession)
    )
    sample = (
        distinct.rows.filter(
            deterministic_uniform(0, "id") * distinct.count < sample_size
        )
        .select("vector")
        .limit(max_centroids)
    )
    return {
        width: _normalize_vectors(rows["vector"])
        for width, rows in _group_by_width(sample.toArrow())
    }


def _quantize_and_assign_cells(
    batches: Iterator[pa.RecordBatch], centres: dict[int, np.ndarray], reach: float
) -> Iterator:
    """Quantize vectors and assign each its home cell and the cells to probe.

    In a matching pair, the vector with the larger ``angle`` to its own centroid probes the other's cell.
    That cell's centroid is then within ``angle + reach`` of it, so more distant cells can be pruned.
    """
    chunks = (
        batch.slice(start, _STRIP_SIZE)
        for batch in batches
        for start in range(0, len(batch), _STRIP_SIZE)
    )
    for width, rows in (group for chunk in chunks for group in _group_by_width(chunk)):
        unit_vectors = _normalize_vectors(rows["vector"])
        scales = np.abs(unit_vectors).max(axis=1, keepdims=True) / 127
        codes = np.rint(unit_vectors / scales)
        angles = np.arccos(
            np.clip(unit_vectors @ centres.get(width, np.zeros((1, width))).T, -1, 1)
        )
        is_probed = angles <= angles.min(axis=1, keepdims=True) + reach
        cell_offset = width * MAX_CENTROID_VALUES
        yield pa.record_batch(
            {
                "id": rows["id"],
                "code": pa.array(
                    [code.tobytes() for code in codes.astype(np.int8)], pa.binary()
                ),
                "scale": scales.ravel(),
                "error": np.linalg.norm(unit_vectors - codes * scales, axis=1),
                "angle": angles.min(axis=1),
                "home": cell_offset + angles.argmin(axis=1),
                "visits": to_list_array(
                    lengths_to_offsets(is_probed.sum(axis=1)),
                    cell_offset + np.nonzero(is_probed)[1],
                ),
            }
        )


def _tiles(quantized: DataFrame) -> DataFrame:
    """Replicate rows so that every resident block is paired with every visitor block in the same cell."""
    block_size = TILE_VECTORS.of(quantized.sparkSession)
    is_home = F.col("cell") == F.col("home")
    probes = quantized.withColumn("cell", F.explode("visits"))
    block_counts = probes.groupBy("cell").agg(
        F.ceil(F.count_if(is_home) / block_size).cast("int").alias("n_resident"),
        F.ceil(F.count("*") / block_size).cast("int").alias("n_visitor"),
    )
    block_counts = Snapshot(block_counts.filter(F.col("n_resident") > 0))
    probes = join_lookup(
        probes, block_counts.rows, "cell", lookup_rows=block_counts.count
    )

    def replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.select(
            "cell",
            hash_bucket(F.col(f"n_{side}"), "id").alias(f"{side}_block"),
            F.explode(F.sequence(F.lit(0), F.col(f"n_{other_side}") - 1)).alias(
                f"{other_side}_block"
            ),
            F.lit(side == "resident").alias("is_resident"),
            *("id", "code", "scale", "error", "angle"),
        )

    return replicate(probes.filter(is_home), "resident", "visitor").unionByName(
        replicate(probes, "visitor", "resident")
    )


def _sort_by_angle(tile: pa.Table) -> pa.Table:
    """Sort a tile so that comparing each visitor with the preceding residents checks each pair once."""
    return tile.sort_by(
        [("angle", "ascending"), ("id", "ascending"), ("is_resident", "ascending")]
    )


def _find_candidate_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield visitor row indices, each with the indices of the residents that the error bound cannot rule out."""
    codes = (
        get_bytes_and_offsets(tile["code"].combine_chunks())[0]
        .view(np.int8)
        .reshape(len(tile), -1)
    )
    codes = codes.astype(
        np.float32 if codes.shape[1] <= _MAX_FLOAT32_WIDTH else np.float64
    )
    scales = tile["scale"].to_numpy().astype(codes.dtype)
    error_factors = 1 + tile["error"].to_numpy()
    is_resident = tile["is_resident"].to_numpy()
    residents = np.flatnonzero(is_resident)
    visitors = np.flatnonzero(~is_resident)
    resident_codes = codes[residents]
    cutoff = 1 + threshold - _COSINE_SLACK
    for start in range(0, len(visitors), _STRIP_SIZE):
        chunk = visitors[start : start + _STRIP_SIZE]
        preceding = residents[: np.searchsorted(residents, chunk[-1])]
        if len(preceding) == 0:
            continue
        products = codes[chunk] @ resident_codes[: len(preceding)].T
        products *= scales[preceding]
        upper_bounds = (
            products.max(axis=1) * scales[chunk]
            + error_factors[chunk] * error_factors[preceding].max()
        )
        for i in np.flatnonzero(upper_bounds >= cutoff):
            row = chunk[i]
            is_candidate = (
                products[i] * scales[row]
                + error_factors[row] * error_factors[preceding]
                >= cutoff
            ) & (preceding < row)
            if is_candidate.any():
                yield row, preceding[is_candidate]


def _prefilter_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the rows of a tile that belong to at least one candidate pair."""
    tile, is_candidate = _sort_by_angle(tile), np.zeros(len(tile), bool)
    for row, candidates in _find_candidate_pairs(tile, threshold):
        is_candidate[row] = is_candidate[candidates] = True
    return tile.filter(is_candidate)


def _verify_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify candidate pairs and return each matched row's edge count and union-find ``root``.

    Edge counts include the exact duplicates of each neighbor.
    """
    tile = _sort_by_angle(tile)
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = _rescale_vectors(tile["vector"])
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for row, candidates in _find_candidate_pairs(tile, threshold):
        cosines = np.einsum("ij,j->i", vectors[candidates], vectors[row]) / np.sqrt(
            sq_norms[candidates] * sq_norms[row]
        )
        neighbors = candidates[cosines >= threshold]
        link_counts[row] += copies[neighbors].sum()
        link_counts[neighbors] += copies[row]
        roots = union_sets(roots, np.full(len(neighbors), row), neighbors)
    return pa.table({"id": ids, "root": ids[roots], "links": link_counts}).filter(
        link_counts > 0
    )
