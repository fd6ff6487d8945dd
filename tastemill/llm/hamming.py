"""Exact nearest-neighbor search over binary codes using incremental multi-index hashing.

The corpus is partitioned into shards of bounded size, and each query block is replicated to every shard.
Within a shard, a query expands its search radius one segment at a time until it provably covers the k-th
verified distance. Tasks emit at most ``k`` rows per query and shard, which are merged into the global top k.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.core.groups import join_lookup, hash_bucket, first_per_group, top_k
from tastemill.core.scratch import Snapshot, materialize
from tastemill.functions.ragged import get_bytes_and_offsets
from tastemill.functions.vectors import is_finite
from tastemill.linalg.tasks import apply_per_task
from tastemill.llm.multi_index import MultiIndex
from tastemill.llm.settings import INDEX_CODES, INDEX_QUERIES
from tastemill.settings import choose_task_count

# Minimum number of queries per block to justify rebuilding a shard's index.
_MIN_BLOCK_SIZE = 64


def sign_code(vector: Column) -> Column:
    """Binarize a vector to one bit per element (1 if positive), zero-padded to whole bytes.

    Returns null if the vector is null, empty, or contains a null or non-finite element.
    """

    def to_hex_digit(index: Column) -> Column:
        bits = (
            F.when(F.get(vector, 4 * index + bit) > 0, 8 >> bit).otherwise(0)
            for bit in range(4)
        )
        return F.hex(sum(bits))

    indices = F.sequence(F.lit(0), (2 * F.ceil(F.size(vector) / 8) - 1).cast("int"))
    return F.when(
        (F.size(vector) > 0) & is_finite(vector),
        F.unhex(F.array_join(F.transform(indices, to_hex_digit), "")),
    )


def hamming_top_k(
    queries: DataFrame, corpus: DataFrame, k: int, key: str = "id", code: str = "code"
) -> DataFrame:
    """Find the ``k`` nearest corpus rows for each query by Hamming distance on the binary ``code`` column.

    Returns ``query_id``, 1-based ``rank``, ``neighbor_id`` and ``distance``; ties go to the lower integer key.
    Self-matches are included. Codes of different lengths are never compared, so a query gets fewer than
    ``k`` results, or none, if too few codes have its length. Rows with a null key or a null or empty code
    are dropped. Duplicate rows count once, and a key with multiple codes uses the minimum.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = corpus.sparkSession
    query_codes = materialize(_prepare_codes(queries, key, code))
    # Search each distinct query code once. Only the k lowest keys per corpus code can appear in any result.
    distinct_queries = Snapshot(query_codes.select("code").distinct())
    corpus_codes = Snapshot(
        top_k(_prepare_codes(corpus, key, code), ["code"], ["id"], k, "place").drop(
            "place"
        )
    )
    n_shards = max(1, ceil(corpus_codes.count / INDEX_CODES.of(spark)))
    n_blocks = choose_task_count(
        spark, distinct_queries.count, _MIN_BLOCK_SIZE, INDEX_QUERIES.of(spark)
    )
    n_tasks = n_shards * n_blocks
    first_shard_task = hash_bucket(n_shards, "id") * n_blocks
    shard_tasks = F.sequence(first_shard_task, first_shard_task + (n_blocks - 1))
    block_tasks = F.sequence(
        hash_bucket(n_blocks, "code"), F.lit(n_tasks - 1), F.lit(n_blocks)
    )

    def search_shard(block: pa.Table, shard: pa.Table) -> Iterator[dict]:
        for length in pc.binary_length(block["code"]).unique().to_pylist():
            query_rows, corpus_rows = (
                t.filter(pc.equal(pc.binary_length(t["code"]), length))
                for t in (block, shard)
            )
            if len(corpus_rows):
                corpus_rows = corpus_rows.sort_by("id")
                codes = query_rows["code"].combine_chunks()
                distances, indices = MultiIndex(
                    _codes_to_matrix(corpus_rows["code"].combine_chunks())
                ).nearest(_codes_to_matrix(codes), k)
                yield {
                    "code": codes.take(
                        np.repeat(np.arange(len(codes)), indices.shape[1])
                    ),
                    "neighbor_id": corpus_rows["id"].to_numpy()[indices.ravel()],
                    "distance": distances.ravel(),
                }

    inputs = [
        distinct_queries.rows.withColumn("task", F.explode(block_tasks)),
        corpus_codes.rows.withColumn("task", F.explode(shard_tasks)),
    ]
    candidates = apply_per_task(
        inputs, n_tasks, search_shard, "code binary, neighbor_id long, distance long"
    )
    neighbors = join_lookup(
        query_codes,
        top_k(candidates, ["code"], ["distance", "neighbor_id"], k, "rank"),
        "code",
    )
    return neighbors.select(
        F.col("id").alias("query_id"), "rank", "neighbor_id", "distance"
    )


def _prepare_codes(df: DataFrame, key: str, code: str) -> DataFrame:
    keyed = df.select(F.col(key).cast("long").alias("id"), F.col(code).alias("code"))
    return first_per_group(
        keyed.filter(F.col("id").isNotNull() & (F.length("code") > 0)), ["id"], ["code"]
    )


def _codes_to_matrix(codes: pa.Array) -> np.ndarray:
    return get_bytes_and_offsets(codes)[0].reshape(len(codes), -1)
