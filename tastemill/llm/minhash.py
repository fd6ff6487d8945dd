"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated, and the representative is indexed under
   each (coordinate, value) of its signature.
2. Prefix filtering: two documents that collide in ``t`` of ``k`` posting lists must do so in one of the
   ``k - t + 1`` shortest lists of either. Only those lists are merged. Long lists, caused by boilerplate,
   are skipped: their collisions are counted from a one-byte fingerprint of each coordinate
   (Li, Lu and Lu, 2008).
3. Pairs with at least ``t`` collisions form candidate clusters. Texts are fetched only for those
   clusters, and pairs within each are verified against the full shingle sets.

Both merges skip documents that are already connected, so a large duplicate cluster is never expanded
into all its pairs.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.core.groups import (
    join_lookup,
    compact_partitions,
    count_by,
    first_per_group,
)
from tastemill.core.scratch import Snapshot, materialize
from tastemill.functions.arrow import from_matrix
from tastemill.functions.ragged import get_bytes_and_offsets
from tastemill.llm.linking import PairPredicate, components_within_groups
from tastemill.llm.shingles import IntersectionCounter, ShingleSets
from tastemill.llm.texts import map_texts, sanitize_text, to_struct_array

# Bytes of text per additional unit of a row's weight in a tile.
_BYTES_PER_WEIGHT = 2_048


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and recall settings for near-duplicate detection.

    Texts match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least
    ``similarity``. The false negative rate is at most ``miss_rate`` for pairs exactly at the threshold,
    and far lower for more similar pairs. Pairs below the threshold never match.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.similarity <= 1
            or self.min_collisions < 1
        ):
            raise ValueError(
                "need shingles of a word or more, and enough coordinates for a similarity in (0, 1]"
            )

    @property
    def min_collisions(self) -> int:
        """The largest number of matching coordinates that can be required without exceeding ``miss_rate``."""
        k, p = self.coordinates, self.similarity
        binomial_cdf = accumulate(
            comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)

    def sketch(self, texts: pa.Array) -> pa.Array:
        shingles = ShingleSets.of(texts, self.shingle_words)
        multipliers = [
            xxhash.xxh3_64_intdigest(b"coordinate", seed) | 1
            for seed in range(self.coordinates)
        ]
        signatures = shingles.signatures(np.array(multipliers, np.uint64))
        return to_struct_array(
            n_shingles=shingles.sizes,
            digest=pa.array(shingles.digests(), pa.binary()),
            signature=from_matrix(signatures.astype(np.int64)),
            marks=pa.array(
                [
                    row.tobytes()
                    for row in (signatures >> np.uint64(24)).astype(np.uint8)
                ],
                pa.binary(),
            ),
        )

    def collision_test(
        self, batch: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> PairPredicate:
        """Build a predicate that checks the collision threshold. Chance byte matches only add false positives."""
        fingerprints = get_bytes_and_offsets(batch["marks"])[0].reshape(
            tile_offsets[-1], self.coordinates
        )
        threshold = self.min_collisions
        return (
            lambda left, right: np.count_nonzero(
                fingerprints[left] == fingerprints[right], axis=1
            )
            >= threshold
        )

    def confirming_test(
        self, batch: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> PairPredicate:
        """Build a predicate that checks the collision threshold, then Jaccard similarity in integer arithmetic."""
        collides = self.collision_test(batch, tile_offsets)
        shingles = ShingleSets.of(batch["text"], self.shingle_words)
        overlaps = IntersectionCounter(shingles, tile_offsets)
        sizes = shingles.sizes
        numerator, denominator = (
            Fraction(self.similarity).limit_denominator(10**6).as_integer_ratio()
        )

        def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mask = collides(left, right)
            if mask.any():
                left, right = left[mask], right[mask]
                n_shared = overlaps.between(left, right)
                mask[mask] = denominator * n_shared >= numerator * (
                    sizes[left] + sizes[right] - n_shared
                )
            return mask

        return is_match


def find_near_duplicate_clusters(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per integer ``key`` with ``n_shingles``, ``component_id`` (lowest reachable key) and ``kept``.

    Texts are compared in full, without truncation. Null texts and texts without words have no shingles
    and never match. Rows with a null key are excluded, and duplicate rows count once. A key with
    several texts gets the largest shingle count and the lowest component ID among them.
    """
    texts = docs.select(
        F.col(key).cast("long").alias("node"), F.col(text).alias("text")
    ).dropna(subset="node")
    sketch_schema = (
        "n_shingles long, digest binary, signature array<long>, marks binary"
    )
    sketched = texts.select(
        "node", map_texts("text", lambda: minhash.sketch, sketch_schema).alias("sketch")
    )
    sketches = Snapshot(sketched.select("node", "sketch.*"))
    non_empty = sketches.rows.filter(F.col("n_shingles") > 0)

    by_digest = non_empty.groupBy("digest").agg(
        F.min("node").alias("first"), F.max("node").alias("last")
    )
    duplicates = Snapshot(
        compact_partitions(
            by_digest.filter(F.col("first") < F.col("last")).drop("last"),
            sketches.count,
        )
    )
    representative = F.coalesce("first", "node")
    with_first = join_lookup(
        sketches.rows, duplicates.rows, "digest", "left", lookup_rows=duplicates.count
    )
    distinct = with_first.filter(
        (F.col("n_shingles") > 0) & (F.col("node") == representative)
    )

    prefixes = materialize(
        compact_partitions(
            _select_prefix_postings(distinct, minhash.min_collisions), sketches.count
        )
    )
    postings = prefixes.select(
        F.explode("prefix").alias("group"), "node", "marks", F.lit(1).alias("weight")
    )
    candidate_clusters = components_within_groups(postings, minhash.collision_test)
    candidates = Snapshot(
        compact_partitions(
            _join_texts(candidate_clusters, prefixes, texts), sketches.count
        )
    )
    verified = components_within_groups(candidates.rows, minhash.confirming_test)
    candidates.discard()

    members = with_first.select(
        F.col("node").alias("member"), "n_shingles", representative.alias("node")
    )
    labelled = join_lookup(
        members, verified.rows, "node", "left", lookup_rows=verified.count
    ).groupBy("member")
    component_id = F.min(F.coalesce("component", "node")).alias("component_id")
    clusters = labelled.agg(F.max("n_shingles").alias("n_shingles"), component_id)
    clusters = sketches.advance(compact_partitions(clusters, sketches.count)).rows
    return clusters.withColumn(
        "kept", F.col("member") == F.col("component_id")
    ).withColumnRenamed("member", key)


def _select_prefix_postings(sketches: DataFrame, min_collisions: int) -> DataFrame:
    """Select each document's shortest posting lists for prefix filtering, excluding singleton lists."""
    coordinates = sketches.select(
        "node", F.posexplode("signature").alias("coordinate", "value")
    )
    postings = coordinates.select(
        "node", F.xxhash64("coordinate", "value").alias("list")
    )
    shared_lists = count_by(postings, "list", name="length").filter(F.col("length") > 1)
    shortest_first = F.sort_array(F.collect_set(F.struct("length", "list")))
    doc_lists = (
        join_lookup(postings, shared_lists, "list")
        .groupBy("node")
        .agg(shortest_first["list"].alias("lists"))
    )
    prefix_length = F.size("lists") - (min_collisions - 1)
    prefixes = doc_lists.filter(prefix_length > 0).select(
        "node", F.slice("lists", 1, prefix_length).alias("prefix")
    )
    return prefixes.join(sketches.select("node", "marks"), "node").dropDuplicates(
        ["node", "marks"]
    )


def _join_texts(
    candidate_clusters: Snapshot, prefixes: DataFrame, texts: DataFrame
) -> DataFrame:
    candidate_texts = join_lookup(
        texts, candidate_clusters.rows, "node", lookup_rows=candidate_clusters.count
    )
    weight = (
        1 + F.floor(F.octet_length(sanitize_text("text")) / _BYTES_PER_WEIGHT)
    ).alias("weight")
    joined = candidate_texts.join(prefixes.select("node", "marks"), "node")
    return joined.select(
        F.col("component").alias("group"),
        "node",
        "marks",
        sanitize_text("text").alias("text"),
        weight,
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the lowest key in each near-duplicate cluster, preserving all columns.

    Rows with a null key or no words are retained. Rows that share a key are deduplicated to one.
    """
    clusters = find_near_duplicate_clusters(docs, minhash, key, text)
    duplicate_keys = count_by(
        docs.select(F.col(key).alias("id")).dropna(), "id"
    ).filter(F.col("n") > 1)
    duplicate_keys = Snapshot(duplicate_keys.select(F.col("id").alias(key)))
    keys_to_drop = Snapshot(clusters.filter(~F.col("kept")).select(key))
    deduped = join_lookup(
        docs, keys_to_drop.rows, key, "left_anti", lookup_rows=keys_to_drop.count
    )
    if duplicate_keys.count:
        unique, duplicates = (
            join_lookup(deduped, duplicate_keys.rows, key, how, duplicate_keys.count)
            for how in ("anti", "semi")
        )
        packed = duplicates.select(F.struct("*").alias("row"))
        deduped = unique.union(
            first_per_group(packed, [f"row.{key}"], [f"row.{text}"]).select("row.*")
        )
    return deduped.to(docs.schema)
