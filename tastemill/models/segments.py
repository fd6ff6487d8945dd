"""User segmentation: k-means clustering of normalized user factor vectors.

MLlib's k-means neither accepts initial centroids nor guarantees non-empty clusters, so the
algorithm is implemented here. Each iteration assigns the points and sums them per segment.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.core.groups import spread, deterministic_uniform
from tastemill.core.scratch import materialize
from tastemill.functions.arrow import to_matrix
from tastemill.functions.vectors import array_literal, norm, vector_sum
from tastemill.models.factors import to_unit_vectors
from tastemill.sources.formats import create_small_table

# Number of k-means|| initialization steps. Each samples 2 * k candidate centroids.
INIT_STEPS = 3

MAX_ITERATIONS = 100

# Points closer than this are numerically indistinguishable by inner products.
DISTANCE_TOLERANCE = 1e-7


def cluster_users(
    users: DataFrame,
    sigma: tuple[float, ...],
    k: int = 20,
    tolerance: float = 0.01,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Return each user's ``segment`` and ``distance`` to its centroid, and the centroid table.

    No segment is empty, every centroid is the mean of its users, and at most a ``tolerance``
    fraction of users is closer to another centroid. Users with a zero vector get nulls.
    """
    points = materialize(to_unit_vectors(spread(users, "user_idx"), sigma))
    assignment_centroids = centroids = _sample_initial_centroids(points, 2 * k, seed)
    if len(assignment_centroids):
        sizes, means, _ = _update_centroids(
            points, assignment_centroids, assignment_centroids
        )
        assignment_centroids, centroids = _run_kmeans(
            points, _merge_clusters(sizes, means, k), k, tolerance
        )
    assignments = points.withColumn(
        "segment", _nearest_centroid(assignment_centroids)
    ).withColumn("distance", _distance_to_centroid(centroids))
    user_segments = users.join(assignments, "user_idx", "left").select(
        "user_idx", "segment", "distance"
    )
    rows = list(enumerate(centroids.tolist()))
    return user_segments, create_small_table(
        points.sparkSession, rows, "segment bigint, centre array<double>"
    )


def _sample_initial_centroids(points: DataFrame, n: int, seed: int) -> np.ndarray:
    """Sample ``n`` points per step, weighted by squared distance to the nearest earlier sample (k-means||)."""
    centroids = np.array(
        [
            row.vector
            for row in points.orderBy(deterministic_uniform(seed, "user_idx")).take(n)
        ]
    )
    for step in range(1, INIT_STEPS if len(centroids) else 0):
        sampling_key = (
            -F.log(deterministic_uniform(seed + step, "user_idx"))
            / F.col("distance") ** 2
        )
        centroids = _add_centroids(points, centroids, sampling_key, n)
    return centroids


def _add_centroids(
    points: DataFrame, centroids: np.ndarray, order_by: Column, n: int
) -> np.ndarray:
    """Add the first ``n`` points that aren't already centroids. ``order_by`` may reference ``distance``."""
    assignments = points.withColumn("segment", _nearest_centroid(centroids)).withColumn(
        "distance", _distance_to_centroid(centroids)
    )
    selected = (
        assignments.filter(F.col("distance") > DISTANCE_TOLERANCE)
        .orderBy(order_by, "user_idx")
        .take(n)
    )
    return np.unique([*centroids, *(row.vector for row in selected)], axis=0)


def _merge_clusters(sizes: np.ndarray, centres: np.ndarray, k: int) -> np.ndarray:
    """Merge the pair of clusters that adds the least squared error until ``k`` remain (Ward, 1963).

    Starting with more than ``k`` clusters keeps two true clusters from sharing one centroid.
    """
    while len(centres) > k:
        squared_distances = np.sum((centres[:, None] - centres) ** 2, axis=2)
        costs = squared_distances / np.add.outer(1 / sizes, 1 / sizes)
        np.fill_diagonal(costs, np.inf)
        a, b = np.unravel_index(costs.argmin(), costs.shape)
        centres[a] = np.average(centres[[a, b]], axis=0, weights=sizes[[a, b]])
        sizes[a] += sizes[b]
        centres = np.delete(centres, b, axis=0)
        sizes = np.delete(sizes, b)
    return centres


def _update_centroids(
    points: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the sizes and means of the non-empty segments, and the number of reassigned points."""
    grouped = points.withColumns(
        {
            "segment": _nearest_centroid(centroids),
            "before": _nearest_centroid(prev_centroids),
        }
    ).groupBy("segment")
    reassigned_count = F.count_if(F.col("segment") != F.col("before"))
    rows = grouped.agg(
        F.count("*"),
        vector_sum("vector", centroids.shape[1]).alias("total"),
        reassigned_count,
    ).collect()
    _, sizes, totals, n_reassigned = map(np.array, zip(*sorted(rows)))
    return sizes, totals / sizes[:, None], n_reassigned.sum()


def _run_kmeans(
    points: DataFrame, centroids: np.ndarray, k: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm. Return the centroids used for assignment and the resulting segment means."""
    prev_centroids = None
    for _ in range(MAX_ITERATIONS):
        sizes, means, n_reassigned = _update_centroids(
            points, centroids, centroids if prev_centroids is None else prev_centroids
        )
        if prev_centroids is not None and n_reassigned <= tolerance * sizes.sum():
            return prev_centroids, centroids
        prev_centroids, centroids = centroids, means
        if len(centroids) < k:
            prev_centroids = None
            centroids = _add_centroids(
                points, centroids, F.desc("distance"), k - len(centroids)
            )
            if len(centroids) == len(means):
                k = len(centroids)
    raise RuntimeError(f"the segments did not settle in {MAX_ITERATIONS} passes")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    @F.arrow_udf("long")
    def assign_cluster(vectors: pa.Array) -> pa.Array:
        scores = to_matrix(vectors) @ centroids.T - np.sum(centroids**2, axis=1) / 2
        return pa.array(scores.argmax(axis=1))

    return assign_cluster("vector")


def _distance_to_centroid(centres: np.ndarray) -> Column:
    centroid = F.get(
        array_literal(centres.tolist(), "array<array<double>>"),
        F.col("segment").cast("int"),
    )
    return norm(F.zip_with("vector", centroid, lambda a, b: a - b))
