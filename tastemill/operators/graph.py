"""K-cores and connected components of the bipartite user-item graph.

Every loop checkpoints its state after each iteration, so lineage stays short and a lost executor
costs at most one iteration. Messages are aggregated before the shuffle to limit skew from high-degree nodes.
"""

from itertools import cycle

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.core.components import connected_components
from tastemill.core.groups import join_lookup, union_by_kind, count_by, union_all
from tastemill.core.parallel import map_parallel
from tastemill.core.scratch import Snapshot, materialize
from tastemill.schemas import PAIR_KEY, RAW_PAIR_KEY

# Edges are pruned only when the floor, up to which core numbers have converged, grows by this factor.
FLOOR_GROWTH = 1.25


def compute_k_core(
    pairs: DataFrame, k: int = 5, keys: list[str] = RAW_PAIR_KEY
) -> DataFrame:
    """Return the largest subset of distinct pairs in which every user and item has at least ``k`` rows.

    Each iteration rewrites only the degrees: removing a node decrements the degrees of its neighbours.
    """
    pairs = materialize(pairs)
    node_key = ["is_user", "id"]
    degree = F.col("degree")
    both_directions = F.stack(
        F.lit(2), F.lit(True), *keys, F.lit(False), *reversed(keys)
    )
    edges = pairs.select(both_directions.alias(*node_key, "neighbor"))
    n_below_k = F.count_if(degree < k)
    active_nodes = Snapshot(count_by(edges, *node_key, name="degree"), doomed=n_below_k)
    while active_nodes.measures["doomed"]:
        removed_edges = join_lookup(
            edges,
            active_nodes.rows.filter(degree < k),
            node_key,
            "left_semi",
            lookup_rows=active_nodes.measures["doomed"],
        )
        decrements = count_by(removed_edges, ~F.col("is_user"), "neighbor").toDF(
            *node_key, "lost"
        )
        remaining_nodes = active_nodes.rows.filter(degree >= k).join(
            decrements, node_key, "left"
        )
        new_degree = (degree - F.coalesce("lost", F.lit(0))).alias("degree")
        active_nodes = active_nodes.advance(
            remaining_nodes.select(*node_key, new_degree), doomed=n_below_k
        )
    core = pairs
    for key, is_user in zip(keys, (True, False)):
        ids = active_nodes.rows.filter(F.col("is_user") == is_user).select(
            F.col("id").alias(key)
        )
        core = core.join(ids, key, "left_semi")
    return core.select(pairs.columns)


def compute_core_numbers(interactions: DataFrame) -> DataFrame:
    """Compute the core number of each user and item: the largest k whose k-core contains it.

    Starting from the degrees, users and items are alternately updated to the h-index of their neighbours'
    values. The values never increase and converge to the core numbers (Lü et al., 2016). No value can drop
    below the smallest value updated in the previous iteration, so nodes at or below that floor have converged
    and are pruned with their edges. The many late iterations thus process only the graph's dense core.
    """
    spark, edges = interactions.sparkSession, interactions.select(PAIR_KEY)
    floor, converged = 0, []
    min_updated_core = F.min(F.when(F.col("fell"), F.col("core_number")))
    degrees = (
        count_by(edges, key, name="n_rows").withColumn("core_number", F.col("n_rows"))
        for key in PAIR_KEY
    )
    snapshots = dict(zip(PAIR_KEY, map_parallel(spark, Snapshot, degrees)))
    for iteration, (key, other_key) in enumerate(cycle([PAIR_KEY, PAIR_KEY[::-1]])):
        updated = _lower_to_h_index(
            snapshots[key].rows,
            edges.join(snapshots[other_key].rows, other_key),
            key,
            floor,
        )
        snapshots[key] = snapshots[key].advance(updated, lowest_fall=min_updated_core)
        converged_up_to = snapshots[key].measures["lowest_fall"] if iteration else 0
        if converged_up_to is None:
            return union_all([*converged, _union_nodes(snapshots)])
        if converged_up_to > FLOOR_GROWTH * floor + 1:
            floor = converged_up_to
            is_active = F.col("core_number") > floor
            converged.append(_union_nodes(snapshots).filter(~is_active))
            active_nodes = [
                snapshot.rows.filter(is_active) for snapshot in snapshots.values()
            ]
            snapshots = dict(zip(PAIR_KEY, map_parallel(spark, Snapshot, active_nodes)))
            for join_key in PAIR_KEY:
                edges = edges.join(snapshots[join_key].rows, join_key, "left_semi")
            edges = materialize(edges)


def _union_nodes(snapshots: dict[str, Snapshot]) -> DataFrame:
    return union_by_kind(
        {key: snapshot.rows.drop("fell") for key, snapshot in snapshots.items()}
    )


def _lower_to_h_index(
    nodes: DataFrame, neighbors: DataFrame, key: str, floor: int
) -> DataFrame:
    """Lower each node's core number to the h-index of its neighbours' values, but not below ``floor``.

    Each window partition has one row per distinct value, and m edges allow only about sqrt(2m) of those.
    """
    histogram = count_by(neighbors, key, F.col("core_number").alias("level"))
    cumulative_count = F.sum("n").over(Window.partitionBy(key).orderBy(F.desc("level")))
    old_core = F.max("core_number")
    new_core = F.least(old_core, F.greatest(F.max("h"), F.lit(floor)))
    return (
        union_all([nodes, histogram])
        .withColumn(
            "h", F.when(F.isnotnull("level"), F.least("level", cumulative_count))
        )
        .groupBy(key)
        .agg(
            F.max("n_rows").alias("n_rows"),
            new_core.alias("core_number"),
            (new_core < old_core).alias("fell"),
        )
    )


def find_connected_components(interactions: DataFrame) -> DataFrame:
    """Label each user and item with its connected component (the lowest ``user_idx`` in it) and component size."""
    edges = interactions.select(PAIR_KEY)
    min_user_per_item = materialize(
        edges.groupBy("item_idx").agg(F.min("user_idx").alias("node"))
    )
    labels = connected_components(
        edges.join(min_user_per_item, "item_idx").select("user_idx", "node")
    )
    users = edges.select("user_idx", F.col("user_idx").alias("node")).distinct()
    nodes = join_lookup(
        union_by_kind({"user_idx": users, "item_idx": min_user_per_item}),
        labels.rows,
        "node",
        "left",
    )
    nodes = materialize(
        nodes.select("kind", "idx", F.coalesce("component", "node").alias("component"))
    )
    is_user = F.col("kind") == "user"
    component_sizes = nodes.groupBy("component").agg(
        F.count_if(is_user).alias("n_users"), F.count_if(~is_user).alias("n_items")
    )
    return join_lookup(nodes, component_sizes, "component").select(
        *nodes.columns, "n_users", "n_items"
    )
