"""Random walks on the item transition graph and the bipartite user-item graph."""

from math import ceil, log, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.core.groups import join_lookup
from tastemill.core.ordered import add_row_number
from tastemill.core.pinned import pinned
from tastemill.core.scratch import Snapshot, materialize
from tastemill.linalg import fixed_point
from tastemill.linalg.averaging import Side
from tastemill.operators.neighbors import transitions, with_probability

# Number of PageRank iterations between materialized states.
WALKS_PER_STEP = 2

# Fraction of the error budget allocated to truncating the longest walks.
TAIL_SHARE = 0.2


def compute_item_pagerank(
    interactions: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-4,
    stored: bool = False,
) -> DataFrame:
    """Compute PageRank over users' item-to-item transitions, with relative error within ``tolerance``.

    Solves ``scores = 1 + damping * inflow`` and normalizes, which accounts for dangling nodes.
    In this formulation, the maximum residual bounds every item's relative error.
    """
    weights = with_probability(transitions(interactions, stored=stored)).select(
        F.col("item_idx").alias("node"),
        "next_item_idx",
        (damping * F.col("probability")).alias("weight"),
    )
    items = Snapshot(interactions.select(F.col("item_idx").alias("node")).distinct())
    # Zero-weight self-loops keep items with no incoming edges in the result.
    edges = Snapshot(weights.union(items.rows.select("node", "node", F.lit(0.0))))

    def propagate(scores: DataFrame) -> DataFrame:
        for _ in range(WALKS_PER_STEP):
            contribs = join_edges(scores)
            scores = (
                contribs.groupBy("next_item_idx")
                .agg(F.expr("1 + sum(weight * value)"))
                .toDF("node", "value")
            )
        return scores

    with pinned(edges, "node") as join_edges:
        scores = fixed_point.solve(
            items.rows.withColumn("value", F.lit(1.0)), propagate, tolerance / 2
        )
    normalized_score = F.col("value") / scores.agg(F.sum("value")).scalar()
    return scores.select(
        F.col("node").alias("item_idx"), normalized_score.alias("pagerank")
    )


def find_related_by_random_walk(
    interactions: DataFrame,
    stop_prob: float = 0.5,
    min_prob: float = 0.03,
    max_error: float = 0.01,
) -> DataFrame:
    """Find related items by estimating where an item-user-item random walk from each item ends.

    Each node holds a distribution over endpoints and averages those of its neighbours, iterating
    backward from the last step. Pruning entries below a threshold bounds the entries per node, even
    next to a very popular item, and averaging never amplifies the pruning error. Estimates are at most
    ``max_error`` below the true value, and every pair with probability at least ``min_prob`` is found.
    """
    continue_prob = 1 - stop_prob
    n_steps = ceil(log(TAIL_SHARE * max_error, continue_prob))
    weights = [continue_prob**step for step in range(n_steps)]
    # Pruning adds up to threshold * step weight of error; these thresholds use the remaining error budget.
    base_threshold = (max_error - continue_prob**n_steps) / (
        2 * sum(map(sqrt, weights)) - 1
    )

    catalogue = Snapshot(
        add_row_number(
            interactions.select("item_idx").distinct(),
            [],
            ["item_idx"],
            "place",
            start=0,
        )
    )
    edges = join_lookup(
        interactions, catalogue.rows, "item_idx", lookup_rows=catalogue.count
    )
    users, items = Side.both(Snapshot(edges.select("user_idx", "place")))

    item_messages = items.start(stop_prob)
    for weight in reversed(weights[1:]):
        prune_threshold = base_threshold / sqrt(weight)
        item_messages = items.relay(
            users.relay(item_messages, prune_threshold), prune_threshold, stop_prob
        )
    endpoints = materialize(
        items.finish(
            users.relay(item_messages, base_threshold), min_prob - max_error
        ).filter("node != end")
    )
    for join_key, output_col in (("node", "item_idx"), ("end", "related_idx")):
        ids = catalogue.rows.select(
            F.col("place").alias(join_key), F.col("item_idx").alias(output_col)
        )
        endpoints = join_lookup(endpoints, ids, join_key, lookup_rows=catalogue.count)
    return endpoints.select("item_idx", "related_idx", "probability")
