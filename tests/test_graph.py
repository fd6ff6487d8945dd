import random
from itertools import combinations, count

import numpy as np
import pandas as pd

from tastemill.operators import graph, lookalikes
from tastemill.queries import datasets, histories, histories_sql
from tastemill.schemas import KIND_BY_COLUMN, PAIR_KEY, RAW_PAIR_KEY
from tests import brute_force
from tests.brute_force import Grid, to_pandas, load
from tests.support import assert_matches_sql, assert_rows

PAIRS_SCHEMA = "user_idx long, item_idx long"


def test_five_core(spark, folder, reports):
    expected = brute_force.filter_k_core(
        brute_force.first_ratings(load(folder, "ratings")), RAW_PAIR_KEY, 5
    )
    assert sorted(to_pandas(datasets.five_core_filter(spark, folder))["seq"]) == sorted(
        expected["seq"]
    )
    stats = dict(reports())["5-core"]
    assert stats["rows"] == len(expected) > 0 and stats["shortest_user_history"] >= 5


def test_k_core_pruning_cascades_along_a_chain(spark):
    cycle = [(user, item) for user in (0, 1) for item in (0, 1)]
    chain = [(n + 1, n + step) for n in range(1, 5) for step in (0, 1)]
    assert_rows(
        graph.compute_k_core(
            spark.createDataFrame(cycle + chain, PAIRS_SCHEMA), 2, PAIR_KEY
        ),
        cycle,
    )


def test_core_numbers(spark, folder):
    interactions = core = load(folder, "interactions")
    core_numbers = {}
    for k in count(1):
        core = brute_force.filter_k_core(core, PAIR_KEY, k)
        if core.empty:
            break
        core_numbers |= {(key, idx): k for key in PAIR_KEY for idx in core[key]}
    degrees = {key: interactions[key].value_counts() for key in PAIR_KEY}
    expected = [
        (KIND_BY_COLUMN[key], int(idx), int(degrees[key][idx]), k)
        for (key, idx), k in core_numbers.items()
    ]
    assert_rows(histories.core_numbers(spark, folder), expected)


def test_connected_components(spark, folder):
    components: list[set] = []
    for user, items in load(folder, "interactions").groupby("user_idx")["item_idx"]:
        nodes = {("user", int(user)), *(("item", int(item)) for item in items)}
        overlapping = [component for component in components if component & nodes]
        components = [
            component for component in components if not component & nodes
        ] + [nodes.union(*overlapping)]
    expected = []
    for component in components:
        users = [idx for kind, idx in component if kind == "user"]
        expected += [
            (*node, min(users), len(users), len(component) - len(users))
            for node in component
        ]
    assert_rows(histories.interaction_components(spark, folder), expected)


def test_long_chain_is_a_single_component(spark):
    chain = spark.createDataFrame(
        [(n, n + step) for n in range(300) for step in (0, 1)], PAIRS_SCHEMA
    )
    assert_rows(
        graph.find_connected_components(chain).drop("kind", "idx").distinct(),
        [(0, 300, 301)],
    )


def test_pagerank(spark, folder):
    interactions = load(folder, "interactions")
    items = Grid.of(interactions).items
    counts = np.zeros((len(items), len(items)))
    for _, history in (
        interactions.dropna(subset="timestamp_ms")
        .sort_values(["timestamp_ms", "seq"])
        .groupby("user_idx")
    ):
        path = items.get_indexer(history["item_idx"])
        np.add.at(counts, (path[:-1], path[1:]), 1)
    counts[counts.sum(axis=1) == 0] = 1
    transitions = counts / counts.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(len(items)) - 0.85 * transitions.T,
        np.full(len(items), 0.15 / len(items)),
    )
    ranks = to_pandas(histories.item_pagerank(spark, folder)).sort_values("item_idx")
    np.testing.assert_allclose(ranks["pagerank"], expected, rtol=1e-4)


def test_random_walk_probabilities_are_within_error_bound(spark, folder):
    interactions = load(folder, "interactions").assign(rating=1.0)
    grid = Grid.of(interactions)
    adjacency = grid.ratings(interactions)
    transitions = (adjacency / adjacency.sum(axis=0)).T @ (
        adjacency / adjacency.sum(axis=1, keepdims=True)
    )
    exact = np.linalg.solve(np.eye(len(transitions)) - transitions / 2, transitions / 2)
    np.fill_diagonal(exact, 0)
    actual = to_pandas(histories.related_items_by_walk(spark, folder))
    indices = tuple(
        grid.items.get_indexer(actual[name]) for name in ("item_idx", "related_idx")
    )
    assert (
        np.all(np.abs(exact[indices] - actual["probability"]) <= 0.01)
        and exact[indices].min() >= 0.01
    )
    exact[indices] = 0
    assert exact.max() < 0.03


def test_neighbors_are_exact_with_long_and_duplicate_histories(
    spark, tiny_limits, tmp_path
):
    rng = random.Random(4)
    user_items = [rng.sample(range(200), rng.randint(1, 25)) for _ in range(126)]
    pairs = [
        (user, item)
        for user, items in enumerate(user_items + user_items[:9] * 3)
        for item in items
    ]
    spark.createDataFrame(pairs, PAIRS_SCHEMA).write.parquet(
        str(tmp_path / "interactions.parquet")
    )
    assert_matches_sql(
        histories.item_neighbors(spark, str(tmp_path)),
        histories_sql.ITEM_NEIGHBORS,
        str(tmp_path),
    )


def assert_finds_similar_pairs(actual_df, interactions: pd.DataFrame) -> None:
    item_sets = {
        int(user): set(items)
        for user, items in interactions.groupby("user_idx")["item_idx"]
        if len(items) >= 5
    }
    overlaps = (
        (
            a,
            b,
            len(item_sets[a] & item_sets[b]),
            len(item_sets[a] & item_sets[b]) / len(item_sets[a] | item_sets[b]),
        )
        for a, b in combinations(sorted(item_sets), 2)
    )
    expected = {pair for pair in overlaps if pair[3] >= 0.6}
    actual = list(map(tuple, actual_df.collect()))
    assert expected and set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected)


def test_similar_users(spark, folder):
    assert_finds_similar_pairs(
        histories.approx_similar_users(spark, folder), load(folder, "interactions")
    )


def test_similar_users_with_shared_hot_items_and_long_histories(spark):
    rng = random.Random(3)
    pairs = [
        (user, item)
        for user in range(300)
        for item in [0, 1, 2, *rng.sample(range(3, 400), 2)]
    ]
    pairs += [
        (1000 + offset, item + offset)
        for offset in (0, 700, 3000)
        for item in range(4000)
    ]
    actual = lookalikes.find_similar_users(spark.createDataFrame(pairs, PAIRS_SCHEMA))
    assert_finds_similar_pairs(actual, pd.DataFrame(pairs, columns=PAIR_KEY))
