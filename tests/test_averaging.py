import numpy as np

from tastemill.core.scratch import Snapshot
from tastemill.linalg.averaging import Side
from tests.support import assert_rows, count_shuffled_rows


def test_averages_are_exact_with_user_and_item_hubs_and_avoid_per_entry_shuffle(
    spark, tiny_limits
):
    adjacency = np.random.default_rng(0).random((60, 50)) < 0.04
    adjacency[0] = adjacency[:, 0] = True
    users, items = Side.both(
        Snapshot(
            spark.createDataFrame(
                np.argwhere(adjacency).tolist(), "person long, item long"
            )
        )
    )
    min_prob, stop_prob = 0.0043, 0.3

    def propagate(probs: np.ndarray) -> np.ndarray:
        probs = stop_prob * np.eye(50) + (1 - stop_prob) * probs
        for edges in (adjacency, adjacency.T):
            probs = edges @ probs / edges.sum(axis=1, keepdims=True)
            probs[probs < min_prob] = 0
        return probs

    expected = propagate(propagate(np.zeros((50, 50))))
    first_step = items.relay(
        users.relay(items.start(stop_prob), min_prob), min_prob, stop_prob
    )
    actual = items.finish(users.relay(first_step, min_prob), min_prob)
    assert 0 < count_shuffled_rows(actual) < 300
    assert_rows(
        actual,
        [
            (src, dst, float(expected[src, dst]))
            for src, dst in np.argwhere(expected).tolist()
        ],
    )
