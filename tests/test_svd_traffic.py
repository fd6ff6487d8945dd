"""Test the data shuffled between tasks by an SVD with a partitioned basis."""

import numpy as np
import pytest

from tastemill import settings
from tastemill.functions.arrow import pack_quantized, unpack_quantized
from tests.brute_force import to_pandas

NO_BROADCAST_CONF = {
    settings.BROADCAST_BYTES.key: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def collect_vector_matrix(vectors_df) -> np.ndarray:
    return np.stack(to_pandas(vectors_df).sort_values(vectors_df.columns[0])["vector"])


@pytest.mark.parametrize("step", [0.0, 1e-300, 1e-15, 1e-9, 100.0])
def test_quantization_error_is_within_half_a_step(step):
    matrix = np.random.default_rng(0).uniform(-1, 1, (500, 6))[:, ::2]
    restored = unpack_quantized(pack_quantized(matrix, step), step, 3)
    np.testing.assert_allclose(restored, matrix, atol=step / 2, rtol=min(step, 3e-16))
