from collections.abc import Iterator

import pytest

from tastemill.llm import settings
from tastemill.session import configured
from tests.support import TINY_LIMITS

# Low limits so that small inputs produce oversized groups, many tiles and many Arrow batches.
TINY_CORPUS_LIMITS = TINY_LIMITS | {
    settings.MIN_SLICE_ROWS.key: 5,
    settings.COMPARISON_BLOCK_SIZE.key: 6,
    settings.TILE_VECTORS.key: 16,
    settings.INDEX_CODES.key: 150,
    settings.INDEX_QUERIES.key: 12,
    "spark.tastemill.graph.taskEdges": 40,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
}


@pytest.fixture
def tiny_limits(spark) -> Iterator[None]:
    with configured(spark, TINY_CORPUS_LIMITS):
        yield
