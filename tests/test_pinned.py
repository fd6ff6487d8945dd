from pyspark.sql import functions as F

from tastemill.core.pinned import pinned
from tastemill.core.scratch import Snapshot
from tests.support import assert_rows, count_shuffled_rows


def test_join_shuffles_only_lookup_and_spreads_hot_key_across_partitions(
    spark, tiny_limits
):
    edges = Snapshot(
        spark.range(1_000).selectExpr("if(id < 800, 0, id % 10) AS node", "id")
    )
    with pinned(edges, "node") as join_edges:
        joined = join_edges(spark.range(10).selectExpr("id AS node", "id + 1 AS value"))
        assert 0 < count_shuffled_rows(joined) < 100
        assert_rows(joined, edges.rows.withColumn("value", F.col("node") + 1))
        assert (
            max(n for _, n in joined.groupBy(F.spark_partition_id()).count().collect())
            < 400
        )
