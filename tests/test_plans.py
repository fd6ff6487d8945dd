"""Test that physical plans have the properties needed to scale to large, skewed tables."""

import re
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tastemill.core import files, scratch
from tastemill.core.groups import join_lookup, count_by
from tastemill.queries import datasets, histories, profiling, runs, saved_model
from tastemill.session import configured
from tests.support import data_dir


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        profiling.popularity_long_tail,
        datasets.split_leakage_audit,
        histories.popularity_recommender,
        histories.item_neighbors,
        runs.coverage_and_popularity_bias,
        saved_model.item_audiences,
        saved_model.saved_model_fit,
    ],
    ids=lambda query: query.__name__,
)
def test_no_cross_join_global_window_or_row_wise_python_udf(spark, plan_of, query):
    plan = plan_of(query(spark, data_dir("sf0.001")))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


def test_holdout_limits_histories_before_shuffle_and_prunes_columns(spark, plan_of):
    plan = plan_of(runs.held_out_hit_positions(spark, data_dir("sf0.001")))
    assert plan.count("Partial") == 2
    assert "rating" not in plan and "predicted_score" not in plan


def test_joining_back_aggregate_uses_skew_join_for_hot_key(spark, plan_of):
    skewed_df = spark.range(60_000).withColumn(
        "key", F.greatest(F.col("id") - 40_000, F.lit(0))
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": 16,
    }
    with configured(spark, skew_join_conf):
        joined = join_lookup(skewed_df, count_by(skewed_df, "key"), "key")
        joined.collect()
        assert "skew=true" in plan_of(joined)


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope():
        path = scratch.materialize(spark.range(3)).inputFiles()[0]
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert checkpoint_dir.removeprefix("file:") in path and files.exists(
            spark, path
        )
    assert not files.exists(spark, path)


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(cluster_session, "anything")
