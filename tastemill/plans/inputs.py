"""Read interactions for training and evaluation from a Parquet table, an interaction store or a saved split."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.core import files
from tastemill.core.groups import first_per_group
from tastemill.core.scratch import materialize
from tastemill.operators.split import history_order, holdout_last, with_train_flag
from tastemill.plans.deliveries import InteractionStore
from tastemill.schemas import INTERACTION_COLUMNS, INTERACTIONS_SCHEMA
from tastemill.sources.formats import create_empty_table, scan_log


def scan_interactions(spark: SparkSession, path: str) -> DataFrame:
    """Read all interactions at ``path``. An interaction store is read at its latest committed version."""
    store_table = InteractionStore(spark, path).table
    if files.is_directory(spark, path):
        if store_table.next_version():
            return store_table.read().select(INTERACTION_COLUMNS)
        # An empty saved split has no data files to infer the schema from.
        if files.exists(spark, f"{path}/_SUCCESS") and not files.glob_paths(
            spark, f"{path}/[^_.]*"
        ):
            return create_empty_table(spark, INTERACTIONS_SCHEMA)
    return scan_log(spark, path)


@dataclass(frozen=True)
class TrainTestSplit:
    """All interactions flagged with ``is_train`` (``rows``) and each user's held-out evaluation row (``test``)."""

    rows: DataFrame
    test: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("is_train").drop("is_train")


def scan_split(spark: SparkSession, path: str, reused: bool = True) -> TrainTestSplit:
    """Read a saved split, using each user's first test row, or compute a leave-last-out split.

    If ``reused`` is true, a computed split is materialized to avoid recomputation.
    """
    df = scan_interactions(spark, path)
    split_name = F.col("split_name")
    if "split_name" in df.columns:
        test_df = first_per_group(
            df.filter(split_name == "test").select(INTERACTION_COLUMNS),
            ["user_idx"],
            history_order(),
        )
        return TrainTestSplit(
            df.select(*INTERACTION_COLUMNS, (split_name == "train").alias("is_train")),
            test_df,
        )
    if not reused:
        return TrainTestSplit(with_train_flag(df), holdout_last(df))
    flagged_df = materialize(with_train_flag(df.select(INTERACTION_COLUMNS)))
    return TrainTestSplit(
        flagged_df, flagged_df.filter("NOT is_train").drop("is_train")
    )
