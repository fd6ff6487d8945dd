"""Access to tables stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.session import tune
from tastemill.sources.formats import scan_parquet


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``. Built-in queries start here, so this also applies the session defaults."""
    return scan_parquet(tune(spark), table_path(data_dir, name))
