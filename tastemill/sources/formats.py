"""Parquet, CSV and JSON Lines I/O, with options that preserve IDs and row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tastemill.core import files
from tastemill.functions.vectors import array_literal
from tastemill.sources.file_order import number_in_file_order

# Matches paths left by a completed or interrupted Spark write.
SPARK_OUTPUT_GLOB = "{_SUCCESS,_temporary,part-00000-*}"


def create_small_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows without using a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = array_literal(
        [dict(zip(struct_type.names, row)) for row in rows], ArrayType(struct_type)
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))


def create_empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins against it."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in struct_type
    )
    return spark.range(1).select(*null_columns).filter(F.lit(False))


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def safe_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if existing data at ``path`` is not Spark output."""
    spark = rows.sparkSession
    if files.is_file_or_nonempty_dir(spark, path) and not files.glob_paths(
        spark, f"{path}/{SPARK_OUTPUT_GLOB}"
    ):
        raise FileExistsError(
            f"{path} holds files that Spark did not write, so it is not replaced"
        )
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def sink_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at ``path``, creating directories as needed, and read it back."""
    safe_overwrite_writer(rows, path).parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def scan_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None, **options
) -> DataFrame:
    """Read plain or gzip CSV files with a header. Types are inferred unless a schema is given.

    Each line is one record, so large plain files are splittable and an unbalanced quote affects only its record.
    Pass ``multiLine=True`` for well-formed files whose fields span lines. Mismatched headers
    raise an error instead of misaligning columns. Use ``csv_files.read_csv`` for strict parsing.
    """
    defaults = {
        "header": True,
        "inferSchema": schema is None,
        "enforceSchema": False,
        "escape": '"',
    }
    return spark.read.csv(path, schema=schema, **(defaults | options))


def scan_jsonl(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read plain or gzip JSON Lines files. The schema is inferred unless it is given."""
    return spark.read.json(path, schema=schema)


def scan_file_list(spark: SparkSession, path: str) -> DataFrame:
    """List the path, size and modification time of each data file at ``path`` without opening it."""
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return files_df.select("path", "length", "modificationTime")


def scan_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet log of ratings or interactions, normalizing columns written by other tools.

    ``timestamp`` is renamed to ``timestamp_ms``. A missing ``seq`` falls back to ``line_id``, then to file order.
    """
    df = scan_parquet(spark, path).withColumnRenamed("timestamp", "timestamp_ms")
    if "seq" in df.columns:
        return df
    return (
        df.withColumnRenamed("line_id", "seq")
        if "line_id" in df.columns
        else number_in_file_order(df, "seq")
    )


def scan_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of recommendations, renaming ``rank`` to ``rec_rank`` if present."""
    return scan_parquet(spark, path).withColumnRenamed("rank", "rec_rank")
