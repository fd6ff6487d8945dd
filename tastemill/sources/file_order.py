"""Utilities for tracking source file row order, which Spark does not preserve."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.core.groups import join_lookup
from tastemill.core.scratch import Snapshot, materialize

FILE_SPLIT_COLUMNS = ["file_path", "_start"]
FILE_POSITION_COLUMNS = [*FILE_SPLIT_COLUMNS, "_counter"]

_GLOB_ESCAPES = str.maketrans({char: f"\\{char}" for char in "\\*?[]{}"})


def with_file_position(scan_df: DataFrame) -> DataFrame:
    """Add the ``FILE_POSITION_COLUMNS`` sort keys to a direct file scan. Materialize the result before reusing it."""
    return scan_df.select(
        "*",
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_counter"),
    )


def assign_row_numbers(df: DataFrame, output_col: str) -> DataFrame:
    """Convert materialized file positions to 1-based row numbers, keeping ``file_path``.

    Each row has a counter from the task that read it. Adding an offset per file split makes the counters
    consecutive. The unpartitioned window processes only one row per split, and Spark already lists those.
    """
    splits = df.groupBy(FILE_SPLIT_COLUMNS).agg(
        F.count("*").alias("n"), F.max("_counter").alias("last")
    )
    offset = F.sum("n").over(Window.orderBy(FILE_SPLIT_COLUMNS)) - F.col("last")
    offsets = Snapshot(splits.select(*FILE_SPLIT_COLUMNS, offset.alias("_offset")))
    with_offsets = join_lookup(
        df, offsets.rows, FILE_SPLIT_COLUMNS, lookup_rows=offsets.count
    )
    return with_offsets.withColumn(
        output_col, F.col("_counter") + F.col("_offset")
    ).drop("_start", "_counter", "_offset")


def number_in_file_order(scan_df: DataFrame, output_col: str) -> DataFrame:
    """Add ``file_path`` and 1-based row numbers to a direct file scan, ordered by path and position in the file."""
    return assign_row_numbers(materialize(with_file_position(scan_df)), output_col)


def read_first_lines(text_df: DataFrame, n: int, predicate: Column) -> list[str]:
    """Return the first ``n`` lines matching ``predicate`` in a text scan's files, opening only the files needed."""
    matches: list[str] = []
    for file_uri in sorted(text_df.inputFiles()):
        lines = text_df.sparkSession.read.text(
            unquote(file_uri).translate(_GLOB_ESCAPES)
        ).filter(predicate)
        matches += [line.value for line in lines.take(n - len(matches))]
        if len(matches) == n:
            break
    return matches
