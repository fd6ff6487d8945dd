"""Read and write text files as DataFrames of ``line_id, file_name, raw_line``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.core.ordered import add_row_number
from tastemill.core.parallel import run_parallel
from tastemill.core.scratch import materialize
from tastemill.sources.file_order import number_in_file_order


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines from plain or gzip files. ``file_name`` is the full path, so it is unique per file."""
    lines = number_in_file_order(
        spark.read.text(path, recursiveFileLookup=True), "line_id"
    )
    return lines.select(
        "line_id",
        F.col("file_path").alias("file_name"),
        F.col("value").alias("raw_line"),
    )


def sink_lines(lines: DataFrame, path: str) -> None:
    """Write each file's lines in order, as gzip part files in a separate partition directory.

    Part files spread a large file across tasks. File names may be too long for a directory or
    contain invalid characters, so directories use an encoded name that sorts the same way.
    """
    sorted_lines = (
        _with_folder(lines).orderBy("folder", "line_id").select("folder", "raw_line")
    )
    sorted_lines.write.partitionBy("folder").text(path, compression="gzip")


def round_trip_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write archived lines to ``path`` and read them back with their original ``line_id`` and ``file_name``."""
    spark = lines.sparkSession

    def write_and_read() -> DataFrame:
        sink_lines(lines, path)
        return scan_lines(spark, path).select(
            F.col("line_id").alias("place"), "raw_line"
        )

    def number_metadata_rows() -> DataFrame:
        metadata_df = _with_folder(lines.select("line_id", "file_name"))
        return add_row_number(
            metadata_df, [], ["folder", "line_id"], "place", stored=True
        )

    text_df, metadata_df = run_parallel(spark, write_and_read, number_metadata_rows)
    return materialize(
        metadata_df.join(text_df, "place").select("line_id", "file_name", "raw_line")
    )


def _with_folder(lines: DataFrame) -> DataFrame:
    sort_prefix = F.left(F.hex("file_name"), F.lit(160))
    return lines.withColumn("folder", F.concat_ws("-", sort_prefix, F.md5("file_name")))
