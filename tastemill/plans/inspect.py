"""Preview and profile raw input files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.core.parallel import run_parallel
from tastemill.core.scratch import materialize
from tastemill.functions.json_text import is_blank
from tastemill.operators import csv_exports, json_fields, profile
from tastemill.sources.file_order import FILE_POSITION_COLUMNS, read_first_lines
from tastemill.sources.rating_logs import RatingLog, read_ratings
from tastemill.sources.records import collect_as_dicts, report


def profile_ratings(spark: SparkSession, ratings_path: str) -> DataFrame:
    """Report a rating log's source schema and first raw rows, and return its profile."""
    log = read_ratings(spark, ratings_path, with_texts=True)
    (columns, first_rows), profile_df = run_parallel(
        spark,
        lambda: _preview_raw_log(log),
        lambda: materialize(profile.profile(log.rows)),
    )
    report("rating log", columns=columns, first_rows=first_rows)
    return profile_df


def _preview_raw_log(log: RatingLog) -> tuple[list[dict], list[dict]]:
    """Return a log's schema and first rows. For CSV, values stay as strings and column types are inferred."""
    if log.records is None:
        return collect_as_dicts(profile.schema_report(log.rows)), collect_as_dicts(
            profile.preview_rows(log.rows)
        )
    col_names = list(dict.fromkeys(log.records.columns))
    records_df = log.records.rows.filter("is_record")
    values_df = records_df.select(F.posexplode("texts").alias("place", "value"))
    counts_df = values_df.groupBy("place").agg(
        *csv_exports.value_counts(F.col("value"))
    )
    schema_df = counts_df.select(
        (F.col("place") + 1).alias("position"),
        F.get(F.lit(col_names), "place").alias("column_name"),
        csv_exports.infer_narrowest_type(),
        *("n_missing", "n_numbers", "n_text"),
    )
    preview_df = profile.preview_rows(records_df, order=FILE_POSITION_COLUMNS).select(
        "texts"
    )
    columns, preview = run_parallel(
        records_df.sparkSession, schema_df.collect, preview_df.collect
    )
    return [column.asDict() for column in sorted(columns)], [
        dict(zip(col_names, row.texts)) for row in preview
    ]


def inspect_csv_lines(lines_df: DataFrame) -> DataFrame:
    """Report the first ten raw records of CSV files with an unknown schema, and profile each column."""
    csv_files = csv_exports.RawCsvFiles(lines_df)
    preview_df = profile.preview_rows(
        csv_files.records.filter("is_sound"), order=["line_id"]
    )
    preview, columns_df = run_parallel(
        lines_df.sparkSession, preview_df.collect, csv_files.describe_columns
    )
    report(
        "csv files",
        first_records=[list(zip(record.header, record.fields)) for record in preview],
    )
    return columns_df


def inspect_reviews(spark: SparkSession, dump_path: str) -> DataFrame:
    """Report a JSON Lines dump's first five records in full, and return its fields and size."""
    df = spark.read.text(dump_path, recursiveFileLookup=True)
    is_record = ~is_blank(F.col("value"))
    preview, fields_df = run_parallel(
        spark,
        lambda: read_first_lines(df, 5, is_record),
        lambda: json_fields.discover_fields(df.filter(is_record)),
    )
    report("review dump", first_records=preview)
    return fields_df
