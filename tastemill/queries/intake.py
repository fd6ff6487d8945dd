"""Queries that ingest raw exports: CSV rating files and JSON Lines review dumps."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.core.scratch import new_scratch_path
from tastemill.operators import csv_exports, profile, reviews
from tastemill.plans import ingest, inspect
from tastemill.sources import formats, lines, rating_logs
from tastemill.sources.tables import table


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the rating log through gzip CSV, preserving all IDs and values."""
    path = new_scratch_path(spark, "ratings-csv")
    rating_logs.sink_ratings_csv(table(spark, data_dir, "ratings"), path)
    return rating_logs.read_ratings(spark, path).rows


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rating log as gzip CSV and report the schema inferred from all rows."""
    path = new_scratch_path(spark, "ratings-csv")
    rating_logs.sink_ratings_csv(table(spark, data_dir, "ratings"), path)
    return profile.schema_report(formats.scan_csv(spark, path, multiLine=True))


def inspect_unknown_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile gzip CSV exports with an unknown schema: original column names, types and value statistics."""
    csv_lines = lines.round_trip_lines(
        table(spark, data_dir, "rating_lines"), new_scratch_path(spark, "unknown-csv")
    )
    return inspect.inspect_csv_lines(csv_lines)


def scan_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the rating log through gzip JSON Lines, preserving all IDs and values."""
    path = new_scratch_path(spark, "ratings-jsonl")
    ratings = table(spark, data_dir, "ratings")
    ratings.write.json(path, compression="gzip")
    return formats.scan_jsonl(spark, path, ratings.schema)


def inspect_review_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred schema and size of a gzip JSON Lines review dump."""
    path = new_scratch_path(spark, "review-files")
    lines.sink_lines(table(spark, data_dir, "review_lines"), path)
    return inspect.inspect_reviews(spark, path)


def ingest_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load gzip CSV exports with differing headers, quarantining malformed lines."""
    scratch_dir = new_scratch_path(spark, "rating-intake")
    csv_lines = lines.round_trip_lines(
        table(spark, data_dir, "rating_lines"), f"{scratch_dir}/exports"
    )
    return ingest.ingest_rating_lines(csv_lines, scratch_dir)


def infer_rating_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV export's schema, flagging IDs that would lose leading zeros in a numeric cast."""
    return csv_exports.infer_schemas(table(spark, data_dir, "rating_lines"))


def ingest_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review dump into a typed table, quarantining corrupt lines."""
    review_lines = table(spark, data_dir, "review_lines")
    return ingest.ingest_review_lines(
        review_lines, new_scratch_path(spark, "review-intake")
    )


def reviews_to_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the review dump to the four-column ratings CSV used by the preparation step."""
    review_lines = table(spark, data_dir, "review_lines")
    return ingest.reviews_to_ratings(
        review_lines, new_scratch_path(spark, "ratings-csv")
    )


def reconcile_reviews_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reviews with the rating log, flagging unmatched reviews and rating mismatches."""
    parsed_reviews = reviews.parse_reviews(table(spark, data_dir, "review_lines"))
    return reviews.reconcile(parsed_reviews, table(spark, data_dir, "ratings"))
