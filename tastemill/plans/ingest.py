"""Ingest text exports into typed tables and quarantine malformed lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.core.groups import union_all
from tastemill.core.scratch import Snapshot, scratch_scope
from tastemill.operators import csv_exports, reviews
from tastemill.schemas import RAW_PAIR_KEY
from tastemill.sources.formats import sink_parquet
from tastemill.sources.rating_logs import read_ratings, sink_ratings_csv
from tastemill.sources.records import report
from tastemill.sources.tables import table_path


def ingest_rating_lines(lines_df: DataFrame, output: str) -> DataFrame:
    """Load CSV exports into the ``ratings`` and ``quarantine`` tables and return each line's status."""
    return _write_with_quarantine(
        csv_exports.parse_rating_lines(lines_df), output, "ratings"
    )


def ingest_review_lines(lines_df: DataFrame, output: str) -> DataFrame:
    """Load a review dump into the ``reviews`` and ``quarantine`` tables and return each line's status."""
    parsed = reviews.parse_reviews(lines_df).withColumn(
        "reason", F.lit("not one JSON object")
    )
    return _write_with_quarantine(parsed, output, "reviews").drop("file_name")


@scratch_scope()
def _write_with_quarantine(parsed: DataFrame, output: str, name: str) -> DataFrame:
    is_accepted = F.col("accepted")
    snapshot = Snapshot(parsed, quarantined=F.count_if(~is_accepted))
    report(f"ingested {name}", **snapshot.measures)
    valid_df = snapshot.rows.filter(is_accepted).drop("accepted", "reason", "raw_line")
    rejected_df = snapshot.rows.filter(~is_accepted).select(
        "line_id", "file_name", "raw_line", "reason"
    )
    written_dfs = [
        sink_parquet(valid_df, table_path(output, name)).withColumn(
            "accepted", F.lit(True)
        ),
        sink_parquet(rejected_df, table_path(output, "quarantine")).withColumn(
            "accepted", F.lit(False)
        ),
    ]
    return union_all(written_dfs).select(parsed.drop("reason", "raw_line").columns)


def reviews_to_ratings(lines_df: DataFrame, csv_path: str) -> DataFrame:
    """Extract ratings from a review dump, write them as gzip CSV for the prepare step, and return them."""
    parsed_df = reviews.parse_reviews(lines_df).select(
        "line_id", *RAW_PAIR_KEY, "rating", "timestamp_ms"
    )
    snapshot = Snapshot(parsed_df, set_aside=F.count_if(~reviews.has_rating()))
    report("reviews reduced to ratings", **snapshot.measures)
    sink_ratings_csv(reviews.convert_reviews_to_ratings(snapshot.rows), csv_path)
    snapshot.discard()
    return read_ratings(lines_df.sparkSession, csv_path).rows.drop("seq")
