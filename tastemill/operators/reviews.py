"""Parse and reconcile JSON Lines review dumps, given as ``line_id, file_name, raw_line``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.core.groups import join_lookup
from tastemill.functions import json_text
from tastemill.functions.ratings import has_ids, is_missing
from tastemill.operators.prepare import dedup_keep_first, first_ratings
from tastemill.schemas import RAW_PAIR_KEY


def records(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines into a ``record`` column, which is null for corrupt lines."""
    line = F.col("raw_line")
    # The explode blocks predicate pushdown, which would parse the JSON again in downstream filters.
    parsed_once = F.explode(F.array(json_text.parse_json_object(line)))
    return lines.filter(~json_text.is_blank(line)).withColumn("record", parsed_once)


def parse_reviews(lines: DataFrame) -> DataFrame:
    """Extract typed fields from each record. A type mismatch nulls only the affected field."""
    record = F.col("record")
    images = json_text.array_field(record, "images")
    urls = F.transform(images, lambda image: json_text.string_field(image, "url"))
    return records(lines).select(
        "line_id",
        record.isNotNull().alias("accepted"),
        json_text.string_field(record, "user_id").alias("user_id"),
        json_text.string_field(record, "parent_asin").alias("parent_asin"),
        json_text.number_field(record, "rating").alias("rating"),
        json_text.integer_field(record, "timestamp").alias("timestamp_ms"),
        json_text.string_field(record, "title").alias("title"),
        json_text.string_field(record, "text").alias("review_text"),
        json_text.integer_field(record, "helpful_vote").alias("helpful_vote"),
        json_text.boolean_field(record, "verified_purchase").alias("verified_purchase"),
        F.array_compact(urls).alias("image_urls"),
        "file_name",
        F.when(record.isNull(), F.col("raw_line")).alias("raw_line"),
    )


def has_rating() -> Column:
    """Check whether a parsed review has all fields required by the rating log."""
    has_non_empty_ids = (F.col("user_id") != "") & (F.col("parent_asin") != "")
    return (
        has_ids()
        & has_non_empty_ids
        & F.isnotnull("rating")
        & F.isnotnull("timestamp_ms")
    )


def convert_reviews_to_ratings(reviews: DataFrame) -> DataFrame:
    """Return the first complete rating per user-item pair from parsed reviews."""
    complete_ratings = reviews.filter(has_rating()).select(
        "line_id", *RAW_PAIR_KEY, "rating", "timestamp_ms"
    )
    return dedup_keep_first(complete_ratings, order=["line_id"]).drop("line_id")


def reconcile(reviews: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compare each parsed review's rating with the first log row for the same user-item pair."""
    review_ratings = reviews.filter(has_ids()).select(
        "line_id", *RAW_PAIR_KEY, F.col("rating").alias("review_rating")
    )
    log_ratings = first_ratings(ratings).select(
        *RAW_PAIR_KEY,
        F.col("seq").alias("rating_seq"),
        F.col("rating").alias("log_rating")
    )
    status = (
        F.when(F.isnull("rating_seq"), "no_partner")
        .when(is_missing("review_rating") | is_missing("log_rating"), "unknown")
        .when(F.col("review_rating") == F.col("log_rating"), "same")
        .otherwise("different")
    )
    return join_lookup(review_ratings, log_ratings, RAW_PAIR_KEY, "left").select(
        "line_id", "rating_seq", "review_rating", "log_rating", status.alias("status")
    )
