"""Parse and profile CSV exports whose headers vary by file, given as ``line_id, file_name, raw_line``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.core.groups import join_lookup, count_by, first_per_group
from tastemill.core.scratch import materialize
from tastemill.functions import csv_text

# Strings treated as null in numeric columns.
NUMERIC_NULL_VALUES = ("NA", "NaN")


def _headers(lines: DataFrame) -> DataFrame:
    """Parse each file's first non-empty line in ``lines`` as its header."""
    return first_per_group(
        lines.filter(F.col("raw_line") != ""), ["file_name"], ["line_id"]
    ).select(
        "file_name",
        F.col("line_id").alias("header_id"),
        F.col("raw_line").alias("header_line"),
        csv_text.split_fields(F.col("raw_line")).alias("header"),
    )


def _split_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Split the non-empty lines after the header into ``fields``."""
    parsed = lines.filter(F.col("raw_line") != "").withColumn(
        "fields", csv_text.split_fields(F.col("raw_line"))
    )
    return join_lookup(parsed, headers, "file_name").filter(
        F.col("line_id") > F.col("header_id")
    )


def _get_field(name: str, *null_values: str) -> Column:
    value = F.get("fields", F.array_position("header", name).cast("int") - 1)
    return F.when(~value.isin("", *null_values), value)


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse every record into typed columns. Rejected records get null values and a ``reason``."""
    raw_records = _split_records(lines, _headers(lines)).withColumns(
        {
            name: _get_field(name, *NUMERIC_NULL_VALUES)
            for name in ("rating", "timestamp")
        }
    )
    values = {
        "user_id": _get_field("user_id"),
        "parent_asin": _get_field("parent_asin"),
        "rating": csv_text.as_decimal(F.col("rating")),
        "timestamp_ms": csv_text.as_integer(F.col("timestamp")),
    }
    reason = (
        F.when(F.isnull("header"), "broken quoting in the header")
        .when(F.isnull("fields"), "broken quoting")
        .when(
            F.size("fields") != F.size("header"), "field count differs from the header"
        )
        .when(
            F.isnotnull("rating") & values["rating"].isNull(), "rating is not a number"
        )
        .when(
            F.isnotnull("timestamp") & values["timestamp_ms"].isNull(),
            "timestamp is not an integer",
        )
    )
    is_accepted = F.isnull("reason")
    return raw_records.withColumn("reason", reason).select(
        "line_id",
        "file_name",
        is_accepted.alias("accepted"),
        *(F.when(is_accepted, value).alias(name) for name, value in values.items()),
        "reason",
        F.when(~is_accepted, F.col("raw_line")).alias("raw_line"),
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer each file's schema, using the narrowest type that fits each column in well-formed records."""
    headers, value = _headers(lines), F.col("value")
    is_well_formed = (F.size("fields") == F.size("header")) & (
        F.col("raw_line") != F.col("header_line")
    )
    column_stats = (
        _split_records(lines, headers)
        .filter(is_well_formed)
        .select("file_name", F.posexplode("fields").alias("place", "value"))
        .groupBy("file_name", "place")
        .agg(
            F.count_if(value != "").alias("n_values"),
            F.count_if(value == "").alias("n_missing"),
            F.count(csv_text.as_integer(value)).alias("n_integers"),
            F.count_if(value.rlike(csv_text.DECIMAL) | (value == "NaN")).alias(
                "n_numbers"
            ),
            F.count_if(value.rlike(csv_text.LEADING_ZERO)).alias("n_padded"),
        )
    )
    n_values = F.col("n_values")
    data_type = (
        F.when(n_values == 0, "string")
        .when(n_values == F.col("n_integers"), "bigint")
        .when(n_values == F.col("n_numbers"), "double")
        .otherwise("string")
    )
    columns = headers.select(
        "file_name", F.posexplode("header").alias("place", "column_name")
    )
    return (
        columns.join(column_stats, ["file_name", "place"], "left")
        .fillna(0)
        .select(
            "file_name",
            (F.col("place") + 1).cast("long").alias("column_no"),
            "column_name",
            data_type.alias("data_type"),
            "n_values",
            "n_missing",
            (F.col("n_padded") > 0).alias("leading_zeros"),
        )
    )


def value_counts(value: Column, weight: Column | int = 1) -> list[Column]:
    """Return aggregates that count missing, integer, numeric and text values, weighted by ``weight``."""
    may_be_number = F.ascii(value).between(ord("+"), ord("9"))
    conditions = {
        "n_missing": value.isNull() | value.isin("", "NaN"),
        "n_integers": may_be_number
        & value.rlike(r"\A[+-]?[0-9]++\z")
        & value.try_cast("long").isNotNull(),
        "n_numbers": may_be_number & value.rlike(csv_text.DECIMAL),
    }
    counts = {
        name: F.sum(F.when(condition, weight).otherwise(0))
        for name, condition in conditions.items()
    }
    n_text = F.sum(F.lit(weight)) - counts["n_missing"] - counts["n_numbers"]
    return [
        *(count.alias(name) for name, count in counts.items()),
        n_text.alias("n_text"),
    ]


def infer_narrowest_type() -> Column:
    """Infer the narrowest ``data_type`` from the columns produced by ``value_counts``."""
    n_numbers = F.col("n_numbers")
    numeric_type = F.when(n_numbers == F.col("n_integers"), "bigint").otherwise(
        "double"
    )
    return (
        F.when((F.col("n_text") > 0) | (n_numbers == 0), "string")
        .otherwise(numeric_type)
        .alias("data_type")
    )


class RawCsvFiles:
    """CSV files with unknown schemas. A file's header is its first non-empty line with valid quoting.

    ``records`` holds all other non-empty lines, with their ``fields`` and ``header``. ``is_sound`` is false
    if a record has malformed quoting, repeats the header, or has a different field count from the header.
    """

    def __init__(self, lines: DataFrame):
        line = F.col("raw_line")
        parsed = lines.filter(line != "").withColumn(
            "fields", csv_text.split_fields(line)
        )
        self._headers = materialize(
            _headers(lines.filter(csv_text.raw_fields(line).isNotNull()))
        )
        with_headers = join_lookup(parsed, self._headers, "file_name", "left").filter(
            ~F.equal_null("line_id", "header_id")
        )
        is_well_formed = (F.array_size("fields") == F.array_size("header")) & (
            line != F.col("header_line")
        )
        self.records = with_headers.withColumn(
            "is_sound", F.coalesce(is_well_formed, F.lit(False))
        )

    def describe_columns(self) -> DataFrame:
        """Profile each column name across all files: its inferred type and value counts in well-formed records."""
        n_records, n_corrupt = self.records.agg(
            F.count_if("is_sound"), F.count_if(~F.col("is_sound"))
        ).first()
        value = F.col("value")
        cells = self.records.filter("is_sound").select(
            "header", F.posexplode("fields").alias("place", "value")
        )
        named_cells = cells.withColumn("column_name", F.get("header", "place"))
        first_occurrences = named_cells.filter(
            F.array_position("header", F.col("column_name")) == F.col("place") + 1
        )
        counts = (
            count_by(first_occurrences, "column_name", "value")
            .groupBy("column_name")
            .agg(
                *value_counts(value, F.col("n")),
                F.count_if(~value.isin("", "NaN")).alias("n_distinct"),
            )
        )
        column_names = self._headers.select(
            F.explode("header").alias("column_name")
        ).distinct()
        return (
            column_names.join(counts, "column_name", "left")
            .fillna(0)
            .select(
                "column_name",
                infer_narrowest_type(),
                (
                    n_records
                    - F.col("n_missing")
                    - F.col("n_numbers")
                    - F.col("n_text")
                ).alias("n_absent"),
                *("n_missing", "n_numbers", "n_text", "n_distinct"),
                F.lit(n_records).cast("long").alias("n_records"),
                F.lit(n_corrupt).cast("long").alias("n_corrupt"),
            )
        )
