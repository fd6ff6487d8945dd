"""Extract UTC calendar fields from epoch milliseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Inclusive bounds covering the years 1900 to 9999. Timestamps outside them are treated as missing.
EARLIEST_MS = -2_208_988_800_000
LATEST_MS = 253_402_300_799_999

# Early 1973 in epoch milliseconds, so smaller positive timestamps are probably epoch seconds.
EPOCH_SECONDS_THRESHOLD = 100_000_000_000


def is_in_timestamp_range(column: str = "timestamp_ms") -> Column:
    return F.col(column).between(EARLIEST_MS, LATEST_MS)


def valid_timestamp_or_null(column: str = "timestamp_ms") -> Column:
    return F.when(is_in_timestamp_range(column), F.col(column))


def floor_to(timestamp_ms: Column, step_ms: int) -> Column:
    """Round ``timestamp_ms`` down to a multiple of ``step_ms``, including for times before 1970."""
    return timestamp_ms - F.pmod(timestamp_ms, F.lit(step_ms))


def utc_date(column: str = "timestamp_ms") -> Column:
    return F.date_from_unix_date(
        F.floor(valid_timestamp_or_null(column) / DAY_MS).cast("int")
    )


def utc_year(column: str = "timestamp_ms") -> Column:
    return F.year(utc_date(column)).cast("long")


def utc_month(column: str = "timestamp_ms") -> Column:
    """Return the UTC month as ``yyyy-MM``."""
    return F.substring_index(utc_date(column).cast("string"), "-", 2)


def format_utc_timestamp(column: str = "timestamp_ms") -> Column:
    """Format the timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, rounded down to the second."""
    second_of_day = F.floor(F.pmod(F.col(column), F.lit(DAY_MS)) / SECOND_MS)
    midnight = utc_date(column).cast("timestamp_ntz")
    return F.timestamp_add("SECOND", second_of_day, midnight).cast("string")
