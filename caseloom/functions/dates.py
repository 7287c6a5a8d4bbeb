"""Date helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Spark writes timestamps with only millisecond precision by default.
ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def utc_midnight(day: date) -> Column:
    """Return the timestamp for midnight UTC on the given date."""
    return F.timestamp_seconds(
        F.lit(int(datetime.combine(day, time(), UTC).timestamp()))
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str, pattern: str = "yyyy-MM") -> Column:
    """Format the UTC month of a timestamp as a string."""
    return F.date_format(utc_day(timestamp), pattern)


def version_label(prefix: str, run_date: date) -> str:
    """Build a release label from a prefix and run date, such as 'reg_v20250115'."""
    return f"{prefix}{run_date:%Y%m%d}"
