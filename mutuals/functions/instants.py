"""UTC timestamp arithmetic, independent of the session time zone and daylight saving time."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, unix_micros


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def at_most_after(end: Column | str, start: Column | str, max_gap: timedelta) -> Column:
    """Check that ``end`` is at most ``max_gap`` after ``start``; ``end`` may precede ``start``."""
    return unix_micros(end) - unix_micros(start) <= to_micros(max_gap)


def period_index(timestamp_col: str, period: timedelta) -> Column:
    """Return the index of the fixed-length period containing the timestamp, from the Unix epoch."""
    micros_sql = f"unix_micros({timestamp_col})"
    period_micros = to_micros(period)
    return expr(
        f"({micros_sql} - pmod({micros_sql}, {period_micros})) DIV {period_micros}"
    )


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC calendar date of the timestamp."""
    return date_from_unix_date(
        period_index(timestamp_col, timedelta(days=1)).cast("int")
    )
