"""Time arithmetic that is exact for any offset and independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, trunc

from riskloom.schema import TIME_ORIGIN

HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY


def hour_of_day(seconds_col: str) -> Column:
    """Return the hour (0 to 23) of an offset in seconds. An offset of -1 maps to hour 23."""
    return expr(f"CAST(pmod({seconds_col}, {DAY}) DIV {HOUR} AS INT)")


def day_of_week(seconds_col: str) -> Column:
    """Return the day (0 to 6) of an offset in seconds. An offset of -1 maps to day 6."""
    return expr(f"CAST(pmod({seconds_col}, {WEEK}) DIV {DAY} AS INT)")


def period_number(seconds_col: str, period_seconds: int) -> Column:
    """Compute ``floor(seconds_col / period_seconds)`` using integer arithmetic."""
    return expr(
        f"{seconds_col} DIV {period_seconds} - IF({seconds_col} % {period_seconds} < 0, 1, 0)"
    )


def week_start(ts_col: str) -> Column:
    """Return the Monday of a timestamp's week."""
    return trunc(col(ts_col).cast("date"), "week")


def hour_start(ts_col: str) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour. ``date_trunc`` would convert it through the session time zone."""
    return expr(
        f"CAST(CAST({ts_col} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({ts_col}))"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two TIMESTAMP_NTZ values as an exact decimal."""
    return (end - start).cast("decimal(20, 6)")


def seconds_since_origin(ts_col: str) -> Column:
    """Convert a TIMESTAMP_NTZ to seconds since ``TIME_ORIGIN``, matching ``transaction_dt``."""
    return seconds_between(lit(TIME_ORIGIN).cast("timestamp_ntz"), col(ts_col))


def utc_now() -> Column:
    """Return the query execution time in UTC as a TIMESTAMP_NTZ."""
    return expr(
        "TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_micros(current_timestamp()) * INTERVAL 1 MICROSECOND"
    )
