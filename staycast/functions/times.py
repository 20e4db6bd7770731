"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, expr, lit


def hours_between(start_col: str, end_col: str) -> Column:
    """Return the fractional hours between two timestamp columns, negative if the end precedes the start."""
    return (col(end_col) - col(start_col)).cast("decimal(18,6)").cast("double") / 3600


def timestamp_ntz_literal(text: str) -> Column:
    """Create a timestamp literal without a time zone."""
    return lit(text).cast("timestamp_ntz")


def next_midnight(timestamp: Column) -> Column:
    """Return the date of the first midnight at or after a timestamp."""
    return date_add((timestamp - expr("INTERVAL 1 MICROSECOND")).cast("date"), 1)
