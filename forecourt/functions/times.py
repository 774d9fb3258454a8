"""Date and time expressions for ``timestamp_ntz`` values, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, lit, trunc


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def date_array(dates: Iterable[date]) -> Column:
    """Build an ``array<date>`` literal from a single SQL expression to avoid one JVM call per date."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return expr(f"array({literals})").cast("array<date>")


def day_of(column: str) -> Column:
    """Return the date of a timestamp."""
    return col(column).cast("date")


def month_of(column: str) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(day_of(column), "month")


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (col(end) - col(start)).cast("decimal(20, 6)").cast("double")


def time_slot(column: str, window_seconds: int) -> Column:
    """Return the index of the tumbling window of length ``window_seconds`` that contains the timestamp."""
    elapsed = (col(column) - timestamp_ntz_literal(datetime.min)).cast("long")
    return floor(elapsed / window_seconds)
