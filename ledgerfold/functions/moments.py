"""Date and wall-clock timestamp expressions, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, when

from ledgerfold.sources.schemas import TIMESTAMP

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def timestamp_literal(value: datetime) -> Column:
    """Convert a datetime to a wall-clock timestamp literal."""
    return lit(value.isoformat()).cast(TIMESTAMP)


def parse_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date in year 1 or later, returning null for any other input."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def month_start(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return expr(f"trunc(CAST({timestamp_col} AS date), 'month')")


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return expr(
        f"CAST(CAST({timestamp_col} AS date) AS {TIMESTAMP}) + make_dt_interval(0, hour({timestamp_col}))"
    )


def micros_between(start: str, end: str) -> Column:
    """Return the wall-clock time from ``start`` to ``end`` in microseconds."""
    return expr(f"CAST(CAST({end} - {start} AS decimal(20,6)) * 1000000 AS bigint)")
