"""Audit columns that record who changed a row and when."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_user, lit, localtimestamp

from ledgerfold.functions.moments import timestamp_literal


def with_timestamp(
    df: DataFrame, column: str, timestamp: datetime | None = None
) -> DataFrame:
    """Set ``column`` to ``timestamp`` on every row, defaulting to the session's current local time."""
    return df.withColumn(
        column, localtimestamp() if timestamp is None else timestamp_literal(timestamp)
    )


def with_user(df: DataFrame, column: str, user: str | None = None) -> DataFrame:
    """Set ``column`` to ``user`` on every row, defaulting to the session's current user."""
    return df.withColumn(column, current_user() if user is None else lit(user))
