"""Normalize strings for comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import collate, lower, rtrim


def lower_case(text: Column | str) -> Column:
    """Lowercase a string using the Unicode root locale, so that the result is the same on every machine."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def caseless(text: Column | str) -> Column:
    """Normalize a string for comparisons that ignore case and trailing spaces."""
    return lower_case(rtrim(text))
