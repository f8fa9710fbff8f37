"""Cast, parse and format exact monetary amounts with four decimal places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract

from ledgerfold.sources.schemas import MONEY

# The whole string must match. Digits after the fifth decimal place cannot affect rounding and are not captured.
_AMOUNT_PATTERN = r"\A *(-?[0-9]{1,14}(?:\.[0-9]{1,5}|(?![0-9])))[0-9]* *\z"


def cast_to_money(amount: Column) -> Column:
    """Cast a number to the money type, rounding half away from zero. Return null on overflow."""
    return amount.try_cast(MONEY)


def parse_money(text: Column | str) -> Column:
    """Parse a string as money, returning null if it is invalid.

    Accepts an optional minus sign, 1 to 14 digits, an optional fractional part and surrounding spaces.
    """
    return cast_to_money(regexp_extract(text, _AMOUNT_PATTERN, 1))


def money_text(amount: Column) -> Column:
    """Format an amount with exactly two decimal places and no thousands separators."""
    return amount.cast("decimal(19,2)").cast("string")
