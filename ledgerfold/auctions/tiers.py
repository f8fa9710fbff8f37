"""Bid increment tiers: the price increment for each amount range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.operators.bands import Bands
from ledgerfold.operators.frames import conform_to_schema, literal_rows
from ledgerfold.sources.schemas import BID_TIERS

# The standard increments: lowest amount, highest amount, increment.
STANDARD_TIERS = [
    ("0.01", "0.99", "0.05"),
    ("1.00", "4.99", "0.25"),
    ("5.00", "24.99", "0.50"),
    ("25.00", "99.99", "1.00"),
    ("100.00", "249.99", "2.50"),
    ("250.00", "499.99", "5.00"),
    ("500.00", "999.99", "10.00"),
    ("1000.00", "2499.99", "25.00"),
    ("2500.00", "4999.99", "50.00"),
    ("5000.00", "999999999999.99", "100.00"),
]


def standard_tiers(spark: SparkSession) -> DataFrame:
    """Return the standard increment tiers as a DataFrame."""
    return literal_rows(spark, BID_TIERS.columns, STANDARD_TIERS)


def tier_bands(tiers: DataFrame) -> Bands:
    """Build a range lookup from a tier table."""
    return Bands(
        conform_to_schema(tiers, BID_TIERS.columns), "low_amount", "high_amount"
    )
