"""Queries that train a model and return its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.models.auction_price import train_price_model
from ledgerfold.models.bid_win import train_win_model
from ledgerfold.models.fuel_use import train_fuel_model
from ledgerfold.models.segments import segment_bidders
from ledgerfold.plans.runs import run_job


def auction_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each auction's final price from its listing."""
    return run_job(train_price_model, spark, folder).read("predictions")


def bid_win_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each bid that took the lead is never outbid."""
    return run_job(train_win_model, spark, folder).read("predictions")


def fuel_use_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each trip's fuel consumption in gallons."""
    return (
        run_job(train_fuel_model, spark, folder)
        .read("predictions")
        .drop("current_miles")
    )


def bidder_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster bidders into five segments by bidding behaviour."""
    return run_job(segment_bidders, spark, folder).read("bidder_segments")
