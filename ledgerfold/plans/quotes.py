"""Read-only lookup queries for bids and pending calls."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerfold.auctions import lookups
from ledgerfold.jobs.bidding import price_inputs
from ledgerfold.sources.inputs import Inputs


def _apply_price_lookup(
    spark: SparkSession,
    folder: str,
    look_up: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    inputs = Inputs(spark, folder)
    return look_up(lookups.get_pending_amounts(inputs.calls), price_inputs(inputs))


def bid_precheck(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pending call with its auction's price, leader and high bid, and whether it would be valid or lead."""
    inputs = Inputs(spark, folder)
    return lookups.precheck_calls(
        inputs.calls, inputs.auctions, inputs.tiers, price_inputs(inputs)
    )


def bid_tier_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each bid's increment tier, its auction's starting bid and the starting bid's increment."""
    inputs = Inputs(spark, folder)
    return lookups.look_up_tiers(inputs.bids, inputs.auctions, inputs.tiers)


def fn_bid_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pending call with the bid increment for its amount."""
    inputs = Inputs(spark, folder)
    return lookups.with_increment(
        lookups.get_pending_amounts(inputs.calls), inputs.tiers, "amount"
    )


def fn_starting_bid(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pending call with its auction's starting bid."""
    inputs = Inputs(spark, folder)
    return lookups.with_starting_bid(
        lookups.get_pending_amounts(inputs.calls), inputs.auctions
    )


def fn_bid_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pending call with the bid limit of its auction's leader."""
    return _apply_price_lookup(spark, folder, lookups.with_leader_limit)


def fn_high_bid(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pending call with the high bid that it must exceed to take the lead."""
    return _apply_price_lookup(spark, folder, lookups.with_high_bid)


def fn_effective_bid(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pending call with its auction's current price."""
    return _apply_price_lookup(spark, folder, lookups.with_price)


def fn_effective_bidder(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pending call with its auction's current leader."""
    return _apply_price_lookup(spark, folder, lookups.with_leader)


def fn_is_valid_bid(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each pending call's amount exceeds its auction's current price."""
    return fn_effective_bid(spark, folder).withColumn(
        "is_valid", lookups.is_valid_bid(col("amount"), col("price"))
    )


def fn_is_high_bid(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each pending call's amount exceeds its auction's high bid."""
    return fn_high_bid(spark, folder).withColumn(
        "is_high", lookups.is_high_bid(col("amount"), col("high_bid"))
    )
