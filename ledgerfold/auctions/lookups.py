"""Bulk lookups that enrich a DataFrame with tier and auction attributes.

Each lookup adds one column and keeps every row. ``states`` holds each auction's price, leader and leader's
limit under the procedure rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from ledgerfold.auctions.calls import convert_calls
from ledgerfold.auctions.tiers import tier_bands
from ledgerfold.operators.joins import attach

# Only a higher limit takes the lead, so the leader's limit is the maximum of all valid limits.
_HIGH_BID = "leader_limit AS high_bid"


def _join_auction_state(rows: DataFrame, states: DataFrame, *columns: str) -> DataFrame:
    return attach(rows, states.selectExpr("auction_id", *columns), ["auction_id"])


def with_increment(rows: DataFrame, tiers: DataFrame, amount_col: str) -> DataFrame:
    """Add the ``increment`` of the unique tier that contains the value of ``amount_col``."""
    return tier_bands(tiers).attach(rows, amount_col, {"increment": "bid_increment"})


def with_starting_bid(rows: DataFrame, auctions: DataFrame) -> DataFrame:
    """Add the auction's ``starting_bid``."""
    joined = rows.join(
        auctions.select("auction_id", "starting_bid"), "auction_id", "left"
    )
    return joined.select(*rows.columns, "starting_bid")


def with_price(rows: DataFrame, states: DataFrame) -> DataFrame:
    """Add the auction's current ``price``."""
    return _join_auction_state(rows, states, "price")


def with_leader(rows: DataFrame, states: DataFrame) -> DataFrame:
    """Add the auction's current ``leader_id``."""
    return _join_auction_state(rows, states, "leader_id")


def with_leader_limit(rows: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``leader_limit``, the maximum amount that the auction's leader will pay."""
    return _join_auction_state(rows, states, "leader_limit")


def with_high_bid(rows: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``high_bid``, the limit that a new bid must beat."""
    return _join_auction_state(rows, states, _HIGH_BID)


def is_valid_bid(amount: Column, price: Column) -> Column:
    """Return whether the amount exceeds the price, or false if either is null."""
    return (amount > price).eqNullSafe(True)


def is_high_bid(amount: Column, high_bid: Column) -> Column:
    """Return whether the amount exceeds the high bid, or false if either is null. The current leader wins ties."""
    return (amount > high_bid).eqNullSafe(True)


def get_pending_amounts(calls: DataFrame) -> DataFrame:
    """Return the auction id and parsed ``amount`` of each distinct call."""
    return convert_calls(calls).selectExpr(
        "call_id", "auction_id", "bid_limit AS amount"
    )


def precheck_calls(
    calls: DataFrame, auctions: DataFrame, tiers: DataFrame, states: DataFrame
) -> DataFrame:
    """Validate each pending call against its auction's current state, without placing the bid."""
    state_columns = ("starting_bid", "price", "leader_id", "leader_limit")
    auction_states = auctions.select("auction_id", "starting_bid").join(
        states, "auction_id", "left"
    )
    rows = _join_auction_state(
        with_increment(get_pending_amounts(calls), tiers, "amount"),
        auction_states,
        *state_columns,
        _HIGH_BID,
    )
    return rows.select(
        "call_id",
        "amount",
        *state_columns,
        "high_bid",
        "increment",
        is_valid_bid(col("amount"), col("price")).alias("is_valid"),
        is_high_bid(col("amount"), col("high_bid")).alias("is_high"),
    )


def look_up_tiers(bids: DataFrame, auctions: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return each distinct bid's tier and increment, plus its auction's starting bid and starting increment."""
    bands = tier_bands(tiers)
    rows = with_starting_bid(
        bids.select("bid_id", "auction_id", "bid_limit").distinct(), auctions
    )
    rows = bands.attach(
        rows, "bid_limit", {"tier_low": "low_amount", "increment": "bid_increment"}
    )
    rows = bands.attach(rows, "starting_bid", {"start_increment": "bid_increment"})
    return rows.select(
        "bid_id",
        "bid_limit",
        "tier_low",
        "increment",
        "starting_bid",
        "start_increment",
    )


def find_tier_coverage_issues(
    bids: DataFrame, auctions: DataFrame, tiers: DataFrame
) -> DataFrame:
    """Find limits and starting bids that do not match exactly one tier, which can cause bids to be rolled back."""
    limits = (
        bids.select("bid_id", "bid_limit")
        .distinct()
        .selectExpr("'bid_limit' AS origin", "bid_limit AS amount")
    )
    starting_bids = auctions.selectExpr(
        "'starting_bid' AS origin", "starting_bid AS amount"
    )
    amounts = (
        limits.union(starting_bids)
        .where("amount IS NOT NULL")
        .groupBy("origin", "amount")
        .agg(count("*").alias("uses"))
    )
    min_amount, max_amount = tiers.agg(
        F.min("low_amount"), F.max("high_amount")
    ).first()
    problem = (
        when(col("tier_count") > 1, "overlap")
        .when(~(col("amount") >= lit(min_amount)).eqNullSafe(True), "below")
        .when(~(col("amount") <= lit(max_amount)).eqNullSafe(True), "above")
        .otherwise("gap")
    )
    tier_counts = tier_bands(tiers).attach(amounts, "amount", {}, count="tier_count")
    return tier_counts.where("tier_count != 1").select(
        "origin", "amount", "tier_count", "uses", problem.alias("problem")
    )
