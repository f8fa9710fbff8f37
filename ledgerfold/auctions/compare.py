"""Explain and compare bid resolution results across rule sets, tier tables, and arrival versus event-time order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ledgerfold.auctions.resolve import BY_ARRIVAL, BY_TIME, RECORDED, VALID
from ledgerfold.operators.frames import summarize
from ledgerfold.operators.joins import get_distinct_join_keys
from ledgerfold.operators.timeline import Timeline
from ledgerfold.operators.windows import farthest, highest, look_back, nearest
from ledgerfold.sources.scratch import materialize

_RESULT_STRUCT = "struct(outcome, leader_id, price)"


def get_prior_limits(resolved: DataFrame) -> DataFrame:
    """Return the first, previous and last valid limits that precede each recorded bid in its auction.

    These are the only prior limits available to the trigger rules when they evaluate the bid.
    """
    bids = materialize(
        resolved.where(RECORDED).selectExpr(
            "auction_id", *BY_TIME, "bid_limit", f"{VALID} AS is_valid"
        )
    )
    with_prior_limits = look_back(
        bids,
        Timeline.of(bids, ["auction_id"], BY_TIME),
        first_limit=farthest(col("bid_limit")),
        previous_limit=nearest(col("bid_limit")),
        last_valid=nearest(expr("IF(is_valid, struct(bid_limit, bid_id), NULL)")),
    )
    return with_prior_limits.selectExpr(
        "bid_id",
        "auction_id",
        "bid_limit",
        "first_limit",
        "previous_limit",
        "last_valid.bid_limit AS last_valid_limit",
        "last_valid.bid_id AS last_valid_bid_id",
        "greatest(first_limit, last_valid.bid_limit) AS limit_to_beat",
    )


def compare_rules(resolved: DataFrame) -> DataFrame:
    """Return each opened auction's final state under each rule set and the first bid at which they differ.

    ``resolved`` holds bids resolved under both rule sets.
    """
    state_struct = (
        "struct(procedure_price, procedure_leader_id, trigger_price, trigger_leader_id)"
    )
    auctions = summarize(
        resolved.where("procedure_leader_id IS NOT NULL"),
        ["auction_id"],
        final=f"max_by({state_struct}, struct(bid_time, bid_id))",
        differing_bids="count_if(differs)",
        first_differing_bid_id="min(IF(differs, struct(bid_time, bid_id), NULL)).bid_id",
    )
    return auctions.select(
        "auction_id", "final.*", "differing_bids", "first_differing_bid_id"
    )


def compare_prices(current: DataFrame, proposed: DataFrame) -> DataFrame:
    """Return auctions whose final price or leader differs between two pricing runs over the same bids."""
    proposed_states = proposed.selectExpr(
        "auction_id", "price AS new_price", "leader_id AS new_leader_id"
    )
    joined = current.select("auction_id", "price", "leader_id").join(
        proposed_states, "auction_id"
    )
    changed = joined.where("price != new_price OR leader_id != new_leader_id")
    return changed.selectExpr("*", "new_price - price AS price_change")


def find_out_of_order_bids(booked: DataFrame) -> DataFrame:
    """Return all bids from auctions that have at least one late-arriving bid.

    A bid is flagged ``is_late`` if a bid that arrived earlier in the same auction has a later ``bid_time``.
    ``booked`` should already be materialized. The result is materialized too.
    """
    bids = booked.where("auction_id IS NOT NULL")
    with_max_time = look_back(
        bids,
        Timeline.of(bids, ["auction_id"], BY_ARRIVAL),
        seen_until=highest(col("bid_time")),
    )
    flagged = materialize(
        with_max_time.selectExpr(
            *booked.columns, "(seen_until > bid_time) IS TRUE AS is_late"
        )
    )
    return materialize(
        flagged.join(
            get_distinct_join_keys(flagged.where("is_late"), ["auction_id"]),
            "auction_id",
            "left_semi",
        )
    )


def find_late_bid_corrections(booked: DataFrame, corrected: DataFrame) -> DataFrame:
    """Return the bids from :func:`find_out_of_order_bids` whose result changes when replayed in event-time order."""
    booked_results = booked.selectExpr(
        "auction_id", "bid_id", "is_late", f"{_RESULT_STRUCT} AS booked"
    )
    joined = booked_results.join(
        corrected.selectExpr("bid_id", f"{_RESULT_STRUCT} AS corrected"), "bid_id"
    )
    return joined.where("booked != corrected").selectExpr(
        "bid_id",
        "auction_id",
        "is_late",
        "booked.outcome AS booked_outcome",
        "booked.leader_id AS booked_leader_id",
        "booked.price AS booked_price",
        "corrected.*",
    )
