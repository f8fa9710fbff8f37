"""Parse bid calls: raw bid submissions that have not yet been converted, assigned an id or logged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerfold.functions.money import parse_money
from ledgerfold.operators.ids import assign_ids
from ledgerfold.sources.schemas import BIDS
from ledgerfold.sources.scratch import materialize


def convert_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate calls and derive ``bid_time`` and ``bid_limit``. The limit is null if the amount cannot be parsed."""
    bid_limit = parse_money("amount_text").alias("bid_limit")
    bid_time = col("called_at").alias("bid_time")
    return calls.distinct().select(
        "call_id", "auction_id", "bidder_id", bid_time, bid_limit
    )


def calls_to_bids(calls: DataFrame, first_id: int) -> DataFrame:
    """Convert every distinct call, valid or not, to a bid, assigning consecutive ids in arrival order."""
    calls_with_ids = assign_ids(
        materialize(convert_calls(calls)), ["call_id"], "bid_id", first_id
    )
    return calls_with_ids.select("call_id", *BIDS.columns)
