"""Auction and bidder reports. ``resolved`` holds bids resolved in event-time order under the procedure rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, expr, lead, row_number

from ledgerfold.auctions.resolve import BY_TIME, LEAD_CHANGE, RECORDED, VALID
from ledgerfold.auctions.tiers import tier_bands
from ledgerfold.functions.moments import micros_between, month_start
from ledgerfold.operators.frames import flag_rows, summarize
from ledgerfold.operators.joins import attach
from ledgerfold.operators.timeline import Timeline
from ledgerfold.operators.windows import look_ahead, look_back, nearest, total
from ledgerfold.sources.scratch import materialize

# Bid ids are unique, so the max of this struct is the latest bid and the auction state after it.
_LATEST_STATE = "max(struct(bid_time, bid_id, price, leader_id, leader_limit))"


def auction_summary(auctions: DataFrame, resolved: DataFrame) -> DataFrame:
    """Summarize each auction: bid counts by outcome, bidders, lead changes and price increase over the starting bid."""
    count_conditions = {
        "takeovers": "outcome = 'takeover'",
        "near_ties": "outcome = 'near_tie'",
        "raises": "outcome = 'raise'",
        "invalids": "outcome = 'invalid'",
        "rejects": f"NOT {RECORDED}",
        "lead_changes": LEAD_CHANGE,
    }
    by_bidder = summarize(
        resolved,
        ["auction_id", "bidder_id"],
        **{
            name: f"count_if({condition})"
            for name, condition in count_conditions.items()
        },
        took_part=f"bool_or({RECORDED})",
        latest=_LATEST_STATE,
    )
    by_auction = summarize(
        by_bidder,
        ["auction_id"],
        **{name: f"sum({name})" for name in count_conditions},
        bidder_count="count_if(took_part)",
        price="max(latest).price",
    )
    count_cols = [
        "takeovers",
        "near_ties",
        "raises",
        "invalids",
        "rejects",
        "bidder_count",
        "lead_changes",
    ]
    joined = auctions.join(by_auction, "auction_id", "left").fillna(0, count_cols)
    return joined.selectExpr(
        "auction_id",
        *count_cols,
        "price",
        "CAST(price - starting_bid AS decimal(38,4)) AS rise",
    )


def bidder_exposure(bidders: DataFrame, resolved: DataFrame) -> DataFrame:
    """Return each bidder's total exposure across the auctions they lead, at current prices and at their limits."""
    by_bidder = materialize(
        summarize(
            resolved.where(RECORDED), ["auction_id", "bidder_id"], latest=_LATEST_STATE
        )
    )
    leaders = summarize(by_bidder, ["auction_id"], final="max(latest)").selectExpr(
        "final.leader_id AS bidder_id", "final.price", "final.leader_limit"
    )
    totals = summarize(
        by_bidder.select("bidder_id", "auction_id").unionByName(
            leaders, allowMissingColumns=True
        ),
        ["bidder_id"],
        entered="count(auction_id)",
        led="count(price)",
        prices="sum(CAST(price AS decimal(38,4)))",
        limits="sum(CAST(leader_limit AS decimal(38,4)))",
    )
    return bidders.join(totals, "bidder_id", "left").selectExpr(
        "bidder_id",
        "rating",
        "coalesce(entered, 0) AS auctions_entered",
        "coalesce(led, 0) AS auctions_led",
        "coalesce(prices, 0) AS total_price",
        "coalesce(limits, 0) AS total_limit",
    )


def daily_prices(resolved: DataFrame) -> DataFrame:
    """Return each opened auction's end-of-day price and leader, forward-filled from its first to last recorded bid."""
    bids = resolved.where(RECORDED).selectExpr("*", "CAST(bid_time AS date) AS day")
    daily_states = summarize(
        bids, ["auction_id", "day"], latest=_LATEST_STATE, bids="count(*)"
    )
    # Pre-aggregation limits each window partition to one row per day, regardless of bid volume.
    next_day = lead("day").over(Window.partitionBy("auction_id").orderBy("day"))
    return (
        daily_states.withColumn("until", coalesce(next_day - 1, "day"))
        .selectExpr("*", "explode(sequence(day, until)) AS bid_date")
        .selectExpr(
            "auction_id",
            "bid_date",
            "latest.price",
            "latest.leader_id",
            "IF(bid_date = day, bids, 0) AS bid_count",
        )
    )


def lead_periods(resolved: DataFrame) -> DataFrame:
    """Return the periods during which each bidder led an auction. A leader's own takeover does not start a new one."""
    start_flag = f"CAST(outcome = 'open' OR {LEAD_CHANGE} AS bigint) AS begins"
    bids = materialize(
        resolved.where(RECORDED).selectExpr(
            "auction_id", *BY_TIME, "leader_id", "price", start_flag
        )
    )
    with_period_count = look_back(
        bids, Timeline.of(bids, ["auction_id"], BY_TIME), earlier=total(col("begins"))
    )
    # A bid that starts a period is also emitted for the previous period to provide its end time.
    period_bids = with_period_count.selectExpr(
        "*",
        "stack(2, coalesce(earlier, 0) + begins, true, IF(begins = 1, earlier, NULL), false) AS (spell_no, inside)",
    )
    sort_key = "IF(inside, struct(bid_time, bid_id), NULL)"
    return summarize(
        period_bids.where("spell_no IS NOT NULL"),
        ["auction_id", "spell_no"],
        leader_id="max(IF(inside, leader_id, NULL))",
        led_from="min(bid_time)",
        led_to="max(IF(inside, NULL, bid_time))",
        first_price=f"min_by(price, {sort_key})",
        last_price=f"max_by(price, {sort_key})",
        bid_count="count_if(inside)",
    )


def find_bid_anomalies(resolved: DataFrame) -> DataFrame:
    """Find bids with results that bidders are likely to dispute, returning one row per bid and ``flag``."""
    flags = {
        "opened_below_start": "outcome = 'open' AND bid_limit < price",
        "price_above_limit": "outcome = 'takeover' AND price > bid_limit",
        "bid_against_self": f"{VALID} AND bidder_id = prev_leader_id",
        "higher_but_invalid": "outcome = 'invalid' AND bid_limit > leader_limit",
    }
    return flag_rows(resolved, "flag", flags).select(
        "bid_id", "flag", "auction_id", "bidder_id", "bid_limit", "price"
    )


def frozen_auctions(resolved: DataFrame, tiers: DataFrame) -> DataFrame:
    """Find auctions whose leader's limit has no increment, and summarize any higher bids rolled back so far.

    Under the procedure rules such a leader can never be outbid, so these auctions need a tier fix or manual
    resolution. For the same reason, any such leader is the auction's final leader.
    """
    bids = tier_bands(tiers).attach(
        resolved.where("leader_id IS NOT NULL"),
        "leader_limit",
        {"step": "bid_increment"},
    )
    rollback_filter = (
        "FILTER (WHERE outcome = 'rolled_back' AND bid_limit > leader_limit)"
    )
    return summarize(
        bids.where("step IS NULL"),
        ["auction_id", "leader_id", "leader_limit"],
        refused_bids=f"count(*) {rollback_filter}",
        refused_bidders=f"count(DISTINCT bidder_id) {rollback_filter}",
        first_refused_at=f"min(bid_time) {rollback_filter}",
        top_refused_limit=f"max(bid_limit) {rollback_filter}",
    )


def top_auctions_monthly(
    auctions: DataFrame, resolved: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` auctions per month, ranked by distinct bidder count, then by valid bid count."""
    valid_bids = resolved.where(VALID).withColumn(
        "month_start", month_start("bid_time")
    )
    by_bidder = summarize(
        valid_bids,
        ["month_start", "auction_id", "bidder_id"],
        bids="count(*)",
        latest=_LATEST_STATE,
    )
    by_auction = summarize(
        by_bidder,
        ["month_start", "auction_id"],
        bidder_count="count(*)",
        bid_count="sum(bids)",
        price="max(latest).price",
    )
    # Spark also applies the rank limit before the shuffle, so each month receives only the top rows of each map task.
    rank_window = Window.partitionBy("month_start").orderBy(
        desc("bidder_count"), desc("bid_count"), "auction_id"
    )
    top_auctions = by_auction.withColumn("place", row_number().over(rank_window)).where(
        col("place") <= top_n
    )
    with_titles = top_auctions.join(
        auctions.select("auction_id", "title"), "auction_id"
    )
    return with_titles.select(
        "month_start",
        "place",
        "auction_id",
        "title",
        "bidder_count",
        "bid_count",
        "price",
    )


def outbid_responses(resolved: DataFrame) -> DataFrame:
    """For each lead change, return the outbid bidder's next recorded bid in that auction and the response delay."""
    bids = resolved.where(RECORDED).selectExpr(
        "auction_id",
        *BY_TIME,
        "outcome",
        f"stack(2, bidder_id, false, IF({LEAD_CHANGE}, prev_leader_id, NULL), true) AS (bidder_id, is_loss)",
    )
    # Bid events and outbid events share one timeline per auction and bidder.
    events = materialize(bids.where("bidder_id IS NOT NULL"))
    timeline = Timeline.of(events, ["auction_id", "bidder_id"], BY_TIME)
    response = nearest(expr("IF(is_loss, NULL, struct(bid_id, outcome, bid_time))"))
    outbid_events = look_ahead(events, timeline, response=response).where("is_loss")
    takeovers = events.where("outcome = 'takeover' AND NOT is_loss")
    leaders = summarize(
        takeovers,
        ["auction_id"],
        final_leader="max_by(bidder_id, struct(bid_time, bid_id))",
    )
    return attach(outbid_events, leaders, ["auction_id"]).select(
        "bid_id",
        "auction_id",
        col("bidder_id").alias("outbid_id"),
        col("response.bid_id").alias("response_bid_id"),
        col("response.outcome").alias("response_outcome"),
        micros_between("bid_time", "response.bid_time").alias("delay_micros"),
        expr("bidder_id = final_leader AS leads_at_end"),
    )
