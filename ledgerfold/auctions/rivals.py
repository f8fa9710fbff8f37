"""Analyze bidder competition: rival pairs, rival groups, PageRank and shill bidding indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerfold.auctions.resolve import LEAD_CHANGE, RECORDED
from ledgerfold.operators.frames import summarize
from ledgerfold.operators.graphs import connected_components, page_rank
from ledgerfold.operators.joins import attach
from ledgerfold.sources.scratch import materialize

# A losing bid of at least this fraction of the leader's limit nearly reveals that limit.
CLOSE_PUSH = 0.9
# Smooth each rate as if the bidder had entered this many additional auctions with no shill indicators.
PRIOR_AUCTION_COUNT = 5
SHILL_WEIGHTS = {
    "pushed_rate": 0.2,
    "close_rate": 0.3,
    "repeat_rate": 0.3,
    "lift_rate": 0.2,
}


def find_rival_pairs(resolved: DataFrame, min_auctions: int = 2) -> DataFrame:
    """Find bidder pairs where either took the lead from the other in at least ``min_auctions`` auctions."""
    lead_changes = resolved.where(LEAD_CHANGE).selectExpr(
        "least(bidder_id, prev_leader_id) AS bidder_a",
        "greatest(bidder_id, prev_leader_id) AS bidder_b",
        "auction_id",
        "bidder_id < prev_leader_id AS a_won",
    )
    pairs = summarize(
        lead_changes,
        ["bidder_a", "bidder_b"],
        auction_count="count(DISTINCT auction_id)",
        a_over_b="count_if(a_won)",
        b_over_a="count_if(NOT a_won)",
    )
    return pairs.where(col("auction_count") >= min_auctions)


def find_rival_groups(pairs: DataFrame) -> DataFrame:
    """Assign each bidder in ``pairs`` to a connected component of the rivalry graph."""
    edges = materialize(pairs.select("bidder_a", "bidder_b"))
    rival_counts = summarize(
        edges.selectExpr("explode(array(bidder_a, bidder_b)) AS bidder_id"),
        ["bidder_id"],
        rival_count="count(*)",
    )
    members = connected_components(edges, "bidder_a", "bidder_b").toDF(
        "bidder_id", "group_id"
    )
    with_group_size = attach(
        members, summarize(members, ["group_id"], group_size="count(*)"), ["group_id"]
    )
    return with_group_size.join(rival_counts, "bidder_id")


def outbid_pagerank(resolved: DataFrame, iterations: int = 20) -> DataFrame:
    """Run PageRank on the graph of lead changes, so that outbidding highly ranked bidders carries more weight."""
    scores = page_rank(
        resolved.where(LEAD_CHANGE), "prev_leader_id", "bidder_id", iterations
    )
    return scores.toDF("bidder_id", "leads_taken", "leads_lost", "score")


def _aggregate_bidder_activity(resolved: DataFrame) -> DataFrame:
    """Aggregate recorded bids into activity metrics per auction and bidder."""
    is_push = "outcome IN ('raise', 'near_tie') AND bidder_id != leader_id"
    return summarize(
        resolved.where(RECORDED),
        ["auction_id", "bidder_id"],
        bids="count(*)",
        pushes=f"count_if({is_push})",
        came_close=f"bool_or({is_push} AND bid_limit >= {CLOSE_PUSH} * leader_limit)",
        ever_led="bool_or(bidder_id = leader_id)",
        lift=f"sum(IF({is_push}, CAST(price - prev_price AS double), 0))",
        latest="max(struct(bid_time, bid_id, leader_id, price))",
    )


def shill_scores(resolved: DataFrame) -> DataFrame:
    """Compute a shill bidding score from 0 to 1 for every bidder with a recorded bid.

    A push is a valid bid that raises another bidder's price without taking the lead. Indicators are counted once per
    auction that the bidder pushed in and does not lead, so a single busy auction cannot dominate the score:

    * ``pushed_rate``: they pushed at least once;
    * ``close_rate``: a push was just under the leader's limit;
    * ``repeat_rate``: they pushed more than once and never took the lead;
    * ``lift_rate``: the fraction of the final price that their pushes added.

    ``shill_score`` is the weighted mean of these rates, discounted by the fraction of auctions that they lead.
    A high score warrants review but is not proof: an honest bidder with a small budget shows a similar pattern.
    """
    activity = materialize(_aggregate_bidder_activity(resolved))
    with_final_state = attach(
        activity,
        summarize(activity, ["auction_id"], final="max(latest)"),
        ["auction_id"],
    )
    indicators = {
        "pushed_rate": "pushes > 0",
        "close_rate": "came_close",
        "repeat_rate": "pushes > 1 AND NOT ever_led",
        "lift_rate": "IF(final.price > 0, greatest(0, least(1, lift / final.price)), 0)",
    }
    bidders = summarize(
        with_final_state.selectExpr("*", "bidder_id = final.leader_id AS leads"),
        ["bidder_id"],
        auctions_entered="count(*)",
        auctions_led="count_if(leads)",
        bid_count="sum(bids)",
        push_count="sum(pushes)",
        **{
            name: f"sum(IF(leads, 0, CAST({indicator} AS double))) / (count(*) + {PRIOR_AUCTION_COUNT})"
            for name, indicator in indicators.items()
        },
    )
    weighted_sum = " + ".join(
        f"{weight} * {name}" for name, weight in SHILL_WEIGHTS.items()
    )
    return bidders.selectExpr(
        "*", f"({weighted_sum}) * (1 - auctions_led / auctions_entered) AS shill_score"
    )
