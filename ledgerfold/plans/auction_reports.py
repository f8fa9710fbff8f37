"""Reporting queries for auctions, bidders and bid traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.auctions import compare, reports, rivals, traffic
from ledgerfold.auctions.resolve import price_auctions, resolve_with_both_rule_sets
from ledgerfold.auctions.tiers import standard_tiers
from ledgerfold.jobs.bidding import price_inputs, resolve_inputs
from ledgerfold.sources.inputs import Inputs


def _load_resolved_bids(
    spark: SparkSession, folder: str, rules: str = "procedure"
) -> DataFrame:
    return resolve_inputs(Inputs(spark, folder), rules)


def auction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each auction's bids by outcome, bidders, lead changes and price increase over the starting bid."""
    return reports.auction_summary(
        Inputs(spark, folder).auctions, _load_resolved_bids(spark, folder)
    )


def bidder_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the amount each bidder owes at current prices and their maximum exposure at their bid limits."""
    return reports.bidder_exposure(
        Inputs(spark, folder).bidders, _load_resolved_bids(spark, folder)
    )


def auction_price_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return each auction's end-of-day price and leader, forward-filled over days without bids."""
    return reports.daily_prices(_load_resolved_bids(spark, folder))


def auction_lead_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the periods during which each bidder led an auction."""
    return reports.lead_periods(_load_resolved_bids(spark, folder))


def bid_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bids with outcomes that bidders are likely to dispute."""
    return reports.find_bid_anomalies(_load_resolved_bids(spark, folder))


def top_auctions_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most contested auctions of each month."""
    return reports.top_auctions_monthly(
        Inputs(spark, folder).auctions, _load_resolved_bids(spark, folder)
    )


def outbid_responses(spark: SparkSession, folder: str) -> DataFrame:
    """For each lead change, report whether and how quickly the outbid bidder responded."""
    return reports.outbid_responses(_load_resolved_bids(spark, folder))


def bid_prior_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first, previous and last valid limits that the trigger rules used to evaluate each recorded bid."""
    return compare.get_prior_limits(_load_resolved_bids(spark, folder, "trigger"))


def bid_rules_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether and where the two rule sets diverge in each auction."""
    inputs = Inputs(spark, folder)
    return compare.compare_rules(
        resolve_with_both_rule_sets(
            inputs.bids, inputs.auctions, inputs.tiers, inputs.bidders
        )
    )


def auction_tier_change(spark: SparkSession, folder: str) -> DataFrame:
    """Return the auctions whose results differ between the stored and the standard bid increment tiers."""
    inputs = Inputs(spark, folder)
    proposed_prices_df = price_auctions(
        inputs.bids, inputs.auctions, standard_tiers(spark), inputs.bidders
    )
    return compare.compare_prices(price_inputs(inputs), proposed_prices_df)


def auctions_frozen(spark: SparkSession, folder: str) -> DataFrame:
    """Report the auctions whose leader cannot be outbid, and the higher bids they rejected."""
    return reports.frozen_auctions(
        _load_resolved_bids(spark, folder), Inputs(spark, folder).tiers
    )


def bidder_rivalries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pairs of bidders who repeatedly outbid each other across auctions."""
    return rivals.find_rival_pairs(_load_resolved_bids(spark, folder))


def bidder_rival_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the groups of bidders connected through repeated rivalries."""
    return rivals.find_rival_groups(bidder_rivalries(spark, folder))


def bidder_outbid_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score bidders by PageRank on the graph of who outbid whom."""
    return rivals.outbid_pagerank(_load_resolved_bids(spark, folder))


def bidder_shill_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score bidders for shill bidding: repeatedly raising prices without winning."""
    return rivals.shill_scores(_load_resolved_bids(spark, folder))


def auction_first_last_bid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest and latest submitted bids for each auction."""
    return traffic.first_and_last_bids(Inputs(spark, folder).bids)


def auction_bidder_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each auction's bidders with their highest bid limit."""
    inputs = Inputs(spark, folder)
    return traffic.participants(inputs.bids, inputs.auctions, inputs.bidders)


def auctions_unopened(spark: SparkSession, folder: str) -> DataFrame:
    """Return the auctions that have no price or leader yet, with their failed bid counts."""
    inputs = Inputs(spark, folder)
    return traffic.unopened_auctions(inputs.bids, inputs.auctions, inputs.bidders)


def approx_active_bidders(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct bidder counts per day, month and year."""
    return traffic.active_bidders(Inputs(spark, folder).bids)


def approx_bid_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quantiles of bid limits per month and bidder rating."""
    inputs = Inputs(spark, folder)
    return traffic.limit_quantiles(inputs.bids, inputs.bidders)


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the auctions and bidders that account for a large share of bid traffic."""
    return traffic.hot_keys(Inputs(spark, folder).bids)
