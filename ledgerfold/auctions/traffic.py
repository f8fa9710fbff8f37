"""Metrics computed from the raw bid log, without resolving bids."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from ledgerfold.functions.moments import hour_start, month_start
from ledgerfold.operators.frames import summarize
from ledgerfold.operators.joins import flag_key_exists
from ledgerfold.operators.quantiles import with_weighted_rank
from ledgerfold.operators.timeline import task_count
from ledgerfold.sources.scratch import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def first_and_last_bids(bids: DataFrame) -> DataFrame:
    """Return the earliest and latest distinct bid for each auction id, including unknown auctions."""
    distinct_bids = (
        bids.where("auction_id IS NOT NULL")
        .select("auction_id", "bid_time", "bid_id", "bid_limit")
        .distinct()
    )
    bid_struct = "struct(bid_time, bid_id, bid_limit)"
    auction_stats = summarize(
        distinct_bids,
        ["auction_id"],
        first=f"min({bid_struct})",
        last=f"max({bid_struct})",
        bid_count="count(*)",
    )
    field_aliases = {"bid_id": "bid_id", "bid_time": "time", "bid_limit": "limit"}
    columns = [
        f"{prefix}.{field} AS {prefix}_{alias}"
        for prefix in ("first", "last")
        for field, alias in field_aliases.items()
    ]
    return auction_stats.selectExpr("auction_id", *columns, "bid_count")


def participants(bids: DataFrame, auctions: DataFrame, bidders: DataFrame) -> DataFrame:
    """Return the bid count, highest limit, and first and last bid time for each known auction and bidder."""
    pair_stats = summarize(
        bids.dropna(subset=["auction_id", "bidder_id", "bid_limit"]).distinct(),
        ["auction_id", "bidder_id"],
        bid_count="count(*)",
        top_limit="max(bid_limit)",
        first_time="min(bid_time)",
        last_time="max(bid_time)",
    )
    # Use flags rather than semi joins, which the optimizer would push below the aggregation.
    flagged = flag_key_exists(
        flag_key_exists(pair_stats, auctions, "auction_id", "listed"),
        bidders,
        "bidder_id",
        "registered",
    )
    return flagged.where("listed AND registered").select(*pair_stats.columns)


def unopened_auctions(
    bids: DataFrame, auctions: DataFrame, bidders: DataFrame
) -> DataFrame:
    """Return the auctions that have no usable bid, with their count of distinct failed bids."""
    distinct_bids = bids.selectExpr(
        "auction_id", "bidder_id", "bid_id", "bid_limit IS NOT NULL AS has_limit"
    ).distinct()
    pair_stats = summarize(
        distinct_bids,
        ["auction_id", "bidder_id"],
        bids="count(*)",
        has_limit="bool_or(has_limit)",
    )
    pair_stats = flag_key_exists(pair_stats, bidders, "bidder_id", "registered")
    auction_stats = summarize(
        pair_stats,
        ["auction_id"],
        bids="sum(bids)",
        is_open="bool_or(has_limit AND registered)",
    )
    unopened = auctions.join(auction_stats, "auction_id", "left").where(
        "is_open IS NOT TRUE"
    )
    return unopened.selectExpr(
        "auction_id", "title", "starting_bid", "coalesce(bids, 0) AS failed_bids"
    )


def hourly_activity(distinct_bids: DataFrame, auctions: DataFrame) -> DataFrame:
    """Return the count of bids with a limit, and the highest limit, per known auction and clock hour."""
    bids_with_hour = distinct_bids.where("bid_limit IS NOT NULL").withColumn(
        "hour_start", hour_start("bid_time")
    )
    hourly_stats = summarize(
        bids_with_hour,
        ["auction_id", "hour_start"],
        bid_count="count(*)",
        top_limit="max(bid_limit)",
    )
    return hourly_stats.join(auctions.select("auction_id"), "auction_id")


def active_bidders(bids: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct bidders per day, month and year, with a standard error below 1%.

    Bids are scanned once to build daily HyperLogLog sketches, which are then merged by month and year.
    """
    bidder_days = bids.where("bidder_id IS NOT NULL").selectExpr(
        "CAST(bid_time AS date) AS day", "bidder_id"
    )
    daily_sketches = summarize(
        bidder_days, ["day"], sketch=f"hll_sketch_agg(bidder_id, {precision})"
    )
    periods_sql = "stack(3, 'day', day, 'month', trunc(day, 'month'), 'year', trunc(day, 'year')) AS (grain, period_start)"
    estimate_sql = "hll_sketch_estimate(hll_union_agg(sketch))"
    return summarize(
        daily_sketches.selectExpr(periods_sql, "sketch"),
        ["grain", "period_start"],
        bidder_estimate=estimate_sql,
    )


def limit_quantiles(
    bids: DataFrame, bidders: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Compute exact discrete quantiles of positive bid limits per month and bidder rating.

    A sketch would round large amounts to doubles. Instead, bids are counted by limit before the shuffle, so
    only the much smaller set of distinct limits is sorted.
    """
    group_keys = ["month_start", "rating"]
    limits = bids.where("bid_limit > 0").select(
        "bid_id", "bidder_id", month_start("bid_time").alias("month_start"), "bid_limit"
    )
    limits_with_rating = limits.distinct().join(
        bidders.select("bidder_id", "rating"), "bidder_id"
    )
    limit_counts = materialize(
        summarize(limits_with_rating, [*group_keys, "bid_limit"], bids="count(*)")
    )
    quantile_exprs = {
        name: f"min(IF(rank >= {probability} * size, bid_limit, NULL))"
        for name, probability in quantiles.items()
    }
    return summarize(
        with_weighted_rank(limit_counts, group_keys, ["bid_limit"], col("bids")),
        group_keys,
        bid_count="max(size)",
        **quantile_exprs,
    )


def hot_keys(bids: DataFrame, min_fraction: float = 0.005) -> DataFrame:
    """Find auctions and bidders with at least ``min_fraction`` of all rows, including duplicate and invalid rows.

    A frequent-items sketch yields at most ``2 / min_fraction`` candidates per column, with no false negatives.
    Only candidates are counted, so the many infrequent keys are never shuffled.
    """
    key_columns = {"auction": "auction_id", "bidder": "bidder_id"}
    # A single task merges the per-partition sketches, so cap their number at the cluster's task count.
    candidates = (
        bids.coalesce(task_count(bids.sparkSession))
        .stat.freqItems(list(key_columns.values()), min_fraction / 2)
        .first()
    )
    candidate_columns = (
        when(col(column).isin(keys), col(column)).alias(kind)
        for (kind, column), keys in zip(key_columns.items(), candidates)
    )
    candidate_rows = (
        bids.select(*candidate_columns)
        .unpivot([], list(key_columns), "kind", "key_id")
        .where("key_id IS NOT NULL")
    )
    key_counts = summarize(candidate_rows, ["kind", "key_id"], row_estimate="count(*)")
    return key_counts.where(f"row_estimate >= {min_fraction} * {bids.count()}")
