"""Incremental sessionization of bids, which may arrive out of order.

Bids are pre-aggregated into time buckets (``slot``) as long as the session gap, so a bidder's bids in one bucket
always belong to the same session. The number of rows sorted per bidder is then bounded by the time range rather
than the bid count. New buckets and existing sessions are both treated as intervals and merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgerfold.operators.frames import summarize
from ledgerfold.operators.joins import attach, get_distinct_join_keys
from ledgerfold.sources.scratch import materialize
from ledgerfold.sources.store import DELETED_COL

SESSION_GAP_MINUTES = 30
SESSION_KEY = ("bidder_id", "session_start")


def _time_bucket_sql(time_col: str) -> str:
    minutes = f"unix_date(CAST({time_col} AS date)) * 1440L + hour({time_col}) * 60 + minute({time_col})"
    return f"floor(({minutes}) / {SESSION_GAP_MINUTES})"


def session_changes(
    sessions: DataFrame | None, new_bids: DataFrame, all_bids: DataFrame
) -> DataFrame:
    """Return upserts for sessions that new bids start or extend, and ``_deleted`` tombstones for superseded ones.

    ``sessions`` must include the existing sessions of every bidder in ``new_bids``. ``all_bids`` holds all
    deduplicated bids, including the new ones. It needs a ``bid_date`` column and should ideally be sorted by it.
    """
    intervals = summarize(
        new_bids.where("bidder_id IS NOT NULL").selectExpr(
            "*", f"{_time_bucket_sql('bid_time')} AS slot"
        ),
        ["bidder_id", "slot"],
        since="min(bid_time)",
        until="max(bid_time)",
        bids="count(*)",
        lowest_auction="min(auction_id)",
        highest_auction="max(auction_id)",
    )
    if sessions is not None:
        existing = sessions.selectExpr(
            "bidder_id",
            "session_start AS since",
            "session_end AS until",
            "bid_count AS bids",
        )
        intervals = intervals.unionByName(existing, allowMissingColumns=True)
    merged = materialize(_merge(intervals))

    changed = merged.where("begins").select(
        *SESSION_KEY, "session_end", "bid_count", "auction_count"
    )
    recounted = _with_auction_count(
        changed.where("auction_count IS NULL").drop("auction_count"), all_bids
    )
    upserts = (
        changed.where("auction_count IS NOT NULL")
        .union(recounted)
        .withColumn(DELETED_COL, lit(False))
    )
    # An existing session with the same start as the merged session shares its key, so the upsert overwrites it.
    superseded = merged.where("since != session_start")
    superseded = superseded.selectExpr(
        "bidder_id", "since AS session_start", f"true AS {DELETED_COL}"
    )
    return upserts.unionByName(superseded, allowMissingColumns=True)


def _merge(intervals: DataFrame) -> DataFrame:
    """Merge intervals into sessions, keeping only sessions that contain new bids.

    Returns each session's first interval (``begins``) and the existing sessions merged into it. ``auction_count``
    is 1 in the common case of an entirely new session within a single auction, and null otherwise.
    """
    window_prefix = "PARTITION BY bidder_id ORDER BY since, until, slot ROWS BETWEEN UNBOUNDED PRECEDING AND"
    session_expiry = f"max(until) OVER ({window_prefix} 1 PRECEDING) + INTERVAL {SESSION_GAP_MINUTES} MINUTES"
    over_session = "OVER (PARTITION BY bidder_id, session_no)"
    is_new_single_auction = f"bool_and(slot IS NOT NULL) {over_session} AND min(lowest_auction) {over_session} = max(highest_auction) {over_session}"
    return (
        intervals.selectExpr("*", f"(since <= {session_expiry}) IS NOT TRUE AS begins")
        .selectExpr(
            "*", f"count_if(begins) OVER ({window_prefix} CURRENT ROW) AS session_no"
        )
        .selectExpr(
            "*",
            f"min(since) {over_session} AS session_start",
            f"max(until) {over_session} AS session_end",
            f"sum(bids) {over_session} AS bid_count",
            f"IF({is_new_single_auction}, 1L, NULL) AS auction_count",
            f"count(slot) {over_session} AS fresh_pieces",
        )
        .where("fresh_pieces > 0 AND (begins OR slot IS NULL)")
        .select(
            *SESSION_KEY, "session_end", "bid_count", "auction_count", "begins", "since"
        )
    )


def _with_auction_count(sessions: DataFrame, all_bids: DataFrame) -> DataFrame:
    buckets_sql = f"explode(sequence({_time_bucket_sql('session_start')}, {_time_bucket_sql('session_end')})) AS slot"
    # Filter on date literals so predicate pushdown skips other days in Parquet. At most one row per day is collected.
    days = sessions.selectExpr(
        "explode(sequence(unix_date(date(session_start)), unix_date(date(session_end)))) AS day"
    )
    date_literals = ", ".join(
        f"date_from_unix_date({day})" for (day,) in days.distinct().collect()
    )
    candidate_bids = all_bids.where(
        f"bid_date IN ({date_literals})" if date_literals else "false"
    )
    candidate_bids = candidate_bids.join(
        get_distinct_join_keys(sessions, ["bidder_id"]), "bidder_id", "left_semi"
    )
    bucketed_bids = candidate_bids.selectExpr(
        "bidder_id", f"{_time_bucket_sql('bid_time')} AS slot", "auction_id"
    )
    session_bids = attach(
        bucketed_bids,
        sessions.selectExpr("*", buckets_sql),
        ["bidder_id", "slot"],
        "inner",
    )
    return summarize(
        session_bids, sessions.columns, auction_count="count(DISTINCT auction_id)"
    )
