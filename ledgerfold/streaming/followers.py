"""Streaming job definitions. Late rows are applied in arrival order, except for hourly aggregates and sessions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from ledgerfold.auctions import resolve
from ledgerfold.auctions.sessions import SESSION_KEY, session_changes
from ledgerfold.auctions.traffic import hourly_activity
from ledgerfold.audit import trail
from ledgerfold.fuel import economy
from ledgerfold.functions.moments import hour_start
from ledgerfold.jobs import bookings
from ledgerfold.jobs.audit import log_changes
from ledgerfold.jobs.contacts import admit_requests
from ledgerfold.jobs.fuel import blend_fillups, log_entries
from ledgerfold.jobs.increments import unseen
from ledgerfold.operators.frames import summarize
from ledgerfold.operators.joins import get_distinct_join_keys
from ledgerfold.sources import schemas
from ledgerfold.sources.inputs import Inputs
from ledgerfold.sources.store import Draft
from ledgerfold.streaming.follower import StreamingJob


def _resolve_bids(draft: Draft, inputs: Inputs, bids: DataFrame, rules: str) -> None:
    draft.expect(rules=rules)
    new_bids = unseen(draft, bids, "bid_id", "resolved_bids")
    bookings.book_bids(
        draft,
        inputs,
        new_bids,
        rules,
        resolve.BY_ARRIVAL,
        with_history=draft.has("bid_history"),
    )


def _process_calls(draft: Draft, inputs: Inputs, calls: DataFrame) -> None:
    draft.expect(rules="procedure")
    if not draft.has("auctions"):
        bids = unseen(draft, inputs.bids, "bid_id", "resolved_bids")
        bookings.book_bids(
            draft, inputs, bids, "procedure", resolve.BY_TIME, with_history=True
        )
    bookings.book_calls(draft, inputs, calls, "procedure", resolve.BY_ARRIVAL)


def _process_fillups(draft: Draft, inputs: Inputs, entries: DataFrame) -> None:
    blend_fillups(
        draft, inputs, log_entries(draft, inputs, entries), economy.BY_ARRIVAL
    )


def _append_unseen_bids(draft: Draft, bids: DataFrame) -> DataFrame:
    new_bids = unseen(draft, bids, "bid_id", "seen_bids").distinct()
    bids_with_date = new_bids.selectExpr("*", "CAST(bid_time AS date) AS bid_date")
    return draft.append("seen_bids", bids_with_date.sortWithinPartitions("bid_date"))


def _upsert_hourly_counts(draft: Draft, inputs: Inputs, bids: DataFrame) -> None:
    key = ["auction_id", "hour_start"]
    new_bids = _append_unseen_bids(draft, bids)
    hourly_stats = hourly_activity(new_bids, inputs.auctions)
    if draft.has("bid_hours"):
        affected_keys = get_distinct_join_keys(
            new_bids.withColumn("hour_start", hour_start("bid_time")), key
        )
        combined_stats = hourly_stats.unionByName(
            draft.read("bid_hours", only=affected_keys)
        )
        hourly_stats = summarize(
            combined_stats, key, bid_count="sum(bid_count)", top_limit="max(top_limit)"
        )
    draft.upsert("bid_hours", hourly_stats, key)


def _upsert_sessions(draft: Draft, _inputs: Inputs, bids: DataFrame) -> None:
    new_bids = _append_unseen_bids(draft, bids)
    sessions = None
    if draft.has("bidder_sessions"):
        sessions = draft.read(
            "bidder_sessions", only=get_distinct_join_keys(new_bids, ["bidder_id"])
        )
    draft.upsert(
        "bidder_sessions",
        session_changes(sessions, new_bids, draft.read("seen_bids")),
        SESSION_KEY,
    )


BIDS = StreamingJob("bids", schemas.BIDS, partial(_resolve_bids, rules="procedure"))
TRIGGER_BIDS = StreamingJob(
    "trigger-bids", schemas.BIDS, partial(_resolve_bids, rules="trigger")
)
CALLS = StreamingJob("calls", schemas.BID_CALLS, _process_calls, job=bookings.JOB)
BID_HOURS = StreamingJob("bid-hours", schemas.BIDS, _upsert_hourly_counts)
BIDDER_SESSIONS = StreamingJob("bidder-sessions", schemas.BIDS, _upsert_sessions)
FILLUPS = StreamingJob("fillups", schemas.FILLUPS, _process_fillups)
CHANGES = StreamingJob(
    "changes", schemas.EMPLOYEE_CHANGES, partial(log_changes, order=trail.BY_ARRIVAL)
)
CONTACTS = StreamingJob(
    "contacts", schemas.CONTACT_REQUESTS, partial(admit_requests, comparison="exact")
)

STREAMING_JOBS = {
    job.name: job
    for job in (
        BIDS,
        TRIGGER_BIDS,
        CALLS,
        BID_HOURS,
        BIDDER_SESSIONS,
        FILLUPS,
        CHANGES,
        CONTACTS,
    )
}
