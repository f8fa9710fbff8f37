"""Queries that replay a feed through a streaming job in micro-batches and return its final table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.jobs.bookings import get_call_responses, run_bids
from ledgerfold.plans.bidding import PROCEDURE_RESULT_COLUMNS, TRIGGER_RESULT_COLUMNS
from ledgerfold.plans.runs import run_job, run_jobs
from ledgerfold.streaming import followers
from ledgerfold.streaming.follower import StreamingJob
from ledgerfold.streaming.replay import replay


def _replay_and_read_table(
    spark: SparkSession, folder: str, follower: StreamingJob, table: str
) -> DataFrame:
    return run_job(partial(replay, follower), spark, folder).read(table)


def stream_bids(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve bids as they arrive, under the procedure rules."""
    return _replay_and_read_table(
        spark, folder, followers.BIDS, "resolved_bids"
    ).select(*PROCEDURE_RESULT_COLUMNS)


def stream_bids_trigger(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve bids as they arrive, under the trigger rules."""
    return _replay_and_read_table(
        spark, folder, followers.TRIGGER_BIDS, "resolved_bids"
    ).select(*TRIGGER_RESULT_COLUMNS)


def stream_bid_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Process all existing bids, then assign IDs to, log, resolve and respond to calls as they arrive."""
    calls = get_call_responses(
        run_jobs([run_bids, partial(replay, followers.CALLS)], spark, folder)
    )
    state_columns = ("outcome", "leader_id", "price")
    return calls.select(
        "call_id",
        "bid_id",
        "auction_id",
        "bid_limit",
        *state_columns,
        "history_id",
        "in_log",
        "message",
    )


def stream_auction_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each auction's price and leader, updated incrementally from the bid stream."""
    auctions = _replay_and_read_table(spark, folder, followers.BIDS, "auctions")
    return auctions.select(
        "auction_id", "price", "leader_id", "bid_count", "last_bid_id"
    )


def stream_bid_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the submitted bid count and maximum limit per auction and hour, including arbitrarily late bids."""
    return _replay_and_read_table(spark, folder, followers.BID_HOURS, "bid_hours")


def stream_bidder_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each bidder's activity. A late-arriving bid can extend or merge sessions."""
    return _replay_and_read_table(
        spark, folder, followers.BIDDER_SESSIONS, "bidder_sessions"
    )


def stream_fuel_mpg(spark: SparkSession, folder: str) -> DataFrame:
    """Return each car's running MPG after every fill-up in the stream."""
    running_mpg = _replay_and_read_table(
        spark, folder, followers.FILLUPS, "running_mpg"
    )
    return running_mpg.select(
        "fillup_id", "entry_id", "car_id", "trip_mpg", "mpg_after"
    )


def stream_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Apply employee changes as they arrive and return their audit rows."""
    return _replay_and_read_table(spark, folder, followers.CHANGES, "audit_log")


def stream_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the new contacts inserted from a stream of requests."""
    inserted = _replay_and_read_table(
        spark, folder, followers.CONTACTS, "contact_answers"
    ).where("status = 'inserted'")
    return inserted.select(
        "contact_id",
        "request_id",
        "first_name",
        "last_name",
        "date_of_birth",
        "allow_phone",
        "created_at",
    )
