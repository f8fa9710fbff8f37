"""Queries that submit, resolve and record bids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.auctions.sql_functions import query_release
from ledgerfold.jobs.bid_log import load_bid_log, submit_calls
from ledgerfold.jobs.bidding import correct_late_bids, resolve_all, resolve_inputs
from ledgerfold.jobs.bookings import (
    get_call_responses,
    get_calls_with_history_ids,
    run_bids,
    run_calls,
)
from ledgerfold.jobs.setup import set_up_auction_store
from ledgerfold.operators.frames import summarize, union_all
from ledgerfold.plans.runs import run_job, run_jobs
from ledgerfold.sources.inputs import Inputs
from ledgerfold.sources.schemas import BIDS
from ledgerfold.sources.store import Store

PROCEDURE_RESULT_COLUMNS = (
    *BIDS.columns,
    "outcome",
    "increment",
    "leader_id",
    "leader_limit",
    "price",
)
TRIGGER_RESULT_COLUMNS = (*BIDS.columns, "outcome", "increment", "leader_id", "price")
_PRICED_AUCTION_COLUMNS = ("auction_id", "title", "starting_bid", "price", "leader_id")
_NEXT_BID_QUOTES_SQL = """
    SELECT *, is_valid_bid(next_bid, auction_id) AS is_valid, is_high_bid(next_bid, auction_id) AS is_high
    FROM (
        SELECT *, try_cast(price + increment AS decimal(19,4)) AS next_bid
        FROM (
            SELECT
                auction_id, starting_bid(auction_id) AS starting_bid, effective_bid(auction_id) AS price,
                effective_bidder(auction_id) AS leader_id, bid_limit(auction_id) AS leader_limit,
                high_bid(auction_id) AS high_bid, bid_increment(auctions.price) AS increment
            FROM auctions))"""


def _resolve_and_read_table(
    spark: SparkSession, folder: str, rules: str, table: str, *others: str
) -> DataFrame:
    options = {
        "rules": rules,
        "tables": (table, *others),
        "recount": table == "bid_rejects",
    }
    return run_job(resolve_all, spark, folder, **options).read(table)


def _filter_bids_by_outcome(
    spark: SparkSession, folder: str, outcome: str
) -> DataFrame:
    resolved = resolve_inputs(Inputs(spark, folder)).where(f"outcome = '{outcome}'")
    return resolved.select(
        *BIDS.columns, "prev_leader_id", "prev_limit", "increment", "leader_id", "price"
    )


def auction_store_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Create the auction store, and count each table's loaded and rejected rows."""
    release = run_job(set_up_auction_store, spark, folder)
    counts = (
        summarize(
            release.read(name),
            [],
            table_name=f"'{name.removesuffix('_rejects')}'",
            stored_as=f"'{name}'",
            size="count(*)",
        )
        for name in release.tables
    )
    return summarize(
        union_all(counts),
        ["table_name"],
        loaded_rows="sum(IF(stored_as = table_name, size, 0))",
        rejected_rows="sum(IF(stored_as = table_name, 0, size))",
    )


def bid_submit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the logged calls with amounts cast and bid IDs assigned, before any validation."""
    return run_job(submit_calls, spark, folder).read("bid_log")


def bid_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bid's outcome and the resulting auction leader and price under the procedure rules."""
    tables = ("resolved_bids", "bid_rejects", "bid_history", "auctions", "bid_log")
    return _resolve_and_read_table(spark, folder, "procedure", *tables).select(
        *PROCEDURE_RESULT_COLUMNS
    )


def bid_resolve_trigger(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bid's outcome and the resulting auction leader and price under the trigger rules."""
    return _resolve_and_read_table(
        spark, folder, "trigger", "resolved_bids", "bid_rejects", "bid_log"
    ).select(*TRIGGER_RESULT_COLUMNS)


def bid_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return one numbered row per recorded bid, with the leader before and after it."""
    return _resolve_and_read_table(spark, folder, "procedure", "bid_history")


def bid_history_trigger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the numbered bid history under the trigger rules."""
    return _resolve_and_read_table(spark, folder, "trigger", "bid_history")


def auction_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each auction's current leader and price under the procedure rules."""
    return _resolve_and_read_table(spark, folder, "procedure", "auctions").select(
        *_PRICED_AUCTION_COLUMNS
    )


def auction_state_trigger(spark: SparkSession, folder: str) -> DataFrame:
    """Return each auction's current leader and price under the trigger rules."""
    return _resolve_and_read_table(spark, folder, "trigger", "auctions").select(
        *_PRICED_AUCTION_COLUMNS
    )


def bid_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the response message that the bidder receives for each bid."""
    return _resolve_and_read_table(spark, folder, "procedure", "bid_messages")


def bid_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bids excluded from the history, with their rejection reasons."""
    return _resolve_and_read_table(spark, folder, "procedure", "bid_rejects")


def bid_log_prune(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bid log without invalid or rejected bids. Invalid bids remain in the history."""
    return _resolve_and_read_table(spark, folder, "procedure", "bid_log", "bid_history")


def bid_open(spark: SparkSession, folder: str) -> DataFrame:
    """Return opening bids, which take the lead at the auction's starting bid."""
    return _filter_bids_by_outcome(spark, folder, "open")


def bid_takeover(spark: SparkSession, folder: str) -> DataFrame:
    """Return bids that took the lead, priced at the previous leader's limit plus an increment."""
    return _filter_bids_by_outcome(spark, folder, "takeover")


def bid_near_tie(spark: SparkSession, folder: str) -> DataFrame:
    """Return losing bids within one increment of the leader's limit, which set the price to their own limit."""
    return _filter_bids_by_outcome(spark, folder, "near_tie")


def bid_raise(spark: SparkSession, folder: str) -> DataFrame:
    """Return losing bids that raised the price to their own limit plus an increment."""
    return _filter_bids_by_outcome(spark, folder, "raise")


def bid_invalid(spark: SparkSession, folder: str) -> DataFrame:
    """Return bids that did not exceed the auction's price."""
    return _filter_bids_by_outcome(spark, folder, "invalid")


def bid_calls_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve new calls incrementally against the stored auction state and return them with their history IDs."""
    calls = get_calls_with_history_ids(run_job(run_calls, spark, folder))
    return calls.select(
        "call_id",
        "bid_id",
        "auction_id",
        "bid_limit",
        "outcome",
        "leader_id",
        "price",
        "history_id",
    )


def bid_call_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each new call's outcome, history ID, presence in the bid log and response message."""
    calls = get_call_responses(run_job(run_calls, spark, folder))
    return calls.select(
        "call_id",
        "bid_id",
        "auction_id",
        "bidder_id",
        "outcome",
        "history_id",
        "in_log",
        "message",
    )


def auction_store_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Set up the auction store, process bids and then calls, and summarize each auction's state, history and log."""
    release = run_jobs([set_up_auction_store, run_bids, run_calls], spark, folder)
    key_columns = ["auction_id"]
    history_stats = summarize(
        release.read("bid_history"),
        key_columns,
        history_rows="count(*)",
        last_history_id="max(history_id)",
    )
    log_stats = summarize(
        release.read("bid_log"),
        key_columns,
        log_rows="count(*)",
        last_bid_id="max(bid_id)",
    )
    auctions = release.read("auctions").select(*key_columns, "price", "leader_id")
    return (
        auctions.join(history_stats, key_columns, "left")
        .join(log_stats, key_columns, "left")
        .fillna(0, ["history_rows", "log_rows"])
    )


def auction_store_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Query the store with SQL for each auction's state and whether one more increment would take the lead."""
    # Use a new session to isolate the store's views and functions from the caller's session.
    store = Store(spark.newSession(), run_job(run_calls, spark, folder).folder)
    return query_release(store.current(), _NEXT_BID_QUOTES_SQL)


def bid_late_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the arrival-order results that change when late-arriving bids are reprocessed in event-time order."""
    return run_job(correct_late_bids, spark, folder).read("bid_corrections")


def bid_append_unchecked(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bid's status after a bulk load without foreign key checks and a second load with them."""
    release = run_job(load_bid_log, spark, folder)
    rejects = release.read("bid_log_rejects")
    duplicate_counts = rejects.where("reason = 'duplicate_key'").select(
        "bid_id", "copies"
    )
    orphans = release.read("bid_orphans").select("bid_id", "reason")
    logged = (
        release.read("bid_log")
        .join(duplicate_counts, "bid_id", "left")
        .join(orphans, "bid_id", "left")
    )
    accepted = logged.selectExpr(
        "bid_id",
        "load_no",
        "'accepted' AS status",
        "coalesce(copies, 0) AS refused_copies",
        "reason IS NOT NULL AS is_orphan",
    )
    return accepted.union(
        rejects.where("reason != 'duplicate_key'").selectExpr(
            "bid_id", "load_no", "reason", "0L", "false"
        )
    )
