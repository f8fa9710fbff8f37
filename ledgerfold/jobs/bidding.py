"""Resolve all bids in one batch and publish the derived tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from ledgerfold.auctions import resolve
from ledgerfold.auctions.compare import (
    find_out_of_order_bids,
    find_late_bid_corrections,
)
from ledgerfold.auctions.resolve import BY_ARRIVAL, BY_TIME, RECORDED
from ledgerfold.jobs.bookings import run_bids
from ledgerfold.jobs.setup import SETUP_PURPOSE_KEY
from ledgerfold.operators.constraints import IntegrityError, require_valid
from ledgerfold.session import run_in_parallel
from ledgerfold.sources.inputs import Inputs
from ledgerfold.sources.schemas import BID_HISTORY, BIDS
from ledgerfold.sources.store import Draft, Store

TABLES = (
    "resolved_bids",
    "bid_rejects",
    "bid_history",
    "auctions",
    "bid_log",
    "bid_messages",
    "bid_tiers",
)


def resolve_inputs(
    inputs: Inputs, rules: str = "procedure", order: Sequence[str] = BY_TIME
) -> DataFrame:
    """Resolve all bids in an input folder, starting from unopened auctions."""
    return resolve.resolve_bids(
        inputs.bids,
        inputs.auctions,
        inputs.tiers,
        inputs.bidders,
        rules=rules,
        order=order,
    )


def price_inputs(inputs: Inputs, rules: str = "procedure") -> DataFrame:
    """Return the final state of each auction in an input folder after applying all of its bids."""
    return resolve.price_auctions(
        inputs.bids, inputs.auctions, inputs.tiers, inputs.bidders, rules
    )


def resolve_all(
    inputs: Inputs,
    store: Store,
    rules: str = "procedure",
    tables: Collection[str] = TABLES,
    recount: bool = True,
) -> None:
    """Resolve every bid and publish resolved bids, rejects, history, auctions, pruned log and messages together.

    ``tables`` can select a subset, but tables already in the store are also refreshed to keep them consistent.
    Only the procedure rules produce messages. ``recount`` reconciles reject and history counts with the distinct bid
    count, at the cost of an extra shuffle of bid ids. A store created by setup is updated by :func:`run_bids` instead.
    """
    if not set(tables) <= set(TABLES):
        raise ValueError(f"tables must be among {TABLES}")
    if SETUP_PURPOSE_KEY in store.current().notes:
        run_bids(inputs, store, rules)
        return
    with store.publish() as draft:
        draft.expect(job="resolve-bids", rules=rules)
        target_tables = {*tables, *filter(draft.has, TABLES)}
        if target_tables == {"auctions"}:
            draft.replace(
                "auctions",
                inputs.auctions.join(price_inputs(inputs, rules), "auction_id"),
            )
        else:
            _write_resolution(draft, inputs, rules, target_tables, recount)


def _write_resolution(
    draft: Draft, inputs: Inputs, rules: str, tables: set[str], recount: bool
) -> None:
    resolved = resolve_inputs(inputs, rules)
    # Writing only messages takes a single pass; otherwise, write the result first and derive the tables from it.
    if tables != {"bid_messages"}:
        resolved = draft.replace("resolved_bids", resolved)

    def write_history() -> None:
        history = draft.replace("bid_history", resolve.bid_history(resolved))
        require_valid(history, BID_HISTORY, inputs.parents(BID_HISTORY))

    def write_rejects() -> None:
        rejects = draft.replace("bid_rejects", resolve.bid_rejects(resolved))
        if recount:
            _check_row_counts(inputs.bids, resolved.where(RECORDED), rejects)

    def write_auctions() -> None:
        auctions = resolve.auction_state(inputs.auctions, resolved, rules)
        draft.replace("auctions", auctions.drop("bid_count", "last_bid_id"))

    writers = {
        "bid_history": write_history,
        "bid_rejects": write_rejects,
        "auctions": write_auctions,
        "bid_log": lambda: draft.replace(
            "bid_log", resolve.prune_bids(resolved, rules)
        ),
        "bid_tiers": lambda: draft.replace("bid_tiers", inputs.tiers),
    }
    if rules == "procedure":
        writers["bid_messages"] = lambda: draft.replace(
            "bid_messages", resolve.bid_messages(resolved)
        )
    run_in_parallel(
        inputs.spark, *(write for name, write in writers.items() if name in tables)
    )


def _check_row_counts(bids: DataFrame, history: DataFrame, rejects: DataFrame) -> None:
    count_actions = rejects.count, history.count, bids.select("bid_id").distinct().count
    reject_count, history_count, bid_count = run_in_parallel(
        bids.sparkSession, *count_actions
    )
    if reject_count + history_count != bid_count:
        raise IntegrityError(
            f"{reject_count} rejects and {history_count} history rows do not add up to {bid_count} bids"
        )


def correct_late_bids(inputs: Inputs, store: Store) -> None:
    """Record bids in arrival order, then upsert the corrections caused by late-arriving bids.

    Afterwards ``booked_bids`` reflects event-time order, and ``bid_corrections`` lists what changed. Only
    auctions with an out-of-order bid are reprocessed.
    """
    result_cols = ["outcome", "leader_id", "price"]
    with store.publish() as draft:
        draft.expect(job="correct-late-bids")
        new_bids = resolve_inputs(inputs, order=BY_ARRIVAL).select(
            *BIDS.columns, *result_cols
        )
        if draft.has("booked_bids"):
            new_bids = new_bids.join(draft.read("booked_bids"), "bid_id", "left_anti")
        draft.append("booked_bids", new_bids)
    with store.publish() as draft:
        affected_bids = find_out_of_order_bids(draft.read("booked_bids"))
        bids = affected_bids.select(*BIDS.columns)
        corrected = resolve.resolve_bids(
            bids, inputs.auctions, inputs.tiers, inputs.bidders
        )
        corrections = draft.append(
            "bid_corrections", find_late_bid_corrections(affected_bids, corrected)
        )
        draft.upsert(
            "booked_bids",
            bids.join(corrections.select("bid_id", *result_cols), "bid_id"),
            ["bid_id"],
        )
