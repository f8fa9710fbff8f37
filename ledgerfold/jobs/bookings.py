"""Incremental bidding jobs: apply new bids and calls to the stored auction state exactly once."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit

from ledgerfold.auctions import resolve
from ledgerfold.auctions.resolve import BY_TIME
from ledgerfold.jobs.bid_log import assign_new_bid_ids
from ledgerfold.jobs.increments import insert_new_master_rows, next_free_id, unseen
from ledgerfold.jobs.setup import SETUP_PURPOSE_KEY, with_stored_master_tables
from ledgerfold.operators.constraints import IntegrityError
from ledgerfold.operators.joins import get_distinct_join_keys
from ledgerfold.session import run_in_parallel
from ledgerfold.sources.inputs import Inputs
from ledgerfold.sources.scratch import materialize
from ledgerfold.sources.store import Draft, Release, Store

# The batch bid job, batch call job and streaming call job use one job name so they can share a store.
JOB = "run-calls"


def run_bids(inputs: Inputs, store: Store, rules: str = "procedure") -> None:
    """Resolve unprocessed bids against the stored auctions and append to the bid log and history."""
    with store.publish() as draft:
        inputs = _prepare_run_inputs(draft, inputs, rules)
        bids = unseen(draft, inputs.bids, "bid_id", "resolved_bids")
        if (
            draft.has("resolved_calls")
            and not bids.join(draft.read("resolved_calls"), "bid_id").isEmpty()
        ):
            raise IntegrityError("new bids have ids that were already given to calls")
        book_bids(draft, inputs, bids, rules, BY_TIME, with_history=True)


def run_calls(inputs: Inputs, store: Store, rules: str = "procedure") -> None:
    """Resolve unprocessed calls against the stored auctions, log them and write their replies.

    If the store is empty, the bids are processed and published first. Later runs do not reprocess those bids.
    """
    is_first_run = not store.current().has("auctions")
    if is_first_run:
        run_bids(inputs, store, rules)
    with store.publish() as draft:
        book_calls(
            draft,
            inputs if is_first_run else _prepare_run_inputs(draft, inputs, rules),
            inputs.calls,
            rules,
            BY_TIME,
        )


def get_call_responses(release: Release) -> DataFrame:
    """Return each resolved call with its ``history_id``, an ``in_log`` flag and its reply ``message``, if any."""
    is_call_bid = col("bid_id") >= release.notes["first_call_bid_id"]
    logged_bids = (
        release.read("bid_log")
        .where(is_call_bid)
        .selectExpr("bid_id", "true AS in_log")
    )
    calls = (
        get_calls_with_history_ids(release)
        .join(logged_bids, "bid_id", "left")
        .fillna({"in_log": False})
    )
    return calls.join(
        release.read("call_replies").select("bid_id", "message"), "bid_id"
    )


def get_calls_with_history_ids(release: Release) -> DataFrame:
    """Return each resolved call with its ``history_id``. The scan skips history from before the first call."""
    history = release.read("bid_history").where(
        col("bid_id") >= release.notes["first_call_bid_id"]
    )
    return release.read("resolved_calls").join(
        history.select("bid_id", "history_id"), "bid_id", "left"
    )


def book_calls(
    draft: Draft, inputs: Inputs, calls: DataFrame, rules: str, order: Sequence[str]
) -> None:
    """Convert new calls to bids, assign their bid ids, then resolve and write them."""
    bids = assign_new_bid_ids(draft, inputs, calls, "resolved_calls")
    book_bids(draft, inputs, bids, rules, order, with_history=True, kind="call")


def book_bids(
    draft: Draft,
    inputs: Inputs,
    bids: DataFrame,
    rules: str,
    order: Sequence[str],
    with_history: bool = False,
    kind: str = "bid",
) -> None:
    """Resolve new bids against the stored auction state and append them to ``resolved_<kind>s``.

    Rejected bids also go to ``<kind>_rejects``. ``with_history`` appends to the history and the pruned log. Call
    replies are written if the rules produce any. Only auctions referenced by the bids are shuffled and rewritten.
    """
    state = batch_size = None
    if draft.has("auctions", "bid_count"):
        batch_size = bids.count()
        state = _load_auction_state(
            draft, inputs, get_distinct_join_keys(bids, ["auction_id"], batch_size)
        )
    auctions = (
        inputs.auctions if state is None else state.select(*inputs.auctions.columns)
    )
    resolved = resolve.resolve_bids(
        bids, auctions, inputs.tiers, inputs.bidders, state, rules, order, batch_size
    )
    resolved = draft.append(f"resolved_{kind}s", resolved)

    def write_auctions() -> None:
        new_state = resolve.auction_state(auctions, resolved, rules, order)
        if state is None:
            draft.replace("auctions", new_state)
        else:
            draft.upsert(
                "auctions", _with_cumulative_counts(new_state, state), ["auction_id"]
            )

    def write_history() -> None:
        first_id = (
            next_free_id(draft, "history_id", draft.read("bid_history"))
            if draft.has("bid_history")
            else 1
        )
        draft.append("bid_history", resolve.bid_history(resolved, first_id, order))

    writes = [
        write_auctions,
        partial(draft.append, f"{kind}_rejects", resolve.bid_rejects(resolved)),
    ]
    if with_history:
        writes += [
            write_history,
            partial(draft.append, "bid_log", resolve.prune_bids(resolved, rules)),
        ]
    if kind == "call" and rules == "procedure":
        writes.append(
            partial(
                draft.append, "call_replies", resolve.bid_messages(resolved, "call_id")
            )
        )
    if not draft.has("bid_tiers"):
        writes.append(partial(draft.replace, "bid_tiers", inputs.tiers))
    run_in_parallel(inputs.spark, *writes)


def _prepare_run_inputs(draft: Draft, inputs: Inputs, rules: str) -> Inputs:
    """Return the inputs for a run, syncing master data from the input folder if setup did not create the store."""
    draft.expect(job=JOB, rules=rules)
    if draft.has("auctions") and SETUP_PURPOSE_KEY not in draft.notes:
        insert_new_master_rows(
            draft,
            "auctions",
            inputs.auctions.withColumn("bid_count", lit(0)),
            "auction_id",
        )
        draft.replace("bid_tiers", inputs.tiers)
    return with_stored_master_tables(inputs, draft)


def _load_auction_state(
    draft: Draft, inputs: Inputs, auction_ids: DataFrame
) -> DataFrame:
    """Load the known auctions matching ``auction_ids``, with their stored state where it exists."""
    stored_auctions = draft.read("auctions", only=auction_ids)
    if SETUP_PURPOSE_KEY in draft.notes:
        return materialize(stored_auctions)
    state = stored_auctions.drop(*inputs.auctions.columns[1:])
    return materialize(
        inputs.auctions.join(auction_ids, "auction_id").join(
            state, "auction_id", "left"
        )
    )


def _with_cumulative_counts(auctions: DataFrame, state: DataFrame) -> DataFrame:
    """Return the auctions changed by this batch, with counts that include previous batches."""
    previous_state = state.selectExpr(
        "auction_id", "struct(bid_count, last_bid_id) AS earlier"
    )
    cumulative_columns = {
        "bid_count": expr("bid_count + coalesce(earlier.bid_count, 0)"),
        "last_bid_id": greatest("last_bid_id", "earlier.last_bid_id"),
    }
    return (
        auctions.where("bid_count > 0")
        .join(previous_state, "auction_id", "left")
        .withColumns(cumulative_columns)
        .drop("earlier")
    )
