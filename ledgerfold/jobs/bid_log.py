"""Ingest bids into the log: assign ids to incoming calls, and load batches with or without foreign key checks."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct

from ledgerfold.auctions.calls import calls_to_bids
from ledgerfold.jobs.increments import next_free_id, unseen
from ledgerfold.jobs.setup import with_stored_master_tables
from ledgerfold.operators.constraints import (
    flag_duplicate_keys,
    get_rejected_rows,
    validate_rows,
)
from ledgerfold.operators.frames import summarize
from ledgerfold.operators.ids import next_id
from ledgerfold.operators.joins import get_distinct_join_keys
from ledgerfold.session import run_in_parallel
from ledgerfold.sources.inputs import Inputs
from ledgerfold.sources.schemas import BID_LOG, BIDS
from ledgerfold.sources.scratch import materialize
from ledgerfold.sources.store import Draft, Store


def assign_new_bid_ids(
    draft: Draft, inputs: Inputs, calls: DataFrame, log_table: str
) -> DataFrame:
    """Convert calls not yet in ``log_table`` to bids, with ids greater than any in use."""
    existing_logs = [draft.read(log_table)] if draft.has(log_table) else []
    calls, first_id = run_in_parallel(
        inputs.spark,
        partial(unseen, draft, calls, "call_id", log_table),
        partial(next_free_id, draft, "bid_id", inputs.bids, *existing_logs),
    )
    draft.notes.setdefault("first_call_bid_id", first_id)
    return calls_to_bids(calls, first_id)


def submit_calls(inputs: Inputs, store: Store) -> None:
    """Assign the next bid id to each new call and append it to the bid log, before any validation."""
    with store.publish() as draft:
        draft.expect(job="submit-calls")
        _append_to_log(
            draft, assign_new_bid_ids(draft, inputs, inputs.calls, "bid_log"), "call_id"
        )


def _append_to_log(draft: Draft, bids: DataFrame, origin: str) -> None:
    """Append bids to the log, or replace it if it lacks the ``origin`` column, as the empty log from setup does."""
    write = draft.append if draft.has("bid_log", origin) else draft.replace
    write("bid_log", bids)


def append_load(
    store: Store, load_no: int, bids: DataFrame, parents: Mapping[str, DataFrame] | None
) -> None:
    """Idempotently append a numbered load to the bid log. Foreign key checks are skipped without ``parents``.

    Primary key and not-null constraints are always enforced: if different valid rows share an id, the earliest is kept.
    ``bid_log_rejects`` gets each rejected row with its ``reason`` and the number of rejected ``copies``.
    """
    if load_no <= store.current().notes.get("last_load", 0):
        return
    with store.publish() as draft:
        draft.expect(job="load-bid-log")
        draft.notes["last_load"] = load_no
        deduped = summarize(bids, list(BID_LOG.columns), copies="count(*)").withColumn(
            "load_no", lit(load_no)
        )
        validated = validate_rows(deduped, BID_LOG, parents).withColumn(
            "place", struct("bid_time", *BIDS.required)
        )
        existing = (
            draft.read("bid_log", only=get_distinct_join_keys(bids, BID_LOG.key))
            if draft.has("bid_log")
            else None
        )
        flagged = materialize(
            flag_duplicate_keys(validated, BID_LOG.key, "place", existing).drop("place")
        )
        rejects = flagged.where("reason IS NOT NULL OR copies > 1").withColumns(
            {
                "copies": expr("IF(reason IS NULL, copies - 1, copies)"),
                "reason": expr("coalesce(reason, 'duplicate_key')"),
            }
        )
        run_in_parallel(
            store.spark,
            partial(
                _append_to_log,
                draft,
                flagged.where("reason IS NULL").drop("copies", "reason"),
                "load_no",
            ),
            partial(draft.append, "bid_log_rejects", rejects),
        )


def load_bid_log(inputs: Inputs, store: Store) -> None:
    """Bulk-load bids without foreign key checks, load calls with them, and publish the log's orphaned rows."""
    parents = with_stored_master_tables(inputs, store.current()).parents(BID_LOG)
    _, call_bids = run_in_parallel(
        inputs.spark,
        lambda: append_load(store, 1, inputs.bids, None),
        lambda: calls_to_bids(inputs.calls, next_id("bid_id", inputs.bids)),
    )
    append_load(store, 2, call_bids, parents)
    with store.publish() as draft:
        draft.replace(
            "bid_orphans",
            get_rejected_rows(validate_rows(draft.read("bid_log"), BID_LOG, parents)),
        )
