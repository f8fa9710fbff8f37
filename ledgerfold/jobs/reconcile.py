"""Run the bidding, fuel, audit and contact jobs in parallel and reconcile input and output row counts."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from ledgerfold.jobs.audit import merge_changes
from ledgerfold.jobs.bidding import resolve_all
from ledgerfold.jobs.contacts import take_in_contacts
from ledgerfold.jobs.fuel import update_cars
from ledgerfold.operators.constraints import IntegrityError
from ledgerfold.operators.frames import literal_rows, summarize, union_all
from ledgerfold.session import run_in_parallel
from ledgerfold.sources import files, schemas
from ledgerfold.sources.inputs import Inputs
from ledgerfold.sources.store import Store


@dataclass(frozen=True)
class _LoadSpec:
    """A feed, its master tables, its job, and a SQL expression for the row status in each output table."""

    feed: schemas.Table
    masters: tuple[schemas.Table, ...]
    job: Callable[[Inputs, Store], None]
    statuses: Mapping[str, str]


_LOADS = (
    _LoadSpec(
        schemas.BIDS,
        (schemas.AUCTIONS, schemas.BIDDERS, schemas.BID_TIERS),
        resolve_all,
        {"resolved_bids": "outcome"},
    ),
    _LoadSpec(
        schemas.FILLUPS,
        (schemas.CARS, schemas.FUEL_GRADES),
        update_cars,
        {"fillup_log": "'accepted'", "fillup_rejects": "reason"},
    ),
    _LoadSpec(
        schemas.EMPLOYEE_CHANGES,
        (schemas.EMPLOYEES,),
        merge_changes,
        {"audit_log": "'applied'", "change_rejects": "reason"},
    ),
    _LoadSpec(
        schemas.CONTACT_REQUESTS,
        (schemas.CONTACTS,),
        take_in_contacts,
        {"contact_answers": "status"},
    ),
)


def _ensure_loaded(inputs: Inputs, store: Store, run: int, load: _LoadSpec) -> None:
    """Run a load unless this run completed it on the same files. If the files changed, roll back the attempt first."""
    input_fingerprint = files.fingerprint(
        inputs.spark, [inputs.path(table) for table in (load.feed, *load.masters)]
    )
    current_release = store.current()
    is_restart = current_release.notes.get("run") == run
    if not is_restart or current_release.notes["input_files"] != input_fingerprint:
        base_release = (
            store.release(current_release.notes["started_from"])
            if is_restart
            else current_release
        )
        with store.publish() as draft:
            attempt_notes = {
                "run": run,
                "input_files": input_fingerprint,
                "started_from": base_release.number,
                "finished": False,
            }
            draft.tables, draft.notes = (
                base_release.tables,
                base_release.notes | attempt_notes,
            )
    elif current_release.notes["finished"]:
        return
    load.job(inputs, store)
    with store.publish() as draft:
        draft.notes["finished"] = True


def _run_and_count(inputs: Inputs, folder: str, run: int, load: _LoadSpec) -> DataFrame:
    store = Store(inputs.spark, f"{folder}/{load.feed.name}")
    feed = inputs.read(load.feed)
    _, total_count, distinct_count = run_in_parallel(
        inputs.spark,
        partial(_ensure_loaded, inputs, store, run, load),
        feed.count,
        feed.select(load.feed.id).distinct().count,
    )
    release = store.current()
    status_rows = [
        release.read(name).selectExpr(f"{status} AS status", "1L AS weight")
        for name, status in load.statuses.items()
    ]
    duplicates = literal_rows(
        inputs.spark,
        {"status": "string", "weight": "bigint"},
        [("repeated", total_count - distinct_count)],
    )
    status_counts = summarize(
        union_all([*status_rows, duplicates]), ["status"], row_count="sum(weight)"
    ).where("row_count > 0")
    return status_counts.selectExpr(
        f"'{load.feed.name}' AS feed",
        "status",
        "row_count",
        f"{total_count}L AS feed_rows",
    )


def run_all(inputs: Inputs, store: Store) -> None:
    """Run all four loads, each in a store named after its feed, and publish a report of row counts by status.

    The loads are independent: if one fails the others still finish, and a restart reruns only loads that are
    incomplete or whose input changed. The report is published only if output rows plus duplicates equal each
    feed's row count.
    """
    with store.publish() as draft:
        draft.expect(job="run-all")
        loads = (
            partial(_run_and_count, inputs, store.folder, draft.number, load)
            for load in _LOADS
        )
        counts = run_in_parallel(inputs.spark, *loads)
        report = draft.replace("run_report", union_all(counts))
        totals = summarize(report, ["feed", "feed_rows"], accounted="sum(row_count)")
        mismatches = totals.where("accounted != feed_rows").take(len(_LOADS))
        if mismatches:
            raise IntegrityError(f"rows are unaccounted for: {mismatches}")
