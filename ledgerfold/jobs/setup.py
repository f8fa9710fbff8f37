"""Initialize the stores used by the bidding and fuel jobs from their master tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from ledgerfold.operators.constraints import (
    get_valid_rows,
    get_rejected_rows,
    validate_rows,
)
from ledgerfold.operators.tables import create_table
from ledgerfold.session import run_in_parallel
from ledgerfold.sources import schemas
from ledgerfold.sources.inputs import Inputs
from ledgerfold.sources.schemas import Table
from ledgerfold.sources.store import Release, Store

SETUP_PURPOSE_KEY = "set_up_for"
_MASTER_TABLES = {
    "auctions": (schemas.BID_TIERS, schemas.AUCTIONS, schemas.BIDDERS),
    "fuel": (schemas.CARS, schemas.FUEL_GRADES),
}


def with_stored_master_tables(inputs: Inputs, release: Release) -> Inputs:
    """Return ``inputs`` with any master tables loaded by setup overriding those in the input folder."""
    stored_tables = {
        table.name: release.read(table.name)
        for table in _MASTER_TABLES.get(release.notes.get(SETUP_PURPOSE_KEY), ())
    }
    return replace(inputs, substitutes=stored_tables) if stored_tables else inputs


def _set_up(
    store: Store,
    purpose: str,
    loads: Sequence[tuple[Table, DataFrame]],
    log_tables: Sequence[Table],
) -> None:
    with store.publish() as draft:
        if draft.tables and draft.notes.get(SETUP_PURPOSE_KEY) != purpose:
            raise ValueError(
                f"{store.folder} holds other tables and was not set up for {purpose}"
            )
        draft.tables, draft.notes = {}, {SETUP_PURPOSE_KEY: purpose}
        writes = [partial(create_table, draft, log_table) for log_table in log_tables]
        for table, rows in loads:
            validated = validate_rows(rows, table)
            writes.append(
                partial(create_table, draft, table, get_valid_rows(validated, table))
            )
            writes.append(
                partial(
                    draft.replace, f"{table.name}_rejects", get_rejected_rows(validated)
                )
            )
        run_in_parallel(store.spark, *writes)


def set_up_auction_store(inputs: Inputs, store: Store) -> None:
    """Fully reload tiers, auctions and bidders, quarantine invalid rows, and create an empty bid log and history."""
    loads = [
        (schemas.BID_TIERS, inputs.tiers),
        (schemas.PRICED_AUCTIONS, inputs.auctions),
        (schemas.BIDDERS, inputs.bidders),
    ]
    _set_up(store, "auctions", loads, [schemas.BID_LOG, schemas.BID_HISTORY])


def set_up_fuel_store(inputs: Inputs, store: Store) -> None:
    """Fully reload cars and fuel grades, quarantine invalid rows, and create an empty fill-up log."""
    _set_up(
        store,
        "fuel",
        [(schemas.CARS, inputs.cars), (schemas.FUEL_GRADES, inputs.grades)],
        [schemas.FILLUP_LOG],
    )
