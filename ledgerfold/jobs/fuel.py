"""Load fill-up entries into the log and keep each car's miles per gallon (MPG) in sync with it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerfold.fuel.economy import (
    BY_TRIP_END,
    validate_entries,
    get_latest_mpg,
    running_mpg,
)
from ledgerfold.jobs.increments import insert_new_master_rows, unseen
from ledgerfold.jobs.setup import SETUP_PURPOSE_KEY, with_stored_master_tables
from ledgerfold.operators.constraints import get_valid_rows, get_rejected_rows
from ledgerfold.operators.joins import get_distinct_join_keys
from ledgerfold.operators.tables import update_by_key
from ledgerfold.session import run_in_parallel
from ledgerfold.sources.inputs import Inputs
from ledgerfold.sources.schemas import FILLUP_LOG
from ledgerfold.sources.scratch import materialize
from ledgerfold.sources.store import Draft, Store


def log_entries(draft: Draft, inputs: Inputs, entries: DataFrame) -> DataFrame:
    """Append valid new entries to the log and return them. Quarantine invalid entries unchanged, with a reason."""
    entries = unseen(draft, entries, "entry_id", "fillup_log", "fillup_rejects")
    existing_log = (
        draft.read("fillup_log", only=get_distinct_join_keys(entries, FILLUP_LOG.key))
        if draft.has("fillup_log")
        else None
    )
    validated = materialize(
        validate_entries(entries, inputs.cars, inputs.grades, existing_log)
    )
    logged_entries, _ = run_in_parallel(
        inputs.spark,
        partial(draft.append, "fillup_log", get_valid_rows(validated, FILLUP_LOG)),
        partial(draft.append, "fillup_rejects", get_rejected_rows(validated)),
    )
    return logged_entries


def _cars_with_zero_fillups(inputs: Inputs) -> DataFrame:
    return inputs.cars.selectExpr("*", "0L AS fillup_count")


def blend_fillups(
    draft: Draft, inputs: Inputs, fillups: DataFrame, order: Sequence[str]
) -> None:
    """Update each car's stored MPG from newly logged fill-ups and record the running MPG after each fill-up."""
    cars = _cars_with_zero_fillups(inputs)
    is_first_run = not draft.has("cars", "fillup_count")
    if not is_first_run:
        car_ids = get_distinct_join_keys(fillups, ["car_id"])
        stored_cars = draft.read("cars", only=car_ids).select(
            "car_id", "mpg", "fillup_count"
        )
        cars = materialize(
            update_by_key(cars.join(car_ids, "car_id"), stored_cars, ["car_id"])
        )
    mpg_history = draft.append("running_mpg", running_mpg(cars, fillups, order))
    latest_mpg = get_latest_mpg(mpg_history, order).toDF("car_id", "figure", "added")
    column_updates = {
        "mpg": expr("IF(added IS NULL, mpg, figure)"),
        "fillup_count": expr("fillup_count + coalesce(added, 0)"),
    }
    updated_cars = (
        cars.join(latest_mpg, "car_id", "left")
        .withColumns(column_updates)
        .select(*cars.columns)
    )
    if is_first_run:
        draft.replace("cars", updated_cars)
    else:
        draft.upsert("cars", updated_cars, ["car_id"])


def load_fillups(inputs: Inputs, store: Store) -> None:
    """Load new fill-up entries into the log. Each entry is either accepted in full or quarantined."""
    with store.publish() as draft:
        draft.expect(job="load-fillups")
        log_entries(draft, with_stored_master_tables(inputs, draft), inputs.fillups)


def update_cars(inputs: Inputs, store: Store) -> None:
    """Load new fill-up entries and apply them to each car's MPG, ordered by trip end."""
    with store.publish() as draft:
        draft.expect(job="update-cars")
        inputs = with_stored_master_tables(inputs, draft)
        if draft.has("cars") and SETUP_PURPOSE_KEY not in draft.notes:
            insert_new_master_rows(
                draft, "cars", _cars_with_zero_fillups(inputs), "car_id"
            )
        blend_fillups(
            draft, inputs, log_entries(draft, inputs, inputs.fillups), BY_TRIP_END
        )
