"""Validate fill-up entries and compute each car's running miles per gallon (MPG)."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import try_divide

from ledgerfold.operators.constraints import (
    get_valid_rows,
    flag_duplicate_keys,
    validate_rows,
)
from ledgerfold.operators.fold import final_states, fold
from ledgerfold.operators.fold_tasks import StateMachine
from ledgerfold.operators.frames import summarize
from ledgerfold.operators.tables import update_by_key
from ledgerfold.operators.timeline import Timeline
from ledgerfold.sources.schemas import FILLUP_LOG

# Trips with a null end date sort last.
BY_TRIP_END = ("undated", "day_ended", "fillup_id")
BY_ARRIVAL = ("entry_id",)


def validate_entries(
    entries: DataFrame, cars: DataFrame, grades: DataFrame, log: DataFrame | None = None
) -> DataFrame:
    """Add a rejection ``reason`` to each raw entry, or null if it is valid. ``log`` holds earlier fill-ups."""
    validated = validate_rows(entries, FILLUP_LOG, {"car_id": cars, "grade_id": grades})
    return flag_duplicate_keys(validated, FILLUP_LOG.key, "entry_id", log)


def accepted_fillups(
    entries: DataFrame, cars: DataFrame, grades: DataFrame
) -> DataFrame:
    """Return the entries that pass validation against an empty log, with miles truncated to integers."""
    return get_valid_rows(validate_entries(entries, cars, grades), FILLUP_LOG)


def with_trip_mpg(fillups: DataFrame) -> DataFrame:
    """Add ``trip_mpg``. ``current_miles`` is the trip distance, so the odometer reading is not needed."""
    return fillups.withColumn("trip_mpg", try_divide("current_miles", "gallons"))


def _running_mpg_step(state: tuple, fillup: tuple) -> tuple[str, tuple]:
    (mpg,), (trip_mpg,) = state, fillup
    if trip_mpg is None:
        return "unmeasured", (None,)
    # A non-finite trip MPG never decays out of the average, so it gets a separate outcome.
    outcome = "measured" if math.isfinite(trip_mpg) else str(trip_mpg)
    return outcome, state if mpg is None else ((trip_mpg + mpg) / 2,)


# Each fill-up halves the weight of all earlier ones, so after 96 their contribution is far below double precision.
_RUNNING_MPG_MACHINE = StateMachine(
    _running_mpg_step, inputs=("trip_mpg",), state=("mpg",), memory=96
)


def _prepare_trips(fillups: DataFrame) -> DataFrame:
    undated_expr = "day_ended IS NULL AS undated"
    return with_trip_mpg(fillups).selectExpr(
        "entry_id", "fillup_id", "car_id", "day_ended", undated_expr, "trip_mpg"
    )


def running_mpg(
    cars: DataFrame, fillups: DataFrame, order: Sequence[str] = BY_TRIP_END
) -> DataFrame:
    """Return the car's running MPG before and after each accepted fill-up. ``fillups`` should be materialized.

    Each fill-up sets the running MPG to the mean of its previous value and the trip MPG, so order matters.
    If either is null, the running MPG stays null from then on.
    """
    trips = _prepare_trips(fillups)
    timeline = Timeline.of(trips, ["car_id"], order)
    running = fold(
        trips,
        cars,
        timeline,
        _RUNNING_MPG_MACHINE,
        before={"mpg_before": "mpg"},
        after={"mpg_after": "mpg"},
    )
    return running.drop("outcome")


def get_latest_mpg(running: DataFrame, order: Sequence[str] = BY_TRIP_END) -> DataFrame:
    """Return each car's latest ``mpg`` and its ``fillup_count`` from the output of :func:`running_mpg`."""
    return summarize(
        running,
        ["car_id"],
        mpg=f"max_by(mpg_after, struct({', '.join(order)}))",
        fillup_count="count(*)",
    )


def update_car_mpg(cars: DataFrame, fillups: DataFrame) -> DataFrame:
    """Update MPG for cars with accepted fill-ups, leaving other cars unchanged. ``fillups`` should be materialized."""
    trips = _prepare_trips(fillups)
    final_mpg = final_states(
        trips, cars, Timeline.of(trips, ["car_id"], BY_TRIP_END), _RUNNING_MPG_MACHINE
    )
    return update_by_key(cars, final_mpg, ["car_id"])


def find_nullified_mpg(cars: DataFrame, fillups: DataFrame) -> DataFrame:
    """Find cars whose MPG was set to null by a fill-up without miles or gallons.

    ``repaired_mpg`` is the value to restore: the running MPG with those fill-ups skipped.
    """
    unmeasured = summarize(
        _prepare_trips(fillups).where("trip_mpg IS NULL"),
        ["car_id"],
        lost_by_fillup_id=f"min(struct({', '.join(BY_TRIP_END)})).fillup_id",
        unmeasured_fillups="count(*)",
    )
    affected_cars = (
        cars.where("mpg IS NOT NULL").select("car_id", "mpg").join(unmeasured, "car_id")
    )
    measured = fillups.dropna(subset=["current_miles", "gallons"])
    return update_car_mpg(affected_cars, measured).withColumnRenamed(
        "mpg", "repaired_mpg"
    )
