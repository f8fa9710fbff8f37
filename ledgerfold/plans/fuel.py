"""Queries on cars and their fill-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.fuel import economy, reports
from ledgerfold.jobs.fuel import load_fillups, update_cars
from ledgerfold.jobs.setup import set_up_fuel_store
from ledgerfold.operators.frames import summarize, union_all
from ledgerfold.plans.runs import run_job, run_jobs
from ledgerfold.sources.inputs import Inputs
from ledgerfold.sources.schemas import CARS, FUEL_GRADES
from ledgerfold.sources.scratch import materialize


def _get_accepted_fillups(inputs: Inputs) -> DataFrame:
    return economy.accepted_fillups(inputs.fillups, inputs.cars, inputs.grades)


def fuel_store_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the car and fuel grade tables and return each input row's load status."""
    release = run_job(set_up_fuel_store, spark, folder)
    return union_all(
        release.read(name).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.id} AS row_id",
            f"{status_expr} AS status",
        )
        for table in (CARS, FUEL_GRADES)
        for name, status_expr in (
            (table.name, "'loaded'"),
            (f"{table.name}_rejects", "reason"),
        )
    )


def fuel_store_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Set up the fuel store, load the fill-ups, and return each car with its logged and rejected row counts."""
    release = run_jobs([set_up_fuel_store, update_cars], spark, folder)
    log_counts = summarize(release.read("fillup_log"), ["car_id"], log_rows="count(*)")
    reject_counts = summarize(
        release.read("fillup_rejects"), ["car_id"], rejected_rows="count(*)"
    )
    cars = release.read("cars").select(*CARS.columns)
    return (
        cars.join(log_counts, "car_id", "left")
        .join(reject_counts, "car_id", "left")
        .fillna(0, ["log_rows", "rejected_rows"])
    )


def fillup_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw fill-up entries and return each entry's status: accepted or its rejection reason."""
    release = run_job(load_fillups, spark, folder)
    id_columns = ("entry_id", "fillup_id", "car_id")
    accepted = release.read("fillup_log").selectExpr(
        *id_columns, "past_miles", "current_miles", "'accepted' AS status"
    )
    return accepted.unionByName(
        release.read("fillup_rejects").selectExpr(*id_columns, "reason AS status"),
        allowMissingColumns=True,
    )


def fuel_trip_mpg(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trip MPG for each accepted fill-up."""
    trips = economy.with_trip_mpg(_get_accepted_fillups(Inputs(spark, folder)))
    return trips.select("fillup_id", "car_id", "current_miles", "gallons", "trip_mpg")


def fuel_running_mpg(spark: SparkSession, folder: str) -> DataFrame:
    """Return the car's running MPG before and after each fill-up."""
    running_mpg = run_job(update_cars, spark, folder).read("running_mpg")
    return running_mpg.select(
        "fillup_id", "car_id", "day_ended", "trip_mpg", "mpg_before", "mpg_after"
    )


def fuel_car_update(spark: SparkSession, folder: str) -> DataFrame:
    """Return the car table after applying all fill-ups."""
    return run_job(update_cars, spark, folder).read("cars")


def fuel_mpg_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find cars whose MPG was set to null by a fill-up with missing measurements, and recompute it without that row."""
    inputs = Inputs(spark, folder)
    return economy.find_nullified_mpg(
        inputs.cars, materialize(_get_accepted_fillups(inputs))
    )


def fuel_monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate fuel volume, spend and MPG by month, car type and grade."""
    inputs = Inputs(spark, folder)
    return reports.monthly_spend(
        _get_accepted_fillups(inputs), inputs.cars, inputs.grades
    )


def fuel_mpg_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return fill-ups whose MPG is an outlier relative to their car's median."""
    return reports.mpg_outliers(_get_accepted_fillups(Inputs(spark, folder)))


def fuel_cost_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return fill-ups whose cost is inconsistent with gallons times list price."""
    inputs = Inputs(spark, folder)
    return reports.find_cost_mismatches(_get_accepted_fillups(inputs), inputs.grades)


def fuel_trip_continuity(spark: SparkSession, folder: str) -> DataFrame:
    """Check trips for mileage gaps, decreasing odometer readings and invalid dates."""
    return reports.check_trip_continuity(_get_accepted_fillups(Inputs(spark, folder)))
