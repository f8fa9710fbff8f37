"""Spending and data quality reports. ``fillups`` must be accepted fill-ups, with integer miles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, try_divide, when

from ledgerfold.fuel.economy import with_trip_mpg
from ledgerfold.functions.moments import month_start
from ledgerfold.operators.frames import flag_rows, summarize
from ledgerfold.operators.joins import attach
from ledgerfold.operators.quantiles import exact_median
from ledgerfold.operators.timeline import Timeline
from ledgerfold.operators.windows import look_back, nearest
from ledgerfold.sources.scratch import materialize


def monthly_spend(fillups: DataFrame, cars: DataFrame, grades: DataFrame) -> DataFrame:
    """Aggregate gallons, cost and MPG by month, car type and grade."""
    with_month = fillups.withColumn("month_start", month_start("day_ended"))
    with_car_type = with_month.join(cars.select("car_id", "car_type"), "car_id")
    measured_filter = "FILTER (WHERE current_miles IS NOT NULL AND gallons > 0)"
    group_keys = ["month_start", "car_type", "grade_id"]
    totals = summarize(
        with_car_type,
        group_keys,
        fillup_count="count(*)",
        gallons="sum(gallons)",
        total_cost="sum(total_cost)",
        mpg=f"sum(current_miles) {measured_filter} / sum(gallons) {measured_filter}",
    )
    with_price = totals.join(grades.select("grade_id", "price_per_gallon"), "grade_id")
    return with_price.selectExpr(
        *group_keys,
        "fillup_count",
        "gallons",
        "total_cost",
        "gallons * price_per_gallon AS list_cost",
        "mpg",
    )


def mpg_outliers(
    fillups: DataFrame, factor: float = 2.0, min_fillups: int = 5
) -> DataFrame:
    """Find fill-ups whose MPG is above or below their car's exact median by more than a factor of ``factor``."""
    measured = with_trip_mpg(fillups.where("gallons > 0 AND current_miles >= 0"))
    trips = materialize(measured.select("fillup_id", "car_id", "trip_mpg"))
    medians = exact_median(
        trips, ["car_id"], "trip_mpg", "fillup_id", "median_mpg"
    ).where(col("size") >= min_fillups)
    trip_mpg = col("trip_mpg")
    median_mpg = col("median_mpg")
    side = when(trip_mpg > median_mpg * factor, "high").when(
        trip_mpg < median_mpg / factor, "low"
    )
    flagged = attach(trips, medians.drop("size"), ["car_id"], "inner").withColumn(
        "side", side
    )
    return flagged.where("side IS NOT NULL")


def find_cost_mismatches(
    fillups: DataFrame, grades: DataFrame, tolerance: float = 0.25
) -> DataFrame:
    """Find fill-ups whose cost differs from the cost at list price by more than the relative ``tolerance``."""
    priced_grades = grades.where(
        "price_per_gallon > 0 AND price_per_gallon < double('inf')"
    )
    costs = fillups.where("gallons > 0").join(priced_grades, "grade_id")
    costs = costs.selectExpr(
        "fillup_id",
        "car_id",
        "grade_id",
        "total_cost",
        "gallons * price_per_gallon AS list_cost",
    )
    with_ratio = costs.withColumn("cost_ratio", try_divide("total_cost", "list_cost"))
    return with_ratio.where(~col("cost_ratio").between(1 - tolerance, 1 + tolerance))


def check_trip_continuity(fillups: DataFrame, tolerated_miles: int = 2) -> DataFrame:
    """Report mileage gaps, decreasing odometer readings and inconsistent dates, one row per fill-up and ``problem``."""
    dated = fillups.where("day_ended IS NOT NULL")
    trips = materialize(
        dated.select(
            "fillup_id",
            "car_id",
            "past_miles",
            "current_miles",
            "day_started",
            "day_ended",
        )
    )
    previous = nearest(
        expr(
            "struct(fillup_id, day_ended, CAST(past_miles AS bigint) + current_miles AS odometer)"
        )
    )
    lagged = look_back(
        trips,
        Timeline.of(trips, ["car_id"], ["day_ended", "fillup_id"]),
        previous=previous,
    )
    checks = {
        "miles_missing": f"gap_miles > {tolerated_miles}",
        "miles_backwards": f"gap_miles < -{tolerated_miles}",
        "overlap": "day_started < previous.day_ended",
        "reversed": "day_started > day_ended",
    }
    flagged = flag_rows(
        lagged.selectExpr("*", "past_miles - previous.odometer AS gap_miles"),
        "problem",
        checks,
    )
    return flagged.selectExpr(
        "fillup_id",
        "problem",
        "car_id",
        "previous.fillup_id AS previous_fillup_id",
        "gap_miles",
    )
