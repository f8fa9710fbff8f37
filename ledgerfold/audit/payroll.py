"""Monthly payroll and edit metrics from the employee audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerfold.functions.moments import month_start
from ledgerfold.functions.text import caseless
from ledgerfold.operators.frames import summarize


def _delta_sql(field: str) -> str:
    return f"CAST(coalesce(new_{field}, 0) AS bigint) - coalesce(old_{field}, 0)"


def month_end_payroll(employees: DataFrame, trail: DataFrame) -> DataFrame:
    """Return month-end headcount, total salary and total bonus for every month that the audit trail spans.

    Changes are converted to deltas and aggregated by month first, so the running totals process only one
    row per month regardless of the size of the trail.
    """
    monthly_deltas = summarize(
        trail.withColumn("month_start", month_start("edited_time")),
        ["month_start"],
        hires="count_if(op = 'insert')",
        departures="count_if(op = 'delete')",
        salary=f"sum({_delta_sql('salary')})",
        bonus=f"sum({_delta_sql('bonus')})",
    )
    initial_totals = summarize(
        employees,
        [],
        hires="count(*)",
        departures="0L",
        salary="sum(salary)",
        bonus="sum(bonus)",
    )
    running_totals = monthly_deltas.unionByName(
        initial_totals, allowMissingColumns=True
    ).selectExpr(
        "month_start AS active_month",
        "hires",
        "departures",
        "sum(hires - departures) OVER (ORDER BY month_start) AS headcount",
        "sum(salary) OVER (ORDER BY month_start) AS total_salary",
        "sum(bonus) OVER (ORDER BY month_start) AS total_bonus",
        "coalesce(lead(month_start) OVER (ORDER BY month_start) - 1, month_start) AS quiet_until",
    )
    forward_filled = running_totals.withColumn(
        "month_start",
        expr("explode(sequence(active_month, quiet_until, INTERVAL 1 MONTH))"),
    )
    turnover_exprs = (
        f"IF(month_start = active_month, {name}, 0) AS {name}"
        for name in ("hires", "departures")
    )
    return forward_filled.selectExpr(
        "month_start", "headcount", "total_salary", "total_bonus", *turnover_exprs
    )


def editor_activity(trail: DataFrame) -> DataFrame:
    """Return change counts, no-op update counts and the net salary change per login and month."""
    is_unchanged = "old_name <=> new_name AND old_salary <=> new_salary AND old_bonus <=> new_bonus"
    return summarize(
        trail.withColumns(
            {"login": caseless("edited_by"), "month_start": month_start("edited_time")}
        ),
        ["login", "month_start"],
        inserts="count_if(op = 'insert')",
        updates="count_if(op = 'update')",
        deletes="count_if(op = 'delete')",
        idle_updates=f"count_if(op = 'update' AND {is_unchanged})",
        employee_count="count(DISTINCT employee_id)",
        salary_change=f"sum({_delta_sql('salary')})",
    )
