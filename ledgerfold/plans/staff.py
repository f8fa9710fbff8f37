"""Queries on the employee table and its audit log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerfold.audit import history, payroll, trail
from ledgerfold.jobs.audit import (
    export_log,
    merge_changes,
    restore_employees,
    build_audit_trail_from_inputs,
    undo_login,
    write_versions,
)
from ledgerfold.jobs.statements import AuditedTable
from ledgerfold.operators.ids import next_id
from ledgerfold.operators.tables import insert_values, update_where
from ledgerfold.plans.runs import run_job
from ledgerfold.sources.inputs import Inputs
from ledgerfold.sources.schemas import EMPLOYEES
from ledgerfold.sources.store import Store

MID_YEAR = datetime(2025, 7, 1)

# Audit user and timestamp, conditions and assignments for the year-end DML statements.
YEAR_END_AUDIT_CONTEXT = {"user": "batch_admin", "at": datetime(2026, 1, 1)}
_SALARY_REVIEW_CONDITION = "salary BETWEEN 30000 AND 60000"
_SALARY_REVIEW_ASSIGNMENTS = {
    "salary": "IF(bonus < 2000, salary + 1000, salary)",
    "bonus": "IF(salary < 45000, 888, bonus)",
}
_DEPARTURE_CONDITION = "bonus <= 0 AND salary < 80000"


def _year_end_table(inputs: Inputs) -> AuditedTable:
    return AuditedTable(
        Store.temporary(inputs.spark), inputs.employees, **YEAR_END_AUDIT_CONTEXT
    )


def _build_salary_review_exprs() -> tuple:
    return expr(_SALARY_REVIEW_CONDITION), {
        column: expr(value) for column, value in _SALARY_REVIEW_ASSIGNMENTS.items()
    }


def _merge_employee_changes(inputs: Inputs, order: tuple[str, ...]) -> DataFrame:
    change_results = trail.apply_changes(inputs.employees, inputs.changes, order=order)
    return trail.merged_table(inputs.employees, change_results, order=order)


def with_open_positions(employees: DataFrame, inputs: Inputs) -> DataFrame:
    """Append the two year-end open positions to an employee table, using the next available IDs."""
    first_id = next_id("employee_id", inputs.employees, inputs.changes)
    employees = insert_values(employees, [(first_id, "New Hire", 42000, 1500)])
    return insert_values(employees, [(first_id + 1, 39000)], ["employee_id", "salary"])


def audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the old and new values, login and timestamp of every applied change."""
    return run_job(merge_changes, spark, folder).read("audit_log")


def employee_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the employee table after merging all changes."""
    return run_job(merge_changes, spark, folder).read("employees").drop("changed_at")


def employee_change_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the changes that were rejected or matched no row, each with the reason."""
    rejects = run_job(merge_changes, spark, folder).read("change_rejects")
    return rejects.select("change_id", "op", "employee_id", "edited_time", "reason")


def employee_insert_audited(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the feed's new hires and two open positions in one statement and return its audit rows."""
    inputs = Inputs(spark, folder)
    hires = (
        inputs.changes.where("op = 'insert'")
        .select("change_id", *EMPLOYEES.columns)
        .distinct()
    )
    table = _year_end_table(inputs)
    table.insert(
        hires.unionByName(
            with_open_positions(inputs.employees.limit(0), inputs),
            allowMissingColumns=True,
        ),
        "change_id",
    )
    return table.store.read("audit_log")


def employee_update_audited(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the salary review to mid-range salaries in one statement and return its audit rows."""
    table = _year_end_table(Inputs(spark, folder))
    table.update(*_build_salary_review_exprs())
    return table.store.read("audit_log")


def employee_delete_audited(spark: SparkSession, folder: str) -> DataFrame:
    """Delete departing employees in one statement and return its audit rows."""
    table = _year_end_table(Inputs(spark, folder))
    table.delete(expr(_DEPARTURE_CONDITION))
    return table.store.read("audit_log")


def audit_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit rows for the initial load of the employee table."""
    return trail.audit_insert(Inputs(spark, folder).employees, **YEAR_END_AUDIT_CONTEXT)


def audit_update(spark: SparkSession, folder: str) -> DataFrame:
    """Return old and new values for the employees matched by the salary review, without modifying the table."""
    matched = Inputs(spark, folder).employees.where(_SALARY_REVIEW_CONDITION)
    return trail.audit_update(
        matched,
        update_where(matched, *_build_salary_review_exprs()),
        **YEAR_END_AUDIT_CONTEXT,
    )


def audit_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit rows that deleting all employees would produce."""
    return trail.audit_delete(Inputs(spark, folder).employees, **YEAR_END_AUDIT_CONTEXT)


def audit_log_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the numbered audit log and read it back."""
    return run_job(export_log, spark, folder).read("audit_export")


def employee_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each employee with its validity period (SCD Type 2)."""
    return run_job(write_versions, spark, folder).read("employee_versions")


def employees_as_of(
    spark: SparkSession, folder: str, at: datetime = MID_YEAR
) -> DataFrame:
    """Return a point-in-time snapshot of the employee table as of ``at``."""
    return run_job(restore_employees, spark, folder, at=at).read("employees_restored")


def payroll_month_end(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-end headcount, total salary and total bonus, with hires and departures."""
    inputs = Inputs(spark, folder)
    return payroll.month_end_payroll(
        inputs.employees, build_audit_trail_from_inputs(inputs)
    )


def audit_net_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimal set of changes that brings a copy of the initial snapshot up to date."""
    inputs = Inputs(spark, folder)
    return history.diff_snapshots(
        inputs.employees, _merge_employee_changes(inputs, trail.BY_TIME)
    )


def employee_late_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return corrections for late-arriving changes by diffing the arrival-order and event-time-order snapshots."""
    inputs = Inputs(spark, folder)
    return history.diff_snapshots(
        _merge_employee_changes(inputs, trail.BY_ARRIVAL),
        _merge_employee_changes(inputs, trail.BY_TIME),
    )


def audit_late_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return changes that arrival-order processing wrongly applied, skipped or logged with incorrect old values."""
    inputs = Inputs(spark, folder)
    arrival_order_results = trail.apply_changes(
        inputs.employees, inputs.changes, order=trail.BY_ARRIVAL
    )
    return history.find_late_change_corrections(
        arrival_order_results, trail.apply_changes(inputs.employees, inputs.changes)
    )


def audit_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each field whose value an update changed, and whether it reverted to its earlier value."""
    return history.field_changes(build_audit_trail_from_inputs(Inputs(spark, folder)))


def audit_editor_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate changed row counts and net salary change by login and month."""
    return payroll.editor_activity(build_audit_trail_from_inputs(Inputs(spark, folder)))


def audit_undo_login(
    spark: SparkSession, folder: str, login: str = "svc_review"
) -> DataFrame:
    """Revert a login's latest changes and return the result for each employee that it modified."""
    report = run_job(
        undo_login, spark, folder, login=login, **YEAR_END_AUDIT_CONTEXT
    ).read("undo_report")
    summary_columns = ("employee_id", "undone_changes", "kept_changes")
    return report.selectExpr(
        *summary_columns, "op", "new IS NOT NULL AS is_present", "new.*"
    )
