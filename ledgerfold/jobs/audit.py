"""Apply the change feed to the employee table, and publish the audit log and the tables derived from it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ledgerfold.audit import history
from ledgerfold.audit.trail import (
    BY_TIME,
    EMPLOYEE_AUDIT_SPEC,
    apply_changes,
    audit_trail,
    get_latest_changes,
    merged_table,
    skipped_changes,
)
from ledgerfold.audit.undo import plan_undo
from ledgerfold.functions.arrays import LOSSLESS_JSON_OPTIONS
from ledgerfold.functions.stamps import with_timestamp, with_user
from ledgerfold.functions.text import caseless
from ledgerfold.jobs.increments import unseen
from ledgerfold.operators.constraints import require_valid
from ledgerfold.operators.frames import conform_to_schema
from ledgerfold.operators.ids import assign_ids
from ledgerfold.operators.joins import get_distinct_join_keys
from ledgerfold.session import run_in_parallel
from ledgerfold.sources.inputs import Inputs
from ledgerfold.sources.schemas import EMPLOYEES
from ledgerfold.sources.scratch import materialize
from ledgerfold.sources.store import DELETED_COL, Draft, Store


def build_audit_trail_from_inputs(inputs: Inputs) -> DataFrame:
    """Build the audit trail for all changes in an input folder."""
    return audit_trail(apply_changes(inputs.employees, inputs.changes))


def log_changes(
    draft: Draft, inputs: Inputs, changes: DataFrame, order: Sequence[str]
) -> None:
    """Apply unprocessed changes to the employee table, appending each to the audit log or the rejects table."""
    changes = unseen(draft, changes, "change_id", "audit_log", "change_rejects")
    is_first_run = not draft.has("employees")
    snapshot = (
        inputs.employees
        if is_first_run
        else draft.read(
            "employees", only=get_distinct_join_keys(changes, EMPLOYEES.key)
        )
    )
    results = materialize(apply_changes(snapshot, changes, order=order))

    def create_employees() -> None:
        require_valid(
            draft.replace("employees", merged_table(snapshot, results, order=order)),
            EMPLOYEES,
        )

    def upsert_employees() -> None:
        metadata = (
            "change_id AS last_change_id",
            "edited_time AS changed_at",
            f"op = 'delete' AS {DELETED_COL}",
        )
        draft.upsert(
            "employees",
            get_latest_changes(results, order=order).selectExpr(
                *EMPLOYEES.columns, *metadata
            ),
            EMPLOYEES.key,
        )

    run_in_parallel(
        inputs.spark,
        create_employees if is_first_run else upsert_employees,
        partial(draft.append, "audit_log", audit_trail(results)),
        partial(draft.append, "change_rejects", skipped_changes(results)),
    )


def merge_changes(inputs: Inputs, store: Store) -> None:
    """Apply changes new since the last run in time order, and publish the table, audit log and rejects together."""
    with store.publish() as draft:
        draft.expect(job="merge-changes")
        log_changes(draft, inputs, inputs.changes, BY_TIME)


def undo_login(
    inputs: Inputs,
    store: Store,
    login: str,
    user: str | None = None,
    at: datetime | None = None,
) -> None:
    """Revert a login's changes unless another user's follow them, and audit the revert with ``user`` and ``at``.

    Uses the same store as :func:`merge_changes`, and runs that job first if there is no audit log. Audit rows for
    reverts have a null change id. ``undo_report`` gets one row per employee, which prevents the same changes from
    being reverted twice.
    """
    if not store.current().has("audit_log"):
        merge_changes(inputs, store)
    with store.publish() as draft:
        draft.expect(job="merge-changes")
        # Treat earlier reverts as another user's changes, regardless of who ran them.
        trail = draft.read("audit_log").withColumn(
            "edited_by", expr("IF(change_id IS NULL, NULL, edited_by)")
        )
        plan = plan_undo(trail, login).withColumn("login", caseless(lit(login)))
        if draft.has("undo_report"):
            dedup_key = (
                "struct(login, employee_id, undone_changes + kept_changes AS changes)"
            )
            processed_keys = draft.read("undo_report").selectExpr(
                f"{dedup_key} AS settled"
            )
            plan = plan.join(
                processed_keys, expr(f"{dedup_key} = settled"), "left_anti"
            )
        reverts = draft.append(
            "undo_report",
            with_timestamp(with_user(plan, "edited_by", user), "edited_time", at),
        )
        reverts = reverts.where("op IS NOT NULL")
        audit_rows = conform_to_schema(
            reverts.selectExpr("*", *EMPLOYEE_AUDIT_SPEC.side_by_side()),
            dict(trail.dtypes),
        )
        metadata = (
            "bigint(NULL) AS last_change_id",
            "edited_time AS changed_at",
            f"op = 'delete' AS {DELETED_COL}",
        )
        run_in_parallel(
            inputs.spark,
            partial(draft.append, "audit_log", audit_rows),
            partial(
                draft.upsert,
                "employees",
                reverts.selectExpr("employee_id", "new.*", *metadata),
                EMPLOYEES.key,
            ),
        )


def write_versions(inputs: Inputs, store: Store) -> None:
    """Publish every version of each employee with its validity period (SCD Type 2)."""
    with store.publish() as draft:
        draft.replace(
            "employee_versions",
            history.build_version_history(
                inputs.employees, build_audit_trail_from_inputs(inputs)
            ),
        )


def restore_employees(inputs: Inputs, store: Store, at: datetime) -> None:
    """Publish a point-in-time snapshot of the employee table as ``employees_restored``."""
    with store.publish() as draft:
        draft.notes["restored_to"] = at.isoformat()
        draft.replace(
            "employees_restored",
            history.snapshot_as_of(inputs.employees, inputs.changes, at),
        )


def export_log(inputs: Inputs, store: Store) -> None:
    """Export the audit log as JSON Lines. Reading the files in name order yields the rows in time order."""
    numbered = assign_ids(
        materialize(build_audit_trail_from_inputs(inputs)), BY_TIME, "line_no"
    )
    lines = numbered.select(
        "line_no", *numbered.drop("line_no").columns
    ).sortWithinPartitions("line_no")
    with store.publish() as draft:
        draft.replace(
            "audit_export",
            lines,
            format="json",
            ignoreNullFields="false",
            **LOSSLESS_JSON_OPTIONS,
        )
