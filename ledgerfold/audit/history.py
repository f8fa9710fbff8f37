"""Reconstruct a table's history from its initial snapshot and change feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from ledgerfold.audit.trail import (
    BY_TIME,
    OP_BETWEEN_IMAGES,
    EMPLOYEE_AUDIT_SPEC,
    AuditSpec,
    apply_changes,
    merged_table,
)
from ledgerfold.functions.moments import timestamp_literal
from ledgerfold.operators.timeline import Timeline
from ledgerfold.operators.windows import look_ahead, look_back, nearest, total
from ledgerfold.sources.scratch import materialize


def build_version_history(
    snapshot: DataFrame, trail: DataFrame, spec: AuditSpec = EMPLOYEE_AUDIT_SPEC
) -> DataFrame:
    """Build an SCD Type 2 history: every row version, its validity period and the operation that ended it."""
    key, fields = spec.key, spec.fields
    changes = trail.selectExpr(
        key,
        *(f"new_{field} AS {column}" for column, field in fields.items()),
        "op",
        *BY_TIME,
    )
    events = materialize(
        changes.unionByName(
            snapshot.selectExpr(key, *fields, "'insert' AS op"),
            allowMissingColumns=True,
        )
    )
    timeline = Timeline.of(events, [key], BY_TIME)
    events = look_back(
        timeline.sliced(events),
        timeline,
        earlier=total(expr("IF(op = 'delete', 0, 1)")),
    )
    events = look_ahead(events, timeline, next=nearest(struct("edited_time", "op")))
    return events.where("op != 'delete'").selectExpr(
        key,
        "coalesce(earlier, 0) + 1 AS version_no",
        *fields,
        "edited_time AS valid_from",
        "next.edited_time AS valid_to",
        "next.op AS ended_by",
    )


def snapshot_as_of(
    snapshot: DataFrame,
    changes: DataFrame,
    as_of: datetime,
    spec: AuditSpec = EMPLOYEE_AUDIT_SPEC,
) -> DataFrame:
    """Return the table as of the given event time, including late-arriving changes."""
    changes_as_of = changes.where(col("edited_time") <= timestamp_literal(as_of))
    return merged_table(
        snapshot, apply_changes(snapshot, changes_as_of, spec), spec
    ).drop("last_change_id")


def diff_snapshots(
    before: DataFrame, after: DataFrame, spec: AuditSpec = EMPLOYEE_AUDIT_SPEC
) -> DataFrame:
    """Return the minimal set of inserts, updates and deletes that turns ``before`` into ``after``."""
    old_images = before.selectExpr(spec.key, f"{spec.image} AS old")
    images = old_images.join(
        after.selectExpr(spec.key, f"{spec.image} AS new"), spec.key, "full"
    )
    diffs = images.where("NOT old <=> new")
    return diffs.selectExpr(
        spec.key, f"{OP_BETWEEN_IMAGES} AS op", *spec.side_by_side()
    )


def find_late_change_corrections(
    original: DataFrame, corrected: DataFrame, spec: AuditSpec = EMPLOYEE_AUDIT_SPEC
) -> DataFrame:
    """Return the changes whose status or old values differ when the same feed is applied in two different orders."""
    status_sql = "coalesce(reason, 'applied')"
    before = original.selectExpr(
        "change_id", f"{status_sql} AS booked_status", "old AS booked_old"
    )
    joined = corrected.selectExpr(
        "change_id", spec.key, "op", f"{status_sql} AS status", "old"
    ).join(before, "change_id")
    old_value_exprs = (
        f"{image}.{column} AS {image}_{field}"
        for column, field in spec.fields.items()
        for image in ("booked_old", "old")
    )
    diffs = joined.where("booked_status != status OR NOT booked_old <=> old")
    return diffs.selectExpr(
        "change_id", spec.key, "op", "booked_status", "status", *old_value_exprs
    )


def field_changes(trail: DataFrame, spec: AuditSpec = EMPLOYEE_AUDIT_SPEC) -> DataFrame:
    """Return one row per field changed by an update, with the old and new values as strings.

    ``is_revert`` flags a change that undoes the previous change to the same field.
    """
    stack_args = ", ".join(
        f"'{name}', CAST(old_{name} AS string), CAST(new_{name} AS string)"
        for name in spec.fields.values()
    )
    unpivot_sql = (
        f"stack({len(spec.fields)}, {stack_args}) AS (field_name, old_value, new_value)"
    )
    updates = trail.where("op = 'update'").selectExpr(
        spec.key, *BY_TIME, "edited_by", unpivot_sql
    )
    changed = materialize(updates.where("NOT old_value <=> new_value"))
    timeline = Timeline.of(changed, [spec.key, "field_name"], BY_TIME)
    with_previous = look_back(changed, timeline, previous=nearest(struct("old_value")))
    is_revert = "previous IS NOT NULL AND previous.old_value <=> new_value AS is_revert"
    return with_previous.selectExpr(
        "change_id",
        "field_name",
        spec.key,
        "old_value",
        "new_value",
        "edited_by",
        is_revert,
    )
