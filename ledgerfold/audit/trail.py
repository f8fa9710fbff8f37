"""Build audit rows for any keyed table, from a single statement or a change feed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerfold.functions.stamps import with_timestamp, with_user
from ledgerfold.operators.constraints import any_too_wide
from ledgerfold.operators.timeline import Timeline
from ledgerfold.operators.windows import look_back, nearest, top_one
from ledgerfold.sources.schemas import EMPLOYEE_CHANGES, EMPLOYEES, Table

BY_TIME = ("edited_time", "change_id")
BY_ARRIVAL = ("change_id",)
APPLIED = "reason IS NULL"
OP_BETWEEN_IMAGES = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
LOGIN_WIDTH = EMPLOYEE_CHANGES.widths["edited_by"]

_KEY_CONFLICT_REASON = """
    CASE WHEN op = 'insert' AND present THEN 'duplicate_key'
         WHEN op != 'insert' AND present IS NOT TRUE THEN 'absent_key' END"""


@dataclass(frozen=True)
class AuditSpec:
    """Audit settings for a table keyed by its first column. ``fields`` maps the other columns to audit log names."""

    table: Table
    fields: Mapping[str, str]

    @property
    def key(self) -> str:
        """The key column."""
        return self.table.id

    @property
    def image(self) -> str:
        """SQL for the row image: a struct of the tracked columns."""
        return f"struct({', '.join(self.fields)})"

    def side_by_side(
        self, old: str | None = "old", new: str | None = "new"
    ) -> list[str]:
        """Return SQL that flattens two image columns into ``old_<field>`` and ``new_<field>``; None yields nulls."""
        return [
            f"CAST({f'{image}.{column}' if image else 'NULL'} AS {self.table.columns[column]}) AS {prefix}_{field}"
            for column, field in self.fields.items()
            for prefix, image in (("old", old), ("new", new))
        ]


EMPLOYEE_AUDIT_SPEC = AuditSpec(
    EMPLOYEES, {"employee_name": "name", "salary": "salary", "bonus": "bonus"}
)


def _with_audit_columns(
    df: DataFrame, user: str | None, at: datetime | None
) -> DataFrame:
    return with_timestamp(with_user(df, "edited_by", user), "edited_time", at)


def audit_insert(
    after: DataFrame,
    spec: AuditSpec = EMPLOYEE_AUDIT_SPEC,
    user: str | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Return audit rows for an insert. ``user`` and ``at`` default to the session's user and current time."""
    images = after.selectExpr(spec.key, f"{spec.image} AS new")
    return _with_audit_columns(
        images.selectExpr(spec.key, "'insert' AS op", *spec.side_by_side(old=None)),
        user,
        at,
    )


def audit_delete(
    before: DataFrame,
    spec: AuditSpec = EMPLOYEE_AUDIT_SPEC,
    user: str | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Return audit rows for a delete. ``user`` and ``at`` default to the session's user and current time."""
    images = before.selectExpr(spec.key, f"{spec.image} AS old")
    return _with_audit_columns(
        images.selectExpr(spec.key, "'delete' AS op", *spec.side_by_side(new=None)),
        user,
        at,
    )


def audit_update(
    before: DataFrame,
    after: DataFrame,
    spec: AuditSpec = EMPLOYEE_AUDIT_SPEC,
    user: str | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Return an audit row for every row matched by an update, even if its values are unchanged.

    Old and new rows are joined on the key, so a row whose key changes to an unused value is not logged.
    """
    old = before.selectExpr(spec.key, f"{spec.image} AS old")
    images = old.join(after.selectExpr(spec.key, f"{spec.image} AS new"), spec.key)
    return _with_audit_columns(
        images.selectExpr(spec.key, "'update' AS op", *spec.side_by_side()), user, at
    )


def apply_changes(
    snapshot: DataFrame,
    changes: DataFrame,
    spec: AuditSpec = EMPLOYEE_AUDIT_SPEC,
    order: Sequence[str] = BY_TIME,
) -> DataFrame:
    """Deduplicate and evaluate changes in order, adding a ``reason`` if skipped or the ``old`` image if applied.

    A change has ``change_id``, ``op``, the full new row, ``edited_by`` and ``edited_time``. No sequential pass
    is needed: a key exists exactly when its latest well-formed insert or delete is an insert, whether or not
    that change was applied, and the snapshot row counts as the first insert. Both windows share one shuffle.
    """
    timeline = Timeline.of(changes, [spec.key], order)
    validated = changes.distinct().selectExpr(
        "*", f"{_malformed_reason_sql(spec)} AS fault"
    )
    events = timeline.sliced(_union_snapshot_and_changes(snapshot, validated, spec))

    key_exists_after = expr("IF(fault IS NULL AND op != 'update', op = 'insert', NULL)")
    events = look_back(events, timeline, present=nearest(key_exists_after))
    events = events.selectExpr(
        "*", f"coalesce(fault, {_KEY_CONFLICT_REASON}) AS reason"
    )

    events = look_back(
        events, timeline, latest=nearest(expr(f"IF({APPLIED}, {spec.image}, NULL)"))
    )
    old = f"IF({APPLIED} AND op != 'insert', latest, NULL) AS old"
    return events.where("change_id IS NOT NULL").selectExpr(
        *changes.columns, "reason", old
    )


def _malformed_reason_sql(spec: AuditSpec) -> str:
    """Return SQL for the skip reason of a malformed change, which does not depend on the table's contents."""
    return f"""
        CASE WHEN {spec.key} IS NULL THEN 'missing_key'
             WHEN (op IN ('insert', 'update', 'delete')) IS NOT TRUE THEN 'unknown_op'
             WHEN {any_too_wide({"edited_by": LOGIN_WIDTH})} THEN 'too_long'
             WHEN op != 'delete' AND {any_too_wide(spec.table.widths)} THEN 'too_long' END"""


def _union_snapshot_and_changes(
    snapshot: DataFrame, changes: DataFrame, spec: AuditSpec
) -> DataFrame:
    """Union the changes with the snapshot rows as inserts, whose null time and change id make them sort first."""
    snapshot_inserts = snapshot.selectExpr(spec.key, *spec.fields, "'insert' AS op")
    return changes.unionByName(snapshot_inserts, allowMissingColumns=True)


def audit_trail(
    change_results: DataFrame, spec: AuditSpec = EMPLOYEE_AUDIT_SPEC
) -> DataFrame:
    """Return one audit row per change applied by :func:`apply_changes`."""
    applied = change_results.where(APPLIED).selectExpr(
        "*", f"IF(op = 'delete', NULL, {spec.image}) AS new"
    )
    return applied.selectExpr(
        "change_id", "op", spec.key, *spec.side_by_side(), "edited_by", "edited_time"
    )


def skipped_changes(change_results: DataFrame) -> DataFrame:
    """Return the changes skipped by :func:`apply_changes`, with their original columns and skip reason."""
    return change_results.where(f"NOT {APPLIED}").drop("old")


def get_latest_changes(
    change_results: DataFrame,
    spec: AuditSpec = EMPLOYEE_AUDIT_SPEC,
    order: Sequence[str] = BY_TIME,
) -> DataFrame:
    """Return the latest applied change for each key."""
    applied = change_results.where(APPLIED).select(
        spec.key, *spec.fields, "op", "change_id", "edited_time"
    )
    return top_one(applied, [spec.key], order, last=True)


def merged_table(
    snapshot: DataFrame,
    change_results: DataFrame,
    spec: AuditSpec = EMPLOYEE_AUDIT_SPEC,
    order: Sequence[str] = BY_TIME,
) -> DataFrame:
    """Merge applied changes into the snapshot. ``last_change_id`` and ``changed_at`` are null on untouched rows."""
    latest = get_latest_changes(
        _union_snapshot_and_changes(snapshot, change_results, spec), spec, order
    )
    live_rows = latest.where("op != 'delete'")
    return live_rows.selectExpr(
        spec.key,
        *spec.fields,
        "change_id AS last_change_id",
        "edited_time AS changed_at",
    )
