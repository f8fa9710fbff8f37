"""Use the audit trail to revert a login's changes, unless another login has since modified the same row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct

from ledgerfold.audit.trail import OP_BETWEEN_IMAGES, EMPLOYEE_AUDIT_SPEC, AuditSpec
from ledgerfold.functions.text import caseless
from ledgerfold.operators.frames import summarize
from ledgerfold.operators.joins import attach


def plan_undo(
    trail: DataFrame, login: str, spec: AuditSpec = EMPLOYEE_AUDIT_SPEC
) -> DataFrame:
    """Return the current image (``old``), the image to restore (``new``) and the ``op`` for each key the login changed.

    ``undone_changes`` counts the login's changes with no later change by another login; ``kept_changes`` counts
    the rest. Login comparison ignores case and trailing spaces. An image is null if the row does not exist, and
    ``op`` is null if the images are equal. ``trail`` is read twice and should be materialized. No per-key sort
    is needed.
    """
    old_fields, new_fields = (
        ", ".join(
            f"{prefix}_{field} AS {column}" for column, field in spec.fields.items()
        )
        for prefix in ("old", "new")
    )
    changes = trail.select(
        spec.key,
        caseless("edited_by").eqNullSafe(caseless(lit(login))).alias("is_own"),
        struct("edited_time", "change_id").alias("place"),
        expr(f"IF(op = 'insert', NULL, struct({old_fields})) AS before"),
        expr(f"IF(op = 'delete', NULL, struct({new_fields})) AS after"),
    )
    latest_state = summarize(
        changes,
        [spec.key],
        last_other="max(IF(is_own, NULL, place))",
        old="max_by(after, place)",
    )
    login_changes = attach(changes.where("is_own"), latest_state, [spec.key])
    undo_plan = summarize(
        login_changes.selectExpr("*", "(place < last_other) IS NOT TRUE AS is_undone"),
        [spec.key],
        undone_changes="count_if(is_undone)",
        kept_changes="count_if(NOT is_undone)",
        old="first(old)",
        new="IF(bool_or(is_undone), min_by(before, IF(is_undone, place, NULL)), first(old))",
    )
    return undo_plan.selectExpr(
        "*", f"IF(old <=> new, NULL, {OP_BETWEEN_IMAGES}) AS op"
    )
