"""DML statements on an audited table. Each publishes the table changes and their audit rows atomically."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from ledgerfold.audit.trail import (
    EMPLOYEE_AUDIT_SPEC,
    AuditSpec,
    audit_delete,
    audit_insert,
    audit_update,
)
from ledgerfold.functions.arrays import as_json
from ledgerfold.operators.constraints import (
    get_valid_rows,
    flag_duplicate_keys,
    get_rejected_rows,
    require_valid,
    validate_rows,
)
from ledgerfold.operators.frames import conform_to_schema
from ledgerfold.operators.tables import delete_where, insert_select, update_where
from ledgerfold.session import run_in_parallel
from ledgerfold.sources.schemas import Table
from ledgerfold.sources.scratch import materialize
from ledgerfold.sources.store import Draft, Store


def _to_quarantine_rows(validated: DataFrame, table: Table) -> DataFrame:
    """Return rejected rows in a common schema: leniently cast table columns, the reason and the input row as JSON."""
    rejected_rows = get_rejected_rows(validated).withColumn(
        "as_given", as_json(struct(*validated.drop("reason").columns))
    )
    return conform_to_schema(
        rejected_rows,
        {**table.columns, "reason": "string", "as_given": "string"},
        lenient=True,
    )


@dataclass(frozen=True)
class AuditedTable:
    """A stored table seeded from ``initial``. Audit rows default to the session user and the current timestamp.

    Conditions and assignments must be deterministic because the table and the audit log are computed separately.
    """

    store: Store
    initial: DataFrame
    audited: AuditSpec = EMPLOYEE_AUDIT_SPEC
    user: str | None = None
    at: datetime | None = None

    def insert(self, rows: DataFrame, arrival_column: str) -> None:
        """Insert valid rows and quarantine the rest. For duplicate keys, keep the first row by ``arrival_column``."""
        table = self.audited.table
        with self.store.publish() as draft:
            existing_rows = self._rows(draft)
            incoming_rows = rows.select(
                *(
                    name
                    for name in rows.columns
                    if name in table.columns or name == arrival_column
                )
            )
            conformed = conform_to_schema(
                incoming_rows, {**table.columns, **dict(incoming_rows.dtypes)}
            )
            validated = materialize(
                flag_duplicate_keys(
                    validate_rows(conformed, table),
                    table.key,
                    arrival_column,
                    existing_rows,
                )
            )
            valid_rows = get_valid_rows(validated, table)
            audit_rows = audit_insert(valid_rows, self.audited, self.user, self.at)
            run_in_parallel(
                self.store.spark,
                partial(
                    draft.append,
                    table.name,
                    (
                        valid_rows
                        if draft.has(table.name)
                        else insert_select(existing_rows, valid_rows)
                    ),
                ),
                partial(draft.append, "audit_log", audit_rows),
                partial(
                    draft.append,
                    "insert_rejects",
                    _to_quarantine_rows(validated, table),
                ),
            )

    def update(self, condition: Column, assignments: Mapping[str, Column]) -> None:
        """Update rows matching ``condition``. The entire update fails if it would violate the key constraint."""
        with self.store.publish() as draft:
            existing_rows = self._rows(draft)
            matched_rows = existing_rows.where(condition)
            audit_rows = audit_update(
                matched_rows,
                update_where(matched_rows, condition, assignments),
                self.audited,
                self.user,
                self.at,
            )
            written_rows = self._write(
                draft, update_where(existing_rows, condition, assignments), audit_rows
            )
            if self.audited.key in assignments:
                require_valid(written_rows, self.audited.table)

    def delete(self, condition: Column) -> None:
        """Delete rows matching ``condition``."""
        with self.store.publish() as draft:
            existing_rows = self._rows(draft)
            audit_rows = audit_delete(
                existing_rows.where(condition), self.audited, self.user, self.at
            )
            self._write(draft, delete_where(existing_rows, condition), audit_rows)

    def _rows(self, draft: Draft) -> DataFrame:
        draft.expect(job="statements")
        table_name = self.audited.table.name
        return draft.read(table_name) if draft.has(table_name) else self.initial

    def _write(self, draft: Draft, rows: DataFrame, audit_rows: DataFrame) -> DataFrame:
        writes = partial(draft.replace, self.audited.table.name, rows), partial(
            draft.append, "audit_log", audit_rows
        )
        return run_in_parallel(self.store.spark, *writes)[0]
