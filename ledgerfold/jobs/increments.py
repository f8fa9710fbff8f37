"""Helpers for incremental, exactly-once processing of a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerfold.operators.frames import conform_to_schema, union_all
from ledgerfold.operators.ids import get_max_id
from ledgerfold.sources.scratch import materialize
from ledgerfold.sources.store import Draft


def unseen(draft: Draft, rows: DataFrame, id_column: str, *logs: str) -> DataFrame:
    """Return rows whose id is not in any of ``logs``. The caller must append them all to those logs in the same draft.

    Ids usually increase with arrival order, so the store tracks a high-water mark. The logs are read only if an
    incoming id is at or below that mark, and then only for the incoming id range.
    """
    note_key = f"highest_{id_column}"
    high_water_mark = draft.notes.get(note_key)
    min_id, max_id = rows.agg(F.min(id_column), F.max(id_column)).first()
    if min_id is None:
        return rows
    draft.notes[note_key] = (
        max_id if high_water_mark is None else max(high_water_mark, max_id)
    )
    if high_water_mark is None or min_id > high_water_mark:
        return rows
    processed_ids = union_all(draft.read(log).select(id_column) for log in logs).where(
        col(id_column).between(min_id, max_id)
    )
    return materialize(
        rows.distinct()
        .join(processed_ids, id_column, "left_anti")
        .select(*rows.columns)
    )


def next_free_id(draft: Draft, column: str, *tables: DataFrame) -> int:
    """Return one more than the maximum id seen in ``tables`` in this or any earlier run, or 1 if there is none.

    The store tracks the maximum as a high-water mark, so scans can skip previously seen rows.
    """
    note_key = f"largest_used_{column}"
    high_water_mark = draft.notes.get(note_key)
    max_id = get_max_id(
        column,
        *(
            (
                table
                if high_water_mark is None
                else table.where(col(column) > high_water_mark)
            )
            for table in tables
        ),
    )
    if max_id is not None:
        draft.notes[note_key] = max_id
    return draft.notes.get(note_key, 0) + 1


def insert_new_master_rows(
    draft: Draft, table_name: str, master_rows: DataFrame, key: str
) -> None:
    """Insert master rows whose key is not yet in the stored table."""
    existing_rows = draft.read(table_name)
    new_keys = materialize(
        master_rows.select(key).join(existing_rows, key, "left_anti")
    )
    if not new_keys.isEmpty():
        draft.upsert(
            table_name,
            conform_to_schema(
                master_rows.join(new_keys, key), dict(existing_rows.dtypes)
            ),
            [key],
        )
