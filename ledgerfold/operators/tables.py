"""Insert, update and delete operations that take a table snapshot and return a new one."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from ledgerfold.operators.frames import conform_to_schema, empty, literal_rows
from ledgerfold.operators.joins import get_distinct_join_keys
from ledgerfold.sources.schemas import Table
from ledgerfold.sources.store import Draft


def create_table(
    draft: Draft, table: Table, rows: DataFrame | None = None
) -> DataFrame:
    """Create or replace a table with the given schema, optionally populated with ``rows``."""
    return draft.replace(
        table.name,
        (
            empty(draft.spark, table.columns)
            if rows is None
            else conform_to_schema(rows, table.columns)
        ),
    )


def reload_table(
    draft: Draft, table_name: str, rows: DataFrame | None = None
) -> DataFrame:
    """Truncate an existing table, preserving its schema, and load ``rows`` if provided."""
    return create_table(
        draft, Table(table_name, dict(draft.read(table_name).dtypes)), rows
    )


def insert_select(table: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return the table with ``source_df`` appended. Columns are matched by name; missing columns are null."""
    unknown_cols = sorted(set(source_df.columns) - set(table.columns))
    if unknown_cols:
        raise ValueError(f"the table has no columns {unknown_cols}")
    return table.unionByName(conform_to_schema(source_df, dict(table.dtypes)))


def insert_values(
    table: DataFrame, values: Sequence[Sequence], columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the table with literal rows appended. Values map by position to ``columns``, by default all columns."""
    dtypes = dict(table.dtypes)
    return insert_select(
        table,
        literal_rows(
            table.sparkSession,
            {name: dtypes[name] for name in columns or dtypes},
            values,
        ),
    )


def get_first_ids_for_new_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return the id of the first row for each key that is not yet in the table.

    ``id_col`` must be unique and reflect arrival order, and keys must not be null. The table is first filtered to
    the batch's keys with a semi join, so that a small batch does not trigger a shuffle of a large table.
    """
    first_ids_df = rows.groupBy(*keys).agg(F.min(id_col).alias(id_col))
    existing_keys_df = (
        table.select(*keys)
        .join(get_distinct_join_keys(rows, keys), list(keys), "left_semi")
        .distinct()
    )
    return first_ids_df.join(existing_keys_df, list(keys), "left_anti").select(id_col)


def update_where(
    table: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply ``assignments`` to rows matching ``condition``. All expressions use the pre-update values."""
    dtypes = dict(table.dtypes)
    return table.withColumns(
        {
            name: when(condition, value.cast(dtypes[name])).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def update_by_key(
    table: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update matching rows with the non-key columns of ``updates_df``, which must have one row per key.

    Nulls in ``updates_df`` overwrite existing values.
    """
    dtypes = dict(table.dtypes)
    update_cols = [name for name in updates_df.columns if name not in keys]
    joined_df = table.join(
        updates_df.select(*keys, struct(*update_cols).alias("_new")), list(keys), "left"
    )
    assignments = {
        name: expr(f"IF(_new IS NULL, {name}, CAST(_new.{name} AS {dtypes[name]}))")
        for name in update_cols
    }
    return joined_df.withColumns(assignments).select(*table.columns)


def delete_where(table: DataFrame, condition: Column) -> DataFrame:
    """Return the table without the rows matching ``condition``. Rows where it evaluates to null are kept."""
    return table.where(~condition.eqNullSafe(True))
