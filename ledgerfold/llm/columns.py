"""Helpers for adding computed columns to a DataFrame with arbitrary existing column names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    struct,
    transform,
)

MAX_BROADCAST_BYTES = 32 << 20
ROW_OVERHEAD_BYTES = 64


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for use in ``body``.

    The optimizer may inline a plain column, even into a lambda, where it would be re-evaluated for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, overwriting any with the same names.

    The struct is wrapped in a generator (``explode``) so that downstream filters and projections do not recompute it.
    """
    temp_column = unique_column_name(df, "_result")
    return flatten_struct(
        df.select("*", explode(array(struct_expr)).alias(temp_column)), temp_column
    )


def flatten_struct(df: DataFrame, name: str) -> DataFrame:
    """Flatten a struct column into top-level columns, overwriting any with the same names."""
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def with_lookup(
    df: DataFrame, key: Column, lookup_table: DataFrame, name: str
) -> DataFrame:
    """Left join ``key`` to the first column of ``lookup_table``, adding its other columns as the struct ``name``.

    The join is null-safe. ``lookup_table`` should be materialized, since it is scanned first to estimate its size.
    A small table is broadcast to avoid shuffling ``df``. Otherwise both sides are shuffled, in a join whose skewed
    partitions Spark can split.
    """
    join_key = unique_column_name(df, f"{name}_key")
    key_column, *value_columns = lookup_table.columns
    lookup = lookup_table.select(
        struct(col(key_column).alias("key")).alias(join_key),
        struct(*value_columns).alias(name),
    )
    if _estimate_size_bytes(lookup_table) <= MAX_BROADCAST_BYTES:
        lookup = broadcast(lookup)
    return (
        df.withColumn(join_key, struct(key.alias("key")))
        .join(lookup, join_key, "left")
        .drop(join_key)
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    column_sizes = (
        (
            coalesce(octet_length(column), lit(0))
            if dtype in ("string", "binary")
            else lit(8)
        )
        for column, dtype in df.dtypes
    )
    return (
        df.agg(F.sum(sum(column_sizes, lit(ROW_OVERHEAD_BYTES).cast("long")))).first()[
            0
        ]
        or 0
    )
