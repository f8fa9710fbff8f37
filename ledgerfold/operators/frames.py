"""General-purpose DataFrame helpers shared across the library."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def summarize(df: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute one column per named SQL aggregate."""
    return df.groupBy(*keys).agg(
        *(expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items())
    )


def flag_rows(
    df: DataFrame, label_col: str, conditions: Mapping[str, str]
) -> DataFrame:
    """Return each row once per SQL condition it matches, with the condition's label in ``label_col``."""
    labels = ", ".join(
        f"IF({condition}, '{label}', NULL)" for label, condition in conditions.items()
    )
    flagged_df = df.where(
        " OR ".join(f"({condition})" for condition in conditions.values())
    )
    return flagged_df.selectExpr("*", f"explode(array({labels})) AS {label_col}").where(
        f"{label_col} IS NOT NULL"
    )


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], lenient: bool = False
) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly, filling missing columns with null.

    Integer casts truncate toward zero, and boolean casts treat any nonzero number as true. An invalid cast
    raises an error, or produces null if ``lenient`` is set.
    """
    existing = set(df.columns)
    cast = "TRY_CAST" if lenient else "CAST"
    casts = (
        f"{cast}({name if name in existing else 'NULL'} AS {dtype}) AS {name}"
        for name, dtype in schema.items()
    )
    return df.selectExpr(*casts)


def empty(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return conform_to_schema(spark.range(0).select(), schema)


def literal_rows(
    spark: SparkSession, schema: Mapping[str, str], values: Sequence[Sequence]
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, casting each value to its column type as SQL would."""
    if any(len(row) != len(schema) for row in values):
        raise ValueError(f"every row needs one value for each of {list(schema)}")
    if not values:
        return empty(spark, schema)

    def to_literal(name: str, value) -> Column:
        # Pass datetimes as strings to avoid conversion from the system time zone to the session time zone.
        return (
            lit(value.isoformat() if isinstance(value, datetime) else value)
            .cast(schema[name])
            .alias(name)
        )

    row_structs = array(*(struct(*map(to_literal, schema, row)) for row in values))
    return spark.range(1, numPartitions=1).select(inline(row_structs))
