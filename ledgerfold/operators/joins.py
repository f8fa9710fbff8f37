"""Lookup joins that preserve row counts and remain eligible for Spark's skew join optimization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    first,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

# About 100 MB as a hash table of numeric keys.
MAX_BROADCAST_KEYS = 2_000_000


def attach(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per key. Keys containing a null never match.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. For example, if ``lookup_df`` was just grouped by the same keys,
    Spark would reuse that partitioning and send all rows of a hot key to one task. Nothing upstream or downstream
    is partitioned by the struct join key used here, so the join can always be split.
    """
    join_key = f"struct({', '.join(keys)}) AS _key"
    value_cols = [column for column in lookup_df.columns if column not in keys]
    right_df = lookup_df.where(
        " AND ".join(f"{key} IS NOT NULL" for key in keys)
    ).selectExpr(join_key, *value_cols)
    return df.selectExpr("*", join_key).join(right_df, "_key", how).drop("_key")


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Look up ``columns`` by key in a table that may contain duplicate keys.

    Unmatched rows get null, and multiple matches raise an error.
    """
    matches_df = lookup_df.groupBy(*keys).agg(
        count("*").alias("_matches"), *(first(name).alias(name) for name in columns)
    )
    duplicate_error = raise_error(
        concat(lit("lookup found several rows for "), to_json(struct(*keys)))
    )
    validated_cols = {
        name: when(col("_matches") > 1, duplicate_error).otherwise(col(name))
        for name in columns
    }
    return attach(df, matches_df, keys).withColumns(validated_cols).drop("_matches")


def flag_key_exists(df: DataFrame, master: DataFrame, key: str, flag: str) -> DataFrame:
    """Add a boolean ``flag`` column for whether each row's ``key`` exists in ``master``, where it must be unique."""
    master_keys_df = master.selectExpr(key, f"true AS {flag}")
    return attach(df, master_keys_df, [key]).selectExpr(
        *df.columns, f"{flag} IS NOT NULL AS {flag}"
    )


def get_distinct_join_keys(
    batch_df: DataFrame, keys: Sequence[str], size: int | None = None
) -> DataFrame:
    """Return a batch's distinct keys, for filtering a large table with a join.

    If the batch's row count is small enough, the keys are broadcast to avoid shuffling the large table. Otherwise
    no join hint is added. Pass ``size`` if the row count is already known.
    """
    keys_df = batch_df.select(*keys).distinct()
    size = batch_df.count() if size is None else size
    return broadcast(keys_df) if size <= MAX_BROADCAST_KEYS else keys_df
