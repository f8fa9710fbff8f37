"""Check the integrity constraints that Parquet does not enforce, and reject rows that violate them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ledgerfold.operators.frames import conform_to_schema, flag_rows
from ledgerfold.operators.joins import attach, flag_key_exists
from ledgerfold.sources.schemas import Table


class IntegrityError(Exception):
    """Raised when a result violates an integrity constraint and must not be published."""


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in ``columns``, with the offending ``column_name``."""
    return flag_rows(df, "column_name", {name: f"{name} IS NULL" for name in columns})


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with ``problem``, ``row_count`` and ``distinct_rows``."""
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    key_counts = row_counts.groupBy(*keys).agg(
        F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows")
    )
    problem_expr = f"IF({any_null(keys)}, 'null_key', 'duplicate') AS problem"
    return key_counts.where(f"row_count > 1 OR {any_null(keys)}").selectExpr(
        *keys, problem_expr, "row_count", "distinct_rows"
    )


def check_foreign_key(
    child_df: DataFrame, parent_df: DataFrame, column: str
) -> DataFrame:
    """Return child rows whose foreign key has no match in the parent. Null foreign keys are allowed."""
    return (
        child_df.where(f"{column} IS NOT NULL")
        .join(parent_df, column, "left_anti")
        .select(*child_df.columns)
    )


def check_length(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Return each row once per string over its length limit, with ``column_name``, ``width`` and ``max_width``."""
    length_structs = ", ".join(
        f"struct('{name}' AS column_name, {_trimmed_length_sql(name)} AS width, {max_length} AS max_width)"
        for name, max_length in max_lengths.items()
    )
    return (
        df.where(any_too_wide(max_lengths))
        .selectExpr("*", f"inline(array({length_structs}))")
        .where("width > max_width")
    )


def _trimmed_length_sql(column: str) -> str:
    return f"length(rtrim({column}))"


def _any(conditions: Sequence[str]) -> str:
    return f"({' OR '.join(conditions) or 'false'})"


def any_null(columns: Sequence[str]) -> str:
    """Return a SQL predicate that is true if any of the columns is null."""
    return _any([f"{name} IS NULL" for name in columns])


def any_too_wide(max_lengths: Mapping[str, int]) -> str:
    """Return a SQL predicate that is true if any string exceeds its limit in code points, ignoring trailing spaces."""
    return _any(
        [
            f"{_trimmed_length_sql(name)} > {max_length}"
            for name, max_length in max_lengths.items()
        ]
    )


def _any_invalid_number(df: DataFrame, table: Table) -> str:
    conditions = []
    for name, actual_type in df.dtypes:
        expected_type = table.columns.get(name)
        if expected_type and actual_type in ("float", "double"):
            conditions.append(f"isnan({name}) OR abs({name}) = double('inf')")
        if expected_type and actual_type != expected_type:
            conditions.append(
                f"{name} IS NOT NULL AND try_cast({name} AS {expected_type}) IS NULL"
            )
    return _any(conditions)


def validate_rows(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Add a ``reason`` column with the first row-level constraint that each row violates, or null if it is valid.

    Checks run in order: ``missing_value``, ``too_long``, ``bad_number`` (not finite, or not castable to the column's
    type), ``unknown_<parent>`` for each foreign key column in ``parents``, then the table's check constraints.
    """
    rejection_rules = {
        "missing_value": any_null([*table.key, *table.required]),
        "too_long": any_too_wide(table.widths),
        "bad_number": _any_invalid_number(df, table),
    }
    flagged_df = df
    for column, parent_df in (parents or {}).items():
        flagged_df = flag_key_exists(flagged_df, parent_df, column, f"_has_{column}")
        rejection_rules[f"unknown_{column.removesuffix('_id')}"] = (
            f"{column} IS NOT NULL AND NOT _has_{column}"
        )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in {**rejection_rules, **table.checks}.items()
    )
    return flagged_df.selectExpr(*df.columns, f"CASE {when_clauses} END AS reason")


def flag_duplicate_keys(
    validated_df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    existing_df: DataFrame | None,
) -> DataFrame:
    """Set ``reason`` to ``duplicate_key`` for valid rows whose key is in ``existing_df`` or an earlier valid row.

    ``order_by`` defines the row order and must be unique. A rejected row does not block later rows with its key.
    """
    candidates = validated_df.where("reason IS NULL").selectExpr(
        *keys, f"{order_by} AS _claim", "false AS _stored"
    )
    if existing_df is not None:
        existing_keys = attach(
            existing_df.select(*keys),
            candidates.select(*keys).distinct(),
            keys,
            "left_semi",
        )
        candidates = candidates.unionByName(
            existing_keys.selectExpr("*", "true AS _stored"), allowMissingColumns=True
        )
    # Join back only the duplicated keys, which are usually few.
    duplicate_keys = (
        candidates.groupBy(*keys)
        .agg(
            expr("count(*) AS _claims"),
            expr("IF(bool_or(_stored), NULL, min(_claim)) AS _owner"),
        )
        .where("_claims > 1")
    )
    is_duplicate = f"_claims IS NOT NULL AND (_owner = {order_by}) IS NOT TRUE"
    reason = expr(f"coalesce(reason, IF({is_duplicate}, 'duplicate_key', NULL))")
    return (
        attach(validated_df, duplicate_keys, keys)
        .withColumn("reason", reason)
        .select(*validated_df.columns)
    )


def get_valid_rows(validated_df: DataFrame, table: Table) -> DataFrame:
    """Return the rows with no rejection reason, conformed to the table's schema."""
    # Cast leniently: the optimizer may push down a later filter, and its cast, ahead of the one that drops rejected rows.
    return conform_to_schema(
        validated_df.where("reason IS NULL"), table.columns, lenient=True
    )


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows with a rejection reason, unchanged."""
    return validated_df.where("reason IS NOT NULL")


def append_validated(
    existing_df: DataFrame,
    new_df: DataFrame,
    table: Table,
    order_by: str,
    parents: Mapping[str, DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the table with the valid new rows appended, and the rejected rows with their reason.

    Each row is accepted or rejected as a whole. Without ``parents``, foreign key checks are skipped, as in a bulk
    load; primary key and not-null constraints are always enforced. Existing rows are not revalidated.
    """
    validated_df = flag_duplicate_keys(
        validate_rows(new_df, table, parents), table.key, order_by, existing_df
    )
    return existing_df.unionByName(
        get_valid_rows(validated_df, table)
    ), get_rejected_rows(validated_df)


def require_valid(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame] | None = None
) -> None:
    """Raise :class:`IntegrityError` on any primary key, not-null or foreign key violation."""
    constraints = Table(table.name, {}, table.key, table.required)
    violation_summary = (
        validate_rows(df, constraints, parents)
        .groupBy(*table.key)
        .agg(expr("count(*) AS row_count"), expr("count(reason) AS faulty_rows"))
        .where("row_count > 1 OR faulty_rows > 0")
        .agg(
            expr("count(*)"),
            expr(f"min(struct({', '.join(table.key)}, row_count, faulty_rows))"),
        )
    )
    count, example = violation_summary.first()
    if count:
        raise IntegrityError(
            f"{count} keys of {table.name} repeat or have faulty rows, such as {example.asDict()}"
        )
