"""Queries that validate the input tables against their declared constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.auctions.lookups import find_tier_coverage_issues
from ledgerfold.jobs.reconcile import run_all
from ledgerfold.operators import constraints
from ledgerfold.operators.frames import summarize, union_all
from ledgerfold.plans.runs import run_job
from ledgerfold.sources import schemas
from ledgerfold.sources.inputs import Inputs
from ledgerfold.sources.schemas import FEEDS, INPUTS, TIMESTAMP, Table


def _format_violations(table: Table, violations: DataFrame, *columns: str) -> DataFrame:
    return violations.selectExpr(
        f"'{table.name}' AS table_name", f"{table.id} AS row_id", *columns
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find null values in the feeds' required columns."""
    inputs = Inputs(spark, folder)
    violations = (
        _format_violations(
            feed,
            constraints.check_not_null(inputs.read(feed), feed.required),
            "column_name",
        )
        for feed in FEEDS
    )
    return summarize(
        union_all(violations),
        ["table_name", "row_id", "column_name"],
        copies="count(*)",
    )


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate and null keys that would violate the primary key of the bid, fill-up or audit log."""

    def find_key_violations(
        feed: Table, id_column: str, time_column: str | None = None
    ) -> DataFrame:
        key_columns = [id_column, time_column] if time_column else [id_column]
        return constraints.check_primary_key(
            Inputs(spark, folder).read(feed), key_columns
        ).selectExpr(
            f"'{feed.name}' AS table_name",
            f"{id_column} AS key_id",
            f"CAST({time_column or 'NULL'} AS {TIMESTAMP}) AS key_time",
            "problem",
            "row_count",
            "distinct_rows",
        )

    change_violations = find_key_violations(
        schemas.EMPLOYEE_CHANGES, "employee_id", "edited_time"
    )
    return union_all(
        [
            find_key_violations(schemas.BIDS, "bid_id"),
            find_key_violations(schemas.FILLUPS, "fillup_id"),
            change_violations,
        ]
    )


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find feed rows that reference a nonexistent auction, bidder, car or fuel grade."""
    inputs = Inputs(spark, folder)
    violations = (
        _format_violations(
            feed,
            constraints.check_foreign_key(inputs.read(feed), parent, column),
            f"'{column}' AS column_name",
            f"{column} AS missing_id",
        )
        for feed in FEEDS
        for column, parent in inputs.parents(feed).items()
    )
    return union_all(violations).distinct()


def check_length(spark: SparkSession, folder: str) -> DataFrame:
    """Find strings that exceed their column's declared maximum length."""
    inputs = Inputs(spark, folder)
    violations = (
        _format_violations(
            table,
            constraints.check_length(inputs.read(table), table.widths),
            "column_name",
            "width",
            "max_width",
        )
        for table in INPUTS
        if table.widths
    )
    return union_all(violations).distinct()


def check_tier_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Find bid and auction amounts that do not match exactly one increment tier."""
    inputs = Inputs(spark, folder)
    return find_tier_coverage_issues(inputs.bids, inputs.auctions, inputs.tiers)


def feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Run all four loads and reconcile every input row as applied, rejected or duplicate."""
    return run_job(run_all, spark, folder).read("run_report")
