"""Tests for audited DML statements and the audit log export. Names and logins are fictitious."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from ledgerfold.audit.trail import AuditSpec, apply_changes, audit_trail, merged_table
from ledgerfold.jobs.audit import export_log
from ledgerfold.jobs.statements import AuditedTable
from ledgerfold.operators.constraints import IntegrityError
from ledgerfold.sources.inputs import Inputs
from ledgerfold.sources.schemas import EMPLOYEES, Table
from tests.support import at, make_df, collect_tuples

EMPLOYEE_ROWS = [(1, "A", 10000, 500), (2, "B", 8000, 250)]


def is_employee(employee_id):
    return col("employee_id") == employee_id


def test_dml_statements_log_one_audit_row_per_affected_row(spark, store):
    table = AuditedTable(store, make_df(spark, EMPLOYEES, []))
    table.insert(make_df(spark, EMPLOYEES, EMPLOYEE_ROWS), "employee_id")
    for employee_id, bonus in [(1, 888), (1, 999), (2, 333)]:
        table.update(is_employee(employee_id), {"bonus": lit(bonus)})
    table.delete(is_employee(2))

    audit_rows = store.read("audit_log").orderBy("edited_time", "employee_id").collect()
    assert [tuple(row)[:-2] for row in audit_rows] == [
        (1, "insert", None, "A", None, 10000, None, 500),
        (2, "insert", None, "B", None, 8000, None, 250),
        (1, "update", "A", "A", 10000, 10000, 500, 888),
        (1, "update", "A", "A", 10000, 10000, 888, 999),
        (2, "update", "B", "B", 8000, 8000, 250, 333),
        (2, "delete", "B", None, 8000, None, 333, None),
    ]
    assert {row.edited_by for row in audit_rows} == {
        spark.sql("SELECT current_user()").first()[0]
    }
    assert collect_tuples(store.read("employees")) == [(1, "A", 10000, 999)]


def test_logs_only_updates_that_preserve_an_existing_key(spark, store):
    table = AuditedTable(store, make_df(spark, EMPLOYEES, EMPLOYEE_ROWS))
    table.update(is_employee(1), {"bonus": col("bonus")})
    table.update(is_employee(2), {"employee_id": lit(7)})
    table.update(is_employee(3), {"bonus": lit(1)})
    with pytest.raises(IntegrityError):
        table.update(is_employee(7), {"employee_id": lit(1)})
    assert collect_tuples(
        store.read("audit_log"), "employee_id", "old_bonus", "new_bonus"
    ) == [(1, 500, 500)]
    assert collect_tuples(store.read("employees"), "employee_id") == [(1,), (7,)]


def test_insert_quarantines_constraint_violations(spark, store):
    new_rows = [
        (1, "Taken", 1, 0),
        (None, "Keyless", 2, 0),
        (3, "n" * 21, 3, 0),
        (3, "First", 4, 0),
        (3, "Second", 5, 0),
    ]
    AuditedTable(store, make_df(spark, EMPLOYEES, EMPLOYEE_ROWS)).insert(
        make_df(spark, EMPLOYEES, new_rows), "salary"
    )
    assert collect_tuples(store.read("employees")) == [
        *EMPLOYEE_ROWS,
        (3, "First", 4, 0),
    ]
    expected_rejects = [
        (1, "duplicate_key"),
        (2, "missing_value"),
        (3, "too_long"),
        (5, "duplicate_key"),
    ]
    assert (
        collect_tuples(store.read("insert_rejects"), "salary", "reason")
        == expected_rejects
    )


def test_insert_accepts_column_subset_and_rejects_numeric_overflow(spark, store):
    input_df = spark.createDataFrame(
        [(1, 3, 2**31), (2, 4, 7)], "line int, employee_id int, salary bigint"
    )
    AuditedTable(store, make_df(spark, EMPLOYEES, [])).insert(input_df, "line")
    assert collect_tuples(store.read("employees")) == [(4, None, 7, None)]
    ((raw_record, reason),) = collect_tuples(
        store.read("insert_rejects"), "as_given", "reason"
    )
    assert (json.loads(raw_record)["salary"], reason) == (2**31, "bad_number")


def test_any_keyed_table_can_be_audited(spark):
    spec = AuditSpec(
        Table("prices", {"code": "string", "cents": "int"}, key=("code",)),
        {"cents": "price"},
    )
    snapshot_df = spark.createDataFrame([("tea", 100)], spec.table.ddl)
    changes = [
        ("update", "tea", 120),
        ("delete", "tea", None),
        ("update", "tea", 1),
        ("insert", "tea", 90),
        ("insert", "tea", 2),
    ]
    changes_df = spark.createDataFrame(
        [(n, *change, "clerk", at(0)) for n, change in enumerate(changes)],
        "change_id bigint, op string, code string, cents int, edited_by string, edited_time timestamp_ntz",
    )
    outcomes_df = apply_changes(snapshot_df, changes_df, spec)
    audit_rows = collect_tuples(
        audit_trail(outcomes_df, spec), "change_id", "old_price", "new_price"
    )
    assert audit_rows == [(0, 100, 120), (1, 120, None), (3, None, 90)]
    assert collect_tuples(
        merged_table(snapshot_df, outcomes_df, spec), "code", "cents", "last_change_id"
    ) == [("tea", 90, 3)]


def test_export_preserves_log_order_across_part_files(spark, store, awkward):
    export_log(Inputs(spark, awkward), store)
    (export_dir,) = store.current().paths("audit_export")
    part_files = sorted(Path(export_dir).glob("part-*"))
    line_numbers = [
        json.loads(line)["line_no"]
        for file in part_files
        for line in file.read_bytes().splitlines()
    ]
    assert len(part_files) > 1
    assert line_numbers == list(range(1, store.read("audit_export").count() + 1))
