"""Tests for type conversions, DML operations on snapshots, and integrity constraints."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col

from ledgerfold.functions.moments import parse_date
from ledgerfold.functions.money import money_text, parse_money
from ledgerfold.functions.stamps import with_timestamp, with_user
from ledgerfold.functions.text import caseless
from ledgerfold.operators import constraints, tables
from ledgerfold.operators.frames import conform_to_schema
from ledgerfold.operators.ids import assign_ids
from ledgerfold.sources.schemas import Table
from tests.support import amount, collect_tuples

OWNERS = Table("owners", {"owner_id": "bigint"})
PETS = Table(
    "pets",
    {"pet_id": "bigint", "name": "string", "owner_id": "bigint"},
    key=("pet_id",),
    required=("name",),
    widths={"name": 3},
    foreign_keys={"owner_id": OWNERS},
)


def apply_to_strings(spark, column_func, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(collect_tuples(df.withColumn("result", column_func(col("text")))))


@pytest.fixture
def pairs(spark):
    return spark.createDataFrame(
        [(1, 10, 20), (2, None, 5), (3, -1, 0)], "id int, a int, b int"
    )


@pytest.fixture
def parents(spark):
    return {"owner_id": spark.range(3).toDF("owner_id")}


def test_parse_money(spark):
    valid_cases = {
        " 12.5 ": "12.5",
        "-0.00005": "-0.0001",
        "1.000049999": "1",
        "007": "7",
        "99999999999999.99995": "1e14",
    }
    invalid_inputs = [
        "",
        "12.",
        ".5",
        "+3",
        "1e3",
        "12\n",
        "\t7",
        "١٢",
        "1,000",
        "123456789012345",
    ]
    expected = {
        text: amount(value) for text, value in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    assert apply_to_strings(spark, parse_money, expected) == expected


def test_money_text_rounds_to_two_decimals(spark):
    expected = {
        "0.005": "0.01",
        "-0.004": "0.00",
        "-1.005": "-1.01",
        "999999999999999.9999": "1000000000000000.00",
    }
    assert (
        apply_to_strings(
            spark, lambda text: money_text(text.cast("decimal(19,4)")), expected
        )
        == expected
    )


def test_parse_date(spark):
    invalid_inputs = [
        "0000-01-01",
        "2023-02-29",
        "1990-1-1",
        " 1990-01-01",
        "1990-01-01\n",
        "1990-01-01T00:00",
        "1990",
    ]
    expected = {
        text: date.fromisoformat(text)
        for text in ("0001-01-01", "1582-10-10", "2024-02-29")
    }
    assert apply_to_strings(
        spark, parse_date, [*expected, *invalid_inputs]
    ) == expected | dict.fromkeys(invalid_inputs)


def test_caseless_applies_full_unicode_lowercasing(spark):
    texts = ["ANN  ", " Ann", "İSTANBUL", "ΟΔΟΣ", "STRAẞE", "ЯНА\t"]
    assert apply_to_strings(spark, caseless, texts) == {
        text: text.rstrip(" ").lower() for text in texts
    }


def test_audit_columns_default_to_current_user_and_time(spark):
    row = with_user(with_timestamp(spark.range(1), "time"), "login").first()
    assert row.login == spark.sparkContext.sparkUser()
    assert (
        abs(
            (
                datetime.now(timezone.utc) - row.time.replace(tzinfo=timezone.utc)
            ).total_seconds()
        )
        < 600
    )


def test_conform_to_schema_truncates_fractions_and_fills_missing_columns(spark):
    raw_df = spark.createDataFrame(
        [(290.9, -0.9, 2, "2001-06-09")],
        "miles double, low double, flag int, day string",
    )
    schema = {
        "miles": "int",
        "low": "int",
        "flag": "boolean",
        "day": "date",
        "note": "string",
    }
    assert collect_tuples(conform_to_schema(raw_df, schema)) == [
        (290, 0, True, date(2001, 6, 9), None)
    ]


def test_inserts_by_position_and_by_name(pairs):
    result_df = tables.insert_values(
        tables.insert_values(pairs, [(4, 1.9, 2)]), [(7, 5), (8, 6)], ["b", "id"]
    )
    assert collect_tuples(result_df)[3:] == [(4, 1, 2), (5, None, 7), (6, None, 8)]
    with pytest.raises(ValueError, match="one value for each"):
        tables.insert_values(pairs, [(1, 2)])
    with pytest.raises(ValueError, match="no columns"):
        tables.insert_select(pairs, pairs.withColumnRenamed("a", "c"))


def test_update_where_evaluates_assignments_on_original_values(pairs):
    swapped_df = tables.update_where(
        pairs, col("a") > 0, {"a": col("b"), "b": col("a")}
    )
    assert collect_tuples(swapped_df) == [(1, 20, 10), (2, None, 5), (3, -1, 0)]


def test_update_by_key_writes_nulls_and_ignores_unmatched_keys(spark, pairs):
    updates_df = spark.createDataFrame([(1, None), (9, 9)], "id int, a int")
    assert collect_tuples(tables.update_by_key(pairs, updates_df, ["id"])) == [
        (1, None, 20),
        (2, None, 5),
        (3, -1, 0),
    ]


def test_delete_where_keeps_rows_when_condition_is_null(pairs):
    assert collect_tuples(tables.delete_where(pairs, col("a") > 0), "id") == [
        (2,),
        (3,),
    ]


def test_append_validated_splits_valid_and_rejected_rows(spark, parents):
    existing_df = spark.createDataFrame([(1, "Rex", 99)], PETS.ddl)
    incoming_rows = [
        (1, "Tom", 0),
        (2, None, 0),
        (2, "Toby", 0),
        (2, "Tim", 9),
        (2, "Tim  ", None),
        (2, "Bo", 1),
        (None, "Bo", 1),
    ]
    incoming_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(incoming_rows)], f"line int, {PETS.ddl}"
    )

    result_df, rejected_df = constraints.append_validated(
        existing_df, incoming_df, PETS, "line", parents
    )
    assert collect_tuples(result_df) == [(1, "Rex", 99), (2, "Tim  ", None)]
    expected_reasons = [
        "duplicate_key",
        "missing_value",
        "too_long",
        "unknown_owner",
        "duplicate_key",
        "missing_value",
    ]
    assert [
        reason for _, reason in collect_tuples(rejected_df, "line", "reason")
    ] == expected_reasons

    no_fk_check_df, _ = constraints.append_validated(
        existing_df, incoming_df, PETS, "line"
    )
    orphans_df = constraints.check_foreign_key(
        no_fk_check_df, parents["owner_id"], "owner_id"
    )
    assert collect_tuples(orphans_df) == [(1, "Rex", 99), (2, "Tim", 9)]


def test_restarted_sequence_violates_primary_key(pairs):
    numbered_df = assign_ids(pairs, ["id"], "number").union(
        assign_ids(pairs.where("id = 3"), ["id"], "number")
    )
    assert collect_tuples(constraints.check_primary_key(numbered_df, ["number"])) == [
        (1, "duplicate", 2, 2)
    ]


@pytest.mark.parametrize(
    "fault", [(1, "Rex", 0), (None, "Bo", 0), (2, None, 0), (2, "Bo", 9)]
)
def test_require_valid_raises_on_constraint_violation(spark, parents, fault):
    valid_rows = [(1, "Rex", 0), (5, "Tom", None)]
    constraints.require_valid(
        spark.createDataFrame(valid_rows, PETS.ddl), PETS, parents
    )
    with pytest.raises(constraints.IntegrityError):
        constraints.require_valid(
            spark.createDataFrame([*valid_rows, fault], PETS.ddl), PETS, parents
        )
