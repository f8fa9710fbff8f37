"""Helpers for building inputs and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from ledgerfold.plans.catalog import sql_steps
from ledgerfold.sources.schemas import INPUTS, TIMESTAMP, MONEY

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    MONEY: pa.decimal128(19, 4),
    TIMESTAMP: pa.timestamp("us"),
}


def at(seconds):
    return datetime(2025, 3, 1) + timedelta(seconds=seconds)


def amount(text):
    return None if text is None else Decimal(text)


def make_arrow_table(table, rows):
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row, strict=True)) for row in rows], schema
    )


def make_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_inputs(input_dir, **rows_by_table):
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    Path(input_dir).mkdir(parents=True, exist_ok=True)
    for table in INPUTS:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table.name, [])),
            f"{input_dir}/{table.name}.parquet",
        )
    return str(input_dir)


def read_rows(input_dir, name):
    return pq.read_table(f"{input_dir}/{name}.parquet").to_pylist()


def collect_tuples(df, *columns, by=None):
    """Collect rows as tuples, sorted by the `by` column if given, otherwise by all selected columns."""
    sorted_df = df.orderBy(*([by] if by else columns or df.columns))
    return [tuple(row) for row in sorted_df.select(*(columns or df.columns)).collect()]


def read_store_tables(store):
    """Read every table in the store's latest release as an Arrow table."""
    release = store.current()
    return {name: release.read(name).toArrow() for name in release.tables}


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SqlResults:
    """Results of the library's DuckDB queries for one input directory. Shared steps run once."""

    def __init__(self, input_dir):
        self.database = duckdb.connect()
        for table in INPUTS:
            self.database.sql(
                f"CREATE VIEW {table.name} AS FROM '{input_dir}/{table.name}.parquet'"
            )

    def __getitem__(self, name):
        for step, query in sql_steps(name).items():
            self.database.sql(f"CREATE TABLE IF NOT EXISTS {step} AS\n{query}")
        return self.database.sql(f"FROM {name}").to_arrow_table()


def _sorted_rows(table):
    def sort_key(row):
        non_float_values = [
            repr(value)
            for value, field in zip(row, table.schema)
            if field.type != pa.float64()
        ]
        return non_float_values, [repr(value) for value in row]

    return sorted(zip(*table.to_pydict().values()), key=sort_key)


def _values_equal(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, allowing for rounding in sums of doubles."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows
