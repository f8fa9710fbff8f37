"""Read input tables with their declared schemas, from one ``<table>.parquet`` file or folder per table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.sources import schemas
from ledgerfold.sources.schemas import Table


def _table_property(table: Table) -> property:
    return property(
        lambda inputs: inputs.read(table), doc=f"The ``{table.name}`` table."
    )


@dataclass(frozen=True)
class Inputs:
    """Reader for the tables in an input folder.

    Spark reads missing columns as null. With ``strict``, they raise ``ValueError`` instead, at the cost of
    opening one file per table to check its schema. Entries in ``substitutes`` override the tables in the folder.
    """

    spark: SparkSession
    folder: str
    strict: bool = False
    substitutes: Mapping[str, DataFrame] = field(default_factory=dict, compare=False)
    _checked: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    tiers = _table_property(schemas.BID_TIERS)
    auctions = _table_property(schemas.AUCTIONS)
    bidders = _table_property(schemas.BIDDERS)
    bids = _table_property(schemas.BIDS)
    calls = _table_property(schemas.BID_CALLS)
    cars = _table_property(schemas.CARS)
    grades = _table_property(schemas.FUEL_GRADES)
    fillups = _table_property(schemas.FILLUPS)
    employees = _table_property(schemas.EMPLOYEES)
    changes = _table_property(schemas.EMPLOYEE_CHANGES)
    contacts = _table_property(schemas.CONTACTS)
    requests = _table_property(schemas.CONTACT_REQUESTS)

    def path(self, table: Table) -> str:
        """Return the path of a table's Parquet file or folder."""
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema."""
        if table.name in self.substitutes:
            return self.substitutes[table.name].select(*table.columns)
        path = self.path(table)
        if self.strict and table.name not in self._checked:
            missing_columns = sorted(
                set(table.columns) - set(self.spark.read.parquet(path).columns)
            )
            if missing_columns:
                raise ValueError(f"{path} lacks the columns {missing_columns}")
            self._checked.add(table.name)
        return self.spark.read.schema(table.ddl).parquet(path)

    def parents(self, table: Table) -> dict[str, DataFrame]:
        """Map each foreign key column to its parent table's IDs, aliased to the foreign key's name."""
        return {
            column: self.read(parent).select(parent.id).toDF(column)
            for column, parent in table.foreign_keys.items()
        }
