"""Table maintenance queries: create, reload, insert, update, delete and ID assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, substring

from ledgerfold.operators import constraints, ids, tables
from ledgerfold.operators.frames import empty
from ledgerfold.operators.windows import top_one
from ledgerfold.plans.staff import with_open_positions
from ledgerfold.sources.inputs import Inputs
from ledgerfold.sources.schemas import CARS, FILLUP_LOG, PRICED_AUCTIONS
from ledgerfold.sources.scratch import materialize
from ledgerfold.sources.store import Store


def table_create(spark: SparkSession, folder: str) -> DataFrame:
    """Create the auction table with its declared schema, leaving prices and leaders null."""
    with Store.temporary(spark).publish() as draft:
        return tables.create_table(
            draft, PRICED_AUCTIONS, Inputs(spark, folder).auctions
        )


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rows and columns of the bid feed."""
    return Inputs(spark, folder).bids


def table_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Create the car table, then truncate and reload it with only the rows that pass validation."""
    store = Store.temporary(spark)
    with store.publish() as draft:
        cars = tables.create_table(draft, CARS, Inputs(spark, folder).cars)
    with store.publish() as draft:
        return tables.reload_table(
            draft,
            CARS.name,
            constraints.get_valid_rows(constraints.validate_rows(cars, CARS), CARS),
        )


def insert_values(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the two year-end open positions into the employee table, one by column order and one by column name."""
    inputs = Inputs(spark, folder)
    return with_open_positions(inputs.employees, inputs)


def insert_select(spark: SparkSession, folder: str) -> DataFrame:
    """Insert a placeholder row for each bidder ID that appears in the bid feed but not in the bidder table."""
    inputs = Inputs(spark, folder)
    missing_bidders = constraints.check_foreign_key(
        inputs.bids.select("bidder_id"), inputs.bidders, "bidder_id"
    ).distinct()
    return tables.insert_select(inputs.bidders, missing_bidders)


def update_where(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate multi-character bidder ratings to their first character."""
    return tables.update_where(
        Inputs(spark, folder).bidders,
        length("rating") > 1,
        {"rating": substring("rating", 1, 1)},
    )


def update_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Update each car's odometer from its latest fill-up entry, even if that reading is null."""
    inputs = Inputs(spark, folder)
    readings = inputs.fillups.selectExpr(
        "car_id", "entry_id", "past_miles + current_miles AS miles"
    )
    return tables.update_by_key(
        inputs.cars,
        top_one(readings, ["car_id"], ["entry_id"], last=True).drop("entry_id"),
        ["car_id"],
    )


def delete_where(spark: SparkSession, folder: str) -> DataFrame:
    """Delete bids with a limit of zero or less. Bids with a null limit are retained."""
    return tables.delete_where(Inputs(spark, folder).bids, col("bid_limit") <= 0)


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate bids and assign sequential IDs in bid time order, starting at 1."""
    bids = materialize(
        Inputs(spark, folder).bids.select("bid_id", "bid_time").distinct()
    )
    return ids.assign_ids(bids, ["bid_time", "bid_id"], "bid_no")


def append_validated(spark: SparkSession, folder: str) -> DataFrame:
    """Append the entries that satisfy all constraints to an empty fill-up log."""
    inputs = Inputs(spark, folder)
    fillup_log = empty(spark, FILLUP_LOG.columns)
    return constraints.append_validated(
        fillup_log, inputs.fillups, FILLUP_LOG, "entry_id", inputs.parents(FILLUP_LOG)
    )[0]


def append_unchecked(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk load an empty fill-up log, skipping the foreign key checks on cars and grades."""
    fillup_log = empty(spark, FILLUP_LOG.columns)
    return constraints.append_validated(
        fillup_log, Inputs(spark, folder).fillups, FILLUP_LOG, "entry_id"
    )[0]
