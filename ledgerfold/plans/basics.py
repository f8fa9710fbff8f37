"""Basic select, join, window and expression queries on the input tables, one operation per query."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ledgerfold.auctions.lookups import with_increment
from ledgerfold.auctions.resolve import BY_TIME, RECORDED, VALID
from ledgerfold.contacts.intake import PERSON_KEY, convert_requests
from ledgerfold.functions import stamps
from ledgerfold.functions.money import cast_to_money, money_text
from ledgerfold.jobs.bidding import resolve_inputs
from ledgerfold.operators import windows
from ledgerfold.operators.bands import band_join
from ledgerfold.operators.constraints import get_valid_rows, validate_rows
from ledgerfold.operators.frames import summarize, union_all
from ledgerfold.operators.joins import attach, lookup
from ledgerfold.operators.timeline import Timeline
from ledgerfold.plans.staff import YEAR_END_AUDIT_CONTEXT
from ledgerfold.sources.inputs import Inputs
from ledgerfold.sources.schemas import FEEDS, FILLUP_LOG, Table
from ledgerfold.sources.scratch import materialize


def _with_earlier_limit(
    spark: SparkSession, folder: str, look: Callable[..., DataFrame], name: str
) -> DataFrame:
    """Deduplicate bids and add an earlier limit per auction via window function ``look``; null if auction_id is null."""
    bids = Inputs(spark, folder).bids.select(
        "bid_id", "auction_id", "bid_time", "bid_limit"
    )
    keyed_bids = bids.where("auction_id IS NOT NULL")
    enriched_bids = look(
        keyed_bids.distinct(),
        Timeline.of(keyed_bids, ["auction_id"], BY_TIME),
        "bid_limit",
        name,
    )
    return enriched_bids.unionByName(
        bids.where("auction_id IS NULL").distinct(), allowMissingColumns=True
    )


def project(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each employee's total annual pay; null if salary or bonus is null."""
    return Inputs(spark, folder).employees.selectExpr(
        "employee_id", "'year' AS period", "bigint(salary) + bonus AS total_pay"
    )


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the updates that set a bonus to zero."""
    return Inputs(spark, folder).changes.where("op = 'update' AND bonus = 0")


def filter_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Return bids with a limit between 100.00 and 249.99, inclusive."""
    return Inputs(spark, folder).bids.where("bid_limit BETWEEN 100.00 AND 249.99")


def filter_is_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return contacts with a null birth date, which the intake duplicate check can never match."""
    return Inputs(spark, folder).contacts.where("date_of_birth IS NULL")


def conditional(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each fill-up entry as fueled or empty. Null or NaN gallons count as empty."""
    return Inputs(spark, folder).fillups.selectExpr(
        "entry_id", "IF(nanvl(gallons, NULL) > 0, 'fueled', 'empty') AS kind"
    )


def join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join bids to their auction listings."""
    inputs = Inputs(spark, folder)
    return inputs.bids.join(inputs.auctions, "auction_id").select(
        "bid_id", "auction_id", "bid_limit", "title", "starting_bid"
    )


def join_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the car's stored MPG for each fill-up entry; null if no car matches."""
    inputs = Inputs(spark, folder)
    return lookup(
        inputs.fillups.select("entry_id", "car_id"), inputs.cars, ["car_id"], ["mpg"]
    )


def join_range(spark: SparkSession, folder: str) -> DataFrame:
    """Range join each bid to the tier that contains its limit."""
    inputs = Inputs(spark, folder)
    return band_join(
        inputs.bids.select("bid_id", "bid_limit"),
        inputs.tiers,
        "bid_limit",
        "low_amount",
        "high_amount",
    )


def join_anti(spark: SparkSession, folder: str) -> DataFrame:
    """Return requests that match no existing contact on name and birth date."""
    inputs = Inputs(spark, folder)
    requests = convert_requests(inputs.requests).select("request_id", *PERSON_KEY)
    return attach(
        requests,
        inputs.contacts.select(*PERSON_KEY).distinct(),
        PERSON_KEY,
        "left_anti",
    )


def join_semi(spark: SparkSession, folder: str) -> DataFrame:
    """Return calls that reference an existing auction."""
    inputs = Inputs(spark, folder)
    calls = inputs.calls
    return calls.join(inputs.auctions, "auction_id", "left_semi").select(*calls.columns)


def agg_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each feed."""
    inputs = Inputs(spark, folder)
    return union_all(
        summarize(inputs.read(feed), [], feed=f"'{feed.name}'", row_count="count(*)")
        for feed in FEEDS
    )


def agg_group_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct bid limits per auction."""
    return Inputs(spark, folder).bids.select("auction_id", "bid_limit").distinct()


def window_previous(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct bid with the limit of the previous bid in its auction."""
    return _with_earlier_limit(spark, folder, windows.previous_value, "previous_limit")


def window_first(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct bid with the limit of its auction's first bid; null for the first bid itself."""
    return _with_earlier_limit(spark, folder, windows.first_prior, "first_limit")


def window_last_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Return each recorded bid with the limit of the latest preceding valid bid in its auction."""
    recorded = resolve_inputs(Inputs(spark, folder)).where(RECORDED)
    bids = materialize(
        recorded.select("bid_id", "auction_id", "bid_time", "bid_limit", "outcome")
    )
    return windows.last_matching(
        bids,
        Timeline.of(bids, ["auction_id"], BY_TIME),
        "bid_limit",
        expr(VALID),
        "last_valid_limit",
    )


def sort(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate employee changes and sort them by edit time."""
    return Inputs(spark, folder).changes.distinct().orderBy("edited_time", "change_id")


def top_one(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest bid for each bidder."""
    return windows.top_one(
        Inputs(spark, folder).bids.where("bidder_id IS NOT NULL"),
        ["bidder_id"],
        BY_TIME,
        last=True,
    )


def money_add(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the price at which each bid would be outbid: its limit plus that limit's increment."""
    inputs = Inputs(spark, folder)
    bids = with_increment(
        inputs.bids.select("bid_id", "bid_limit"), inputs.tiers, "bid_limit"
    )
    return bids.withColumn(
        "overtaken_at", cast_to_money(col("bid_limit") + col("increment"))
    )


def float_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each entry's price per gallon and the odometer reading at its trip's midpoint."""
    metric_exprs = (
        "try_divide(total_cost, gallons) AS paid_per_gallon",
        "past_miles + current_miles / 2 AS halfway_miles",
    )
    return Inputs(spark, folder).fillups.selectExpr("entry_id", *metric_exprs)


def coerce_types(spark: SparkSession, folder: str) -> DataFrame:
    """Cast fill-up entries to the log's column types, dropping rows whose values do not fit."""
    types_only = Table(FILLUP_LOG.name, FILLUP_LOG.columns)
    return get_valid_rows(
        validate_rows(Inputs(spark, folder).fillups, types_only), types_only
    )


def money_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Format each bid's limit for display to bidders."""
    return Inputs(spark, folder).bids.select(
        "bid_id", money_text(col("bid_limit")).alias("limit_text")
    )


def string_concat(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate each bidder's name and phone number; null if either is null."""
    return Inputs(spark, folder).bidders.selectExpr(
        "bidder_id", "concat(bidder_name, ': ', phone) AS phone_line"
    )


def stamp_time(spark: SparkSession, folder: str) -> DataFrame:
    """Add the year-end run's timestamp to the employee table."""
    return stamps.with_timestamp(
        Inputs(spark, folder).employees, "edited_time", YEAR_END_AUDIT_CONTEXT["at"]
    )


def stamp_user(spark: SparkSession, folder: str) -> DataFrame:
    """Add the year-end run's login to the employee table."""
    return stamps.with_user(
        Inputs(spark, folder).employees, "edited_by", YEAR_END_AUDIT_CONTEXT["user"]
    )
