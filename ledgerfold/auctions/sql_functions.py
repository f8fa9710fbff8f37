"""Auction lookups as Spark SQL functions. Spark rewrites each call into a join over the whole query."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerfold.operators.frames import conform_to_schema, summarize
from ledgerfold.sources.schemas import MONEY, PRICED_AUCTIONS
from ledgerfold.sources.store import Release


def _auction_lookup_sql(column: str) -> str:
    return f"(SELECT max({column}) FROM quoted_auctions WHERE auction_id = auction)"


_FUNCTIONS = {
    f"starting_bid(auction bigint) RETURNS {MONEY}": _auction_lookup_sql(
        "starting_bid"
    ),
    f"bid_limit(auction bigint) RETURNS {MONEY}": _auction_lookup_sql("leader_limit"),
    f"high_bid(auction bigint) RETURNS {MONEY}": _auction_lookup_sql("leader_limit"),
    f"effective_bid(auction bigint) RETURNS {MONEY}": _auction_lookup_sql("price"),
    "effective_bidder(auction bigint) RETURNS bigint": _auction_lookup_sql("leader_id"),
    f"is_valid_bid(amount {MONEY}, auction bigint) RETURNS boolean": f"(amount > {_auction_lookup_sql('price')}) IS TRUE",
    f"is_high_bid(amount {MONEY}, auction bigint) RETURNS boolean": f"(amount > {_auction_lookup_sql('leader_limit')}) IS TRUE",
}


def _amount_bucket_sql(amount: str) -> str:
    """Return SQL for an amount's log-scale bucket, about 0.4% wide. The money type spans under 18,000 buckets."""
    return f"floor(256 * signum({amount}) * log1p(abs(double({amount}))))"


# A range subquery would compare every amount with every tier. Instead, each bucket (``cell``) lists the tiers that
# overlap it, and amounts are equi-joined on the bucket.
_TIER_ARRAY_TYPE = f"array<struct<low: {MONEY}, high: {MONEY}, increment: {MONEY}>>"
_MATCHING_TIERS_SQL = (
    "filter(tiers, tier -> tier.low <= amount AND amount <= tier.high)"
)
_TIER_FUNCTIONS = {
    f"tiers_near(amount {MONEY}) RETURNS {_TIER_ARRAY_TYPE}": (
        f"(SELECT first(tiers) FROM quoted_tiers WHERE cell = {_amount_bucket_sql('amount')})"
    ),
    f"increment_among(amount {MONEY}, tiers {_TIER_ARRAY_TYPE}) RETURNS {MONEY}": (
        f"IF(size({_MATCHING_TIERS_SQL}) = 1, {_MATCHING_TIERS_SQL}[0].increment, NULL)"
    ),
    f"bid_increment(amount {MONEY}) RETURNS {MONEY}": "increment_among(amount, tiers_near(amount))",
}


def register_functions(auctions: DataFrame, tiers: DataFrame | None) -> None:
    """Register the lookups as temporary SQL functions over auctions priced under the procedure rules.

    Any number of tiers is supported. If ``tiers`` is None, ``bid_increment`` is not registered.
    """
    functions = dict(_FUNCTIONS)
    auctions.createOrReplaceTempView("quoted_auctions")
    if tiers is not None:
        buckets_sql = f"explode(sequence({_amount_bucket_sql('low_amount')}, {_amount_bucket_sql('high_amount')})) AS cell"
        bucketed_tiers = tiers.where("low_amount <= high_amount").selectExpr(
            "*", buckets_sql
        )
        tiers_by_bucket = summarize(
            bucketed_tiers,
            ["cell"],
            tiers="collect_list(struct(low_amount, high_amount, bid_increment))",
        )
        tiers_by_bucket.createOrReplaceTempView("quoted_tiers")
        functions |= _TIER_FUNCTIONS
    for signature, body in functions.items():
        auctions.sparkSession.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}"
        )


def query_release(release: Release, statement: str) -> DataFrame:
    """Run SQL against a release's tables, registering the lookups if it has auctions under the procedure rules."""
    release.create_views()
    if (
        release.has("auctions")
        and release.notes.get("rules", "procedure") == "procedure"
    ):
        auctions = conform_to_schema(
            release.read("auctions"), {**PRICED_AUCTIONS.columns, "leader_limit": MONEY}
        )
        register_functions(
            auctions, release.read("bid_tiers") if release.has("bid_tiers") else None
        )
    return release.spark.sql(statement)
