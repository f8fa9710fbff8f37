"""Resolve bids in order, and derive history, state, rejected bids and bidder messages from the result."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, format_string, lit, when

from ledgerfold.auctions.rules import (
    MISMATCH_SUFFIX,
    RULE_SETS,
    COMPARISON_MACHINE,
    RuleSet,
)
from ledgerfold.auctions.tiers import tier_bands
from ledgerfold.functions.money import money_text
from ledgerfold.operators.bands import Bands
from ledgerfold.operators.constraints import any_null
from ledgerfold.operators.fold import final_states, fold
from ledgerfold.operators.frames import conform_to_schema
from ledgerfold.operators.ids import assign_ids
from ledgerfold.operators.joins import flag_key_exists
from ledgerfold.operators.timeline import Timeline
from ledgerfold.session import run_in_parallel
from ledgerfold.sources.schemas import BID_HISTORY, BIDS, MONEY

BY_TIME = ("bid_time", "bid_id")
BY_ARRIVAL = ("bid_id",)

# SQL predicates on resolved bids.
TOOK_LEAD = "outcome IN ('open', 'takeover')"
VALID = "outcome IN ('open', 'takeover', 'near_tie', 'raise')"
RECORDED = "outcome IN ('open', 'takeover', 'near_tie', 'raise', 'invalid')"
LEAD_CHANGE = "outcome = 'takeover' AND bidder_id != prev_leader_id"

_VISIBLE_PRICE = "IF(leader_id IS NULL, NULL, price) AS price"


def resolve_bids(
    bids: DataFrame,
    auctions: DataFrame,
    tiers: DataFrame,
    bidders: DataFrame | None = None,
    state: DataFrame | None = None,
    rules: str = "procedure",
    order: Sequence[str] = BY_TIME,
    size: int | None = None,
) -> DataFrame:
    """Compute each distinct bid's ``outcome`` and the auction state before and after it.

    A recorded bid is ``open``, ``takeover``, ``near_tie``, ``raise`` or ``invalid``. A rejected bid leaves the state
    unchanged and is ``missing_value``, ``unknown_auction``, ``unknown_bidder`` (only if ``bidders`` is given) or
    ``rolled_back`` (the new price would be null or overflow). The output has the input columns followed by
    ``outcome``, ``increment``, ``prev_leader_id``, ``prev_limit``, ``prev_price`` and the rule set's state.

    Auctions start unopened or resume from their row in ``state``, such as the :func:`get_final_states` output of an
    earlier run. ``size`` is the row count of ``bids``, if already known.
    """
    rule_set = RULE_SETS[rules]
    events, initial_states, timeline = _prepare_fold_inputs(
        bids, auctions, tiers, bidders, state, rule_set, order, size
    )
    folded = fold(
        events,
        initial_states,
        timeline,
        rule_set.machine,
        before={
            "prev_leader_id": "leader_id",
            "prev_limit": rule_set.prev_limit,
            "prev_price": "price",
            "pending_increment": "pending_increment",
        },
        after={column: column for column in rule_set.state_columns},
    )
    outcome = f"""
        CASE WHEN {any_null(BIDS.required)} THEN 'missing_value'
             WHEN outcome IS NULL THEN 'unknown_auction'
             WHEN outcome = 'excluded' THEN 'unknown_bidder'
             ELSE outcome END AS outcome"""
    return folded.selectExpr(
        *bids.columns,
        outcome,
        f"IF({RECORDED}, {rule_set.increment}, NULL) AS increment",
        "prev_leader_id",
        "prev_limit",
        "IF(prev_leader_id IS NULL, NULL, prev_price) AS prev_price",
        "leader_id",
        *rule_set.limits,
        _VISIBLE_PRICE,
    )


def price_auctions(
    bids: DataFrame,
    auctions: DataFrame,
    tiers: DataFrame,
    bidders: DataFrame | None = None,
    rules: str = "procedure",
) -> DataFrame:
    """Return each auction's id and final state. This is cheaper than computing a result for every bid."""
    rule_set = RULE_SETS[rules]
    events, initial_states, timeline = _prepare_fold_inputs(
        bids, auctions, tiers, bidders, None, rule_set, BY_TIME
    )
    states = final_states(events, initial_states, timeline, rule_set.machine)
    return states.selectExpr(
        "auction_id", _VISIBLE_PRICE, "leader_id", *rule_set.limits
    )


def resolve_with_both_rule_sets(
    bids: DataFrame, auctions: DataFrame, tiers: DataFrame, bidders: DataFrame
) -> DataFrame:
    """Resolve bids in event-time order under both rule sets in a single fold.

    Each bid gets the resulting ``<rules>_leader_id`` and ``<rules>_price``, plus a ``differs`` flag that is true if
    the rule sets disagree on the leader, price or outcome.
    """
    rule_sets = RULE_SETS["procedure"], RULE_SETS["trigger"]
    events, initial_states, timeline = _prepare_fold_inputs(
        bids, auctions, tiers, bidders, None, rule_sets[0], BY_TIME
    )
    # An unopened auction has null limits under both rule sets.
    initial_states = conform_to_schema(
        initial_states,
        {**dict(initial_states.dtypes), **dict.fromkeys(rule_sets[1].limits, MONEY)},
    )
    initial_states = initial_states.select(
        "auction_id",
        *(field for rule_set in rule_sets for field in rule_set.machine.state),
    )
    output_columns = {
        name: name
        for name in COMPARISON_MACHINE.state
        if name.endswith(("leader_id", "price"))
    }
    folded = fold(
        events,
        initial_states.toDF("auction_id", *COMPARISON_MACHINE.state),
        timeline,
        COMPARISON_MACHINE,
        {},
        output_columns,
    )
    return folded.selectExpr(
        *bids.columns,
        *output_columns,
        f"endswith(outcome, '{MISMATCH_SUFFIX}') AS differs",
    )


def _prepare_fold_inputs(
    bids: DataFrame,
    auctions: DataFrame,
    tiers: DataFrame,
    bidders: DataFrame | None,
    state: DataFrame | None,
    rule_set: RuleSet,
    order: Sequence[str],
    size: int | None = None,
) -> tuple[DataFrame, DataFrame, Timeline]:
    """Build the events, initial states and timeline for a fold over the bids."""
    build_timeline = partial(Timeline.of, bids, ["auction_id"], order, size)
    bands, timeline = run_in_parallel(
        bids.sparkSession, partial(tier_bands, tiers), build_timeline
    )
    events = _enrich_bids(timeline.thinned(bids), bidders, bands)
    return events, _build_initial_states(auctions, state, rule_set, bands), timeline


def _enrich_bids(bids: DataFrame, bidders: DataFrame | None, bands: Bands) -> DataFrame:
    """Add the ``entrant`` and ``own_increment`` columns that the bidding rules require."""
    bids = conform_to_schema(bids, {**dict(bids.dtypes), "bid_limit": MONEY})
    if bidders is None:
        flagged = bids.selectExpr("*", "true AS _known")
    else:
        flagged = flag_key_exists(bids, bidders, "bidder_id", "_known")
    events = flagged.selectExpr(
        *bids.columns,
        "IF(_known AND bid_limit IS NOT NULL, bidder_id, NULL) AS entrant",
    )
    return bands.attach(events, "bid_limit", {"own_increment": "bid_increment"})


def _build_initial_states(
    auctions: DataFrame, state: DataFrame | None, rule_set: RuleSet, bands: Bands
) -> DataFrame:
    base_states = auctions.select("auction_id", "starting_bid")
    if state is not None:
        base_states = base_states.join(
            state.select("auction_id", *rule_set.state_columns), "auction_id", "left"
        )
    amount_types = dict.fromkeys(("starting_bid", "price", *rule_set.limits), MONEY)
    states = conform_to_schema(
        base_states, {"auction_id": "bigint", "leader_id": "bigint", **amount_types}
    ).selectExpr(
        "auction_id",
        "leader_id",
        "coalesce(price, starting_bid) AS price",
        f"coalesce({rule_set.limits[0]}, starting_bid) AS deciding_amount",
        *rule_set.limits,
    )
    return bands.attach(
        states, "deciding_amount", {"pending_increment": "bid_increment"}
    )


def get_final_states(
    resolved: DataFrame, rules: str = "procedure", order: Sequence[str] = BY_TIME
) -> DataFrame:
    """Aggregate recorded bids into the final state, ``bid_count`` and ``last_bid_id`` of each auction that has any."""
    final_state = f"max_by(struct({', '.join(RULE_SETS[rules].state_columns)}), struct({', '.join(order)})) AS final"
    totals = resolved.where(RECORDED).groupBy("auction_id")
    totals = totals.agg(
        expr(final_state),
        expr("count(*) AS bid_count"),
        expr("max(bid_id) AS last_bid_id"),
    )
    return totals.select("auction_id", "final.*", "bid_count", "last_bid_id")


def auction_state(
    auctions: DataFrame,
    resolved: DataFrame,
    rules: str = "procedure",
    order: Sequence[str] = BY_TIME,
) -> DataFrame:
    """Return every auction with its final state. Price and leader are null for unopened auctions."""
    return auctions.join(
        get_final_states(resolved, rules, order), "auction_id", "left"
    ).fillna({"bid_count": 0})


def bid_history(
    resolved: DataFrame, first_id: int = 1, order: Sequence[str] = BY_TIME
) -> DataFrame:
    """Return one row per recorded bid, with consecutive ids across auctions. ``resolved`` should be materialized."""
    recorded = resolved.where(RECORDED).selectExpr(
        "*", "IF(outcome = 'invalid', 'Invalid', 'Valid') AS comment"
    )
    return assign_ids(recorded, order, "history_id", first_id).select(
        *BID_HISTORY.columns
    )


def bid_rejects(resolved: DataFrame) -> DataFrame:
    """Return rejected bids, which are excluded from the history, with their input columns and a ``reason``."""
    input_columns = resolved.columns[: resolved.columns.index("outcome")]
    return resolved.where(f"NOT {RECORDED}").selectExpr(
        *input_columns, "outcome AS reason"
    )


def prune_bids(resolved: DataFrame, rules: str = "procedure") -> DataFrame:
    """Return the bids that remain in the bid log after processing.

    The procedure rules log a bid before evaluating it and delete it if it is invalid, so rolled-back bids are
    retained. Under the trigger rules, logging and evaluation are atomic, and nothing is deleted.
    """
    keep_condition = {
        "procedure": f"{VALID} OR outcome = 'rolled_back'",
        "trigger": RECORDED,
    }[rules]
    return resolved.where(keep_condition).select(*BIDS.columns)


def bid_messages(resolved: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Build the response message for each bid under the procedure rules.

    The message is null for bids rejected for any reason other than an unknown auction.
    """
    limit_text = money_text(col("bid_limit"))
    # The takeover message shows the limit that was beaten, not the new price.
    effective_text = money_text(expr("IF(outcome = 'open', price, prev_limit)"))
    # Bidder-facing messages, by outcome.
    messages = {
        TOOK_LEAD: format_string(
            "Congratulations! Your bid of %s is currently effective at %s the high bid.",
            limit_text,
            effective_text,
        ),
        "outcome IN ('near_tie', 'raise')": format_string(
            "your bid of %s has been outbid", limit_text
        ),
        "outcome = 'invalid'": lit("Sorry your bid is not valid"),
        "outcome = 'unknown_auction'": lit("Error: invalid auction id"),
    }
    message = coalesce(
        *(when(expr(condition), text) for condition, text in messages.items())
    )
    return resolved.select(
        *passthrough_columns, "bid_id", "bidder_id", "outcome", message.alias("message")
    )
