"""The two bidding rule sets, each defined as a transition function from an auction state and a bid to the next state.

Amounts are fixed-point integers in units of 0.0001. A bid is ``(bidder, limit, increment of that limit)``, where the
bidder is None if the bid is ineligible and the increment is None if the limit does not match exactly one tier. A state
tuple begins with the leader, the price and a pending increment. Until an auction has a leader, these two amounts are
its starting bid and that bid's increment.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from ledgerfold.operators.fold_tasks import StateMachine

OPEN = "open"
TAKEOVER = "takeover"
NEAR_TIE = "near_tie"
RAISE = "raise"
INVALID = "invalid"
ROLLED_BACK, EXCLUDED = "rolled_back", "excluded"
MISMATCH_SUFFIX = " but not under the trigger rules"

# The smallest magnitude that overflows decimal(19,4).
_OVERFLOW = 10**19


def _add_increment(amount: int, increment: int | None) -> int | None:
    if increment is None or abs(amount + increment) >= _OVERFLOW:
        return None
    return amount + increment


def procedure_step(state: tuple, bid: tuple) -> tuple[str, tuple]:
    """Apply a bid under the procedure rules and return its outcome and the next state.

    The bid is compared with the leader's limit, and the price is based on the losing limit's increment.
    """
    leader, price, leader_increment, leader_limit = state
    bidder, limit, increment = bid
    if bidder is None:
        return EXCLUDED, state
    if leader is None:
        return OPEN, (bidder, price, increment, limit)
    if limit <= price:
        return INVALID, state
    if limit > leader_limit:
        outcome = TAKEOVER
        next_state = (
            bidder,
            _add_increment(leader_limit, leader_increment),
            increment,
            limit,
        )
    elif increment is not None and limit + increment > leader_limit:
        outcome = NEAR_TIE
        next_state = (leader, limit, leader_increment, leader_limit)
    else:
        outcome = RAISE
        next_state = (
            leader,
            _add_increment(limit, increment),
            leader_increment,
            leader_limit,
        )
    return (ROLLED_BACK, state) if next_state[1] is None else (outcome, next_state)


def trigger_step(state: tuple, bid: tuple) -> tuple[str, tuple]:
    """Apply a bid under the trigger rules and return its outcome and the next state.

    The bid is compared with the greater of the first and the latest valid limit, and the price is based on the
    latest recorded limit's increment.
    """
    leader, price, latest_increment, _, first_limit, valid_limit = state
    bidder, limit, increment = bid
    if bidder is None:
        return EXCLUDED, state
    if leader is None:
        return OPEN, (bidder, price, increment, limit, limit, limit)
    if limit <= price:
        return INVALID, (leader, price, increment, limit, first_limit, valid_limit)
    limit_to_beat = max(first_limit, valid_limit)
    if limit > limit_to_beat:
        outcome = TAKEOVER
        leader = bidder
        price = _add_increment(limit_to_beat, latest_increment)
    elif increment is not None and limit + increment >= limit_to_beat:
        outcome, price = NEAR_TIE, limit
    else:
        outcome = RAISE
        price = _add_increment(limit, latest_increment)
    return (
        (ROLLED_BACK, state)
        if price is None
        else (outcome, (leader, price, increment, limit, first_limit, limit))
    )


@dataclass(frozen=True)
class RuleSet:
    """A bidding state machine and the fields it records in the bid history.

    ``limits`` names the limit columns in the auction state; the first determines the pending increment.
    ``prev_limit`` names the limit reported with the previous leader, and ``increment`` is the SQL expression for
    the recorded increment.
    """

    machine: StateMachine
    limits: tuple[str, ...]
    prev_limit: str
    increment: str

    @property
    def state_columns(self) -> tuple[str, ...]:
        """The columns that must be persisted to resume an auction."""
        return "price", "leader_id", *self.limits


def _build_rule_set(
    step: Callable, limits: tuple[str, ...], prev_limit: str, increment: str
) -> RuleSet:
    inputs = ("entrant", "bid_limit", "own_increment")
    state = ("leader_id", "price", "pending_increment", *limits)
    machine = StateMachine(
        step, inputs, state, memory=16, carriers=tuple(zip(state, inputs))
    )
    return RuleSet(machine, limits, prev_limit, increment)


RULE_SETS = {
    "procedure": _build_rule_set(
        procedure_step,
        limits=("leader_limit",),
        prev_limit="leader_limit",
        increment="IF(outcome IN ('open', 'takeover'), pending_increment, own_increment)",
    ),
    "trigger": _build_rule_set(
        trigger_step,
        limits=("latest_limit", "first_limit", "valid_limit"),
        prev_limit="first_limit",
        increment="pending_increment",
    ),
}

_PROCEDURE_FIELD_COUNT = len(RULE_SETS["procedure"].machine.state)


def _comparison_step(state: tuple, bid: tuple) -> tuple[str, tuple]:
    """Apply a bid to the combined state of both rule sets.

    The returned outcome is the procedure outcome, with ``MISMATCH_SUFFIX`` appended if the rule sets disagree on
    the outcome, leader or price.
    """
    outcome, procedure_state = procedure_step(state[:_PROCEDURE_FIELD_COUNT], bid)
    trigger_outcome, trigger_state = trigger_step(state[_PROCEDURE_FIELD_COUNT:], bid)
    next_state = procedure_state + trigger_state
    results_match = (
        outcome == trigger_outcome and procedure_state[:2] == trigger_state[:2]
    )
    return outcome if results_match else outcome + MISMATCH_SUFFIX, (
        state if next_state == state else next_state
    )


COMPARISON_MACHINE = StateMachine(
    _comparison_step,
    RULE_SETS["procedure"].machine.inputs,
    tuple(
        f"{rules}_{field}"
        for rules, rule_set in RULE_SETS.items()
        for field in rule_set.machine.state
    ),
    memory=16,
)
