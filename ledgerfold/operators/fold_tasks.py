"""Executor-side functions for the ordered fold. See :mod:`ledgerfold.operators.fold` for the algorithm."""

from __future__ import annotations

import pickle
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerfold.operators.timeline import SLICE_COL

IS_EVENT_COL = "_is_event"
SLICE_GROUP_COL = "_relay"
MAX_RETAINED_TRIALS = 4

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class StateMachine:
    """A state machine whose ``step(state, event)`` returns the event's outcome and the next state.

    An event is a tuple of the ``inputs`` columns, and a state is a tuple of the ``state`` fields. Decimals are
    passed as unscaled integers for exact, fast arithmetic. Outcomes come from a small, fixed set. ``memory`` is
    the number of recent events per outcome that is usually enough to determine the state.

    Seed rows hold the initial state and do not use the input columns. ``carriers`` maps state fields to input
    columns of the same type, so seed rows can reuse those columns and reduce the width of every shuffled row.
    """

    step: Callable[[tuple, tuple], tuple[str, tuple]]
    inputs: tuple[str, ...]
    state: tuple[str, ...]
    memory: int
    carriers: tuple[tuple[str, str], ...] = ()

    @property
    def seed_columns(self) -> dict[str, str]:
        """Mapping from each state field to the column that stores it in seed rows."""
        return {field: f"_seed_{field}" for field in self.state} | dict(self.carriers)


def _to_python(column: pa.Array) -> list:
    if pa.types.is_decimal(column.type):
        unscaled = column.view(pa.decimal128(column.type.precision, 0))
        try:
            column = unscaled.cast(pa.int64())
        except pa.ArrowInvalid:
            return [
                None if value is None else int(value) for value in unscaled.to_pylist()
            ]
    if not (pa.types.is_integer(column.type) or pa.types.is_floating(column.type)):
        return column.to_pylist()
    values = column.fill_null(0).to_numpy().astype(object)
    values[column.is_null().to_numpy(zero_copy_only=False)] = None
    return values.tolist()


def _iter_tuples(columns: Iterable[pa.Array]) -> Iterator[tuple]:
    return zip(*map(_to_python, columns))


def _state_field_to_arrow(
    states: Sequence[tuple], field_index: int, data_type: pa.DataType
) -> pa.Array:
    """Extract one field from a sequence of states as an Arrow array."""
    values = list(map(itemgetter(field_index), states))
    if not pa.types.is_decimal(data_type):
        return pa.array(values, data_type)
    unscaled_type = pa.decimal128(38, 0)
    try:
        return pa.array(values, pa.int64()).cast(unscaled_type).view(data_type)
    except OverflowError:
        return pa.array(values, unscaled_type).view(data_type)


def _state_column(
    machine: StateMachine, states: Sequence[tuple], field: str, batch: pa.RecordBatch
) -> pa.Array:
    return _state_field_to_arrow(
        states, machine.state.index(field), batch[machine.seed_columns[field]].type
    )


def _is_seed(batch: pa.RecordBatch) -> np.ndarray:
    return ~batch[IS_EVENT_COL].to_numpy(zero_copy_only=False)


def _iter_seed_states(machine: StateMachine, batch: pa.RecordBatch) -> Iterator[tuple]:
    return _iter_tuples(
        batch.select(list(machine.seed_columns.values()))
        .filter(_is_seed(batch))
        .columns
    )


def _equals_previous_row(
    batch: pa.RecordBatch, last_row: pa.RecordBatch | None, columns: Sequence[str]
) -> np.ndarray:
    """Return a mask of the rows that match the previous row on ``columns``, using null-safe equality."""
    mask = np.ones(batch.num_rows, dtype=bool)
    mask[0] = last_row is not None
    for name in columns:
        column = batch[name]
        previous = pa.concat_arrays(
            [column[:1] if last_row is None else last_row[name], column[:-1]]
        )
        is_equal = pc.coalesce(
            pc.equal(column, previous), pc.and_(column.is_null(), previous.is_null())
        )
        mask &= is_equal.to_numpy(zero_copy_only=False)
    return mask


def _deduplicate_events(
    groups: Sequence[str], order: Sequence[str], batches: Batches
) -> Iterator[tuple]:
    """Yield each deduplicated batch with a mask of the rows that are in the same group as the previous row."""
    last_row = None
    for batch in filter(len, batches):
        continues_group = _equals_previous_row(batch, last_row, groups)
        if (continues_group & _is_seed(batch)).any():
            raise ValueError("a key has more than one starting state")
        keep_mask = ~(
            continues_group
            & _equals_previous_row(batch, last_row, [IS_EVENT_COL, *order])
        )
        last_row = batch[-1:]
        if keep_mask.any():
            yield batch.filter(keep_mask), continues_group[keep_mask]


def _run_state_machine(
    machine: StateMachine, groups: Sequence[str], order: Sequence[str], batches: Batches
) -> Iterator[tuple]:
    """Yield each batch with its per-row outcomes and the states before the first row and after every row."""
    step = machine.step
    unseeded = (None,) * len(machine.state)
    state = unseeded
    for batch, continues_group in _deduplicate_events(groups, order, batches):
        seeds = _iter_seed_states(machine, batch)
        events = _iter_tuples(batch[name] for name in machine.inputs)

        outcomes, states = [], [state]
        for same_group, is_seed, event in zip(
            continues_group.tolist(), _is_seed(batch).tolist(), events
        ):
            outcome = None
            if not same_group:
                state = next(seeds) if is_seed else unseeded
            elif state is not unseeded:
                outcome, state = step(state, event)
            outcomes.append(outcome)
            states.append(state)
        yield batch, pa.array(outcomes, pa.string()), states


def run_events(
    machine: StateMachine,
    groups: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    before: Mapping[str, str],
    after: Mapping[str, str],
    batches: Batches,
) -> Batches:
    """Run the state machine over sorted seeds and events, emitting one row per event."""
    for batch, outcomes, states in _run_state_machine(machine, groups, order, batches):
        fields = {
            field: _state_column(machine, states, field, batch)
            for field in {*before.values(), *after.values()}
        }
        result = {name: batch[name] for name in columns} | {"outcome": outcomes}
        result |= {
            name: pc.if_else(outcomes.is_valid(), fields[field][:-1], None)
            for name, field in before.items()
        }
        result |= {name: fields[field][1:] for name, field in after.items()}
        yield pa.record_batch(result).filter(batch[IS_EVENT_COL])


def run_to_end(
    machine: StateMachine, keys: Sequence[str], order: Sequence[str], batches: Batches
) -> Batches:
    """Run the state machine over sorted seeds and events, emitting the final state of each seeded key."""
    pending_row = None
    for batch, outcomes, states in _run_state_machine(machine, keys, order, batches):
        # A row has an outcome if and only if it continues a seeded key.
        continues_key = outcomes.is_valid().to_numpy(zero_copy_only=False)
        if pending_row is not None and not continues_key[0]:
            yield pending_row
        is_seeded = continues_key | _is_seed(batch)
        end_indices = np.flatnonzero(is_seeded & ~np.append(continues_key[1:], False))
        final_states = [states[index + 1] for index in end_indices.tolist()]
        key_columns = {name: batch[name].take(end_indices) for name in keys}
        result = pa.record_batch(
            key_columns
            | {
                field: _state_column(machine, final_states, field, batch)
                for field in machine.state
            }
        )
        # Buffer the last key's row, since that key may continue in the next batch.
        pending_row = result[-1:] if is_seeded[-1] else None
        yield result if pending_row is None else result[:-1]
    if pending_row is not None:
        yield pending_row


def _run_trial(
    machine: StateMachine, entry_state: tuple, events: Iterable[tuple]
) -> tuple[tuple, tuple, dict[int, tuple]]:
    """Run one slice and return its entry state, exit state and the events retained for replay, keyed by index.

    Retains the latest events for each outcome, each along with the event that produced its input state.
    """
    step = machine.step
    state = entry_state
    last_change = None
    recent_by_outcome = defaultdict(lambda: deque(maxlen=machine.memory))
    for indexed_event in enumerate(events):
        outcome, next_state = step(state, indexed_event[1])
        recent_by_outcome[outcome].append((last_change or indexed_event, indexed_event))
        if next_state is not state:
            state, last_change = next_state, indexed_event
    return (
        entry_state,
        state,
        dict(
            item
            for pairs in recent_by_outcome.values()
            for pair in pairs
            for item in pair
        ),
    )


def try_slices(
    machine: StateMachine, order: Sequence[str], batches: Batches
) -> Batches:
    """Emit one trial (speculative run) per sorted slice. Each slice must start with its seed row.

    Only the first seed in a slice group is used; later slices start from the previous slice's exit state.
    """
    seed_states = deque()

    def iter_keyed_events(batch: pa.RecordBatch) -> Iterator[tuple[tuple, tuple]]:
        seed_states.extend(_iter_seed_states(machine, batch))
        return zip(
            _iter_tuples([batch[SLICE_GROUP_COL], batch[SLICE_COL]]),
            _iter_tuples(batch[name] for name in machine.inputs),
        )

    all_rows = chain.from_iterable(
        iter_keyed_events(batch)
        for batch, _ in _deduplicate_events([SLICE_COL], order, batches)
    )
    exit_state = None
    for (group_id, slice_id), rows in groupby(all_rows, key=itemgetter(0)):
        events = map(itemgetter(1), rows)
        seed = seed_states.popleft()
        next(events)
        entry_state, exit_state, replay_events = _run_trial(
            machine, seed if slice_id == group_id else exit_state, events
        )
        trial = pickle.dumps((entry_state, exit_state, replay_events))
        yield pa.record_batch(
            {
                SLICE_COL: pa.array([slice_id], pa.int32()),
                "trial": pa.array([trial], pa.binary()),
            }
        )


def chain_trials(machine: StateMachine, slices: pa.Table) -> pa.Table:
    """Propagate entry and exit states through one key's slices, and flag the slices that need another trial."""
    slices = slices.sort_by(SLICE_COL)
    entry_states = slices["entry"].combine_chunks()
    state = next(_iter_tuples(entry_states.flatten()))
    states = [state]
    retained_trials = []
    needs_trial = []
    for history, latest in zip(
        slices["trials"].to_pylist(), slices["trial"].to_pylist()
    ):
        trials = ([pickle.loads(latest)] if latest else []) + (
            pickle.loads(history) if history else []
        )
        # Compare states by repr so that NaN equals itself.
        exit_by_entry = {
            repr(entry_state): exit_state
            for entry_state, exit_state, _ in trials[:MAX_RETAINED_TRIALS]
        }
        needs_trial.append(repr(state) not in exit_by_entry)
        if needs_trial[-1]:
            for _, event in sorted(
                {
                    i: event
                    for *_, replay_events in trials
                    for i, event in replay_events.items()
                }.items()
            ):
                _, state = machine.step(state, event)
        else:
            state = exit_by_entry[repr(state)]
        states.append(state)
        retained_trials.append(pickle.dumps(trials[:MAX_RETAINED_TRIALS]))

    field_arrays = [
        _state_field_to_arrow(states, index, field.type)
        for index, field in enumerate(entry_states.type)
    ]
    boundaries = pa.StructArray.from_arrays(
        field_arrays, fields=list(entry_states.type)
    )
    result = {
        "entry": boundaries[:-1],
        "exit": boundaries[1:],
        "trials": pa.array(retained_trials, pa.binary()),
        "due": needs_trial,
    }
    return pa.table({"key": slices["key"], SLICE_COL: slices[SLICE_COL]} | result)
