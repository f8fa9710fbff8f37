"""Tests that the ordered fold matches a sequential loop regardless of batching and partitioning."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from ledgerfold.auctions.rules import RULE_SETS
from ledgerfold.operators import fold as folding
from ledgerfold.operators import fold_tasks
from ledgerfold.operators import timeline as timelines
from ledgerfold.operators.fold import final_states, fold
from ledgerfold.operators.timeline import Timeline
from tests.support import collect_tuples

STATE_MACHINE = RULE_SETS["procedure"].machine
INITIAL_STATE = (None, 1, 5, None)
EVENT_SCHEMA = (
    "key bigint, place bigint, entrant bigint, bid_limit bigint, own_increment bigint"
)
SEED_SCHEMA = "key bigint, leader_id bigint, price bigint, pending_increment bigint, leader_limit bigint"


def reference_fold(events, seeded_keys):
    """Compute the expected output rows and final states with a sequential loop."""
    states = dict.fromkeys(seeded_keys, INITIAL_STATE)
    rows = []
    for key, position, *event in sorted(set(events), key=lambda row: row[1]):
        if key in states:
            prev_state = states[key]
            outcome, states[key] = STATE_MACHINE.step(prev_state, tuple(event))
            rows.append((position, outcome, prev_state[1], states[key][1]))
        else:
            rows.append((position, None, None, None))
    return rows, sorted((key, *state) for key, state in states.items())


@settings(max_examples=150, deadline=None, database=None)
@given(
    offers=st.lists(
        st.tuples(st.integers(0, 4), st.integers(0, 60), st.integers(1, 4)), max_size=30
    ),
    seeded=st.sets(st.integers(0, 4)),
    batch_rows=st.integers(1, 8),
)
def test_task_results_are_independent_of_batch_boundaries(offers, seeded, batch_rows):
    events = [
        (key, position, 70, limit, 5)
        for position, (key, limit, copies) in enumerate(offers)
        for _ in range(copies)
    ]
    rows = [(key, False, None, *INITIAL_STATE) for key in seeded]
    rows += [(key, True, *event, None) for key, *event in events]
    columns = [
        "key",
        fold_tasks.IS_EVENT_COL,
        "place",
        *STATE_MACHINE.seed_columns.values(),
    ]
    schema = pa.schema(
        [
            (name, pa.bool_() if name == fold_tasks.IS_EVENT_COL else pa.int64())
            for name in columns
        ]
    )
    batches = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in sorted(rows)], schema
    ).to_batches(batch_rows)

    def to_sorted_tuples(result):
        return sorted(
            tuple(row.values()) for batch in result for row in batch.to_pylist()
        )

    event_batches = fold_tasks.run_events(
        STATE_MACHINE,
        ["key"],
        ["place"],
        ["place"],
        {"a": "price"},
        {"b": "price"},
        batches,
    )
    state_batches = fold_tasks.run_to_end(STATE_MACHINE, ["key"], ["place"], batches)
    assert (
        to_sorted_tuples(event_batches),
        to_sorted_tuples(state_batches),
    ) == reference_fold(events, seeded)


def noisy_rise(place, draw):
    return place + draw.randrange(40), 5


def creeping_rise(place, draw):
    """Return a bid whose validity depends on all earlier bids, so speculating on a slice's state always fails."""
    return place, 97


def stuck_midway(place, draw):
    """Return rising bids, with a null increment at position 900 that prevents any further leader change."""
    return (place + 500, None) if place == 900 else noisy_rise(place, draw)


@pytest.mark.parametrize("pattern", [noisy_rise, creeping_rise, stuck_midway])
def test_hot_key_is_split_across_tasks_and_matches_reference(
    spark, tiny_tasks, pattern
):
    rng = random.Random(0)
    events = [
        (
            rng.choice([None, 1, 2, 3, 9]) if position % 4 == 1 else 0,
            position,
            70,
            *pattern(position, rng),
        )
        for position in range(3000)
    ]
    events += events[:50] + [events[700]] * 1000
    events_df = spark.createDataFrame(events, EVENT_SCHEMA)
    seeds_df = spark.createDataFrame(
        [(key, *INITIAL_STATE) for key in range(5)], SEED_SCHEMA
    )
    timeline = Timeline.of(events_df, ["key"], ["place"])
    folded_df = fold(
        events_df, seeds_df, timeline, STATE_MACHINE, {"a": "price"}, {"b": "price"}
    )

    expected_rows, expected_states = reference_fold(events, range(5))
    assert collect_tuples(folded_df, "place", "outcome", "a", "b") == expected_rows
    assert (
        collect_tuples(final_states(events_df, seeds_df, timeline, STATE_MACHINE))
        == expected_states
    )
    max_slice_rows = (
        timeline.sliced(events_df.distinct())
        .groupBy("key", "_slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_rows < 3000 / 6


@pytest.mark.parametrize("tasks", [8, 40])
def test_pass_count_for_slowly_rising_bids_does_not_grow_with_slice_count(
    spark, tiny_tasks, monkeypatch, tasks
):
    passes, original_chained = [], folding._chained
    monkeypatch.setattr(
        folding, "_chained", lambda *args: passes.append(1) or original_chained(*args)
    )
    monkeypatch.setattr(timelines, "task_count", lambda _: tasks)
    events = [(position % 2, position, 70, position, 97) for position in range(9000)]
    events_df = spark.createDataFrame(events, EVENT_SCHEMA)
    seeds_df = spark.createDataFrame(
        [(0, *INITIAL_STATE), (1, *INITIAL_STATE)], SEED_SCHEMA
    )
    timeline = Timeline.of(events_df, ["key"], ["place"])
    assert (
        collect_tuples(final_states(events_df, seeds_df, timeline, STATE_MACHINE))
        == reference_fold(events, range(2))[1]
    )
    assert len(timeline.cuts) > tasks and len(passes) <= 5


def test_deduplicates_before_fold_only_when_heavily_duplicated(spark, tiny_tasks):
    hot_key_df = spark.range(9000).selectExpr("0 AS key", "id AS place")
    duplicated_df = hot_key_df.selectExpr("key", "least(place, 6000) AS place")
    assert Timeline.of(hot_key_df, ["key"], ["place"]).thinned(hot_key_df) is hot_key_df
    assert (
        Timeline.of(duplicated_df, ["key"], ["place"]).thinned(duplicated_df).count()
        == 6001
    )


def test_duplicate_seed_key_raises_error(spark):
    events_df = spark.createDataFrame([(1, 1, 70, 9, 5)], EVENT_SCHEMA)
    seeds_df = spark.createDataFrame([(1, *INITIAL_STATE)] * 2, SEED_SCHEMA)
    with pytest.raises(PythonException, match="more than one starting state"):
        final_states(
            events_df, seeds_df, Timeline(("key",), ("place",)), STATE_MACHINE
        ).collect()
