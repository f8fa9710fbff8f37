"""Ordered fold: run a state machine over each key's events, for logic that window functions cannot express.

Events are shuffled by key, sorted by Spark and streamed through the machine one Arrow batch at a time, so a
task holds only one batch and one state in memory. Each key's initial state is included in the same shuffle as a
seed row that sorts before its events.

Hot keys are split into slices that run in parallel, each from its own seed. These seeds are resolved speculatively:

1. Run every slice from an estimated entry state. Each trial records its exit state and a short excerpt of the
   events that produced it.
2. Chain the key's trials from its actual initial state. A slice that has already run from its current entry state
   propagates the exact exit state; any other slice propagates an estimate computed by replaying its excerpt.
3. Rerun the slices that have no trial for their current entry state, until every state in the chain is exact.

Estimates affect only the number of passes, never the result. A machine whose state depends only on recent events
needs two or three. If speculation stalls, the key's remaining slices fall back to sequential execution: one task
streams their events, pruned to the required columns, and uses each slice's exit state as the next entry state. This
always resolves them, and since it computes only states, the output rows are still produced in parallel.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    lit,
    max_by,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from ledgerfold.operators import fold_tasks
from ledgerfold.operators.fold_tasks import IS_EVENT_COL, SLICE_GROUP_COL, StateMachine
from ledgerfold.operators.timeline import SLICE_COL, Timeline, shuffle_partitions
from ledgerfold.sources.scratch import IterationCheckpointer, materialize

# Allow MIN_GUESSES speculative passes, and up to MAX_GUESSES as long as each pass halves the pending slices.
MIN_GUESSES, MAX_GUESSES = 3, 6


def fold(
    events: DataFrame,
    seeds: DataFrame,
    timeline: Timeline,
    machine: StateMachine,
    before: Mapping[str, str],
    after: Mapping[str, str],
) -> DataFrame:
    """Add each event's ``outcome`` and selected fields of its key's state immediately before and after the event.

    ``seeds`` has one row per key with the machine's state fields; events with no seed get nulls. ``before``
    and ``after`` map output column names to state fields. Events are deduplicated on the key and order columns;
    input that may contain many duplicates should go through :meth:`Timeline.thinned` first.
    """
    columns = events.columns
    group_keys = timeline.keys
    seeds = seeds.select(*group_keys, struct(*machine.state).alias("entry"))
    if timeline.cuts:
        cold_events, hot_events = _split_hot_keys(events, timeline)
        slice_seeds = _resolve_slice_states(
            hot_events, seeds, timeline, machine
        ).select("key.*", SLICE_COL, "entry")
        events = cold_events.unionByName(hot_events, allowMissingColumns=True)
        seeds = seeds.unionByName(slice_seeds, allowMissingColumns=True)
        group_keys = (*group_keys, SLICE_COL)
    sorted_df = _union_seeds_and_events(
        events, seeds, group_keys, timeline.order, machine
    )
    state_exprs = (
        f"{machine.seed_columns[field]} AS {name}"
        for name, field in {**before, **after}.items()
    )
    output_schema = sorted_df.selectExpr(*columns, "'' AS outcome", *state_exprs).schema
    map_func = partial(
        fold_tasks.run_events,
        machine,
        group_keys,
        timeline.order,
        columns,
        dict(before),
        dict(after),
    )
    return _map_batches(sorted_df, map_func, output_schema)


def final_states(
    events: DataFrame, seeds: DataFrame, timeline: Timeline, machine: StateMachine
) -> DataFrame:
    """Return each seeded key's final state after all of its events, without producing per-event rows."""
    keys, order = timeline.keys, timeline.order
    events = events.select(*dict.fromkeys((*keys, *order, *machine.inputs)))
    seeds = seeds.select(*keys, struct(*machine.state).alias("entry"))
    if timeline.cuts:
        events, hot_events = _split_hot_keys(events, timeline)
        exit_states = (
            _resolve_slice_states(hot_events, seeds, timeline, machine)
            .groupBy("key")
            .agg(max_by("exit", SLICE_COL).alias("exit"))
        )
        # Safe to broadcast: there is one row per hot key, and the timeline limits the number of hot keys.
        seeds = seeds.join(
            broadcast(exit_states.toDF("_key", "_exit")),
            struct(*keys) == col("_key"),
            "left",
        )
        seeds = seeds.select(*keys, coalesce("_exit", "entry").alias("entry"))
    sorted_df = _union_seeds_and_events(events, seeds, keys, order, machine)
    state_exprs = (
        f"{column} AS {field}" for field, column in machine.seed_columns.items()
    )
    map_func = partial(fold_tasks.run_to_end, machine, keys, order)
    return _map_batches(
        sorted_df, map_func, sorted_df.selectExpr(*keys, *state_exprs).schema
    )


def _map_batches(
    df: DataFrame, map_func: Callable, output_schema: StructType
) -> DataFrame:
    nullable_schema = StructType(
        [StructField(field.name, field.dataType) for field in output_schema]
    )
    return df.mapInArrow(map_func, nullable_schema)


def _union_seeds_and_events(
    events: DataFrame,
    seeds: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[str],
    machine: StateMachine,
) -> DataFrame:
    """Return each group's seed followed by its events. Seeds are flattened because Arrow converts structs slowly."""
    state_exprs = (
        f"entry.{field} AS {column}" for field, column in machine.seed_columns.items()
    )
    seed_rows = seeds.selectExpr(*group_keys, f"false AS {IS_EVENT_COL}", *state_exprs)
    combined_df = events.withColumn(IS_EVENT_COL, lit(True)).unionByName(
        seed_rows, allowMissingColumns=True
    )
    if SLICE_COL in group_keys:
        # Assign slices round-robin, since hash partitioning would put several of these large groups in one task.
        partition_id = coalesce(
            shiftright(
                SLICE_GROUP_COL if SLICE_GROUP_COL in group_keys else SLICE_COL, 1
            ),
            F.hash(*group_keys),
        )
        combined_df = combined_df.repartitionById(
            shuffle_partitions(events.sparkSession), partition_id
        )
    else:
        combined_df = combined_df.repartition(*group_keys)
    return combined_df.sortWithinPartitions(*group_keys, IS_EVENT_COL, *order)


def _split_hot_keys(
    events: DataFrame, timeline: Timeline
) -> tuple[DataFrame, DataFrame]:
    """Return the events of cold keys, and the events of hot keys tagged with their slice ID."""
    hot_events = timeline.sliced(events.where(timeline.is_hot())).sortWithinPartitions(
        SLICE_COL
    )
    return events.where(~timeline.is_hot()), materialize(hot_events)


def _resolve_slice_states(
    hot_events: DataFrame, seeds: DataFrame, timeline: Timeline, machine: StateMachine
) -> DataFrame:
    """Return the exact ``entry`` and ``exit`` states for each slice of a seeded ``key``."""
    events = hot_events.select(
        *dict.fromkeys((SLICE_COL, *timeline.order, *machine.inputs))
    )
    key = struct(*timeline.keys).alias("key")
    # Safe to broadcast: there is one row per slice, and the timeline limits the number of slices.
    slices = seeds.select(key, "entry").join(
        broadcast(hot_events.select(key, SLICE_COL).distinct()), "key"
    )
    checkpointer = IterationCheckpointer()
    prev_pending_count = 0
    slices = checkpointer.advance(
        slices.selectExpr(
            "*", "entry AS exit", "CAST(NULL AS binary) AS trials", "true AS due"
        )
    )
    for iteration in itertools.count():
        slice_to_group = {
            slice_id: slice_id
            for (slice_id,) in slices.where("due").select(SLICE_COL).collect()
        }
        if not slice_to_group:
            return slices
        is_stalled = iteration >= MAX_GUESSES or (
            iteration >= MIN_GUESSES and 2 * len(slice_to_group) > prev_pending_count
        )
        prev_pending_count = len(slice_to_group)
        if is_stalled:
            first_pending = F.min(when(col("due"), col(SLICE_COL))).over(
                Window.partitionBy("key").orderBy(SLICE_COL)
            )
            slice_to_group = dict(
                slices.select(SLICE_COL, first_pending.alias(SLICE_GROUP_COL))
                .dropna()
                .collect()
            )
        slices = checkpointer.advance(
            _chained(
                slices,
                _run_slice_trials(events, slices, slice_to_group, timeline, machine),
                machine,
            )
        )


def _run_slice_trials(
    events: DataFrame,
    slices: DataFrame,
    slice_to_group: Mapping[int, int],
    timeline: Timeline,
    machine: StateMachine,
) -> DataFrame:
    """Run a trial for each slice in ``slice_to_group``.

    A group consists of consecutive slices that run sequentially, and is identified by its first slice ID.
    """
    group_ids_json = json.dumps(
        [slice_to_group.get(slice_id) for slice_id in range(max(slice_to_group) + 1)]
    )
    group_id = get(from_json(lit(group_ids_json), "array<int>"), SLICE_COL)
    events, seeds = (
        df.where(f"{SLICE_COL} IN ({', '.join(map(str, slice_to_group))})").withColumn(
            SLICE_GROUP_COL, group_id
        )
        for df in (events, slices)
    )
    sorted_df = _union_seeds_and_events(
        events, seeds, [SLICE_GROUP_COL, SLICE_COL], timeline.order, machine
    )
    output_schema = StructType().add(SLICE_COL, "integer").add("trial", "binary")
    return _map_batches(
        sorted_df,
        partial(fold_tasks.try_slices, machine, timeline.order),
        output_schema,
    )


def _chained(slices: DataFrame, trials: DataFrame, machine: StateMachine) -> DataFrame:
    """Update slice states by chaining each key's trials. Each group holds one row per slice, not the key's events."""
    by_key = slices.join(trials, SLICE_COL, "left").groupBy("key")
    return by_key.applyInArrow(
        lambda table: fold_tasks.chain_trials(machine, table), slices.schema
    )
