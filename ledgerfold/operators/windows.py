"""Running aggregates over each key's preceding or following rows, without sending a hot key to one task.

Each slice of a :class:`Timeline` uses a regular window. Contributions from the key's other slices are
pre-aggregated before the shuffle into one row per slice, accumulated, and merged into the result. Without hot
keys the plan is a single window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    first,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from ledgerfold.operators.timeline import SLICE_COL, Timeline


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate over non-null values whose partial results can be merged.

    ``merge(far, near)`` combines the results for two row ranges, one farther from the current row and one nearer.
    ``end`` is ``"near"`` or ``"far"`` if the aggregate selects the value at that end of a range.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    end: str | None = None

    def of_slice(self, sort_key: Column, ahead: bool) -> Column:
        """Aggregate an entire slice without requiring its rows to be sorted."""
        if self.end is None:
            return self.aggregate(self.value)
        agg_func = min_by if (self.end == "near") == ahead else max_by
        return agg_func(self.value, when(self.value.isNotNull(), sort_key))


def nearest(value: Column) -> MergeableAggregate:
    """Build an aggregate for the non-null value closest to the current row."""
    return MergeableAggregate(
        value,
        lambda values: F.last(values, True),
        lambda far, near: coalesce(near, far),
        "near",
    )


def farthest(value: Column) -> MergeableAggregate:
    """Build an aggregate for the non-null value farthest from the current row."""
    return MergeableAggregate(
        value, lambda values: first(values, True), coalesce, "far"
    )


def highest(value: Column) -> MergeableAggregate:
    """Build an aggregate for the maximum value."""
    return MergeableAggregate(value, F.max, greatest)


def total(value: Column) -> MergeableAggregate:
    """Build an aggregate for the sum, which is null if there are no values."""
    return MergeableAggregate(
        value, F.sum, lambda far, near: coalesce(far + near, far, near)
    )


def look_back(
    rows: DataFrame, timeline: Timeline, **summaries: MergeableAggregate
) -> DataFrame:
    """Add one column per aggregate, computed over the key's preceding rows and excluding the current row.

    If ``rows`` already has the timeline's slice column, it is reused so that successive calls share one shuffle.
    """
    return _with_running_aggregates(rows, timeline, summaries, ahead=False)


def look_ahead(
    rows: DataFrame, timeline: Timeline, **summaries: MergeableAggregate
) -> DataFrame:
    """Like :func:`look_back`, but aggregate over the following rows."""
    return _with_running_aggregates(rows, timeline, summaries, ahead=True)


def _preceding_window(
    keys: Sequence[str], order: Sequence[str], ahead: bool
) -> WindowSpec:
    direction = desc if ahead else asc
    return (
        Window.partitionBy(*keys)
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_running_aggregates(
    rows: DataFrame,
    timeline: Timeline,
    summaries: Mapping[str, MergeableAggregate],
    ahead: bool,
) -> DataFrame:
    def build_window_columns(*partition_cols: str) -> dict[str, Column]:
        window = _preceding_window(partition_cols, timeline.order, ahead)
        return {
            name: agg.aggregate(agg.value).over(window)
            for name, agg in summaries.items()
        }

    if not timeline.cuts:
        return rows.withColumns(build_window_columns(*timeline.keys))

    sliced_df = rows if SLICE_COL in rows.columns else timeline.sliced(rows)
    # Safe to broadcast: there is one row per slice, and the timeline bounds the number of slices.
    merged_df = (
        sliced_df.withColumns(build_window_columns(*timeline.keys, SLICE_COL))
        .join(
            broadcast(_aggregate_across_slices(sliced_df, timeline, summaries, ahead)),
            SLICE_COL,
            "left",
        )
        .withColumns(
            {
                name: agg.merge(col(f"_far_{name}"), col(name))
                for name, agg in summaries.items()
            }
        )
    )
    return merged_df.select(*rows.columns, *summaries)


def _aggregate_across_slices(
    sliced_df: DataFrame,
    timeline: Timeline,
    summaries: Mapping[str, MergeableAggregate],
    ahead: bool,
) -> DataFrame:
    """For each slice, compute the ``_far_<name>`` aggregates over its key's preceding or following slices."""
    sort_key = struct(*timeline.order)
    slice_window = _preceding_window(timeline.keys, [SLICE_COL], ahead)
    partial_aggs = (
        agg.of_slice(sort_key, ahead).alias(name) for name, agg in summaries.items()
    )
    running_aggs = {
        f"_far_{name}": agg.aggregate(col(name)).over(slice_window)
        for name, agg in summaries.items()
    }
    per_slice_df = (
        sliced_df.where(timeline.is_hot())
        .groupBy(*timeline.keys, SLICE_COL)
        .agg(*partial_aggs)
    )
    return per_slice_df.withColumns(running_aggs).select(SLICE_COL, *running_aggs)


def last_matching(
    rows: DataFrame, timeline: Timeline, column: str, condition: Column, name: str
) -> DataFrame:
    """Add ``name`` with the value of ``column``, even if null, from the latest preceding row matching ``condition``."""
    result_df = look_back(
        rows, timeline, **{name: nearest(when(condition, struct(column)))}
    )
    return result_df.withColumn(name, col(name)[column])


def previous_value(
    rows: DataFrame, timeline: Timeline, column: str, name: str
) -> DataFrame:
    """Add ``name`` with the value of ``column``, even if null, from the key's previous row (like ``lag``)."""
    return last_matching(rows, timeline, column, lit(True), name)


def first_prior(
    rows: DataFrame, timeline: Timeline, column: str, name: str
) -> DataFrame:
    """Add ``name`` with the value of ``column`` from the key's first row. The first row itself gets null."""
    result_df = look_back(rows, timeline, **{name: farthest(struct(column))})
    return result_df.withColumn(name, col(name)[column])


def top_one(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], last: bool = False
) -> DataFrame:
    """Return the first or last row of each key, or of the whole table if ``keys`` is empty.

    Implemented as an aggregate, so each task shuffles only one candidate row per key.
    """
    agg_func = max_by if last else min_by
    value_cols = [column for column in rows.columns if column not in keys]
    top_df = rows.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order)).alias("_best")
    )
    return (
        top_df.where("_best IS NOT NULL").select(*keys, "_best.*").select(*rows.columns)
    )
