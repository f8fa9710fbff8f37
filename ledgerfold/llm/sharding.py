"""Minimax contiguous sharding: partition ordered, indivisible groups to minimize the size of the largest shard.

The minimum feasible capacity is found by binary search with a greedy check, without collecting the groups to the
driver. The search uses only aggregated sizes of group ranges and assumes that a multi-group range can be cut
anywhere, which gives a lower bound on the capacity. Spark then subdivides the ranges that contain a cut, and the
search repeats. Once every cut falls on a group boundary, the lower bound is feasible and therefore optimal.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lit,
    struct,
)

from ledgerfold.functions.arrays import count_leading
from ledgerfold.operators.ids import assign_ids
from ledgerfold.sources.scratch import materialize, scratch_scope

RANGES_PER_PASS = 1 << 15
MIN_SPLIT_BITS = 4


class _GroupRange(NamedTuple):
    """An inclusive range of group keys from ``first`` to ``last``, with its total size and row count."""

    first: int
    last: int
    size: int
    rows: int

    def is_divisible(self, split_threshold: float) -> bool:
        return self.first < self.last and self.size > split_threshold


@dataclass(frozen=True)
class ShardPlan:
    """The maximum shard size, plus the first group key and starting row offset of each non-empty shard."""

    capacity: int
    first_groups: tuple[int, ...]
    rows_before: tuple[int, ...]


def assign_shards(
    df: DataFrame,
    num_shards: int,
    group: str,
    size: str,
    tie: str,
    tolerance: float = 0,
) -> DataFrame:
    """Add a 0-based ``shard`` and ``slot``, the row number within the shard ordered by ``group``, then ``tie``.

    ``group`` names an integer key column. Rows with the same key go to the same shard, and each shard covers a
    contiguous key range. For example, a text hash co-locates duplicates and randomizes the corpus order. Shards are
    filled in order, so trailing shards stay empty if groups are few or heavily skewed. Slots are assigned in
    parallel, even within a group. ``df`` is scanned several times and should be materialized.

    Null keys sort first, and null or negative sizes count as 0. Tied and duplicate rows get distinct slots. Empty
    input gives empty output. Existing columns are preserved unless a new column has the same name.
    """
    plan = plan_shards(df, num_shards, group, size, tolerance)
    keyed_df = df.select(
        struct("*").alias("row"),
        _group_key(group).alias("place"),
        col(tie).alias("tie"),
    )
    numbered_df = assign_ids(keyed_df, ["place", "tie"], "number", start=0)
    indexed_df = _with_range_index(numbered_df, plan.first_groups)
    slot = col("number") - get(_long_array_literal(plan.rows_before), "at")
    passthrough_cols = (
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    )
    return indexed_df.select(
        *passthrough_cols, col("at").alias("shard"), slot.alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` as Parquet partitioned by shard, with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def plan_shards(
    df: DataFrame, num_shards: int, group: str, size: str, tolerance: float = 0
) -> ShardPlan:
    """Find the minimum capacity that fits the groups into ``num_shards`` contiguous shards, and its greedy cuts.

    The exact search tracks a number of ranges that is quadratic in ``num_shards`` but independent of data size. For
    many hundreds of shards, set ``tolerance``: how far the capacity may exceed the optimum, as a fraction of the
    mean shard size.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    with scratch_scope():
        row_size = greatest(col(size).cast("long"), lit(0))
        sizes = materialize(
            df.select(_group_key(group).alias("place"), row_size.alias("size"))
        )
        ranges = _split_ranges(sizes, [_GroupRange(-(2**63), 2**63 - 1, 0, 0)])
        split_threshold = tolerance * sum(r.size for r in ranges) / num_shards
        for iteration in count():
            capacity, cuts, range_ends = _search(ranges, num_shards, split_threshold)
            cut_indices = {
                bisect_left(range_ends, cut) for cut in set(cuts) - {0, *range_ends}
            }
            if not cut_indices:
                break
            # Moving one cut shifts the later ones, so pre-split a growing window of neighbouring ranges.
            nearby_indices = {
                i + offset
                for i in cut_indices
                for offset in range(-(2**iteration), 2**iteration + 1)
            }
            to_split = [
                r
                for i, r in enumerate(ranges)
                if i in nearby_indices and r.is_divisible(split_threshold)
            ]
            ranges = sorted(
                (set(ranges) - set(to_split)).union(_split_ranges(sizes, to_split))
            )
    starts = sorted(
        {0, *(bisect_right(range_ends, cut) for cut in cuts)} - {len(ranges)}
    )
    row_offsets = list(accumulate((r.rows for r in ranges), initial=0))
    return ShardPlan(
        capacity,
        tuple(ranges[i].first for i in starts),
        tuple(row_offsets[i] for i in starts),
    )


def _search(
    ranges: Sequence[_GroupRange], num_shards: int, split_threshold: float
) -> tuple[int, list[int], list[int]]:
    """Return the minimum capacity that passes the greedy check, and the end offsets of the shards and ranges."""
    range_ends = list(accumulate(r.size for r in ranges))
    total_size = range_ends[-1] if range_ends else 0

    def get_greedy_cuts(capacity: int) -> list[int]:
        cuts, offset = [], 0
        for _ in range(num_shards):
            offset = min(offset + capacity, total_size)
            i = bisect_right(range_ends, offset)
            if offset < total_size and not ranges[i].is_divisible(split_threshold):
                offset = range_ends[i] - ranges[i].size
            cuts.append(offset)
        return cuts

    min_capacity = bisect_left(
        range(total_size),
        True,
        key=lambda capacity: get_greedy_cuts(capacity)[-1] == total_size,
    )
    return min_capacity, get_greedy_cuts(min_capacity), range_ends


def _split_ranges(sizes: DataFrame, ranges: Sequence[_GroupRange]) -> list[_GroupRange]:
    """Split ranges into sorted, non-empty subranges: at most about ``RANGES_PER_PASS``, regardless of data size."""
    split_bits = max((RANGES_PER_PASS // len(ranges)).bit_length() - 1, MIN_SPLIT_BITS)
    shifts = [max((r.last - r.first).bit_length() - split_bits, 0) for r in ranges]
    indexed_df = _with_range_index(sizes, [r.first for r in ranges])
    in_range_df = indexed_df.where(
        col("place") <= get(_long_array_literal([r.last for r in ranges]), "at")
    )
    bucket = call_function(
        "shiftright", "place", get(_long_array_literal(shifts), "at").cast("int")
    )
    totals_df = in_range_df.groupBy("at", bucket).agg(
        F.min("place"), F.max("place"), F.sum("size"), F.count("*")
    )
    return sorted(_GroupRange(*row[2:]) for row in totals_df.collect())


def _group_key(column: str) -> Column:
    return coalesce(col(column).cast("long"), lit(-(2**63)))


def _long_array_literal(values: Sequence[int]) -> Column:
    return from_json(lit(str(list(values))), "array<bigint>")


def _with_range_index(df: DataFrame, lower_bounds: Sequence[int]) -> DataFrame:
    """Add ``at``, the index of the last value in the sorted ``lower_bounds`` that is <= the row's ``place``."""
    insertion_point = count_leading(
        "get(firsts, {0}) <= place", max(len(lower_bounds), 1)
    )
    return (
        df.withColumn("firsts", _long_array_literal(lower_bounds))
        .withColumn("at", insertion_point - 1)
        .drop("firsts")
    )
