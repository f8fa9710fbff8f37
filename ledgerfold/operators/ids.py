"""Sequential id assignment in a given sort order, without a single-partition sort."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, from_json, get, lit

from ledgerfold.operators.frames import union_all
from ledgerfold.operators.timeline import Timeline


def get_max_id(id_col: str, *tables: DataFrame) -> int | None:
    """Return the maximum id across the tables, or None if they contain no ids."""
    return (
        union_all(table.select(id_col) for table in tables)
        .agg(F.max(id_col))
        .first()[0]
    )


def next_id(id_col: str, *tables: DataFrame) -> int:
    """Return the maximum id across the tables plus one, or 1 if they contain no ids."""
    return (get_max_id(id_col, *tables) or 0) + 1


def assign_ids(
    df: DataFrame, order: Sequence[str], id_col: str, start: int = 1, step: int = 1
) -> DataFrame:
    """Add ``id_col`` with sequential ids sorted by ``order``, beginning at ``start`` and incrementing by ``step``.

    The result is range-partitioned by ``order``. Each partition is numbered in its own task, offset by the row
    count of the preceding partitions. ``order`` must be unique. Its columns are scanned three times, so ``df``
    should be a materialized table or a cheap view of one. The ids depend only on the data, so they are
    deterministic across task retries.
    """
    if step == 0:
        raise ValueError("step must not be 0")
    timeline = Timeline.of(df, (), order)
    ranged_df = timeline.ranged(df, "_range")
    range_sizes = dict(ranged_df.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (range_sizes.get(range_id, 0) for range_id in range(len(timeline.cuts))),
            initial=0,
        )
    )
    range_offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "_range")
    # Use count instead of row_number, which overflows at 32 bits.
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row_index = range_offset + count("*").over(window)
    return (
        ranged_df.repartitionById(len(offsets), "_range")
        .withColumn(id_col, row_index * step + start)
        .drop("_range")
    )
