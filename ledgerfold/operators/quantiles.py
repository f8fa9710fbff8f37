"""Exact order statistics per key, without collecting all of a key's values in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from ledgerfold.operators.timeline import Timeline
from ledgerfold.operators.windows import look_ahead, look_back, total


def with_weighted_rank(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], weight: Column
) -> DataFrame:
    """Add ``rank`` (the key's cumulative weight through the current row) and ``size`` (the key's total weight).

    ``order`` must be unique within each key.
    """
    timeline = Timeline.of(df, keys, order)
    totals_df = look_back(timeline.sliced(df), timeline, _below=total(weight))
    totals_df = look_ahead(totals_df, timeline, _above=total(weight)).fillna(
        0, ["_below", "_above"]
    )
    rank = col("_below") + weight
    return totals_df.select(
        *df.columns, rank.alias("rank"), (rank + col("_above")).alias("size")
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Return each key's non-null count (``size``) and median, averaging the middle two values for even counts."""
    non_null_df = df.where(f"{value_col} IS NOT NULL").select(*keys, value_col, id_col)
    middle_df = with_weighted_rank(
        non_null_df, keys, [value_col, id_col], lit(1)
    ).where("2 * rank BETWEEN size AND size + 2")
    return middle_df.groupBy(*keys).agg(
        F.max("size").alias("size"), avg(value_col).alias(output_col)
    )
