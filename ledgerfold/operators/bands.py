"""Range lookup: find the band (closed interval) that contains a value, without a nested loop join."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ledgerfold.functions.arrays import as_json, constant_array, count_leading
from ledgerfold.operators.timeline import Timeline
from ledgerfold.operators.windows import highest, look_back, total
from ledgerfold.sources.scratch import materialize

MAX_CONSTANT_BANDS = 4096


class Bands:
    """A lookup table of bands from ``low`` to ``high``, inclusive. Overlaps, duplicates and gaps are allowed.

    A value's match count is the number of bands with ``low <= value`` minus the number with ``high < value``.
    If the count is one, the match is the band with the greatest ``high`` among those with ``low <= value``.
    Small tables are inlined as constant arrays and searched without a shuffle; larger ones use a sort-merge sweep.
    """

    def __init__(self, bands_df: DataFrame, low: str, high: str):
        band_expr = f"struct({high} AS high, {low} AS low, struct(*) AS row) AS band"
        self._bands = bands_df.where(f"{low} <= {high}").selectExpr(band_expr)
        serialized_df = self._bands.select(
            "band.low", "band.high", as_json(col("band")).alias("json")
        )
        collected_bands = serialized_df.take(MAX_CONSTANT_BANDS + 1)
        self._listed = (
            collected_bands if len(collected_bands) <= MAX_CONSTANT_BANDS else None
        )

    def attach(
        self,
        df: DataFrame,
        value_expr: str,
        columns: Mapping[str, str],
        count: str | None = None,
    ) -> DataFrame:
        """Add columns from the band that contains ``value_expr``; they are null unless exactly one band matches.

        ``columns`` maps output names to band table columns. ``count`` names an optional match count column.
        """
        lookup_df = (
            self._merge(df, value_expr)
            if self._listed is None
            else self._search(df, value_expr)
        )
        output_exprs = [
            f"IF(_single, _farthest.row.{column}, NULL) AS {name}"
            for name, column in columns.items()
        ]
        if count:
            output_exprs.append(f"CAST(coalesce(_inside, 0) AS bigint) AS {count}")
        return lookup_df.selectExpr(*df.columns, *output_exprs)

    def _search(self, df: DataFrame, value_expr: str) -> DataFrame:
        by_low = sorted(self._listed, key=lambda band: band.low)
        arrays = {
            "_by_low": by_low,
            "_by_high": sorted(self._listed, key=lambda band: band.high),
            "_reach": accumulate(
                by_low, lambda acc, band: band if band.high > acc.high else acc
            ),
        }
        band_type = self._bands.schema["band"].dataType
        constants = {
            name: constant_array((band.json for band in bands), band_type)
            for name, bands in arrays.items()
        }
        started_sql = f"(get(_by_low.low, {{0}}) <= {value_expr})"
        ended_sql = f"(get(_by_high.high, {{0}}) < {value_expr})"
        counts = {
            "_begun": count_leading(started_sql, len(by_low)),
            "_ended": count_leading(ended_sql, len(by_low)),
        }
        # Checking that all but one of the started bands have ended does not require the second search.
        is_single_match = f"NOT {ended_sql.format('_begun - 1')} AND {ended_sql.format('_begun - 2')} IS NOT FALSE"
        match_exprs = (
            f"{is_single_match} AS _single",
            "_begun - _ended AS _inside",
            "get(_reach, _begun - 1) AS _farthest",
        )
        return (
            df.withColumns(constants)
            .withColumns(counts)
            .selectExpr(*df.columns, *match_exprs)
        )

    def _merge(self, df: DataFrame, value_expr: str) -> DataFrame:
        # Break ties as band starts, then lookup values, then band ends, so that both bounds are inclusive.
        starts = self._bands.groupBy(expr("band.low AS point")).agg(
            expr("0 AS turn"), expr("count(*) AS change"), expr("max(band) AS band")
        )
        values = (
            df.selectExpr(f"{value_expr} AS point", "1 AS turn")
            .where("point IS NOT NULL")
            .distinct()
        )
        ends = self._bands.groupBy(expr("band.high AS point")).agg(
            expr("2 AS turn"), expr("-count(*) AS change")
        )
        points = materialize(starts.unionByName(values, True).unionByName(ends, True))
        timeline = Timeline.of(points, (), ("point", "turn"))
        cumulative_df = look_back(
            points,
            timeline,
            _inside=total(col("change")),
            _farthest=highest(col("band")),
        )
        lookup_df = cumulative_df.where("turn = 1").selectExpr(
            "point AS _point", "_inside = 1 AS _single", "_inside", "_farthest"
        )
        return df.join(lookup_df, expr(f"{value_expr} = _point"), "left")


def band_join(
    df: DataFrame, bands_df: DataFrame, value_expr: str, low: str, high: str
) -> DataFrame:
    """Add all columns from the band that contains ``value_expr``; they are null unless exactly one band matches."""
    return Bands(bands_df, low, high).attach(
        df, value_expr, {column: column for column in bands_df.columns}
    )
