"""Per-key row ordering, with hot keys split into slices that can be processed by separate tasks."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    from_json,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from ledgerfold.functions.arrays import (
    LOSSLESS_JSON_OPTIONS,
    as_json,
    constant_array,
    count_leading,
)

SLICE_COL = "_slice"
TASK_ROWS_SETTING = "spark.ledgerfold.taskRows"
DEFAULT_TASK_ROWS = 250_000
MAX_TASKS = 16_384
SAMPLES_PER_SLICE = 60


def task_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is not split, because the overhead would outweigh the benefit."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to distribute a table across."""
    return min(
        max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism), MAX_TASKS
    )


@dataclass(frozen=True)
class Timeline:
    """A partitioning scheme for rows grouped by ``keys`` and sorted by ``order`` (ascending, nulls first).

    ``cuts`` are the boundaries at which a hot key's next slice begins. They affect only how work is distributed,
    never the results, so a timeline computed from a raw feed can be reused for tables derived from it. Boundaries
    and hot keys are stored as JSON strings and embedded in query plans as literals.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[str, ...] = ()
    hot_keys: tuple[str, ...] = ()
    position_type: StructType | None = None
    has_hot_copies: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        size: int | None = None,
    ) -> Timeline:
        """Detect the keys with more than one task's share of ``df`` and compute their slice boundaries.

        ``df`` is counted and sampled, so it should be a materialized table or a cheap view of one. The sample size
        and boundary count scale with the number of tasks, up to ``MAX_TASKS``, rather than with the data. Without
        keys, the table is treated as one sequence and is always split. Pass ``size`` if the row count is known.
        """
        spark = df.sparkSession
        row_count = df.count() if size is None else size
        rows_per_task = math.ceil(row_count / task_count(spark))
        if keys:
            skew_threshold = max(rows_per_task, task_rows(spark))
            rows_per_slice = math.ceil(skew_threshold / 2)
        else:
            # Split even a small table in two, but enforce a minimum slice size to limit task overhead.
            min_slice_rows = min(task_rows(spark) / 8, row_count / 2)
            skew_threshold = rows_per_slice = max(
                rows_per_task, math.ceil(min_slice_rows)
            )
        if row_count <= skew_threshold:
            return cls(tuple(keys), tuple(order))
        stride = min(SAMPLES_PER_SLICE, rows_per_slice)
        sample = df.select(*keys, *order).sample(stride / rows_per_slice, seed=0)
        boundaries = _cuts(
            sample, keys, stride, stride * skew_threshold // rows_per_slice
        ).collect()
        return cls(
            tuple(keys),
            tuple(order),
            cuts=tuple(sorted({boundary.position for boundary in boundaries})),
            hot_keys=tuple(sorted({boundary.key for boundary in boundaries})),
            position_type=sample.schema,
            has_hot_copies=any(boundary.among_copies for boundary in boundaries),
        )

    def is_hot(self) -> Column:
        """Return a boolean column indicating whether the row's key is split into slices."""
        if not (self.keys and self.cuts):
            return lit(bool(self.cuts))
        key_type = self.position_type[: len(self.keys)]
        return struct(*self.keys).isin(
            [
                from_json(lit(key), key_type, LOSSLESS_JSON_OPTIONS)
                for key in self.hot_keys
            ]
        )

    def thinned(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` if any row has enough duplicates to fill a slice, since no boundary can separate them."""
        return df.distinct() if self.has_hot_copies else df

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``: a slice id that increases with the sort order within a key, or null for unsplit keys.

        Slice ids are unique across keys: a key's first slice gets an odd id, and its later slices get even ids.
        """
        if not self.cuts:
            return df.withColumn(SLICE_COL, lit(None).cast("int"))
        same_key = " AND ".join(
            [
                "_passed > 0",
                *(f"get(_cuts.{key}, _passed - 1) <=> {key}" for key in self.keys),
            ]
        )
        slice_id = expr(f"2 * _passed + IF({same_key}, 0, 1) AS {SLICE_COL}")
        return self._searched(df).select(*df.columns, slice_id)

    def ranged(self, df: DataFrame, name: str) -> DataFrame:
        """For a timeline without keys, add the range id ``name``: the number of boundaries at or before the row."""
        if not self.cuts:
            return df.withColumn(name, lit(0))
        return self._searched(df).selectExpr(*df.columns, f"_passed AS {name}")

    def _searched(self, df: DataFrame) -> DataFrame:
        # Comparing column by column is much cheaper than comparing structs.
        predicate = "true"
        for column in reversed((*self.keys, *self.order)):
            bound = f"get(_cuts.{column}, {{0}})"
            predicate = f"IF({bound} <=> {column}, {predicate}, coalesce({bound} < {column}, {column} IS NOT NULL))"
        boundaries = sort_array(constant_array(self.cuts, self.position_type))
        boundary_count = when(self.is_hot(), count_leading(predicate, len(self.cuts)))
        return df.withColumn("_cuts", boundaries).withColumn("_passed", boundary_count)


def _cuts(
    sample: DataFrame, keys: Sequence[str], stride: int, sample_threshold: int
) -> DataFrame:
    """Pick evenly spaced boundaries, about ``stride`` samples apart, for keys with over ``sample_threshold`` samples."""
    sorted_samples = sort_array(collect_list(struct(*sample.columns))).alias("_sampled")
    indices = "transform(sequence(1, _slices - 1), _number -> int(_number * size(_sampled) DIV _slices))"
    # Duplicates that fill a slice also span half a stride on one side of some boundary.
    half_stride = math.ceil(stride / 2)
    has_duplicates = f"get(_sampled, _at - {half_stride}) <=> _sampled[_at] OR get(_sampled, _at + {half_stride}) <=> _sampled[_at]"
    boundaries_df = (
        sample.groupBy(*keys)
        .agg(sorted_samples)
        .where(f"size(_sampled) > {sample_threshold}")
        .selectExpr(
            "*",
            f"greatest(2, (size(_sampled) + {stride // 2}) DIV {stride}) AS _slices",
        )
        .selectExpr(
            *keys,
            f"inline(transform({indices}, _at -> struct(_sampled[_at], {has_duplicates}))) AS (_cut, _copies)",
        )
    )
    serialized_df = boundaries_df.select(
        as_json(struct(*keys)), as_json(col("_cut")), "_copies"
    )
    return serialized_df.toDF("key", "position", "among_copies")
