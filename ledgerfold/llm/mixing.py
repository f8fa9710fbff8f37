"""Mix sources to target weights using hash-threshold sampling, without sorting or ranking documents.

Each source is repeated for as many full epochs as fit in its target. The remainder is filled with the documents
whose hash is below a threshold. To find that threshold, sizes are aggregated by source and hash bucket, and only
the bucket where the cumulative size reaches the remainder is refined. Hashes are the same for every budget and
targets grow with the budget, so a smaller mixture is always a subset of a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from ledgerfold.llm.columns import unique_column_name, with_lookup
from ledgerfold.operators.frames import summarize, union_all
from ledgerfold.operators.ids import assign_ids
from ledgerfold.sources.scratch import materialize

HASH_BITS = 60
BUCKET_BITS = 12


@dataclass(frozen=True)
class Mixture:
    """A sampling plan: ``source_size``, ``target``, ``epochs`` and ``threshold`` per ``source`` and ``budget``."""

    quotas: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def with_copies(
        self,
        docs: DataFrame,
        budget: float | None = None,
        key: str = "doc_id",
        source: str = "source",
    ) -> DataFrame:
        """Add ``copies``, the number of times each row is sampled, and its source's ``source_size`` and ``target``.

        ``budget`` defaults to the largest planned budget. Rows with equal keys, including null, get the same number of
        copies; rows from sources not in the plan get none. Existing columns are preserved unless overwritten by name.
        """
        budget = max(self.budgets) if budget is None else budget
        if budget not in self.budgets:
            raise ValueError(
                f"the budget {budget} is not among the planned ones, {self.budgets}"
            )
        quota_col = unique_column_name(docs, "_quota")
        quotas = self.quotas.where(col("budget") == budget).drop("budget")
        quota = col(quota_col)
        copies = quota.epochs + (_hash(key, self.seed) < quota.threshold).cast("int")
        new_columns = {
            "source_size": quota.source_size,
            "target": quota.target,
            "copies": coalesce(copies, lit(0)),
        }
        return (
            with_lookup(docs, col(source), quotas, quota_col)
            .withColumns(new_columns)
            .drop(quota_col)
        )

    def sample(
        self,
        docs: DataFrame,
        budget: float | None = None,
        key: str = "doc_id",
        source: str = "source",
    ) -> DataFrame:
        """Return the sampled rows unchanged, each repeated according to its number of copies."""
        packed = docs.select(
            struct("*").alias("row"), col(key).alias("key"), col(source).alias("source")
        )
        return self.with_copies(packed, budget, "key").select(
            inline(array_repeat("row", col("copies")))
        )


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
) -> Mixture:
    """Build a sampling plan for each budget, expressed as a multiple of the total ``size`` of ``docs``.

    ``weights`` has one (``source``, ``weight``) row per source. Each budget is allocated in proportion to weight.
    Targets are capped at ``max_epochs`` times the source's size, and the excess is redistributed to the other
    sources. A source's sampled size differs from its target by at most half the total size of one key's rows.

    Null is treated as a regular source. Sources with no positive weight or with zero size contribute nothing, and
    null or negative sizes count as 0. Duplicate rows are all counted. Empty input produces an empty plan.
    Per-source statistics are never collected to the driver, so the number of sources is unbounded.
    """
    clamped_size = greatest(size.cast("long"), lit(0)).alias("size")
    sizes = materialize(
        docs.select(
            col(source).alias("source"), _hash(key, seed).alias("hash"), clamped_size
        )
    )
    totals = summarize(sizes, ["source"], source_size="sum(size)")
    weighted = totals.join(
        weights.selectExpr("source AS named", "weight"),
        expr("source <=> named"),
        "left",
    )
    sources = materialize(
        weighted.selectExpr(
            "source", "source_size", "greatest(double(weight), 0D) AS weight"
        )
    )
    budgets = tuple(sorted(set(map(float, budgets))))
    targets = union_all(
        _compute_targets(sources, budget, max_epochs) for budget in budgets
    )
    return Mixture(_compute_thresholds(sizes.where("size > 0"), targets), budgets, seed)


def cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted in code point order with nulls last."""
    sources = materialize(docs.select(col(source).alias("source")).distinct())
    ranked = assign_ids(
        sources.selectExpr("*", "source IS NULL AS missing"),
        ["missing", "source"],
        "rank",
        start=0,
    )
    weight = get(
        lit([float(value) for value in weights]),
        (col("rank") % len(weights)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def _hash(key: str, seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), key), 64 - HASH_BITS)


def _compute_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and a remainder, ``rest``.

    Uses water-filling: the allocation per unit of weight is increased until no additional source reaches its cap.
    """
    cap = col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = col("weight") * scale >= cap
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_scale = (
            (budget * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            break
        scale = next_scale
    target = least(col("weight") * scale, cap.cast("double"))
    return (
        sources.select(
            "source", lit(budget).alias("budget"), "source_size", target.alias("target")
        )
        .selectExpr("*", "int(floor(target / greatest(source_size, 1))) AS epochs")
        .selectExpr("*", "target - epochs * source_size AS rest")
    )


def _compute_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Replace each target's remainder, ``rest``, with the hash ``threshold`` that samples approximately that size."""
    quota_cols = ["source", "budget", "source_size", "target", "epochs"]
    resolved = [targets.where("rest <= 0").selectExpr(*quota_cols, "0L AS threshold")]
    pending = targets.where("rest > 0").selectExpr(*quota_cols, "rest", "0L AS parent")
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        boundaries = materialize(_boundary_buckets(sizes, pending, shift))
        # Include a single-hash bucket if that is at least as close to the target as excluding it.
        single_hash_buckets = boundaries.where("lowest = highest")
        resolved.append(
            single_hash_buckets.selectExpr(
                *quota_cols, "lowest + int(2 * rest >= size) AS threshold"
            )
        )
        pending = boundaries.where("lowest < highest").selectExpr(
            *quota_cols, "rest", "bucket AS parent"
        )
        if pending.isEmpty():
            break
        lookup = pending.selectExpr(
            "xxhash64(source, parent)", "true AS wanted"
        ).distinct()
        join_key = xxhash64("source", shiftright("hash", shift))
        sizes = (
            with_lookup(sizes, join_key, lookup.toDF("bucket", "wanted"), "found")
            .where("found.wanted")
            .drop("found")
        )
    return materialize(union_all(resolved))


def _boundary_buckets(sizes: DataFrame, pending: DataFrame, shift: int) -> DataFrame:
    """Find the sub-bucket of ``parent`` where each pending target is reached, and the ``rest`` it must supply."""
    bucketed = sizes.selectExpr(
        "source AS owner", f"shiftright(hash, {shift}) AS bucket", "hash", "size"
    )
    histogram = summarize(
        bucketed,
        ["owner", "bucket"],
        size="sum(size)",
        lowest="min(hash)",
        highest="max(hash)",
    )
    cumulative_window = Window.partitionBy("owner", "within").orderBy("bucket")
    histogram = histogram.withColumn("within", shiftright("bucket", BUCKET_BITS))
    histogram = histogram.withColumn(
        "before", F.sum("size").over(cumulative_window) - col("size")
    )
    is_boundary = expr(
        "source <=> owner AND parent = within AND before < rest AND rest <= before + size"
    )
    return pending.join(histogram, is_boundary).withColumn(
        "rest", expr("rest - before")
    )
