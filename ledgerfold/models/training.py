"""Shared helpers for the supervised models: holdout split, robust regression and model persistence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col, explode, expr, lit

from ledgerfold.sources.scratch import materialize
from ledgerfold.sources.store import Draft, Release

# Use many more hash buckets than distinct terms to limit collisions, up to Spark's default of 2 ** 18.
FLAGS_PER_TERM, FLAG_BITS = 8, range(12, 19)
# Safety limit for fits that never converge; all others stop at convergence.
MAX_ITERATIONS = 1000
# One tolerance per fit. All fits but the last are only used to compute sample weights, so they can be loose.
TOLERANCES = (3e-2, 3e-2, 1e-3)
# Clamp the prediction so that its exponential is finite and positive.
BOUNDED_PREDICTION = "greatest(-300D, least(300D, prediction))"


def held_out(id_column: str) -> str:
    """Return SQL for ``held_out``: a deterministic 20% of IDs that are scored but excluded from training."""
    return f"{id_column} % 5 = 0 AS held_out"


def build_term_hasher(train_df: DataFrame, output_column: str) -> HashingTF:
    """Build a HashingTF stage that hashes all ``terms``, including rare ones, to binary features."""
    vocab_size = (
        train_df.select(explode("terms").alias("term"))
        .agg(approx_count_distinct("term"))
        .first()[0]
    )
    hash_bits = next(
        (bits for bits in FLAG_BITS if 1 << bits >= FLAGS_PER_TERM * vocab_size),
        FLAG_BITS[-1],
    )
    return HashingTF(
        inputCol="terms",
        outputCol=output_column,
        numFeatures=1 << hash_bits,
        binary=True,
    )


def fit_robust_regression(
    train_df: DataFrame, numeric_columns: Sequence[str]
) -> PipelineModel:
    """Fit a linear regression of ``label`` on the numeric columns and hashed ``terms``.

    Iteratively reweighted least squares downweights rows with large residuals to limit the influence of outliers.
    No sampling is used, and each fit runs to convergence.
    """
    assembler = VectorAssembler(
        inputCols=[*numeric_columns, "flags"], outputCol="features"
    )
    encoder = PipelineModel([build_term_hasher(train_df, "flags"), assembler])
    # Drop the assembler's per-feature column metadata, which would otherwise be sent to every task in every iteration.
    features_df = materialize(
        encoder.transform(train_df)
        .select("features", "label")
        .withMetadata("features", {})
    )
    regression = LinearRegression(
        solver="l-bfgs", regParam=0.002, weightCol="weight", maxIter=MAX_ITERATIONS
    )
    model = regression.setTol(TOLERANCES[0]).fit(
        features_df.withColumn("weight", lit(1.0))
    )
    for tolerance in TOLERANCES[1:]:
        residuals_df = model.transform(features_df).selectExpr(
            "features", "label", "abs(label - prediction) AS error"
        )
        residual_scale = residuals_df.agg(expr("exp(avg(ln(error + 1e-4)))")).first()[0]
        weighted_df = residuals_df.withColumn(
            "weight", 1 / (1 + (col("error") / (4 * residual_scale)) ** 2)
        )
        model = regression.setTol(tolerance).fit(weighted_df)
    return PipelineModel([*encoder.stages, model])


def load_model(release: Release) -> PipelineModel:
    """Load the model published by a training job. It expects input from that job's feature function."""
    return PipelineModel.load(f"{release.folder}/{release.notes['model']}")


def save_and_reload(draft: Draft, model: PipelineModel) -> PipelineModel:
    """Save a model with the release and reload it, so that predictions come from the persisted model."""
    model.save(draft.attachment("model"))
    return load_model(draft)
