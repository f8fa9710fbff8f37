"""Predict whether a bid that has just taken the lead will keep it, using only information available at bid time."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from ledgerfold.auctions.resolve import BY_TIME, RECORDED, TOOK_LEAD
from ledgerfold.auctions.tiers import tier_bands
from ledgerfold.functions.moments import micros_between
from ledgerfold.jobs.bidding import resolve_inputs
from ledgerfold.models.training import MAX_ITERATIONS, held_out, save_and_reload
from ledgerfold.operators.frames import summarize
from ledgerfold.operators.timeline import Timeline
from ledgerfold.operators.windows import farthest, look_ahead, look_back, nearest, total
from ledgerfold.sources.inputs import Inputs
from ledgerfold.sources.scratch import materialize
from ledgerfold.sources.store import Store

_MICROS_PER_HOUR = 3.6e9


def _log2_bucket_sql(value_expr: str, max_bucket: int) -> str:
    """Return SQL for a value's log2 bucket, capped at ``max_bucket``. Negative values map to bucket -1."""
    return f"IF({value_expr} < 0, -1, floor(log2(1 + IF({value_expr} > {2**max_bucket}, {2**max_bucket}, {value_expr}))))"


def _percent_over_sql(amount: str) -> str:
    return f"100 * (asinh(bid_limit) - asinh({amount}))"


# Fixed buckets let a linear model capture nonlinear effects without deriving boundaries from a data sample.
_BUCKET_EXPRS = {
    "headroom": _log2_bucket_sql(_percent_over_sql("price"), 9),
    "jump": _log2_bucket_sql(_percent_over_sql("prev_limit"), 9),
    "over_start": _log2_bucket_sql(_percent_over_sql("opening.price"), 10),
    "token_start": "opening.price <= 1",
    # A bid limit with no increment cannot be outbid.
    "has_no_tier": "own_increment IS NULL",
    "bids": _log2_bucket_sql("earlier_bids", 6),
    "leads": _log2_bucket_sql("earlier_leads", 5),
    "age": _log2_bucket_sql(f"age / {_MICROS_PER_HOUR}", 9),
    "pause": _log2_bucket_sql(f"60 * pause / {_MICROS_PER_HOUR}", 13),
}
_TERMS = [
    *((name,) for name in _BUCKET_EXPRS),
    ("token_start", "over_start"),
    ("age", "leads"),
]
# Log-odds offset from Laplace's rule of succession: the odds are 1 to n + 1 after n leading bids were outbid. The model
# learns only deviations from this prior, so it does not assume an auction far longer than any in training is ending.
_PRIOR = "-log1p(coalesce(earlier_leads, 0)) AS prior"


def lead_features(resolved_bids: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return each bid that took the lead, with its ``stood`` label and point-in-time ``terms`` features."""
    select_exprs = (
        "auction_id",
        *BY_TIME,
        "bid_limit",
        "prev_limit",
        "price",
        f"{TOOK_LEAD} AS took_lead",
    )
    bids = materialize(resolved_bids.where(RECORDED).selectExpr(*select_exprs))
    timeline = Timeline.of(bids, ["auction_id"], BY_TIME)
    bids = look_back(
        timeline.sliced(bids),
        timeline,
        earlier_bids=total(lit(1)),
        earlier_leads=total(F.expr("int(took_lead)")),
        opening=farthest(struct("bid_time", "price")),
        previous_time=nearest(col("bid_time")),
    )
    leading_bids = look_ahead(
        bids.where("took_lead"), timeline, next_lead=nearest(col("bid_id"))
    )
    leading_bids = leading_bids.withColumns(
        {
            "age": micros_between("opening.bid_time", "bid_time"),
            "pause": micros_between("previous_time", "bid_time"),
        }
    )
    leading_bids = tier_bands(tiers).attach(
        leading_bids, "bid_limit", {"own_increment": "bid_increment"}
    )
    bucket_terms = {
        name: f"concat_ws('=', '{name}', string({expr}))"
        for name, expr in _BUCKET_EXPRS.items()
    }
    terms_sql = ", ".join(
        f"concat_ws(' ', {', '.join(bucket_terms[name] for name in term)})"
        for term in _TERMS
    )
    base_exprs = (
        "bid_id",
        "auction_id",
        held_out("auction_id"),
        "next_lead IS NULL AS stood",
    )
    return leading_bids.selectExpr(*base_exprs, f"array({terms_sql}) AS terms", _PRIOR)


def fit_win_model(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on ``label`` to convergence.

    Bucketing keeps the vocabulary small, so each term gets its own binary feature.
    """
    vectorizer = CountVectorizer(inputCol="terms", outputCol="features", binary=True)
    logistic_regression = GeneralizedLinearRegression(
        family="binomial",
        offsetCol="prior",
        regParam=0.002,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    return Pipeline(stages=[vectorizer, logistic_regression]).fit(train_df)


def train_win_model(inputs: Inputs, store: Store) -> None:
    """Train a model of the probability that a leading bid is never outbid, and score every bid that took the lead."""
    label = col("stood").cast("double").alias("label")
    features_df = materialize(lead_features(resolve_inputs(inputs), inputs.tiers))
    train_df = features_df.where("NOT held_out").select("*", label)
    with store.publish() as draft:
        draft.expect(job="train-win-model")
        if train_df.isEmpty():
            scored_df = features_df.selectExpr("*", "double(NULL) AS chance")
        else:
            model = save_and_reload(draft, fit_win_model(train_df))
            scored_df = model.transform(features_df).withColumnRenamed(
                "prediction", "chance"
            )
        predictions = draft.replace(
            "predictions",
            scored_df.select("bid_id", "auction_id", "held_out", "stood", "chance"),
        )
        test_df = predictions.where("held_out AND chance IS NOT NULL").select(
            "*", label
        )
        auc = (
            None
            if test_df.isEmpty()
            else BinaryClassificationEvaluator(rawPredictionCol="chance").evaluate(
                test_df
            )
        )
        metrics_df = summarize(
            test_df,
            [],
            held_out_rows="count(*)",
            mean_chance="avg(chance)",
            stood_share="avg(label)",
        )
        draft.replace(
            "quality", metrics_df.withColumn("area_under_roc", lit(auc).cast("double"))
        )
