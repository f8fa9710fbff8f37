"""Predict an auction's final price from its listing alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    percentile_approx,
    regexp_extract_all,
)

from ledgerfold.functions.text import lower_case
from ledgerfold.jobs.bidding import price_inputs
from ledgerfold.models.training import (
    BOUNDED_PREDICTION,
    fit_robust_regression,
    held_out,
    save_and_reload,
)
from ledgerfold.operators.frames import summarize
from ledgerfold.sources.inputs import Inputs
from ledgerfold.sources.scratch import materialize
from ledgerfold.sources.store import Store

# Knots for a piecewise linear fit: a nominal starting bid is a weak price signal, while a high one is a strong signal.
_STARTING_BID_KNOTS = {
    "over_a_cent": 0.01,
    "over_one": 1,
    "over_ten": 10,
    "over_a_hundred": 100,
    "over_a_thousand": 1000,
}


def listing_features(auctions: DataFrame) -> DataFrame:
    """Add the model features: title and description tokens, and log-scaled starting bid features."""

    def tokenize(column: str) -> Column:
        tokens = regexp_extract_all(
            lower_case(coalesce(column, lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
        )
        return array_distinct(tokens)

    tokenized_df = auctions.withColumns(
        {"_title": tokenize("title"), "_text": tokenize("description")}
    )
    # The title matters more when the starting bid is nominal, so cross its tokens with the starting bid category.
    bid_prefix_expr = "IF(starting_bid <= 1, 'token:', 'priced:')"
    terms_expr = f"concat(array({bid_prefix_expr}), transform(_title, word -> concat({bid_prefix_expr}, word)), _text) AS terms"
    spline_exprs = (
        f"ln(greatest(double(starting_bid) / {knot}, 1)) AS {name}"
        for name, knot in _STARTING_BID_KNOTS.items()
    )
    return tokenized_df.selectExpr(*auctions.columns, terms_expr, *spline_exprs)


def train_price_model(inputs: Inputs, store: Store) -> None:
    """Train the price model on listings and predict a final price for every auction, including those with no bids."""
    priced_df = inputs.auctions.join(price_inputs(inputs), "auction_id")
    base_exprs = ("auction_id", held_out("auction_id"), "price", "ln(price) AS label")
    features_df = materialize(
        listing_features(priced_df).selectExpr(
            *base_exprs, "terms", *_STARTING_BID_KNOTS
        )
    )
    train_df = features_df.where("NOT held_out AND price > 0")
    median_log_price = train_df.agg(percentile_approx("label", 0.5)).first()[0]
    with store.publish() as draft:
        draft.expect(job="train-price-model")
        if median_log_price is None:
            scored_df = features_df.selectExpr("*", "double(NULL) AS predicted_price")
        else:
            model = save_and_reload(
                draft, fit_robust_regression(train_df, list(_STARTING_BID_KNOTS))
            )
            scored_df = model.transform(features_df).selectExpr(
                "*", f"exp({BOUNDED_PREDICTION}) AS predicted_price"
            )
        predictions = draft.replace(
            "predictions",
            scored_df.select("auction_id", "held_out", "price", "predicted_price"),
        )
        metrics_df = summarize(
            predictions.where("held_out AND price > 0").withColumn(
                "usual", lit(median_log_price)
            ),
            [],
            held_out_rows="count(*)",
            mean_log_error="avg(abs(ln(predicted_price) - ln(price)))",
            baseline_error="avg(abs(usual - ln(price)))",
        )
        draft.replace("quality", metrics_df)
