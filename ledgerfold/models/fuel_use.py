"""Predict a trip's fuel consumption in gallons from its distance, car, fuel grade and season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, trim

from ledgerfold.fuel.economy import accepted_fillups
from ledgerfold.functions.text import lower_case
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

_HAS_VALID_MPG = "(mpg > 0 AND mpg < double('inf'))"
_NUMERIC_FEATURES = {
    "rating": f"IF({_HAS_VALID_MPG}, ln(mpg), 0)",
    "distance": "ln(current_miles)",
    "wear": "IF(miles >= 0 AND miles < double('inf'), log1p(miles / 100000), 0)",
}
# Car type is a proxy for the MPG rating when that is missing, so rated and unrated cars get separate type terms.
_TERMS = (
    f"IF({_HAS_VALID_MPG}, 'rated', 'unrated')",
    f"concat(IF({_HAS_VALID_MPG}, 'rated:', 'unrated:'), kind)",
    "concat('grade:', grade_id)",
    "concat('month:', coalesce(month(coalesce(day_ended, day_started)), 0))",
)


def trip_features(fillups: DataFrame, cars: DataFrame) -> DataFrame:
    """Add the model features to fill-ups with a positive distance. Cost and gallons are not used as features."""
    joined_df = fillups.join(
        cars.withColumn("kind", lower_case(trim("car_type"))), "car_id"
    )
    numeric_exprs = (f"{expr} AS {name}" for name, expr in _NUMERIC_FEATURES.items())
    return joined_df.selectExpr(
        *fillups.columns, f"array({', '.join(_TERMS)}) AS terms", *numeric_exprs
    )


def train_fuel_model(inputs: Inputs, store: Store) -> None:
    """Train a gallons-per-mile model on the accepted fill-ups and predict the gallons for each."""
    trips = accepted_fillups(inputs.fillups, inputs.cars, inputs.grades).where(
        "gallons > 0 AND current_miles > 0"
    )
    base_exprs = (
        "fillup_id",
        held_out("fillup_id"),
        "gallons",
        "current_miles",
        "ln(gallons) - ln(current_miles) AS label",
    )
    features_df = materialize(
        trip_features(trips, inputs.cars).selectExpr(
            *base_exprs, "terms", *_NUMERIC_FEATURES
        )
    )
    train_df = features_df.where("NOT held_out")
    avg_gallons_per_mile = train_df.agg(
        F.expr("sum(gallons) / sum(current_miles)")
    ).first()[0]
    with store.publish() as draft:
        draft.expect(job="train-fuel-model")
        if avg_gallons_per_mile is None:
            scored_df = features_df.selectExpr("*", "double(NULL) AS predicted_gallons")
        else:
            model = save_and_reload(
                draft, fit_robust_regression(train_df, list(_NUMERIC_FEATURES))
            )
            scored_df = model.transform(features_df).selectExpr(
                "*", f"current_miles * exp({BOUNDED_PREDICTION}) AS predicted_gallons"
            )
        output_columns = (
            "fillup_id",
            "held_out",
            "current_miles",
            "gallons",
            "predicted_gallons",
        )
        metrics_df = summarize(
            draft.replace("predictions", scored_df.select(*output_columns))
            .where("held_out")
            .withColumn("usual", lit(avg_gallons_per_mile)),
            [],
            held_out_rows="count(*)",
            median_error="percentile_approx(abs(predicted_gallons - gallons), 0.5)",
            baseline_error="percentile_approx(abs(current_miles * double(usual) - gallons), 0.5)",
        )
        draft.replace("quality", metrics_df)
