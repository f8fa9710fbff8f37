"""Test that models are accurate on holdout data, have no data leakage and score every row."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from statistics import mode

import numpy as np
import pytest

from ledgerfold.auctions.resolve import resolve_bids
from ledgerfold.models.auction_price import listing_features, train_price_model
from ledgerfold.models.bid_win import fit_win_model, lead_features
from ledgerfold.models.training import fit_robust_regression, load_model
from ledgerfold.plans import predictions
from ledgerfold.sources.inputs import Inputs
from ledgerfold.sources.schemas import INPUTS
from ledgerfold.sources.scratch import materialize
from tests.support import (
    SqlResults,
    amount,
    at,
    read_rows,
    collect_tuples,
    write_inputs,
)

PREDICTION_COLUMNS = {
    "auction_price_model": "predicted_price",
    "fuel_use_model": "predicted_gallons",
    "bid_win_model": "chance",
    "bidder_segments": "segment",
}


def write_single_row_inputs(output_dir, record_id):
    """Write one auction and one fill-up with the given ID. IDs divisible by 5 are held out."""
    return write_inputs(
        output_dir,
        auctions=[(record_id, None, "", amount("5"))],
        bidders=[(70, None, None, None)],
        bids=[(1, record_id, 70, at(0), amount("9"))],
        cars=[(1, "", None, None)],
        fuel_grades=[(1, "", None)],
        fillups=[(1, record_id, None, 1, 1, 10.0, None, 200.0, None, None)],
    )


def write_with_altered_holdout_labels(source_dir, output_dir):
    """Copy the inputs, altering the bid limits of holdout auctions and the gallons of holdout fill-ups."""
    tables = {table.name: read_rows(source_dir, table.name) for table in INPUTS}
    for name, key, label_col in [
        ("bids", "auction_id", "bid_limit"),
        ("fillups", "fillup_id", "gallons"),
    ]:
        for row in tables[name]:
            if (
                row[key] is not None
                and row[key] % 5 == 0
                and row[label_col]
                and row[label_col] < 1000
            ):
                row[label_col] *= 3
    return write_records(output_dir, tables)


def write_without_later_holdout_bids(source_dir, output_dir):
    """Copy the inputs, dropping bids on holdout auctions at or after a fixed cutoff time."""
    tables = {table.name: read_rows(source_dir, table.name) for table in INPUTS}
    cutoff = datetime(2025, 3, 9, 10)
    tables["bids"] = [
        bid
        for bid in tables["bids"]
        if (bid["auction_id"] or 0) % 5 or bid["bid_time"] < cutoff
    ]
    return write_records(output_dir, tables)


def write_with_largest_auction_held_out(source_dir, output_dir):
    """Copy the inputs, assigning a holdout ID to the auction with the most bids."""
    tables = {table.name: read_rows(source_dir, table.name) for table in INPUTS}
    largest_auction_id = mode(bid["auction_id"] for bid in tables["bids"])
    for row in tables["bids"] + tables["auctions"]:
        if row["auction_id"] == largest_auction_id:
            row["auction_id"] = -5
    return write_records(output_dir, tables)


def write_records(output_dir, tables):
    return write_inputs(
        output_dir,
        **{
            name: [tuple(row.values()) for row in rows] for name, rows in tables.items()
        },
    )


@pytest.fixture(scope="module")
def scored(spark, data_dir, awkward, tmp_path_factory):
    """Run every model on every dataset and return a function that looks up the predictions."""
    input_dirs = {
        "sample": str(data_dir / "sf0.01"),
        "longest held out": write_with_largest_auction_held_out(
            data_dir / "sf0.01", tmp_path_factory.mktemp("longest")
        ),
        "awkward": awkward,
        "other answers": write_with_altered_holdout_labels(
            awkward, tmp_path_factory.mktemp("answers")
        ),
        "cut short": write_without_later_holdout_bids(
            awkward, tmp_path_factory.mktemp("cut")
        ),
        "one row": write_single_row_inputs(tmp_path_factory.mktemp("one"), 1),
        "all held out": write_single_row_inputs(tmp_path_factory.mktemp("held"), 5),
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }

    def run_model(name, input_dir):
        return getattr(predictions, name)(spark, input_dir).toArrow().to_pandas()

    with ThreadPoolExecutor(6) as pool:
        futures = {
            (name, dataset): pool.submit(run_model, name, input_dir)
            for dataset, input_dir in input_dirs.items()
            for name in PREDICTION_COLUMNS
        }
    return lambda name, dataset: futures[name, dataset].result()


def test_price_model_outperforms_median_baseline(scored):
    auctions = (
        scored("auction_price_model", "sample")
        .astype({"price": float})
        .query("price > 0")
    )
    holdout = auctions[auctions.held_out]
    median_price = auctions[~auctions.held_out].price.median()
    assert len(holdout) >= 200
    assert (
        np.log(holdout.predicted_price / holdout.price).abs().mean()
        <= 0.6 * np.log(median_price / holdout.price).abs().mean()
    )


def test_fuel_model_outperforms_fleet_average_baseline(scored, data_dir):
    trips = (
        SqlResults(data_dir / "sf0.01")["fuel_trip_mpg"]
        .to_pandas()
        .query("gallons > 0 and current_miles > 0")
    )
    scored_trips = scored("fuel_use_model", "sample").merge(
        trips, on=["fillup_id", "gallons"], validate="1:1"
    )
    holdout = scored_trips[scored_trips.held_out]
    train = scored_trips[~scored_trips.held_out]
    baseline = holdout.current_miles * train.gallons.sum() / train.current_miles.sum()
    assert len(scored_trips) == len(trips)
    median_abs_error = (holdout.predicted_gallons - holdout.gallons).abs().median()
    assert median_abs_error <= 0.5 * (baseline - holdout.gallons).abs().median()


@pytest.mark.parametrize("label", ["sample", "longest held out"])
def test_win_model_meets_auc_and_calibration_thresholds(scored, label):
    holdout = scored("bid_win_model", label).query("held_out")
    n_pos = holdout.stood.sum()
    n_neg = (~holdout.stood).sum()
    auc = (holdout.chance.rank()[holdout.stood].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert auc >= 0.7
    assert holdout.chance.mean() == pytest.approx(holdout.stood.mean(), abs=0.05)


def test_only_final_leading_bid_per_auction_is_labeled_positive(scored, awkward):
    leading_bids = (
        SqlResults(awkward)["recorded"]
        .to_pandas()
        .query("outcome in ('open', 'takeover')")
        .sort_values("turn")
    )
    result = scored("bid_win_model", "awkward")
    assert sorted(result.bid_id) == sorted(leading_bids.bid_id)
    assert set(result[result.stood].bid_id) == set(
        leading_bids.groupby("auction_id").bid_id.last()
    )


def test_bidder_clusters_are_compact_and_converged(scored):
    bidders = scored("bidder_segments", "sample")
    features = np.c_[
        np.log(bidders.bid_count),
        np.log(bidders.auction_count),
        bidders.lead_share,
        bidders.invalid_share,
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(bidders.segment) == set(range(5))
    centroids = np.array(
        [features[bidders.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == bidders.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(features)), bidders.segment].sum()
        <= 0.5 * (features**2).sum()
    )


def test_later_holdout_bids_do_not_affect_win_probabilities(scored):
    full, truncated = (
        scored("bid_win_model", dataset).set_index("bid_id").chance
        for dataset in ("awkward", "cut short")
    )
    assert len(truncated) < len(full)
    assert truncated.to_list() == pytest.approx(
        full[truncated.index].to_list(), abs=1e-9
    )


@pytest.mark.parametrize("name", ["auction_price_model", "fuel_use_model"])
def test_holdout_labels_do_not_leak_into_model(scored, name):
    original, altered = (
        scored(name, dataset) for dataset in ("awkward", "other answers")
    )
    original, altered = (
        df.set_index(df.columns[0]).sort_index() for df in (original, altered)
    )
    assert not original.iloc[:, 1].equals(altered.iloc[:, 1])
    assert original[PREDICTION_COLUMNS[name]].to_list() == pytest.approx(
        altered[PREDICTION_COLUMNS[name]].to_list(), rel=1e-6
    )


def test_published_price_model_reproduces_stored_predictions(spark, awkward, store):
    inputs = Inputs(spark, awkward)
    train_price_model(inputs, store)
    predictions_df = load_model(store.current()).transform(
        listing_features(inputs.auctions)
    )
    prices = dict(
        collect_tuples(
            predictions_df.selectExpr("auction_id", "exp(prediction) AS price")
        )
    )
    assert prices == pytest.approx(
        dict(collect_tuples(store.read("predictions"), "auction_id", "predicted_price"))
    )
    assert store.read("quality").first().held_out_rows > 0


def test_rare_term_in_large_vocabulary_affects_prediction(spark):
    def make_listings(count, terms_expr, label):
        return spark.range(count).selectExpr(
            f"{terms_expr} AS terms", f"{label} + sin(id) / 4 AS label"
        )

    common_terms_df = make_listings(15_000, "array(concat('word', id % 5000))", 1)
    model = fit_robust_regression(
        common_terms_df.union(make_listings(2, "array('rarity')", 3)), []
    )
    assert (
        model.transform(make_listings(1, "array('rarity')", 0)).first().prediction > 2
    )


def test_win_model_converges(spark, data_dir):
    inputs = Inputs(spark, str(data_dir / "sf0.01"))
    features_df = materialize(
        lead_features(
            resolve_bids(inputs.bids, inputs.auctions, inputs.tiers), inputs.tiers
        )
    )
    assert (
        fit_win_model(features_df.selectExpr("*", "double(stood) AS label"))
        .stages[-1]
        .summary.numIterations
        < 50
    )


def test_lead_features_do_not_depend_on_later_bids(spark, awkward):
    inputs = Inputs(spark, awkward)

    def collect_features(bids_df):
        features_df = lead_features(
            resolve_bids(bids_df, inputs.auctions, inputs.tiers), inputs.tiers
        )
        return {
            (bid_id, *terms)
            for bid_id, terms in collect_tuples(features_df, "bid_id", "terms")
        }

    assert (
        set()
        < collect_features(inputs.bids.where("bid_time < '2025-03-09 10:00'"))
        < collect_features(inputs.bids)
    )


@pytest.mark.parametrize("label", ["awkward", "one row"])
@pytest.mark.parametrize("name", PREDICTION_COLUMNS)
def test_every_row_is_scored(scored, name, label):
    values = scored(name, label)[PREDICTION_COLUMNS[name]]
    low, high = {"bid_win_model": (0, 1), "bidder_segments": (0, 4)}.get(
        name, (1e-300, 1e300)
    )
    assert len(values) and values.between(low, high).all()


@pytest.mark.parametrize("name", PREDICTION_COLUMNS)
def test_no_predictions_without_training_data(scored, name):
    assert scored(name, "empty").empty
    assert scored(name, "all held out")[PREDICTION_COLUMNS[name]].isna().to_list() == [
        name != "bidder_segments"
    ]
