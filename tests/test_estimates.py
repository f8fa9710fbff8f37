"""Tests for sketch error bounds and for shill scoring with a synthetic shill bidder."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from ledgerfold.plans import auction_reports as queries
from tests.support import amount, at, read_rows, collect_tuples, write_inputs


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request, data_dir, awkward, tmp_path_factory):
    input_dirs = {"sample": str(data_dir / "sf0.01"), "awkward": awkward}
    return input_dirs.get(request.param) or write_inputs(
        tmp_path_factory.mktemp("empty")
    )


def test_approx_active_bidders_within_tolerance(spark, folder):
    bidders_by_period = defaultdict(set)
    for bid in read_rows(folder, "bids"):
        day = bid["bid_time"].date()
        periods = [
            ("day", day),
            ("month", day.replace(day=1)),
            ("year", day.replace(month=1, day=1)),
        ]
        for period in periods if bid["bidder_id"] is not None else ():
            bidders_by_period[period].add(bid["bidder_id"])
    estimates = {
        (grain, start): estimate
        for grain, start, estimate in collect_tuples(
            queries.approx_active_bidders(spark, folder)
        )
    }
    assert estimates == pytest.approx(
        {period: len(bidders) for period, bidders in bidders_by_period.items()},
        rel=0.05,
        abs=3,
    )


def test_approx_quantiles_are_observed_limits_within_rank_error(spark, folder):
    ratings = {
        bidder["bidder_id"]: bidder["rating"] for bidder in read_rows(folder, "bidders")
    }
    groups = defaultdict(dict)
    for bid in read_rows(folder, "bids"):
        if bid["bidder_id"] in ratings and (bid["bid_limit"] or 0) > 0:
            groups[bid["bid_time"].date().replace(day=1), ratings[bid["bidder_id"]]][
                bid["bid_id"]
            ] = bid["bid_limit"]
    result = collect_tuples(queries.approx_bid_quantiles(spark, folder))
    assert Counter(row[:3] for row in result) == Counter(
        (*key, len(limits)) for key, limits in groups.items()
    )
    for month, rating, bid_count, *estimates in result:
        limits = sorted(groups[month, rating].values())
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(limits, estimate) + 1, bisect_right(limits, estimate) + 1
            )
            assert any(
                abs(rank - quantile * bid_count) <= 0.002 * bid_count + 1
                for rank in ranks
            )


def test_approx_hot_keys_match_exact_counts(spark, folder):
    bids = read_rows(folder, "bids")
    counts = Counter(
        (key_type, bid[f"{key_type}_id"])
        for bid in bids
        for key_type in ("auction", "bidder")
    )
    expected = sorted(
        (*key, count)
        for key, count in counts.items()
        if key[1] is not None and count * 200 >= len(bids)
    )
    assert collect_tuples(queries.approx_hot_keys(spark, folder)) == expected


def test_synthetic_shill_scores_higher_than_legitimate_bidders(spark, tmp_path):
    winner, loser, shill = 1, 2, 3
    bid_rows = [
        (winner, "100"),
        (loser, "19"),
        (shill, "50"),
        (shill, "80"),
        (shill, "94"),
    ]
    input_dir = write_inputs(
        tmp_path,
        bid_tiers=[(amount("0.01"), amount("999"), amount("1"))],
        auctions=[(auction_id, None, "lot", amount("5")) for auction_id in range(15)],
        bidders=[(bidder_id, None, None, None) for bidder_id in (winner, loser, shill)],
        bids=[
            (10 * auction_id + n, auction_id, bidder_id, at(n), amount(limit))
            for auction_id in range(15)
            for n, (bidder_id, limit) in enumerate(bid_rows)
        ],
    )
    scores = dict(
        collect_tuples(
            queries.bidder_shill_scores(spark, input_dir), "bidder_id", "shill_score"
        )
    )
    shrinkage = 15 / (15 + 5)
    assert scores == pytest.approx(
        {
            winner: 0,
            loser: shrinkage * (0.2 + 0.2 * 15 / 95),
            shill: shrinkage * (0.8 + 0.2 * 75 / 95),
        }
    )


def test_shill_scores_are_between_0_and_1(spark, folder):
    assert all(
        0 <= score <= 1
        for (score,) in collect_tuples(
            queries.bidder_shill_scores(spark, folder), "shill_score"
        )
    )
