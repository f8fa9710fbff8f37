"""Tests for the running miles-per-gallon (MPG) calculation."""

import random

import pytest

from ledgerfold.fuel.economy import accepted_fillups, running_mpg, update_car_mpg
from ledgerfold.sources.schemas import CARS, FILLUPS, FUEL_GRADES
from ledgerfold.sources.scratch import materialize
from tests.support import at, make_df, collect_tuples


@pytest.fixture(scope="module")
def cars(spark):
    return make_df(
        spark,
        CARS,
        [
            (n, "van", 1000.0, mpg)
            for n, mpg in enumerate([30.5, 24.75, 24.75, 300.0, 300.0, 15.45], 1)
        ],
    )


def make_accepted_fillups(cars, trips):
    rows = [
        (n, n, 30.0, car_id, 4, gallons, 600.4, miles, at(n), at(n))
        for n, (car_id, miles, gallons) in enumerate(trips)
    ]
    grades_df = make_df(cars.sparkSession, FUEL_GRADES, [(4, "plain", 3.0)])
    return materialize(
        accepted_fillups(
            make_df(cars.sparkSession, FILLUPS, rows[::-1]), cars, grades_df
        )
    )


def test_mpg_matches_hand_computed_values(cars):
    trips_by_car = {
        1: [(290.5, 10.0)],
        2: [(200.0, 10.0), (300.0, 10.0)],
        3: [(300.0, 10.0), (200.0, 10.0)],
        4: [(100.0, None), (100.0, 1.0)],
        5: [(100.0, 0.0), (100.0, 1.0)],
    }
    fillups_df = make_accepted_fillups(
        cars,
        [(car_id, *trip) for car_id, trips in trips_by_car.items() for trip in trips],
    )
    mpg_after = [
        mpg
        for _, mpg in collect_tuples(
            running_mpg(cars, fillups_df), "fillup_id", "mpg_after"
        )
    ]
    assert mpg_after == [29.75, 22.375, 26.1875, 27.375, 23.6875, None, None, 200.0]
    final_mpg = [
        mpg
        for _, mpg in collect_tuples(update_car_mpg(cars, fillups_df), "car_id", "mpg")
    ]
    assert final_mpg == [29.75, 26.1875, 23.6875, None, 200.0, 15.45]


@pytest.mark.parametrize("odd_gallons", [None, 1e-200, 5e-324])
def test_running_mpg_is_bit_exact_for_hot_key(cars, tiny_tasks, odd_gallons):
    """A single anomalous fill-up makes the MPG null, extremely large for hundreds of fill-ups, or infinite."""
    rng = random.Random(0)
    trips = [
        (1, rng.uniform(50, 400), odd_gallons if n == 700 else rng.uniform(3, 15))
        for n in range(2000)
    ]
    mpg, expected = 30.5, []
    for _, miles, gallons in trips:
        mpg = None if None in (mpg, gallons) else (int(miles) / gallons + mpg) / 2
        expected.append((mpg,))
    assert (
        collect_tuples(
            running_mpg(cars, make_accepted_fillups(cars, trips)),
            "mpg_after",
            by="fillup_id",
        )
        == expected
    )
