"""Test each report against hand-computed results on small datasets covering ties, nulls and boundary values."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from ledgerfold.plans.catalog import named_queries
from tests.support import amount, at, collect_tuples, write_inputs

SECONDS_PER_DAY = 86_400
MARCH, APRIL, MAY, JUNE, JULY = (date(2025, month, 1) for month in range(3, 8))
MID_YEAR = datetime(2025, 7, 1)
JUST_AFTER = datetime(2025, 7, 1, 0, 0, 0, 1)
BIRTH_DATE = date(1990, 1, 2)


def make_auction_inputs(bids, lots):
    """Build auction inputs with a starting price of 10, four bidders and an increment of 2 for amounts 1 to 100."""
    return {
        "bid_tiers": [(amount("1"), amount("100"), amount("2"))],
        "auctions": [
            (lot, None, f"lot {lot}", amount("10")) for lot in range(1, lots + 1)
        ],
        "bidders": [
            (bidder_id, None, None, rating)
            for bidder_id, rating in [(70, "A"), (71, "B"), (72, None), (73, "C")]
        ],
        "bids": [
            (bid_id, lot, bidder_id, at(seconds), amount(limit))
            for bid_id, lot, bidder_id, seconds, limit in bids
        ],
    }


def make_change_row(
    change_id, op, employee_id, salary, login, edited_time, name="Al", bonus=None
):
    return change_id, op, employee_id, name, salary, bonus, login, edited_time


INPUT_TABLES = {
    "auctions": make_auction_inputs(
        [
            (1, 1, 70, 0, "20"),  # opens at 10
            (2, 1, 71, 5, "21"),  # takes the lead at 22, above its own limit
            (2, 1, 71, 5, "21"),
            (
                3,
                1,
                70,
                5,
                "22",
            ),  # above the leader's limit, but not above the current price
            (4, 1, 71, 9, "40"),  # the leader outbids themselves at 23
            (5, 1, 72, 10, "38"),  # raises the price to 40
            (
                6,
                1,
                70,
                2 * SECONDS_PER_DAY,
                "42",
            ),  # takes the lead at exactly its limit
            (7, 1, 99, 3 * SECONDS_PER_DAY, "90"),
            (8, 2, 71, 0, "9"),  # opens with a limit below the starting price
            (9, 2, 70, 1, "30"),  # takes the lead at 11
            (10, 2, 72, 2, "29"),  # just below the leader's limit
            (11, 3, 72, 0, "10"),  # opens with a limit equal to the starting price
            (12, 4, 70, 0, None),
            (13, None, 70, 0, "5"),
            (14, None, 70, 1, "6"),
        ],
        lots=4,
    ),
    "disputes": make_auction_inputs(
        [
            (1, 1, 70, 0, "500"),
            (2, 1, 71, 1, "600"),
            (3, 1, 71, 2, "700"),
            (4, 1, 72, 3, "400"),
            (5, 2, 70, 0, "500"),
            (6, 3, 70, 0, "20"),
            (7, 3, 71, 1, "50"),
            (8, 3, 72, 2, "30"),
            (9, 3, 70, 2, "40"),
            (10, 4, 70, 9, "20"),
            (11, 4, 71, 8, "30"),
            (12, 4, 72, 9, "5"),
        ],
        lots=5,
    ),
    "crowd": make_auction_inputs(
        [(lot, lot, 70, 0, "20") for lot in range(1, 13)]
        + [
            (20, 12, 71, 1, "30"),
            (21, 11, 70, 1, "30"),
            (22, 10, 71, 1, "5"),
            (23, 12, 72, 31 * SECONDS_PER_DAY, "50"),
        ],
        lots=12,
    ),
    "fuel": {
        "cars": [(1, "van", 0.0, 30.0), (2, "Van", 0.0, None)],
        "fuel_grades": [(1, "plain", 2.0), (2, "unpriced", None)],
        "fillups": [
            (1, 1, 25.0, 1, 1, 10.0, 0.0, 100.9, at(0), at(10)),
            (2, 2, 15.0, 1, 1, 10.0, 102.0, 300.0, at(10), at(20)),
            (3, 3, 26.0, 1, 1, 10.0, 405.0, None, at(19), at(30)),
            (4, 4, 14.0, 1, 1, 10.0, 500.0, 200.0, at(41), at(40)),
            (5, 5, 99.0, 1, 2, 10.0, 697.0, 100.0, None, at(31 * SECONDS_PER_DAY)),
            (
                6,
                6,
                None,
                1,
                2,
                10.0,
                795.0,
                100.0,
                at(31 * SECONDS_PER_DAY),
                at(31 * SECONDS_PER_DAY),
            ),
            (7, 7, 99.0, 2, 1, -5.0, 0.0, None, None, None),
            (8, 8, 99.0, 1, 1, 0.0, 0.0, 50.0, at(0), at(1)),
        ],
    },
    "staff": {
        "employees": [(1, "Al", 100, None), (2, "Bo", 200, 5), (3, "Cy", None, None)],
        "employee_changes": [
            make_change_row(1, "update", 1, 150, "Ann ", at(0)),
            make_change_row(2, "update", 1, 100, "ann", at(0)),
            make_change_row(3, "update", 1, 100, "ann", at(1)),
            make_change_row(4, "delete", 2, None, None, MID_YEAR),
            make_change_row(
                5, "update", 2, 250, "bob", at(2), name="Bo", bonus=5
            ),  # arrives after the delete
            make_change_row(6, "insert", 4, 400, "bob", JUST_AFTER, name="Di"),
            make_change_row(
                7, "update", 3, None, "bob", JUST_AFTER, name="Cy", bonus=-1
            ),
            make_change_row(8, "update", 9, 900, "bob", at(3)),
        ],
    },
    "review": {
        "employees": [
            (1, "Al", 29_999, 0),
            (2, "Bo", 30_000, 0),
            (3, "Cy", 60_000, 2000),
            (4, "Di", None, 0),
        ],
        "employee_changes": [
            make_change_row(1, "update", 1, 1, "ann", at(9)),
            make_change_row(2, "update", 1, 2, "ann", at(8)),
        ],
    },
    "contacts": {
        "contacts": [
            (1, "Al", "Ng", BIRTH_DATE, True, at(1)),
            (2, "Al", "Ng", BIRTH_DATE, False, at(0)),
            (3, " al", "NG", None, True, at(0)),
            (4, "Bo", "Ng", None, True, at(0)),
        ],
        "contact_requests": [
            (1, "Al", "Ng", "1990-01-02", 0, at(5)),
            (2, "Al", "Ng", "1990-01-02", 2, at(5)),
            (2, "Al", "Ng", "1990-01-02", 2, at(5)),
            (3, "Al", "Ng", "1990-01-02", 0, at(4)),
            (4, "Bo", "Ng", None, 0, at(6)),
            (5, "Al", None, "1990-01-02", 0, at(7)),
            (6, "al", "Ng", "1990-01-02", 0, at(8)),
        ],
    },
}

EXPECTED = {
    ("auctions", "auction_summary"): [
        (1, 3, 0, 1, 1, 1, 3, 2, 42, 32),
        (2, 1, 1, 0, 0, 0, 3, 1, 29, 19),
        (3, 0, 0, 0, 0, 0, 1, 0, 10, 0),
        (4, 0, 0, 0, 0, 1, 0, 0, None, None),
    ],
    ("auctions", "bidder_exposure"): [
        (70, "A", 2, 2, 71, 72),
        (71, "B", 2, 0, 0, 0),
        (72, None, 3, 1, 10, 10),
        (73, "C", 0, 0, 0, 0),
    ],
    ("auctions", "auction_price_daily"): [
        (1, MARCH, 40, 71, 5),
        (1, date(2025, 3, 2), 40, 71, 0),
        (1, date(2025, 3, 3), 42, 70, 1),
        (2, MARCH, 29, 70, 3),
        (3, MARCH, 10, 72, 1),
    ],
    ("auctions", "auction_lead_spells"): [
        (1, 1, 70, at(0), at(5), 10, 10, 1),
        (1, 2, 71, at(5), at(2 * SECONDS_PER_DAY), 22, 40, 4),
        (1, 3, 70, at(2 * SECONDS_PER_DAY), None, 42, 42, 1),
        (2, 1, 71, at(0), at(1), 10, 10, 1),
        (2, 2, 70, at(1), None, 11, 29, 2),
        (3, 1, 72, at(0), None, 10, 10, 1),
    ],
    ("auctions", "bid_anomalies"): [
        (2, "price_above_limit", 1, 71, 21, 22),
        (3, "higher_but_invalid", 1, 70, 22, 22),
        (4, "bid_against_self", 1, 71, 40, 23),
        (8, "opened_below_start", 2, 71, 9, 10),
    ],
    ("auctions", "outbid_responses"): [
        (2, 1, 70, 3, "invalid", 0, True),
        (6, 1, 71, None, None, None, False),
        (9, 2, 71, None, None, None, False),
    ],
    ("auctions", "bidder_rivalries"): [(70, 71, 2, 2, 1)],
    ("auctions", "bid_prior_limits"): [
        (1, 1, 20, *[None] * 5),
        (2, 1, 21, 20, 20, 20, 1, 20),
        (3, 1, 22, 20, 21, 21, 2, 21),
        (4, 1, 40, 20, 22, 21, 2, 21),
        (5, 1, 38, 20, 40, 40, 4, 40),
        (6, 1, 42, 20, 38, 38, 5, 38),
        (8, 2, 9, *[None] * 5),
        (9, 2, 30, 9, 9, 9, 8, 9),
        (10, 2, 29, 9, 30, 30, 9, 30),
        (11, 3, 10, *[None] * 5),
    ],
    ("auctions", "window_previous", "bid_id", "previous_limit"): list(
        enumerate(
            [None, 20, 21, 22, 40, 38, 42, None, 9, 30, None, None, None, None], 1
        )
    ),
    ("auctions", "window_first", "bid_id", "first_limit"): list(
        enumerate([None, *[20] * 6, None, 9, 9, *[None] * 4], 1)
    ),
    ("disputes", "auctions_frozen"): [
        (1, 70, 500, 2, 1, at(1), 700),
        (2, 70, 500, 0, 0, None, None),
    ],
    ("disputes", "bid_rules_compare"): [
        (1, 10, 70, 10, 70, 0, None),
        (2, 10, 70, 10, 70, 0, None),
        (3, 42, 71, 32, 70, 1, 9),
        (4, 22, 71, 22, 71, 0, None),
    ],
    ("disputes", "bid_late_corrections"): [
        (10, 4, False, "open", 70, 10, "raise", 71, 22),
        (11, 4, True, "takeover", 71, 22, "open", 71, 10),
    ],
    ("crowd", "top_auctions_monthly"): [
        (MARCH, 1, 12, "lot 12", 2, 2, 22),
        (MARCH, 2, 11, "lot 11", 1, 2, 22),
        *((MARCH, lot + 2, lot, f"lot {lot}", 1, 1, 10) for lot in range(1, 9)),
        (APRIL, 1, 12, "lot 12", 1, 1, 32),
    ],
    ("fuel", "fuel_monthly_spend"): [
        (None, "Van", 1, 1, -5, 99, -10, None),
        (MARCH, "van", 1, 4, 40, 80, 80, 20),
        (APRIL, "van", 2, 2, 20, 99, None, 10),
    ],
    ("fuel", "fuel_cost_check"): [(3, 1, 1, 26, 20, 1.3), (4, 1, 1, 14, 20, 0.7)],
    ("fuel", "fuel_trip_continuity"): [
        (3, "miles_missing", 1, 2, 3),
        (3, "overlap", 1, 2, 3),
        (4, "reversed", 1, 3, None),
        (5, "miles_backwards", 1, 4, -3),
    ],
    ("fuel", "fuel_mpg_repairs"): [(1, 13.125, 3, 1)],
    ("staff", "employee_versions"): [
        (1, 1, "Al", 100, None, None, at(0), "update"),
        (1, 2, "Al", 150, None, at(0), at(0), "update"),
        (1, 3, "Al", 100, None, at(0), at(1), "update"),
        (1, 4, "Al", 100, None, at(1), None, None),
        (2, 1, "Bo", 200, 5, None, at(2), "update"),
        (2, 2, "Bo", 250, 5, at(2), MID_YEAR, "delete"),
        (3, 1, "Cy", None, None, None, JUST_AFTER, "update"),
        (3, 2, "Cy", None, -1, JUST_AFTER, None, None),
        (4, 1, "Di", 400, None, JUST_AFTER, None, None),
    ],
    ("staff", "employees_as_of"): [
        (1, "Al", 100, None, at(1)),
        (3, "Cy", None, None, None),
    ],
    ("staff", "payroll_month_end"): [
        *((month, 3, 350, 5, 0, 0) for month in (MARCH, APRIL, MAY, JUNE)),
        (JULY, 3, 500, -1, 1, 1),
    ],
    ("staff", "audit_net_changes"): [
        (2, "delete", "Bo", None, 200, None, 5, None),
        (3, "update", "Cy", "Cy", None, None, None, -1),
        (4, "insert", None, "Di", None, 400, None, None),
    ],
    ("staff", "audit_field_changes"): [
        (1, "salary", 1, "100", "150", "Ann ", False),
        (2, "salary", 1, "150", "100", "ann", True),
        (5, "salary", 2, "200", "250", "bob", False),
        (7, "bonus", 3, None, "-1", "bob", False),
    ],
    ("staff", "audit_editor_activity"): [
        (None, JULY, 0, 0, 1, 0, 1, -250),
        ("ann", MARCH, 0, 3, 0, 1, 1, 0),
        ("bob", MARCH, 0, 1, 0, 0, 1, 50),
        ("bob", JULY, 1, 1, 0, 0, 2, 400),
    ],
    ("staff", "audit_late_corrections"): [
        (4, 2, "delete", "applied", "applied", "Bo", "Bo", 200, 250, 5, 5),
        (5, 2, "update", "absent_key", "applied", None, "Bo", None, 200, None, 5),
    ],
    ("review", "employee_late_corrections"): [
        (1, "update", "Al", "Al", 2, 1, None, None)
    ],
    ("review", "audit_update", "employee_id", "old_salary", "new_salary"): [
        (2, 30_000, 31_000),
        (3, 60_000, 60_000),
    ],
    ("contacts", "contact_lookup"): [
        (1, 3, 2, 2, 1),
        (2, 3, 2, 2, 1),
        (3, 3, 2, 2, 1),
        (4, 3, 1, 0, None),
        (5, 0, 0, 0, None),
        (6, 3, 0, 0, None),
    ],
    ("contacts", "contact_consent_conflicts"): [(2, False, 2, at(5), 3)],
    ("contacts", "contact_undated_repeats"): [("al", "ng", 1, 2, 2)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dirs = {
        name: write_inputs(tmp_path_factory.mktemp(name), **tables)
        for name, tables in INPUT_TABLES.items()
    }

    def run_report(dataset, query_name, *columns):
        return collect_tuples(
            named_queries()[query_name](spark, input_dirs[dataset]), *columns
        )

    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_report, *case) for case in EXPECTED}


@pytest.mark.parametrize("case", EXPECTED, ids=lambda case: case[1])
def test_report_returns_expected_rows(results, case):
    assert results[case].result() == EXPECTED[case]
