"""Generate small edge-case input tables that meet only the schemas' guarantees. All names and logins are synthetic.

Each feed is skewed, with a third of its rows on one hot key. IDs can be negative, timestamps include ties and
cluster around a daylight saving time transition, and amounts, numbers and strings cover the boundary values.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import amount, write_inputs

NAN, INF = float("nan"), float("inf")
INT_MAX = 2**31 - 1
TIERS = [
    ("0.01", "0.99", "0.05"),
    ("1.00", "4.99", "0.25"),
    ("5.00", "24.99", "2.00"),
    ("25.00", "99.99", "1.00"),
    ("60.00", "61.00", "3.00"),
    ("100.00", "119.99", "0"),
    ("120.00", "139.99", "-1.50"),
    ("140.00", "999999999999999.9999", "5.00"),
    ("-9.00", "-5.00", "0.50"),
    ("-9.00", "-5.00", "0.50"),
    ("30.00", "20.00", "7.00"),
]
EDGE_CASE_LIMITS = [
    None,
    "0",
    "-0.004",
    "-7",
    "0.995",
    "60.50",
    "999999999999999.9999",
    "950000000000000.005",
    "1.005",
]
EDGE_CASE_AMOUNTS = [
    *(
        None,
        "",
        " ",
        " 12.5 ",
        "12.",
        ".5",
        "+3",
        "-0.00005",
        "1e3",
        "12.50\n",
        "\t7",
        "١٢",
        "1,000",
        "3.14159265358979",
    ),
    *(
        "99999999999999.99995",
        "123456789012345",
        "0." + "9" * 60,
        "007",
        "--1",
        "1.00004999",
    ),
]
EDGE_CASE_DATES = [
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "2023-02-29",
    "2024-02-29",
    "1990-1-1",
    " 1990-01-01",
    "1990-01-01\n",
    "",
]
NAMES = [
    "Ann",
    "ANN",
    "Ann ",
    " Ann",
    "Anne",
    "An",
    "Nan",
    "Änn",
    "Änn",
    "Аня",
    "",
    "Ann😀",
    "x" * 40,
    "x" * 41,
    "A nn",
]


class _RandomDataGenerator(random.Random):
    def rarely(self, edge_cases, default, probability=0.1):
        return self.choice(edge_cases) if self.random() < probability else default

    def key(self, valid_keys):
        return (
            valid_keys[1]
            if self.random() < 0.35
            else self.rarely([None, 999], self.choice(valid_keys))
        )

    def time(self, index):
        days = self.rarely([-40, -1, 1, 3, 114, 200], 0)
        offset = timedelta(
            days=days, minutes=10 * (index // 5), microseconds=self.rarely([1], 0)
        )
        return datetime(2025, 3, 9) + offset

    def feed(self, size, make_row, copies=True):
        rows = [
            (index * 7_000_000_011 - 10**10, *make_row(index)) for index in range(size)
        ]
        if copies:
            rows += self.choices(rows, k=size // 10) + [self.choice(rows)] * (size // 5)
        return self.sample(rows, len(rows))


def _generate_auction_tables(rng):
    auction_ids = list(range(-2, 18))
    bidder_ids = list(range(-1, 11))

    def make_limit(index):
        return Decimal(rng.randrange(index + 20, index + 60)) / 4

    def make_bid(index):
        edge_case_limit = amount(rng.choice(EDGE_CASE_LIMITS))
        return (
            rng.key(auction_ids[:-2]),
            rng.key(bidder_ids),
            rng.time(index),
            rng.rarely([edge_case_limit], make_limit(index), 0.06),
        )

    def make_call(index):
        amount_text = rng.rarely(EDGE_CASE_AMOUNTS, str(make_limit(index + 580)), 0.5)
        return amount_text, rng.key(bidder_ids), rng.key(auction_ids), rng.time(index)

    return {
        "bid_tiers": [tuple(map(amount, tier)) for tier in TIERS],
        "auctions": [
            (
                auction_id,
                rng.choice([None, "", "two\nlines", "d" * 8001, "d" * 8000 + "  "]),
                rng.choice(["Lamp", " LAMP ", "", "😀" * 200, "t" * 201]),
                amount(rng.choice(["0.01", "0.995", "8", "30", "-6"])),
            )
            for auction_id in auction_ids
        ],
        "bidders": [
            (
                bidder_id,
                rng.choice([None, "Kim", "k" * 81]),
                rng.choice([None, "555", "5" * 16]),
                rng.choice([None, "A", "A ", "a", "A+", ""]),
            )
            for bidder_id in bidder_ids
        ],
        "bids": rng.feed(600, make_bid)
        + [(-(10**11), auction_ids[-1], None, rng.time(0), amount("5"))] * 2,
        "bid_calls": rng.feed(120, make_call),
    }


def _generate_fuel_tables(rng):
    car_ids = list(range(-1, 9))
    grade_ids = [1, 2, 3, 4, 5]
    edge_case_miles = [
        None,
        NAN,
        -INF,
        0.0,
        -0.9,
        -20.5,
        INT_MAX + 0.9,
        INT_MAX + 1.0,
        -INT_MAX - 1.5,
        3000.0,
    ]

    def make_fillup(index):
        return (
            rng.rarely([None, 5, 5, index // 2], index, 0.25),
            rng.rarely([None, NAN, 0.0, -3.0, 37.5], rng.uniform(20, 40)),
            rng.key(car_ids[:-1]),
            rng.key(grade_ids),
            rng.rarely(
                [None, NAN, INF, 0.0, -0.0, -4.0, 10.0, 10.0], rng.uniform(8, 12)
            ),
            rng.rarely(edge_case_miles, index * 100.5),
            rng.rarely(edge_case_miles, rng.uniform(100, 400)),
            rng.rarely([None], rng.time(index - 10)),
            rng.rarely([None], rng.time(index)),
        )

    mpg_values = [None, 30.5, 24.75, NAN, INF, 0.0, -3.0, 18.0, 41.0, 12.0]
    return {
        "cars": [
            (
                car_id,
                rng.choice(["Van", "VAN", "Van ", "v" * 41, ""]),
                rng.choice([None, 1000.0, -INF, 5e4]),
                mpg,
            )
            for car_id, mpg in zip(car_ids, mpg_values)
        ],
        "fuel_grades": list(
            zip(
                grade_ids,
                ["Plain", "Plus", "g" * 41, "", "Bulk"],
                [2.5, 3.0, NAN, 0.0, None],
            )
        ),
        "fillups": rng.feed(400, make_fillup, copies=False),
    }


def _generate_staff_tables(rng):
    def make_employee_fields():
        name = rng.choice(
            [
                None,
                "",
                "Kim",
                "Kim ",
                "Lou",
                "n" * 20 + "  ",
                "n" * 21,
                'a "b",\n\\c',
                "😀" * 20,
            ]
        )
        salary = rng.choice([None, 30000, 44999, 60000, 79999, INT_MAX])
        return name, salary, rng.choice([None, -INT_MAX - 1, 0, 1999, 2000])

    def make_change(index):
        op = rng.rarely(
            [None, "INSERT", "merge"],
            rng.choice(["insert", "insert", "update", "update", "update", "delete"]),
        )
        login = rng.choice(
            [None, "clerk", "CLERK ", "Ärzte", "clerk", "clerk", "l" * 21]
        )
        return (
            op,
            rng.key(list(range(-3, 30))),
            *make_employee_fields(),
            login,
            rng.time(index),
        )

    return {
        "employees": [
            (employee_id, *make_employee_fields()) for employee_id in range(-20, 20)
        ],
        "employee_changes": rng.feed(400, make_change),
    }


def _generate_contact_tables(rng):
    birth_dates = [date(1990, 1, 1), date(1900, 1, 1), date(2024, 2, 29)]

    def make_name():
        return rng.rarely(NAMES, "".join(rng.choices("ab", k=rng.randrange(4))), 0.4)

    def make_request(index):
        birth_date_text = rng.rarely(
            [None, None, None, *EDGE_CASE_DATES],
            rng.choice(birth_dates).isoformat(),
            0.25,
        )
        person = (
            rng.rarely([None], make_name(), 0.03),
            rng.rarely([None], make_name(), 0.03),
            birth_date_text,
        )
        person = rng.rarely([("Walk", "In", "1900-01-01")], person, 0.3)
        return *person, rng.rarely([None, -1, 2], rng.randrange(2)), rng.time(index)

    people = [
        (make_name(), make_name(), rng.rarely([None], rng.choice(birth_dates)))
        for _ in range(90)
    ]
    people += [("Ann", "Lee", birth_dates[1])] * 30
    return {
        "contacts": [
            (3 * index - 9, *person, rng.random() < 0.5, rng.time(0))
            for index, person in enumerate(people)
        ],
        "contact_requests": rng.feed(400, make_request),
    }


def write_edge_case_tables(folder, seed):
    rng = _RandomDataGenerator(seed)
    return write_inputs(
        folder,
        **_generate_auction_tables(rng),
        **_generate_fuel_tables(rng),
        **_generate_staff_tables(rng),
        **_generate_contact_tables(rng),
    )
