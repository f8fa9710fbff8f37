"""Schemas and integrity constraints for the input tables and the logs that the jobs maintain."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

MONEY = "decimal(19,4)"
TIMESTAMP = "timestamp_ntz"


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints.

    ``widths`` sets maximum string lengths, in code points. ``foreign_keys`` maps a column to the table it references.
    ``checks`` maps a rejection reason to a SQL predicate that is true for invalid rows.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict)
    foreign_keys: Mapping[str, Table] = field(default_factory=dict)
    checks: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def id(self) -> str:
        """The name of the ID column, which is always first. In a feed, IDs increase in arrival order."""
        return next(iter(self.columns))


BID_TIERS = Table(
    "bid_tiers",
    {"low_amount": MONEY, "high_amount": MONEY, "bid_increment": MONEY},
    required=("low_amount", "high_amount", "bid_increment"),
)
AUCTIONS = Table(
    "auctions",
    {
        "auction_id": "bigint",
        "description": "string",
        "title": "string",
        "starting_bid": MONEY,
    },
    key=("auction_id",),
    required=("title", "starting_bid"),
    widths={"description": 8000, "title": 200},
)
PRICED_AUCTIONS = replace(
    AUCTIONS, columns={**AUCTIONS.columns, "price": MONEY, "leader_id": "bigint"}
)
BIDDERS = Table(
    "bidders",
    {
        "bidder_id": "bigint",
        "bidder_name": "string",
        "phone": "string",
        "rating": "string",
    },
    key=("bidder_id",),
    widths={"bidder_name": 80, "phone": 15, "rating": 1},
)
BIDS = Table(
    "bids",
    {
        "bid_id": "bigint",
        "auction_id": "bigint",
        "bidder_id": "bigint",
        "bid_time": TIMESTAMP,
        "bid_limit": MONEY,
    },
    key=("bid_id",),
    required=("auction_id", "bidder_id", "bid_limit"),
    foreign_keys={"auction_id": AUCTIONS, "bidder_id": BIDDERS},
)
BID_LOG = replace(BIDS, name="bid_log", required=(*BIDS.required, "bid_time"))
BID_CALLS = Table(
    "bid_calls",
    {
        "call_id": "bigint",
        "amount_text": "string",
        "bidder_id": "bigint",
        "auction_id": "bigint",
        "called_at": TIMESTAMP,
    },
    key=("call_id",),
    required=("auction_id", "bidder_id", "amount_text"),
    foreign_keys=BIDS.foreign_keys,
)
BID_HISTORY = Table(
    "bid_history",
    {
        "history_id": "bigint",
        "bid_id": "bigint",
        "auction_id": "bigint",
        "bid_time": TIMESTAMP,
        "prev_leader_id": "bigint",
        "prev_limit": MONEY,
        "bidder_id": "bigint",
        "bid_limit": MONEY,
        "increment": MONEY,
        "leader_id": "bigint",
        "price": MONEY,
        "comment": "string",
    },
    key=("history_id",),
    required=(
        "bid_id",
        "auction_id",
        "bid_time",
        "bidder_id",
        "bid_limit",
        "leader_id",
        "price",
    ),
    widths={"comment": 100},
    foreign_keys={"auction_id": AUCTIONS, "prev_leader_id": BIDDERS},
)

CARS = Table(
    "cars",
    {"car_id": "bigint", "car_type": "string", "miles": "double", "mpg": "double"},
    key=("car_id",),
    required=("car_type",),
    widths={"car_type": 40},
)
FUEL_GRADES = Table(
    "fuel_grades",
    {"grade_id": "bigint", "grade_name": "string", "price_per_gallon": "double"},
    key=("grade_id",),
    required=("grade_name",),
    widths={"grade_name": 40},
)
FILLUPS = Table(
    "fillups",
    {
        "entry_id": "bigint",
        "fillup_id": "bigint",
        "total_cost": "double",
        "car_id": "bigint",
        "grade_id": "bigint",
        "gallons": "double",
        "past_miles": "double",
        "current_miles": "double",
        "day_started": TIMESTAMP,
        "day_ended": TIMESTAMP,
    },
    key=("entry_id",),
    required=("fillup_id", "car_id", "grade_id"),
    foreign_keys={"car_id": CARS, "grade_id": FUEL_GRADES},
)
FILLUP_LOG = replace(
    FILLUPS,
    name="fillup_log",
    columns={**FILLUPS.columns, "past_miles": "int", "current_miles": "int"},
    key=("fillup_id",),
    checks={"zero_gallons": "gallons = 0"},
)

EMPLOYEES = Table(
    "employees",
    {
        "employee_id": "bigint",
        "employee_name": "string",
        "salary": "int",
        "bonus": "int",
    },
    key=("employee_id",),
    widths={"employee_name": 20},
)
EMPLOYEE_CHANGES = Table(
    "employee_changes",
    {
        "change_id": "bigint",
        "op": "string",
        **EMPLOYEES.columns,
        "edited_by": "string",
        "edited_time": TIMESTAMP,
    },
    key=("change_id",),
    required=("op", "employee_id"),
    widths={"employee_name": 20, "edited_by": 20},
)

CONTACTS = Table(
    "contacts",
    {
        "contact_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "date_of_birth": "date",
        "allow_phone": "boolean",
        "created_at": TIMESTAMP,
    },
    key=("contact_id",),
    required=("first_name", "last_name", "allow_phone", "created_at"),
    widths={"first_name": 40, "last_name": 40},
)
CONTACT_REQUESTS = Table(
    "contact_requests",
    {
        "request_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "birth_date_text": "string",
        "allow_phone": "int",
        "requested_at": TIMESTAMP,
    },
    key=("request_id",),
    required=("first_name", "last_name", "allow_phone"),
    widths=CONTACTS.widths,
)

FEEDS = (BIDS, BID_CALLS, FILLUPS, EMPLOYEE_CHANGES, CONTACT_REQUESTS)
INPUTS = (BID_TIERS, AUCTIONS, BIDDERS, CARS, FUEL_GRADES, EMPLOYEES, CONTACTS, *FEEDS)
