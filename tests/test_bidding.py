"""Tests for the bidding rules against hand-computed results."""

import pytest

from ledgerfold.auctions import resolve
from ledgerfold.auctions.lookups import with_increment
from ledgerfold.auctions.sql_functions import register_functions
from ledgerfold.auctions.tiers import STANDARD_TIERS
from ledgerfold.operators.frames import conform_to_schema, empty
from ledgerfold.plans.auction_reports import auction_tier_change
from ledgerfold.sources.schemas import (
    AUCTIONS,
    BID_TIERS,
    BIDDERS,
    BIDS,
    MONEY,
    PRICED_AUCTIONS,
)
from tests.support import (
    SqlResults,
    amount,
    at,
    make_df,
    read_rows,
    collect_tuples,
    write_inputs,
)

CONTESTED_BIDS = [
    (2, 70, "10"),
    (2, 71, "50"),
    (2, 72, "20"),
    (2, 73, "30"),
    (2, 70, "5"),
    (2, 72, "49"),
    (2, 73, "50.25"),
    (2, 70, "50.50"),
]
PARAMETRIZE_RULE_SETS = pytest.mark.parametrize("rules", ["procedure", "trigger"])


class AuctionHarness:
    """Test harness with auctions 1-9 and bidders 70-73. The starting bid is 0.25 for auction 2, otherwise 0.01."""

    def __init__(self, spark, tiers=STANDARD_TIERS):
        self.spark = spark
        self.tiers = make_df(
            spark, BID_TIERS, [tuple(map(amount, tier)) for tier in tiers]
        )
        self.auctions = make_df(
            spark,
            AUCTIONS,
            [
                (n, None, "lot", amount("0.25" if n == 2 else "0.01"))
                for n in range(1, 10)
            ],
        )
        self.bidders = make_df(
            spark, BIDDERS, [(n, None, None, "A") for n in range(70, 74)]
        )

    def bids(self, bid_rows):
        rows = [
            (n, auction_id, bidder_id, at(n), amount(limit))
            for n, (auction_id, bidder_id, limit) in enumerate(bid_rows, 1)
        ]
        return make_df(self.spark, BIDS, rows[::-1])

    def resolve(self, bid_rows, **options):
        return resolve.resolve_bids(
            self.bids(bid_rows), self.auctions, self.tiers, **options
        )


@pytest.fixture(scope="module")
def house(spark):
    return AuctionHarness(spark)


def lines(df, *columns):
    """Format rows as space-separated strings in bid_id order, stripping trailing zeros from decimals."""

    def format_value(value):
        return f"{value.normalize():f}" if hasattr(value, "normalize") else str(value)

    return [
        " ".join(map(format_value, row))
        for row in collect_tuples(df, *columns, by="bid_id")
    ]


@PARAMETRIZE_RULE_SETS
def test_bid_history_records_open_raise_and_takeover(house, rules):
    history_df = resolve.bid_history(
        house.resolve([(1, 70, "10"), (1, 72, "9"), (1, 73, "15")], rules=rules)
    )
    columns = (
        "history_id",
        "prev_leader_id",
        "prev_limit",
        "increment",
        "leader_id",
        "price",
        "comment",
    )
    assert lines(history_df, *columns) == [
        "1 None None 0.05 70 0.01 Valid",
        "2 70 10 0.5 70 9.5 Valid",
        "3 70 10 0.5 73 10.5 Valid",
    ]


def test_bid_responses_with_and_without_bidder_validation(house):
    bid_rows = [
        (10, 73, "15"),
        (100, 73, "20"),
        (1, 71, "30"),
        (1, 73, "10"),
        (1, 100, "30"),
        (1, 71, "30"),
    ]
    assert lines(
        resolve.bid_messages(house.resolve(bid_rows)), "outcome", "message"
    ) == [
        "unknown_auction Error: invalid auction id",
        "unknown_auction Error: invalid auction id",
        "open Congratulations! Your bid of 30.00 is currently effective at 0.01 the high bid.",
        "raise your bid of 10.00 has been outbid",
        "near_tie your bid of 30.00 has been outbid",
        "invalid Sorry your bid is not valid",
    ]
    validated_results = lines(
        house.resolve(bid_rows, bidders=house.bidders), "outcome", "leader_id", "price"
    )
    assert validated_results[3:] == [
        "raise 71 10.5",
        "unknown_bidder 71 10.5",
        "near_tie 71 30",
    ]


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (
            "procedure",
            "open 0.05 70 0.25, takeover 0.5 71 10.5, raise 0.5 71 20.5, raise 1 71 31, "
            "invalid 0.5 71 31, raise 1 71 50, takeover 1 73 51, invalid 1 73 51",
        ),
        (
            "trigger",
            "open 0.05 70 0.25, takeover 0.5 71 10.5, raise 1 71 21, takeover 0.5 73 20.5, "
            "invalid 1 73 20.5, takeover 0.5 72 30.5, takeover 1 73 50, takeover 1 70 51.25",
        ),
    ],
)
def test_rule_sets_resolve_contested_bids_differently(house, rules, expected):
    resolved_df = house.resolve(CONTESTED_BIDS, rules=rules)
    assert lines(
        resolved_df, "outcome", "increment", "leader_id", "price"
    ) == expected.split(", ")


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (
            "procedure",
            "invalid 0.01, raise 10, near_tie 9.75, near_tie 10, takeover 10.5, rolled_back 0.01, takeover 10.5",
        ),
        (
            "trigger",
            "invalid 0.01, near_tie 9.5, near_tie 9.75, near_tie 10, takeover 10.5, raise 1.495, rolled_back 0.01",
        ),
    ],
)
def test_bid_outcomes_at_rule_boundaries(house, rules, expected):
    boundary_bids = [
        (1, 71, "0.01"),
        (3, 71, "9.50"),
        (4, 71, "9.75"),
        (5, 71, "10"),
        (6, 70, "20"),
        (7, 71, "0.995"),
        (8, 72, "20"),
    ]
    setup_bids = [(auction_id, 70, "10") for auction_id, _, _ in boundary_bids] + [
        (8, 71, "0")
    ]
    results = lines(
        house.resolve(setup_bids + boundary_bids, rules=rules), "outcome", "price"
    )
    assert results[len(setup_bids) :] == expected.split(", ")


@PARAMETRIZE_RULE_SETS
def test_bid_below_starting_bid_opens_at_starting_bid(house, rules):
    assert lines(house.resolve([(2, 70, "0.10")], rules=rules), "outcome", "price") == [
        "open 0.25"
    ]


@PARAMETRIZE_RULE_SETS
def test_max_decimal_keeps_precision_and_overflow_rolls_back(spark, rules):
    max_integer_part = "999999999999999"
    harness = AuctionHarness(spark, [("0", f"{max_integer_part}.9999", "0.5")])
    bid_rows = [
        (1, 70, f"{max_integer_part}.4999"),
        (1, 71, f"{max_integer_part}.5"),
        (3, 70, f"{max_integer_part}.5"),
        (3, 71, f"{max_integer_part}.9"),
    ]
    assert lines(harness.resolve(bid_rows, rules=rules), "outcome", "price")[1::2] == [
        f"takeover {max_integer_part}.9999",
        "rolled_back 0.01",
    ]


@PARAMETRIZE_RULE_SETS
def test_incremental_batches_match_single_batch(house, rules):
    bids_df = house.bids(CONTESTED_BIDS)
    first_df = resolve.resolve_bids(
        bids_df.where("bid_id <= 5"), house.auctions, house.tiers, rules=rules
    )
    state_df = resolve.get_final_states(first_df, rules)
    second_df = resolve.resolve_bids(
        bids_df.where("bid_id > 5"),
        house.auctions,
        house.tiers,
        state=state_df,
        rules=rules,
    )
    assert collect_tuples(first_df.union(second_df)) == collect_tuples(
        house.resolve(CONTESTED_BIDS, rules=rules)
    )


@pytest.mark.parametrize(
    ("rules", "kept"), [("procedure", [1, 2]), ("trigger", [1, 3])]
)
def test_prune_bids_retains_expected_bids(house, rules, kept):
    resolved_df = house.resolve(
        [(1, 70, "0.995"), (1, 71, "7"), (1, 72, "0"), (55, 70, "1")], rules=rules
    )
    assert [
        bid_id
        for (bid_id,) in collect_tuples(
            resolve.prune_bids(resolved_df, rules), "bid_id"
        )
    ] == kept


def test_accepts_narrower_id_and_amount_types(house):
    narrow_schema = {
        **BIDS.columns,
        "auction_id": "int",
        "bidder_id": "int",
        "bid_limit": "decimal(9,2)",
    }
    tiers_df = conform_to_schema(
        house.tiers, dict.fromkeys(house.tiers.columns, "decimal(14,2)")
    )
    resolved_df = resolve.resolve_bids(
        conform_to_schema(house.bids(CONTESTED_BIDS), narrow_schema),
        house.auctions,
        tiers_df,
        house.bidders,
    )
    assert collect_tuples(resolved_df) == collect_tuples(house.resolve(CONTESTED_BIDS))


def test_tier_change_matches_recompute_with_new_tiers(spark, awkward, tmp_path):
    table_names = ("auctions", "bidders", "bids")
    tables = {
        name: [tuple(row.values()) for row in read_rows(awkward, name)]
        for name in table_names
    }
    standard_tiers_dir = write_inputs(
        tmp_path,
        bid_tiers=[tuple(map(amount, tier)) for tier in STANDARD_TIERS],
        **tables,
    )
    old, new = (
        {
            row["auction_id"]: (row["price"], row["leader_id"])
            for row in SqlResults(input_dir)["auction_state"].to_pylist()
        }
        for input_dir in (awkward, standard_tiers_dir)
    )
    expected = [
        (key, *old[key], *new[key], new[key][0] - old[key][0])
        for key in sorted(old)
        if old[key] != new[key]
    ]
    assert expected and collect_tuples(auction_tier_change(spark, awkward)) == expected


def test_sql_lookup_functions(spark, house):
    register_functions(
        resolve.auction_state(
            house.auctions, house.resolve([(1, 70, "10"), (1, 72, "9")])
        ),
        house.tiers,
    )
    result_df = spark.sql(
        """
        SELECT bid_id, bid_increment(bid_limit), starting_bid(auction_id), bid_limit(auction_id), high_bid(auction_id),
               effective_bid(auction_id), effective_bidder(auction_id),
               is_valid_bid(bid_limit, auction_id), is_high_bid(bid_limit, auction_id)
        FROM {pending}""",
        pending=house.bids([(1, 73, "10"), (2, 73, "0.995"), (55, 73, "30")]),
    )
    result_df = result_df.toDF("bid_id", *"abcdefgh")
    assert lines(result_df, *"abcdefgh") == [
        "0.5 0.01 10 10 9.5 70 True False",
        "None 0.25 None None None None False False",
        "1 None None None None None False False",
    ]


def test_sql_bid_increment_supports_thousands_of_tiers(spark):
    # Tiers are separated by gaps, except that every seventh tier overlaps the next.
    bound_exprs = (
        "(id - 100) * 3 AS low_amount",
        "(id - 100) * 3 + IF(id % 7 = 0, 4, 2) AS high_amount",
    )
    tiers_df = conform_to_schema(
        spark.range(5000).selectExpr(*bound_exprs, "id AS bid_increment"),
        BID_TIERS.columns,
    )
    amounts_df = spark.range(-700, 30_000).selectExpr(
        "CAST(nullif(id, 5) / 2 AS decimal(19,4)) AS offer"
    )
    register_functions(
        empty(spark, {**PRICED_AUCTIONS.columns, "leader_limit": MONEY}), tiers_df
    )
    sql_df = spark.sql(
        "SELECT offer, bid_increment(offer) AS increment FROM {amounts}",
        amounts=amounts_df,
    )
    assert collect_tuples(sql_df) == collect_tuples(
        with_increment(amounts_df, tiers_df, "offer")
    )
