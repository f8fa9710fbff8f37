"""Test job idempotency, recovery from interruption and incremental processing."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from ledgerfold import cli
from ledgerfold.jobs import audit, bid_log, bidding, bookings, fuel, reconcile, setup
from ledgerfold.operators.constraints import IntegrityError
from ledgerfold.session import run_in_parallel
from ledgerfold.sources import files
from ledgerfold.sources.inputs import Inputs
from ledgerfold.sources.schemas import BIDS
from ledgerfold.sources.store import Store
from tests.support import (
    SqlResults,
    amount,
    assert_same_table,
    at,
    read_store_tables,
    make_df,
    collect_tuples,
    write_inputs,
)

INCREMENTAL_JOBS = [
    "submit-calls",
    "load-bid-log",
    "run-bids",
    "run-calls",
    "correct-late-bids",
    "update-cars",
    "merge-changes",
    "take-in-contacts",
]
OVERWRITE_JOBS = [
    "set-up-auctions",
    "set-up-fuel",
    "resolve-bids",
    "merge-duplicates",
    "export-audit-log",
]
AUCTION_INPUTS = {
    "bid_tiers": [(amount("0.01"), amount("999"), amount("1"))],
    "auctions": [(1, None, "lot", amount("5"))],
    "bidders": [(70, None, None, None), (71, None, None, None)],
    "bids": [(10, 1, 70, at(50), amount("20"))],
}


def stop(*_):
    raise InterruptedError


@pytest.fixture(scope="module")
def two_runs(spark, awkward):
    """Run each job twice on the same input and return the tables published after each run."""

    def run_twice(job):
        store, snapshots = Store.temporary(spark), []
        for _ in range(2):
            job(Inputs(spark, awkward), store)
            snapshots.append(read_store_tables(store))
        return snapshots

    job_names = INCREMENTAL_JOBS + OVERWRITE_JOBS
    return dict(
        zip(
            job_names,
            run_in_parallel(
                spark, *(partial(run_twice, cli.JOBS[name]) for name in job_names)
            ),
        )
    )


@pytest.mark.parametrize("job", INCREMENTAL_JOBS + OVERWRITE_JOBS)
def test_job_is_idempotent(two_runs, job):
    first, second = two_runs[job]
    assert first.keys() == second.keys()
    for name, table in first.items():
        assert_same_table(second[name], table)


def test_published_bidding_tables_match_reference_results(two_runs, awkward):
    published = two_runs["resolve-bids"][0]
    sql_results = SqlResults(awkward)
    query_names = {
        "auctions": "auction_state",
        "bid_log": "bid_log_prune",
        "resolved_bids": "bid_resolve",
    }
    for name in bidding.TABLES:
        is_input = name == "bid_tiers"
        expected = (
            pq.read_table(f"{awkward}/{name}.parquet")
            if is_input
            else sql_results[query_names.get(name, name)]
        )
        assert_same_table(published[name].select(expected.column_names), expected)


def test_corrected_bookings_match_event_time_resolution(two_runs, awkward):
    booked_bids = two_runs["correct-late-bids"][0]["booked_bids"]
    assert_same_table(
        booked_bids, SqlResults(awkward)["bid_resolve"].select(booked_bids.column_names)
    )


def test_merge_duplicates_keeps_only_survivor_records(two_runs):
    published = two_runs["merge-duplicates"][0]
    survivor_ids = set(published["contact_survivors"]["survivor_id"].to_pylist())
    assert sorted(published["contacts"]["contact_id"].to_pylist()) == sorted(
        survivor_ids
    )


def test_run_calls_resumes_from_stored_state(spark, store, tmp_path):
    first_call = (5, "30", 71, 1, at(0))
    late_call = (3, "25", 70, 1, at(1))
    new_lot_call = (9, "8", 70, 2, at(2))
    bookings.run_calls(
        Inputs(
            spark,
            write_inputs(tmp_path / "one", **AUCTION_INPUTS, bid_calls=[first_call]),
        ),
        store,
    )
    auctions = [(auction_id, None, "lot", amount("5")) for auction_id in (1, 2, 3)]
    updated_tables = AUCTION_INPUTS | {
        "auctions": auctions,
        "bids": [],
        "bid_calls": [first_call, late_call, new_lot_call],
    }
    bookings.run_calls(
        Inputs(spark, write_inputs(tmp_path / "two", **updated_tables)), store
    )

    calls = collect_tuples(store.read("resolved_calls"), "bid_id", "call_id", "outcome")
    assert calls == [(11, 5, "takeover"), (12, 3, "raise"), (13, 9, "open")]
    assert collect_tuples(store.read("bid_history"), "history_id", "bid_id") == [
        (1, 10),
        (2, 11),
        (3, 12),
        (4, 13),
    ]
    states = collect_tuples(
        store.read("auctions"), "auction_id", "leader_id", "price", "bid_count"
    )
    assert states == [(1, 71, 26, 3), (2, 70, 5, 1), (3, None, None, 0)]


def test_incremental_fuel_run_applies_only_new_entries(spark, store, tmp_path):
    def run_batch(name, car_ids, entries):
        rows = [
            (entry_id, fillup_id, 9.0, car_id, 1, 10.0, 0.0, 200.0, at(0), at(entry_id))
            for entry_id, fillup_id, car_id in entries
        ]
        dimensions = {
            "cars": [(car_id, "van", 0.0, 40.0) for car_id in car_ids],
            "fuel_grades": [(1, "plain", 3.0)],
        }
        fuel.update_cars(
            Inputs(spark, write_inputs(tmp_path / name, fillups=rows, **dimensions)),
            store,
        )

    run_batch("one", [1], [(1, 100, 1)])
    run_batch("two", [1, 2, 3], [(1, 100, 1), (2, 100, 1), (3, 101, 1), (4, 102, 2)])
    assert collect_tuples(store.read("cars"), "car_id", "mpg", "fillup_count") == [
        (1, 25.0, 2),
        (2, 30.0, 1),
        (3, 40.0, 0),
    ]
    assert collect_tuples(store.read("fillup_rejects"), "entry_id", "reason") == [
        (2, "duplicate_key")
    ]


def test_feed_with_conflicting_bid_ids_is_not_published(spark, store, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        **AUCTION_INPUTS
        | {
            "bids": [(10, 1, 70, at(1), amount("20")), (10, 1, 71, at(2), amount("30"))]
        },
    )
    with pytest.raises(IntegrityError, match="do not add up"):
        bidding.resolve_all(Inputs(spark, input_dir), store)
    assert store.current().tables == {}


def test_restart_reprocesses_corrected_inputs_of_same_size(
    spark, store, tmp_path, monkeypatch
):
    def make_inputs(bidder_id, salary):
        tables = AUCTION_INPUTS | {"bidders": [(bidder_id, None, None, None)]}
        changes = [(1, "insert", 1, "Al", salary, 0, "ann", at(0))]
        return Inputs(
            spark, write_inputs(tmp_path / "in", **tables, employee_changes=changes)
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(fuel, "blend_fillups", stop)
        reconcile.run_all(make_inputs(71, 100), store)
    reconcile.run_all(make_inputs(70, 200), store)
    assert collect_tuples(store.read("run_report")) == [
        ("bids", "open", 1, 1),
        ("employee_changes", "applied", 1, 1),
    ]
    assert collect_tuples(
        Store(spark, f"{store.folder}/employee_changes").read("audit_log"), "new_salary"
    ) == [(200,)]


def test_append_load_rejects_duplicate_bid_ids_within_batch(spark, store):
    first = (10, 1, 70, at(1), amount("20"))
    second = (10, 1, 71, at(2), amount("30"))
    bid_log.append_load(store, 1, make_df(spark, BIDS, [second, first, second]), None)
    assert collect_tuples(store.read("bid_log"), *BIDS.columns) == [first]
    assert collect_tuples(
        store.read("bid_log_rejects"), "bidder_id", "reason", "copies"
    ) == [(71, "duplicate_key", 2)]


def test_initialized_store_processes_calls_exactly_once_after_interruption(
    spark, store, tmp_path, monkeypatch
):
    bidder_with_long_rating = (72, None, None, "A+")
    calls = [
        (1, "30", 71, 55, at(0)),
        (2, "30", 71, 1, at(1)),
        (3, "25", 70, 1, at(2)),
        (4, "9", 70, 1, at(3)),
    ]
    tables = AUCTION_INPUTS | {
        "bidders": [*AUCTION_INPUTS["bidders"], bidder_with_long_rating],
        "bid_calls": [*calls, (5, "99", 72, 1, at(4))],
    }
    inputs = Inputs(spark, write_inputs(tmp_path / "in", **tables))
    setup.set_up_auction_store(inputs, store)
    bidding.resolve_all(inputs, store)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_text", stop)
        bookings.run_calls(inputs, store)
    for job in (bookings.run_calls, bookings.run_bids, bookings.run_calls):
        job(inputs, store)

    assert collect_tuples(store.read("call_replies"), "call_id", "message") == [
        (1, "Error: invalid auction id"),
        (
            2,
            "Congratulations! Your bid of 30.00 is currently effective at 20.00 the high bid.",
        ),
        (3, "your bid of 25.00 has been outbid"),
        (4, "Sorry your bid is not valid"),
        (5, None),
    ]
    assert collect_tuples(store.read("bid_log"), "bid_id") == [(10,), (12,), (13,)]
    assert collect_tuples(store.read("bid_history"), "history_id", "bid_id") == [
        (1, 10),
        (2, 12),
        (3, 13),
        (4, 14),
    ]
    assert collect_tuples(store.read("auctions"), "title", "leader_id", "price") == [
        ("lot", 71, 26)
    ]

    setup.set_up_auction_store(inputs, store)
    bid_log.submit_calls(inputs, store)
    assert collect_tuples(store.read("bid_log"), "call_id", "bid_id") == [
        (call_id, 10 + call_id) for call_id in range(1, 6)
    ]
    with pytest.raises(ValueError, match="not set up for fuel"):
        setup.set_up_fuel_store(inputs, store)


def test_initialized_store_applies_fillup_exactly_once(spark, store, tmp_path):
    entries = [
        (entry_id, 7, 30.0, car_id, 1, 10.0, 0.0, 290.5, at(0), at(1))
        for entry_id, car_id in [(1, 2), (2, 1)]
    ]
    dimensions = {
        "cars": [(1, "van", 0.0, 30.5), (2, "x" * 41, 0.0, 30.5)],
        "fuel_grades": [(1, "plain", 3.0)],
    }
    inputs = Inputs(spark, write_inputs(tmp_path / "in", fillups=entries, **dimensions))
    for job in (setup.set_up_fuel_store, fuel.update_cars, fuel.update_cars):
        job(inputs, store)
    assert collect_tuples(store.read("cars"), "car_id", "mpg") == [(1, 29.75)]
    assert collect_tuples(store.read("fillup_rejects"), "entry_id", "reason") == [
        (1, "unknown_car")
    ]


def test_undo_login_is_idempotent_and_preserves_later_changes_by_others(
    spark, store, tmp_path
):
    operations = [
        ("update", 1, 11, "Bot "),
        ("update", 1, 12, "bot"),
        ("update", 2, 21, "bot"),
        ("update", 2, 22, None),
        ("delete", 3, None, "bot"),
        ("insert", 4, 40, "bot"),
    ]
    changes = [
        (i, op, employee_id, "Al", salary, None, login, at(i))
        for i, (op, employee_id, salary, login) in enumerate(operations)
    ]
    employees = [
        (employee_id, "Al", 10 * employee_id, None) for employee_id in (1, 2, 3)
    ]
    inputs = Inputs(
        spark,
        write_inputs(tmp_path / "in", employees=employees, employee_changes=changes),
    )
    for _ in range(2):
        audit.undo_login(inputs, store, "BOT", user="repair", at=at(1))
    assert collect_tuples(store.read("employees"), "employee_id", "salary") == [
        (1, 10),
        (2, 22),
        (3, 30),
    ]
    repairs_df = store.read("audit_log").where("edited_by = 'repair'")
    assert store.read("audit_log").count() == len(operations) + 3
    assert collect_tuples(
        repairs_df, "employee_id", "op", "old_salary", "new_salary"
    ) == [(1, "update", 12, 10), (3, "insert", None, 30), (4, "delete", 40, None)]


def test_cli_subcommands(spark, tmp_path, capsys):
    input_args = ["--input", write_inputs(tmp_path / "in", **AUCTION_INPUTS)]
    cli.main(
        [
            "run",
            "resolve-bids",
            *input_args,
            "--output",
            f"{tmp_path}/batch",
            "--rules",
            "trigger",
            "--tables",
            "auctions",
        ]
    )
    cli.main(
        [
            "stream",
            "bids",
            *input_args,
            "--output",
            f"{tmp_path}/live",
            "--inbox",
            f"{tmp_path}/inbox",
            "--backfill",
            "1",
        ]
    )
    for store_dir in ("batch", "live"):
        cli.main(
            [
                "sql",
                "SELECT concat(leader_id, ' pays ', price) FROM auctions",
                "--store",
                f"{tmp_path}/{store_dir}",
            ]
        )
        assert "70 pays 5.0000" in capsys.readouterr().out
    cli.main(
        ["sql", "SELECT high_bid(1) + bid_increment(7)", "--store", f"{tmp_path}/live"]
    )
    assert "21.0000" in capsys.readouterr().out
    cli.main(["query", "bid_open", *input_args, "--output", f"{tmp_path}/result"])
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/result"), "bid_id") == [(10,)]
