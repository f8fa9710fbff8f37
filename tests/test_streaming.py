"""Tests that streaming results are independent of batch boundaries, duplicate delivery and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import chain, count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerfold.sources.inputs import Inputs
from ledgerfold.sources.schemas import BIDS
from ledgerfold.sources.store import Store
from ledgerfold.streaming.followers import BIDDER_SESSIONS, STREAMING_JOBS
from tests.support import (
    make_arrow_table,
    at,
    read_store_tables,
    make_df,
    read_rows,
    collect_tuples,
)

# Streaming job -> output table -> (prerequisite statement, SQL query for the expected final contents).
EXPECTED = {
    "bids": {
        "resolved_bids": ("stream_bids", "FROM stream_bids"),
        "auctions": ("stream_auction_state", "FROM stream_auction_state"),
        "bid_rejects": (
            "stream_bids",
            "SELECT bid_id, outcome AS reason FROM stream_bids WHERE outcome SIMILAR TO '(missing|unknown|rolled)_.*'",
        ),
    },
    "trigger-bids": {
        "resolved_bids": ("stream_bids_trigger", "FROM stream_bids_trigger")
    },
    "calls": {
        "call_replies": (
            "stream_bid_calls",
            "SELECT call_id, bid_id, outcome, message FROM stream_bid_calls",
        ),
        "bid_log": (
            "booked_bids",
            "SELECT bid_id, bid_limit FROM booked_bids WHERE queue = 'live' AND in_log",
        ),
        "bid_history": (
            "booked_bids",
            "SELECT history_id, bid_id, price FROM booked_bids WHERE queue = 'live' AND is_recorded",
        ),
    },
    "bid-hours": {"bid_hours": ("stream_bid_hourly", "FROM stream_bid_hourly")},
    "bidder-sessions": {
        "bidder_sessions": ("stream_bidder_sessions", "FROM stream_bidder_sessions")
    },
    "fillups": {
        "running_mpg": ("stream_fuel_mpg", "FROM stream_fuel_mpg"),
        "fillup_rejects": (
            "fillup_load",
            "SELECT entry_id, status AS reason FROM fillup_load WHERE status != 'accepted'",
        ),
        "cars": (
            "stream_fuel_mpg",
            "SELECT DISTINCT ON (car_id) car_id, IF(entry_id IS NULL, mpg, mpg_after) AS mpg "
            "FROM cars LEFT JOIN stream_fuel_mpg USING (car_id) ORDER BY entry_id DESC",
        ),
    },
    "changes": {
        "audit_log": ("stream_audit", "FROM stream_audit"),
        "change_rejects": (
            "judged_changes",
            "SELECT change_id, reason FROM judged_changes WHERE queue = 'arrival' AND reason > ''",
        ),
        "employees": (
            "stream_audit",
            "SELECT employee_id, IF(op IS NULL, salary, new_salary) AS salary FROM employees FULL JOIN "
            "(SELECT DISTINCT ON (employee_id) * FROM stream_audit ORDER BY change_id DESC) USING (employee_id) "
            "WHERE op IS DISTINCT FROM 'delete'",
        ),
    },
    "contacts": {
        "contact_answers": ("contact_insert_result", "FROM contact_insert_result"),
        "contacts": (
            "contact_insert_if_absent",
            "SELECT * EXCLUDE (is_new) FROM contact_insert_if_absent",
        ),
        "request_rejects": (
            "typed_requests",
            "SELECT DISTINCT r.*, fault AS reason FROM contact_requests AS r "
            "JOIN typed_requests USING (request_id) WHERE fault > ''",
        ),
    },
}
ORDER_INDEPENDENT_STREAMS = {"bid-hours", "bidder-sessions"}


class FailingStore(Store):
    """A store that simulates a writer failure immediately before or after a commit."""

    def __init__(self, store, is_published):
        super().__init__(store.spark, store.folder)
        self.is_published = is_published

    @contextmanager
    def publish(self):
        with super().publish() as draft:
            yield draft
            if not self.is_published:
                raise InterruptedError
        raise InterruptedError


def run_with_stops(spark, folder, inbox, name):
    """Run a streaming job on three overlapping batches, injecting failures before and after the second commit."""
    job = STREAMING_JOBS[name]
    inputs = Inputs(spark, folder)
    store = Store.temporary(spark)
    rng = random.Random(0)
    rows = sorted(
        (tuple(row.values()) for row in read_rows(folder, job.feed.name)),
        key=lambda row: row[0],
    )
    if name in ORDER_INDEPENDENT_STREAMS:
        rng.shuffle(rows)
    for batch_id, (start, end) in enumerate([(0, 37), (37, 300), (300, None)]):
        batch = rows[start:end] + rng.sample(rows[:start], start // 3)
        pq.write_table(
            make_arrow_table(job.feed, rng.sample(batch, len(batch))),
            f"{inbox}/{batch_id}.parquet",
        )
        for is_published in (False, True) if batch_id == 1 else ():
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                job.start(
                    inputs, inbox, FailingStore(store, is_published)
                ).awaitTermination()
        job.start(inputs, inbox, store).awaitTermination()
    return read_store_tables(store)


@pytest.fixture(scope="module")
def runs(spark, awkward, tmp_path_factory):
    with ThreadPoolExecutor(len(STREAMING_JOBS)) as pool:
        return {
            name: pool.submit(
                run_with_stops, spark, awkward, str(tmp_path_factory.mktemp(name)), name
            )
            for name in STREAMING_JOBS
        }


def test_late_bid_merges_sessions_in_running_stream(spark, awkward, store, tmp_path):
    def process_bid(bid_id, minutes, auction_id):
        pq.write_table(
            make_arrow_table(BIDS, [(bid_id, auction_id, 70, at(60 * minutes), None)]),
            tmp_path / "draft",
        )
        (tmp_path / "draft").rename(inbox / f"{bid_id}.parquet")
        query.processAllAvailable()
        return collect_tuples(store.read("bidder_sessions"))

    inbox = tmp_path / "inbox"
    inbox.mkdir()
    query = BIDDER_SESSIONS.start(
        Inputs(spark, awkward),
        str(inbox),
        store,
        interval="100 milliseconds",
        max_files=1,
    )
    try:
        process_bid(1, 60, auction_id=1)
        assert process_bid(2, 0, auction_id=1) == [
            (70, at(0), at(0), 1, 1),
            (70, at(3600), at(3600), 1, 1),
        ]
        assert process_bid(3, 30, auction_id=2) == [(70, at(0), at(3600), 3, 2)]
    finally:
        query.stop()


def compute_expected_sessions(bids):
    sessions = []
    for bidder_id, minute, auction_id in sorted(bids, key=lambda bid: bid[:2]):
        if (
            not sessions
            or sessions[-1][0] != bidder_id
            or minute > sessions[-1][1][-1] + 30
        ):
            sessions.append((bidder_id, [], set()))
        sessions[-1][1].append(minute)
        sessions[-1][2].add(auction_id)
    return [
        (
            bidder_id,
            at(60 * minutes[0]),
            at(60 * minutes[-1]),
            len(minutes),
            len(auction_ids - {None}),
        )
        for bidder_id, minutes, auction_ids in sessions
    ]


def tied_with_a_stored_start():
    """Build batches where a late bid matches a stored session's start time and others merge it with 40 more sessions."""
    initial_bids = [(1, minute, 1) for minute in (0, 10, *range(60, 2401, 60))]
    late_bids = [(1, minute, 1) for minute in (0, *range(30, 2371, 60))]
    return [
        batch + [(2, 999 * n, 1) for n in range(60 - len(batch))]
        for batch in (initial_bids, late_bids)
    ] + [[(3, 99 * n, 1) for n in range(60)]]


def in_any_order():
    """Build five batches of out-of-order bids from 100 bidders, using a small set of timestamps."""
    rng = random.Random(0)
    bids = [
        (rng.randrange(100), 15 * rng.randrange(90, 105), rng.choice([1, 2, 3, None]))
        for _ in range(900)
    ]
    return [bids[batch_id::5] for batch_id in range(5)]


@pytest.mark.parametrize("batches", [tied_with_a_stored_start, in_any_order])
def test_sessions_match_reference_implementation(spark, store, batches):
    bid_ids = count()
    for batch in batches():
        rows = [
            (next(bid_ids), auction_id, bidder_id, at(60 * minute), None)
            for bidder_id, minute, auction_id in batch
        ]
        with store.publish() as draft:
            BIDDER_SESSIONS.step(draft, None, make_df(spark, BIDS, rows))
    assert collect_tuples(store.read("bidder_sessions")) == compute_expected_sessions(
        chain.from_iterable(batches())
    )
