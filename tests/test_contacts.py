"""Tests for contact ingestion and fuzzy matching against a brute-force reference. All names are fictitious."""

from collections import Counter
from datetime import date
from itertools import combinations

import pytest

from ledgerfold.contacts import duplicates
from ledgerfold.contacts.intake import insert_if_absent, insert_results
from ledgerfold.jobs.contacts import summarize_contacts
from ledgerfold.operators.timeline import TASK_ROWS_SETTING
from ledgerfold.plans import contacts as queries
from ledgerfold.sources.inputs import Inputs
from ledgerfold.sources.schemas import CONTACT_REQUESTS, CONTACTS
from tests.support import SqlResults, at, make_df, read_rows, settings, collect_tuples


def distance(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for position, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[position] + (left_char != right_char),
                    prev_row[position + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def single_edit_variants(text):
    return {
        text[:position] + "😀" + text[position + width :]
        for position in range(len(text) + 1)
        for width in (0, 1)
    }


def match_name_distance(left, right):
    """Return the Levenshtein distance between normalized names, or None if birth dates are null or differ."""
    if left["date_of_birth"] is None or left["date_of_birth"] != right["date_of_birth"]:
        return None
    return distance(
        *(
            f"{person['first_name'].strip(' ')} {person['last_name'].strip(' ')}".lower()
            for person in (left, right)
        )
    )


@pytest.fixture(scope="module")
def near_pairs(awkward):
    contacts = sorted(
        read_rows(awkward, "contacts"), key=lambda contact: contact["contact_id"]
    )
    pairs = (
        (
            a["contact_id"],
            b["contact_id"],
            a["date_of_birth"],
            match_name_distance(a, b),
        )
        for a, b in combinations(contacts, 2)
    )
    return [pair for pair in pairs if pair[3] in (0, 1)]


@pytest.fixture(scope="module")
def typed_requests(awkward):
    return sorted(
        SqlResults(awkward)["typed_requests"].to_pylist(),
        key=lambda request: request["request_id"],
    )


def make_contact_requests(spark, people):
    return make_df(
        spark,
        CONTACT_REQUESTS,
        [(n, *person, at(n)) for n, person in enumerate(people)],
    )


@pytest.mark.parametrize(("comparison", "last_id"), [("exact", 5), ("caseless", None)])
def test_insert_assigns_expected_contact_ids(spark, comparison, last_id):
    dates_and_flags = [
        ("2001-06-09", 0),
        ("2001-06-09", 1),
        ("2001-06-10", 0),
        (None, 0),
        (None, 0),
    ]
    requests_df = make_contact_requests(
        spark,
        [("Ann", "Lee", *fields) for fields in dates_and_flags]
        + [("ANN", "Lee", "2001-06-09", 0)],
    )
    results = collect_tuples(
        insert_results(make_df(spark, CONTACTS, []), requests_df, comparison),
        "request_id",
        "contact_id",
        "allow_phone",
    )
    assert [contact_id for _, contact_id, _ in results] == [1, None, 2, 3, 4, last_id]
    assert results[0][2] is False


def test_insert_is_idempotent_for_requests_with_birth_dates(spark):
    requests_df = make_contact_requests(
        spark, [("Ann", "Lee", "2001-06-09", 0), ("Bo", "x" * 45, "1999-01-01", 1)]
    )
    contacts_df = insert_if_absent(make_df(spark, CONTACTS, []), requests_df)
    assert collect_tuples(insert_if_absent(contacts_df, requests_df)) == collect_tuples(
        contacts_df
    )


@pytest.mark.parametrize("block", [256, 4])
def test_fuzzy_matches_equal_brute_force(
    spark, awkward, near_pairs, monkeypatch, block
):
    monkeypatch.setattr(duplicates, "PAIR_BLOCK", block)
    assert collect_tuples(queries.contact_near_matches(spark, awkward)) == near_pairs


def test_long_names_are_compared_without_truncation(spark):
    names = ["a" * 300 + "b", "a" * 300 + "c", "a" * 300, "a" * 299 + "cd"]
    contacts_df = make_df(
        spark,
        CONTACTS,
        [(n, "", name, date(2000, 1, 1), True, at(0)) for n, name in enumerate(names)],
    )
    assert collect_tuples(
        duplicates.find_fuzzy_matches(contacts_df), "contact_a", "contact_b"
    ) == [(0, 1), (0, 2), (1, 2)]


def test_fuzzy_matching_finds_single_edit_at_any_position(spark):
    """Each pair has a unique birth date, so it cannot be matched through a third name."""
    pairs = []
    for first, last in [
        ("", ""),
        ("", "a"),
        ("a", "b"),
        ("ab", "c"),
        ("ab", "cd"),
        ("abc", "defg"),
    ]:
        pairs += [
            ((first, last), (variant, last)) for variant in single_edit_variants(first)
        ]
        pairs += [
            ((first, last), (first, variant)) for variant in single_edit_variants(last)
        ]
    people = [
        (*person, date.fromordinal(700_000 + day))
        for day, pair in enumerate(pairs)
        for person in pair
    ]
    contacts_df = make_df(
        spark, CONTACTS, [(n, *person, True, at(0)) for n, person in enumerate(people)]
    )
    matches = collect_tuples(
        duplicates.find_fuzzy_matches(contacts_df), "contact_a", "contact_b", "distance"
    )
    assert matches == [(2 * n, 2 * n + 1, 1) for n in range(len(pairs))]


def test_clusters_match_connected_components(spark, awkward, near_pairs):
    cluster_ids = {
        contact["contact_id"]: contact["contact_id"]
        for contact in read_rows(awkward, "contacts")
    }
    for left_id, right_id, _, _ in near_pairs:
        min_root, max_root = sorted((cluster_ids[left_id], cluster_ids[right_id]))
        cluster_ids = {
            member: min_root if root == max_root else root
            for member, root in cluster_ids.items()
        }
    cluster_sizes = Counter(cluster_ids.values())
    assert collect_tuples(queries.contact_clusters(spark, awkward)) == sorted(
        (member, root, cluster_sizes[root]) for member, root in cluster_ids.items()
    )


@pytest.mark.parametrize("task_rows", ["250000", "10"])
def test_fuzzy_insert_matches_sequential_reference(
    spark, awkward, typed_requests, task_rows
):
    contacts = read_rows(awkward, "contacts")
    expected = []
    last_id = max(contact["contact_id"] for contact in contacts)
    for request in typed_requests:
        status = request["fault"] or (
            "duplicate"
            if any(
                match_name_distance(request, existing) in (0, 1)
                for existing in contacts
            )
            else "inserted"
        )
        if status == "inserted":
            contacts.append(request)
            last_id += 1
        expected.append(
            (request["request_id"], status, last_id if status == "inserted" else None)
        )
    with settings(spark, {TASK_ROWS_SETTING: task_rows}):
        assert collect_tuples(queries.contact_insert_fuzzy(spark, awkward)) == expected


def test_rejected_request_does_not_block_later_inserts(spark, tiny_tasks):
    chars = [chr(0x4E00 + n) for n in range(40)]
    requests_df = make_contact_requests(
        spark,
        [(chars[n // 2], chars[(n + 1) // 2], "1900-01-01", 1) for n in range(25)],
    )
    statuses = collect_tuples(
        insert_results(make_df(spark, CONTACTS, []), requests_df, "fuzzy"),
        "status",
        by="request_id",
    )
    assert statuses == [("duplicate" if n % 2 else "inserted",) for n in range(25)]


def test_prescreen_has_no_false_negatives_and_few_false_positives(
    spark, awkward, typed_requests
):
    def get_match_key(row):
        return row["first_name"], row["last_name"], row["date_of_birth"]

    existing_keys = set(map(get_match_key, read_rows(awkward, "contacts")))
    results = dict(collect_tuples(queries.contact_prescreen(spark, awkward)))
    valid_requests = {
        request["request_id"]: get_match_key(request)
        for request in typed_requests
        if not request["fault"]
    }
    assert results.keys() == valid_requests.keys()
    assert all(
        results[request_id] == (key[2] is not None)
        for request_id, key in valid_requests.items()
        if key in existing_keys or key[2] is None
    )
    assert (
        len(
            {
                key
                for request_id, key in valid_requests.items()
                if results[request_id] and key not in existing_keys
            }
        )
        <= 5
    )


def test_contact_summary_contains_no_names(spark, awkward, store):
    summarize_contacts(Inputs(spark, awkward), store)
    assert store.read("contact_filter").dtypes == [
        ("word", "bigint"),
        ("bits", "bigint"),
    ]
