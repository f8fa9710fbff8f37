"""Insert each requested contact unless one with the same name and birth date already exists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerfold.contacts.fuzzy import admit_unlike
from ledgerfold.functions.moments import parse_date
from ledgerfold.functions.text import caseless
from ledgerfold.operators.constraints import any_null
from ledgerfold.operators.frames import summarize
from ledgerfold.operators.ids import assign_ids, next_id
from ledgerfold.operators.joins import attach
from ledgerfold.operators.tables import get_first_ids_for_new_keys
from ledgerfold.sources.schemas import CONTACT_REQUESTS, CONTACTS
from ledgerfold.sources.scratch import materialize

PERSON_KEY = ["first_name", "last_name", "date_of_birth"]


def convert_requests(requests: DataFrame) -> DataFrame:
    """Convert distinct requests to the contact schema, truncating names and recording any error in ``fault``."""
    parsed = requests.distinct().withColumn(
        "date_of_birth", parse_date(col("birth_date_text"))
    )
    fault = f"""
        CASE WHEN {any_null(CONTACT_REQUESTS.required)} THEN 'missing_value'
             WHEN birth_date_text IS NOT NULL AND date_of_birth IS NULL THEN 'bad_date' END AS fault"""
    names = (
        f"left({name}, {width}) AS {name}" for name, width in CONTACTS.widths.items()
    )
    return parsed.selectExpr(
        "request_id",
        *names,
        "date_of_birth",
        "allow_phone != 0 AS allow_phone",
        "requested_at AS created_at",
        fault,
    )


def _admit_new_exact(requests: DataFrame, contacts: DataFrame) -> DataFrame:
    return get_first_ids_for_new_keys(requests, contacts, PERSON_KEY, "request_id")


def _admit_new_case_insensitive(requests: DataFrame, contacts: DataFrame) -> DataFrame:
    normalized_names = {name: caseless(name) for name in ("first_name", "last_name")}
    return _admit_new_exact(
        requests.withColumns(normalized_names), contacts.withColumns(normalized_names)
    )


COMPARISONS = {
    "exact": _admit_new_exact,
    "caseless": _admit_new_case_insensitive,
    "fuzzy": admit_unlike,
}


def insert_results(
    contacts: DataFrame,
    requests: DataFrame,
    comparison: str = "exact",
    first_id: int | None = None,
) -> DataFrame:
    """Process distinct requests in arrival order and return each one's ``status`` and, if inserted, its contact.

    ``comparison`` is ``exact``, ``caseless`` (ignoring case and trailing spaces) or ``fuzzy`` (within one edit). A
    null birth date never matches, so a valid request without one is always inserted. Duplicates change nothing and
    get a null ``contact_id``. New ids start at ``first_id``, which defaults to the largest stored id plus one.
    """
    parsed = materialize(convert_requests(requests))
    valid = parsed.where("fault IS NULL")
    admitted = COMPARISONS[comparison](
        valid.where("date_of_birth IS NOT NULL"), contacts
    )
    admitted = materialize(
        admitted.union(valid.where("date_of_birth IS NULL").select("request_id"))
    )
    start_id = next_id("contact_id", contacts) if first_id is None else first_id
    assigned_ids = assign_ids(admitted, ["request_id"], "contact_id", start_id)
    status_expr = (
        "coalesce(fault, IF(contact_id IS NULL, 'duplicate', 'inserted')) AS status"
    )
    contact_exprs = (
        f"IF(contact_id IS NULL, NULL, {name}) AS {name}" for name in CONTACTS.columns
    )
    return parsed.join(assigned_ids, "request_id", "left").selectExpr(
        "request_id", status_expr, *contact_exprs
    )


def new_contacts(results: DataFrame) -> DataFrame:
    """Return the contacts inserted by :func:`insert_results`."""
    return results.where("status = 'inserted'").select(*CONTACTS.columns)


def insert_if_absent(
    contacts: DataFrame, requests: DataFrame, comparison: str = "exact"
) -> DataFrame:
    """Return the contact table with the new contacts appended."""
    return contacts.unionByName(
        new_contacts(insert_results(contacts, requests, comparison))
    )


def count_contact_matches(contacts: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the contacts matching each distinct request by last name, full name, and full name plus birth date."""
    by_person = summarize(
        contacts, PERSON_KEY, full_matches="count(*)", contact_id="min(contact_id)"
    )
    by_name = summarize(contacts, PERSON_KEY[:2], name_matches="count(*)")
    by_last_name = summarize(contacts, ["last_name"], last_name_matches="count(*)")
    joined = convert_requests(requests).select("request_id", *PERSON_KEY)
    joined = attach(
        attach(attach(joined, by_person, PERSON_KEY), by_name, PERSON_KEY[:2]),
        by_last_name,
        ["last_name"],
    )
    count_cols = ["last_name_matches", "name_matches", "full_matches"]
    return joined.fillna(0, count_cols).select("request_id", *count_cols, "contact_id")


def consent_conflicts(contacts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return existing or new contacts whose latest duplicate request has a different ``allow_phone`` value."""
    results = materialize(insert_results(contacts, requests))
    duplicates = convert_requests(requests).join(
        results.where("status = 'duplicate'").select("request_id"), "request_id"
    )
    latest_duplicates = summarize(
        duplicates,
        PERSON_KEY,
        latest="max(struct(created_at, request_id, allow_phone))",
        duplicate_count="count(*)",
    )
    matched = attach(
        contacts.unionByName(new_contacts(results)),
        latest_duplicates,
        PERSON_KEY,
        "inner",
    )
    return matched.where("allow_phone != latest.allow_phone").selectExpr(
        "contact_id",
        "allow_phone AS stored_allow_phone",
        "latest.request_id",
        "latest.created_at AS requested_at",
        "duplicate_count",
    )
