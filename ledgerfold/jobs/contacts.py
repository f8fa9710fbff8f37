"""Process contact requests and maintain the contacts table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from ledgerfold.contacts.duplicates import duplicate_groups
from ledgerfold.contacts.intake import (
    PERSON_KEY,
    convert_requests,
    insert_results,
    new_contacts,
)
from ledgerfold.jobs.increments import next_free_id, unseen
from ledgerfold.operators.bloom import build_filter, probe_filter, required_word_count
from ledgerfold.operators.constraints import require_valid
from ledgerfold.operators.ids import assign_ids
from ledgerfold.operators.joins import flag_key_exists
from ledgerfold.session import run_in_parallel
from ledgerfold.sources.inputs import Inputs
from ledgerfold.sources.schemas import CONTACTS
from ledgerfold.sources.store import Draft, Release, Store


def admit_requests(
    draft: Draft, inputs: Inputs, requests: DataFrame, comparison: str
) -> None:
    """Record a result for each new request, append the new contacts and quarantine invalid requests unchanged."""
    is_first_run = not draft.has("contacts")
    contacts = inputs.contacts if is_first_run else draft.read("contacts")
    requests, first_id = run_in_parallel(
        inputs.spark,
        partial(unseen, draft, requests, "request_id", "contact_answers"),
        partial(next_free_id, draft, "contact_id", contacts),
    )
    results = draft.append(
        "contact_answers", insert_results(contacts, requests, comparison, first_id)
    )
    contacts_to_append = (
        contacts.unionByName(new_contacts(results))
        if is_first_run
        else new_contacts(results)
    )
    reject_reasons = results.where(
        "status IN ('missing_value', 'bad_date')"
    ).selectExpr("request_id", "status AS reason")
    run_in_parallel(
        inputs.spark,
        # New ids are greater than all stored ids, so previously published rows need no revalidation.
        lambda: require_valid(draft.append("contacts", contacts_to_append), CONTACTS),
        partial(
            draft.append,
            "request_rejects",
            requests.distinct().join(reject_reasons, "request_id"),
        ),
    )


def take_in_contacts(inputs: Inputs, store: Store, comparison: str = "exact") -> None:
    """Insert requested contacts that do not already exist and record a result for every new request."""
    with store.publish() as draft:
        draft.expect(job="take-in-contacts", comparison=comparison)
        admit_requests(draft, inputs, inputs.requests, comparison)


def merge_duplicates(inputs: Inputs, store: Store) -> None:
    """Deduplicate contacts, ignoring case and surrounding spaces, and publish the survivors and the id mapping."""
    with store.publish() as draft:
        draft.expect(job="merge-duplicates")
        survivor_map = draft.replace(
            "contact_survivors", duplicate_groups(inputs.contacts)
        )
        draft.replace(
            "contacts",
            inputs.contacts.join(
                survivor_map.where("contact_id != survivor_id"),
                "contact_id",
                "left_anti",
            ),
        )


def renumber_contacts(
    inputs: Inputs, store: Store, start: int = 1, step: int = 1
) -> None:
    """Publish a mapping to new ids in creation order, flagging those that collide with another contact's current id."""
    contacts = inputs.contacts.select("contact_id", "created_at")
    id_map = assign_ids(contacts, ["created_at", "contact_id"], "new_id", start, step)
    flagged = flag_key_exists(
        id_map, contacts.selectExpr("contact_id AS new_id"), "new_id", "is_held"
    )
    with store.publish() as draft:
        draft.replace(
            "contact_id_map",
            flagged.selectExpr(
                "contact_id", "new_id", "is_held AND new_id != contact_id AS collides"
            ),
        )


def summarize_contacts(inputs: Inputs, store: Store) -> None:
    """Publish a Bloom filter of existing contacts. It contains no names and uses a few bytes per contact."""
    with store.publish() as draft:
        word_count = draft.notes["filter_words"] = required_word_count(
            inputs.contacts.count()
        )
        draft.replace(
            "contact_filter", build_filter(inputs.contacts, PERSON_KEY, word_count)
        )


def prescreen(requests: DataFrame, release: Release) -> DataFrame:
    """Probe the published Bloom filter for each valid request. If ``maybe_known`` is false, the contact is new."""
    valid_requests = convert_requests(requests).where("fault IS NULL")
    probed = probe_filter(
        valid_requests,
        release.read("contact_filter"),
        PERSON_KEY,
        release.notes["filter_words"],
        "maybe_known",
    )
    return probed.select("request_id", "maybe_known")
