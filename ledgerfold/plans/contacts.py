"""Queries on contacts and contact insert requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerfold.contacts import duplicates, intake
from ledgerfold.jobs.contacts import (
    merge_duplicates,
    prescreen,
    renumber_contacts,
    summarize_contacts,
    take_in_contacts,
)
from ledgerfold.operators.ids import next_id
from ledgerfold.plans.runs import run_job
from ledgerfold.sources.inputs import Inputs


def _run_contact_intake(spark: SparkSession, folder: str, comparison: str) -> DataFrame:
    return run_job(take_in_contacts, spark, folder, comparison=comparison).read(
        "contact_answers"
    )


def contact_insert_result(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's result: the inserted contact or the rejection reason."""
    return _run_contact_intake(spark, folder, "exact")


def contact_insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contact table after intake, with newly inserted rows flagged."""
    first_new_id = next_id("contact_id", Inputs(spark, folder).contacts)
    return (
        run_job(take_in_contacts, spark, folder)
        .read("contacts")
        .withColumn("is_new", col("contact_id") >= first_new_id)
    )


def contact_insert_caseless(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's result when name matching ignores case and trailing spaces."""
    return _run_contact_intake(spark, folder, "caseless").select(
        "request_id", "status", "contact_id", "first_name", "last_name"
    )


def contact_insert_fuzzy(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's result when names within one edit of an existing contact also count as duplicates."""
    return _run_contact_intake(spark, folder, "fuzzy").select(
        "request_id", "status", "contact_id"
    )


def contact_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Count the existing contacts that match each request on last name, full name, and full name plus birth date."""
    inputs = Inputs(spark, folder)
    return intake.count_contact_matches(inputs.contacts, inputs.requests)


def contact_prescreen(spark: SparkSession, folder: str) -> DataFrame:
    """Check each request for a possible match against a compact summary of existing contacts."""
    return prescreen(
        Inputs(spark, folder).requests, run_job(summarize_contacts, spark, folder)
    )


def contact_consent_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return contacts whose stored phone consent differs from their latest request."""
    inputs = Inputs(spark, folder)
    return intake.consent_conflicts(inputs.contacts, inputs.requests)


def contact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each contact to the oldest record in its duplicate group, ignoring case and leading or trailing spaces."""
    return run_job(merge_duplicates, spark, folder).read("contact_survivors")


def contact_undated_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate names where at least one row has a null birth date."""
    return duplicates.find_undated_duplicates(Inputs(spark, folder).contacts)


def contact_near_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of contacts with the same birth date and names at most one edit apart."""
    return duplicates.find_fuzzy_matches(Inputs(spark, folder).contacts)


def contact_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster contacts that represent the same person using transitive fuzzy matches."""
    return duplicates.cluster_contacts(Inputs(spark, folder).contacts)


def assign_ids_restart(
    spark: SparkSession, folder: str, start: int = 1, step: int = 1
) -> DataFrame:
    """Renumber contacts without gaps and flag new IDs that would collide with existing ones."""
    return run_job(renumber_contacts, spark, folder, start=start, step=step).read(
        "contact_id_map"
    )
