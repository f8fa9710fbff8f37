"""Detect duplicate contacts whose names differ by case, leading or trailing spaces, or a typo."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, trim

from ledgerfold.contacts.intake import PERSON_KEY
from ledgerfold.contacts.names import (
    BUCKET_KEY,
    OVER_BUCKET,
    match_name,
    shared_buckets,
)
from ledgerfold.functions.text import lower_case
from ledgerfold.operators.frames import summarize
from ledgerfold.operators.graphs import connected_components
from ledgerfold.operators.joins import attach
from ledgerfold.operators.timeline import task_count
from ledgerfold.sources.scratch import materialize

_SPELLING_KEY = ["date_of_birth", "name"]
# Contacts with the same spelling are salted into blocks of about this size, so no single task emits all their pairs.
PAIR_BLOCK = 256


def _normalize_names(contacts: DataFrame) -> DataFrame:
    return contacts.withColumns(
        {column: lower_case(trim(column)) for column in ("first_name", "last_name")}
    )


def duplicate_groups(contacts: DataFrame) -> DataFrame:
    """Assign each contact a ``survivor_id``: the oldest record with the same birth date and normalized names."""
    normalized = _normalize_names(contacts)
    groups = summarize(
        normalized,
        PERSON_KEY,
        survivor="min(struct(created_at, contact_id)).contact_id",
        members="count(*)",
    )
    return attach(normalized, groups, PERSON_KEY).selectExpr(
        "contact_id",
        "coalesce(survivor, contact_id) AS survivor_id",
        "coalesce(members, 1) AS group_size",
    )


def find_undated_duplicates(contacts: DataFrame) -> DataFrame:
    """Find duplicate names where at least one record has no birth date. Ingestion cannot detect these.

    ``likely_contact_id`` is the oldest record with that name and a birth date, if all such records agree on the date.
    """
    name_stats = summarize(
        _normalize_names(contacts),
        ["first_name", "last_name"],
        undated_contacts="count_if(date_of_birth IS NULL)",
        dated_contacts="count(date_of_birth)",
        likely_contact_id="""IF(
            min(date_of_birth) = max(date_of_birth),
            min(IF(date_of_birth IS NULL, NULL, struct(created_at, contact_id))).contact_id,
            NULL)""",
    )
    return name_stats.where(
        "undated_contacts > 0 AND undated_contacts + dated_contacts > 1"
    )


def _get_distinct_spellings(contacts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return contacts with their match name, and the distinct names per birth date, keyed by minimum contact id."""
    contact_names = contacts.select(
        "contact_id", "date_of_birth", match_name().alias("name")
    )
    with_birth_date = contact_names.where("date_of_birth IS NOT NULL")
    return contact_names, materialize(
        summarize(
            with_birth_date,
            _SPELLING_KEY,
            spelling="min(contact_id)",
            members="count(*)",
        )
    )


def find_fuzzy_matches(contacts: DataFrame) -> DataFrame:
    """Find all pairs of contacts with the same birth date and match names within an edit distance of one.

    Matching runs on distinct spellings and generates only true matches. Contacts are joined back at the end.
    """
    contact_names, spellings = _get_distinct_spellings(contacts)
    spellings = spellings.withColumn("blocks", ceil(col("members") / PAIR_BLOCK))
    salted_contacts = contact_names.join(spellings, _SPELLING_KEY).selectExpr(
        "struct(spelling, pmod(xxhash64(contact_id), blocks) AS number) AS block",
        "contact_id",
        "date_of_birth",
    )
    block_pairs = _matching_blocks(spellings)

    def join_contacts(block_col: str) -> DataFrame:
        joined = block_pairs.join(salted_contacts, col(block_col) == col("block")).drop(
            "block"
        )
        # Each block pair fans out to far more rows than it holds, so AQE must not coalesce these small partitions.
        return joined.repartition(task_count(contacts.sparkSession), "one", "other")

    pairs = (
        join_contacts("one")
        .alias("a")
        .join(join_contacts("other").alias("b"), ["one", "other"])
    )
    return pairs.where("one != other OR a.contact_id < b.contact_id").selectExpr(
        "least(a.contact_id, b.contact_id) AS contact_a",
        "greatest(a.contact_id, b.contact_id) AS contact_b",
        "a.date_of_birth",
        "IF(one.spelling = other.spelling, 0, 1) AS distance",
    )


def _matching_blocks(spellings: DataFrame) -> DataFrame:
    """Return each unordered pair of blocks (``one``, ``other``) whose spellings are equal or one edit apart."""
    spelling_struct = "struct(spelling, blocks)"
    bucketed = materialize(shared_buckets(spellings.drop("members")))
    spelling_pairs = bucketed.selectExpr(*BUCKET_KEY, f"{spelling_struct} AS a").join(
        bucketed.selectExpr(*BUCKET_KEY, f"{spelling_struct} AS b"), BUCKET_KEY
    )
    fuzzy_matches = spelling_pairs.where("a < b").select("a", "b").distinct()
    exact_matches = spellings.where("members > 1").selectExpr(
        spelling_struct, spelling_struct
    )
    return (
        fuzzy_matches.union(exact_matches)
        .selectExpr("*", "explode(sequence(0, a.blocks - 1)) AS number")
        .selectExpr("struct(a.spelling, number) AS one", "b")
        .selectExpr("*", "explode(sequence(0, b.blocks - 1)) AS number")
        .selectExpr("one", "struct(b.spelling, number) AS other")
        .where("one <= other")
    )


def cluster_contacts(contacts: DataFrame) -> DataFrame:
    """Assign each contact a ``cluster_id``: the smallest contact id in its connected component of fuzzy matches.

    To avoid generating all pairs, each spelling is linked only to the lowest spelling id in each of its buckets.
    """
    contact_names, spellings = _get_distinct_spellings(contacts)
    edges = shared_buckets(spellings.drop("members")).selectExpr(
        "spelling", f"min(spelling) {OVER_BUCKET} AS lowest"
    )
    components = connected_components(edges, "spelling", "lowest").toDF(
        "spelling", "root"
    )
    clustered = spellings.join(components, "spelling", "left").selectExpr(
        *_SPELLING_KEY, "members", "coalesce(root, spelling) AS root"
    )
    with_cluster_size = attach(
        clustered.drop("members"),
        summarize(clustered, ["root"], size="sum(members)"),
        ["root"],
    )
    return contact_names.join(with_cluster_size, _SPELLING_KEY, "left").selectExpr(
        "contact_id",
        "coalesce(root, contact_id) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )
