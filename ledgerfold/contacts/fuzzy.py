"""Fuzzy deduplication that rejects requests within one edit of a stored or previously admitted contact.

Rejected requests do not block later ones, so each decision depends on the decisions before it.
A request *claims* each bucket that its name shares with another name, and is admitted if none is occupied yet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerfold.contacts.names import (
    BUCKET_KEY,
    OVER_BUCKET,
    match_name,
    shared_buckets,
)
from ledgerfold.operators.frames import summarize, union_all
from ledgerfold.operators.graphs import connected_components
from ledgerfold.operators.joins import get_distinct_join_keys
from ledgerfold.operators.timeline import Timeline
from ledgerfold.sources.scratch import materialize

_BATCH_ROWS = 10_000


def admit_unlike(requests: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return the ``request_id`` of each request that is not a fuzzy duplicate. Birth dates must be non-null."""
    normalized = requests.withColumn("name", match_name())
    # Later requests for the same name are duplicates whether or not the first one is admitted.
    first_requests = summarize(
        normalized, ["date_of_birth", "name"], request_id="min(request_id)"
    )
    existing = contacts.join(
        get_distinct_join_keys(requests, ["date_of_birth"]),
        "date_of_birth",
        "left_semi",
    )
    existing = existing.select("date_of_birth", match_name().alias("name")).distinct()
    names = materialize(first_requests.unionByName(existing, allowMissingColumns=True))
    claims = shared_buckets(names).selectExpr(
        "*", f"bool_or(request_id IS NULL) {OVER_BUCKET} AS is_stored"
    )
    claims = materialize(claims.where("request_id IS NOT NULL"))

    unmatched_ids = (
        names.select("request_id").dropna().join(claims, "request_id", "left_anti")
    )
    pending_claims = claims.join(
        claims.where("is_stored"), "request_id", "left_anti"
    ).drop("is_stored")
    return union_all([unmatched_ids, *_select_admitted_requests(pending_claims)])


def _select_admitted_requests(claims: DataFrame) -> list[DataFrame]:
    """Return the requests that share no bucket with an earlier admitted request, as DataFrames to union.

    Each birth date is processed sequentially by one task. For a hot key, requests that rank first in all of their
    buckets are admitted up front. The undecided ones are split into connected components, each processed by one task.
    """
    claims = materialize(claims)
    timeline = Timeline.of(claims, ["date_of_birth"], ["request_id"])
    admitted_by_date = _admit_by_group(
        claims.where(~timeline.is_hot()), "unix_date(date_of_birth)"
    )
    if not timeline.cuts:
        return [admitted_by_date]
    claims = claims.where(timeline.is_hot())
    earliest_ids = materialize(_first_in_all_buckets(claims))
    occupied_buckets = claims.join(earliest_ids, "request_id").select(*BUCKET_KEY)
    claims = materialize(
        claims.join(
            claims.join(occupied_buckets, BUCKET_KEY), "request_id", "left_anti"
        )
    )
    edges = claims.selectExpr("request_id", f"min(request_id) {OVER_BUCKET} AS rival")
    components = connected_components(edges, "request_id", "rival").withColumnRenamed(
        "node", "request_id"
    )
    grouped = claims.join(components, "request_id", "left")
    return [
        admitted_by_date,
        earliest_ids,
        _admit_by_group(grouped, "coalesce(component, request_id)"),
    ]


def _first_in_all_buckets(claims: DataFrame) -> DataFrame:
    ranked = claims.selectExpr(
        "request_id", f"request_id = min(request_id) {OVER_BUCKET} AS is_first"
    )
    return (
        summarize(ranked, ["request_id"], wins="bool_and(is_first)")
        .where("wins")
        .select("request_id")
    )


def _admit_by_group(claims: DataFrame, group_expr: str) -> DataFrame:
    """Admit requests independently within each group defined by the SQL expression ``group_expr``.

    Each group must have a single birth date and share no bucket with another group.
    """
    grouped = claims.selectExpr(f"{group_expr} AS group", "request_id", "gap", "rest")
    grouped = grouped.repartition("group").sortWithinPartitions("group", "request_id")
    return grouped.mapInArrow(_admit_in_order, "request_id bigint")


def _admit_in_order(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)

    def iter_admitted_ids() -> Iterator[int]:
        for _, group_rows in groupby(rows, key=itemgetter(0)):
            occupied_buckets = set()
            for request_id, claims in groupby(group_rows, key=itemgetter(1)):
                buckets = {claim[2:] for claim in claims}
                if occupied_buckets.isdisjoint(buckets):
                    occupied_buckets |= buckets
                    yield request_id

    admitted_ids = iter_admitted_ids()
    while chunk := list(islice(admitted_ids, _BATCH_ROWS)):
        yield pa.record_batch({"request_id": pa.array(chunk, pa.int64())})
