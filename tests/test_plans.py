"""Test the physical plan properties needed to scale to large inputs."""

import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from ledgerfold.contacts.intake import COMPARISONS, convert_requests
from ledgerfold.jobs import fuel
from ledgerfold.jobs.audit import build_audit_trail_from_inputs
from ledgerfold.jobs.bidding import resolve_inputs
from ledgerfold.operators import joins
from ledgerfold.operators.ids import assign_ids
from ledgerfold.plans.catalog import named_queries
from ledgerfold.sources.inputs import Inputs
from tests.support import settings, collect_tuples

QUERIES = named_queries()
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df):
    return len(re.findall(r"(?<!Broadcast)Exchange ", get_executed_plan(df)))


def test_bids_are_resolved_with_one_shuffle(spark, awkward):
    resolved_df = resolve_inputs(Inputs(spark, awkward))
    assert count_shuffles(resolved_df) == 1
    assert "description" not in get_executed_plan(resolved_df)


def test_both_audit_windows_share_a_shuffle(spark, awkward):
    assert (
        get_executed_plan(build_audit_trail_from_inputs(Inputs(spark, awkward))).count(
            "Window "
        )
        == 2
    )
    assert count_shuffles(build_audit_trail_from_inputs(Inputs(spark, awkward))) == 2


def test_tier_lookup_has_no_shuffle_or_join(spark, awkward):
    assert not re.search(
        "Exchange|Join", get_executed_plan(QUERIES["join_range"](spark, awkward))
    )


def test_assign_ids_uses_multiple_partitions_and_one_shuffle(spark):
    numbered_df = assign_ids(spark.range(400_000), ["id"], "number")
    assert count_shuffles(numbered_df) == 1
    partition_stats = (
        numbered_df.groupBy(spark_partition_id())
        .agg(count("*"), F.max("number"))
        .collect()
    )
    assert max(row_count for _, row_count, _ in partition_stats) < 100_000


def test_small_batch_filters_upserted_table_before_shuffle(spark, store, monkeypatch):
    for size in (1000, 10, 5):
        with store.publish() as transaction:
            transaction.upsert(
                "state", spark.range(size).selectExpr("id", f"{size} AS value"), ["id"]
            )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = store.current().read(
            "state", only=joins.get_distinct_join_keys(spark.range(4, 12, 3), ["id"])
        )
        plan_nodes = re.findall(
            r"Exchange hash|BroadcastHashJoin|FileScan", get_executed_plan(filtered_df)
        )
        assert ("Exchange hash", "FileScan") not in pairwise(plan_nodes)
        assert collect_tuples(filtered_df) == [(4, 5), (7, 10), (10, 1000)]

        monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 2)
        assert "Broadcast" not in get_executed_plan(
            store.current().read(
                "state", only=joins.get_distinct_join_keys(spark.range(3), ["id"])
            )
        )


def test_small_batch_does_not_shuffle_stored_contacts_or_fillup_log(
    spark, awkward, store, monkeypatch
):
    inputs, plans = Inputs(spark, awkward), []
    fuel.load_fillups(inputs, store)
    monkeypatch.setattr(
        fuel, "materialize", lambda df: plans.append(get_executed_plan(df)) or df
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        with store.publish() as transaction:
            fuel.log_entries(transaction, inputs, inputs.fillups)
        plans.append(
            get_executed_plan(
                COMPARISONS["exact"](convert_requests(inputs.requests), inputs.contacts)
            )
        )
    for plan, table_path in zip(
        plans, ["/fillup_log/", "/contacts.parquet"], strict=True
    ):
        plan_nodes = re.findall(f"Exchange hash|BroadcastHashJoin|{table_path}", plan)
        assert {
            parent for parent, node in pairwise(plan_nodes) if node == table_path
        } == {"BroadcastHashJoin"}


def test_filters_are_pushed_down_to_scan(spark, awkward):
    assert "PushedFilters: [IsNull(date_of_birth)]" in get_executed_plan(
        QUERIES["filter_is_null"](spark, awkward)
    )


def test_monthly_top_ten_applies_group_limit_before_shuffle(spark, awkward):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(QUERIES["top_auctions_monthly"](spark, awkward)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "auction_store_sql",
        "auction_summary",
        "bid_precheck",
        "check_tier_coverage",
        "contact_lookup",
        "contact_near_matches",
        "fuel_mpg_outliers",
    ],
)
def test_plan_has_no_nested_loop_join_python_udf_or_single_partition(
    spark, awkward, name
):
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython|SinglePartition",
        get_executed_plan(QUERIES[name](spark, awkward)),
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda df: joins.attach(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("id"), F.max("count")),
        lambda df: joins.flag_key_exists(
            df, df.select("key").distinct(), "key", "known"
        ).distinct(),
    ],
    ids=["summary", "flag"],
)
def test_skew_join_optimization_applies_between_aggregations_on_join_key(spark, join):
    with settings(spark, SKEW_JOIN_CONF):
        joined_df = join(
            spark.range(0, 40_000, 1, 8).selectExpr(
                "id", "IF(id % 10 = 0, id, 0) AS key"
            )
        )
        joined_df.collect()
        assert "skew=true" in get_executed_plan(joined_df)
