"""Test named queries against their DuckDB reference SQL on sample, edge-case and empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from ledgerfold.operators.timeline import TASK_ROWS_SETTING
from ledgerfold.plans.catalog import has_sql, named_queries, standalone_sql
from tests.support import SqlResults, settings, write_inputs

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
# Force hot-key splitting, keys that span Arrow batches, and a DST transition within the data's time range.
STRESS_CONF = {
    TASK_ROWS_SETTING: "10",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def outcomes(request, spark, data_dir, awkward, tmp_path_factory):
    """Return completed query futures and reference results for one dataset. Small queries run concurrently."""
    input_dir = {
        "sample": str(data_dir / "sf0.001"),
        "awkward": awkward,
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }[request.param]
    with settings(
        spark, STRESS_CONF if request.param == "awkward" else {}
    ), ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(
                lambda query: query(spark, input_dir).toArrow(), QUERIES[name]
            )
            for name in QUERIES_WITH_SQL
        }
    return futures, SqlResults(input_dir)


@pytest.mark.parametrize("name", ["assign_ids", "bid_anomalies", "contact_clusters"])
def test_result_is_unchanged_after_losing_shuffle_output_and_cache(
    spark, awkward, tiny_tasks, name
):
    result_df = QUERIES[name](spark, awkward)
    expected = sorted(result_df.collect())
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert sorted(result_df.collect()) == expected


def test_sort_returns_rows_in_order(spark, awkward):
    sort_keys = [
        (row.edited_time, row.change_id)
        for row in QUERIES["sort"](spark, awkward).collect()
    ]
    assert sort_keys == sorted(sort_keys)
