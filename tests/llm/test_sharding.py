"""Tests that shards cover contiguous key ranges, never split a key, and minimize the largest shard size."""

import random
from collections import Counter
from functools import cache
from itertools import pairwise

import pytest

from ledgerfold.llm import sharding
from tests.support import collect_tuples

ROWS_SCHEMA = "id long, place long, size long"


def optimal_shard_capacity(sizes, num_shards):
    @cache
    def min_capacity(start, remaining_shards):
        if remaining_shards == 1 or start == len(sizes):
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:end]), min_capacity(end, remaining_shards - 1))
            for end in range(start + 1, len(sizes) + 1)
        )

    return min_capacity(0, num_shards)


@pytest.mark.parametrize(
    "spread, heavy, shards",
    [(2**63, 0, 8), (40, 0, 3), (2**63, 100, 8), (2, 0, 8), (99, 0, 1)],
)
def test_max_shard_size_matches_brute_force_optimum(
    spark, monkeypatch, tiny_tasks, spread, heavy, shards
):
    monkeypatch.setattr(sharding, "RANGES_PER_PASS", 16)
    rng = random.Random(spread + heavy)
    keys = [rng.randrange(-spread, spread) for _ in range(120)]
    rows = [
        (row_id, key, rng.randrange(1, 500))
        for row_id, key in enumerate(keys + keys[:1] * heavy)
    ]
    sharded_df = sharding.assign_shards(
        spark.createDataFrame(rows, ROWS_SCHEMA), shards, "place", "size", "id"
    )
    result = collect_tuples(sharded_df, "shard", "slot", "place", "id", "size")

    group_sizes, shard_sizes = Counter(), Counter()
    for shard, _, key, _, size in result:
        group_sizes[key] += size
        shard_sizes[shard] += size
    assert [row[2:] for row in result] == sorted(
        (key, row_id, size) for row_id, key, size in rows
    )
    assert len({(shard, key) for shard, _, key, *_ in result}) == len(group_sizes)
    assert (
        list(shard_sizes) == list(range(len(shard_sizes)))
        and len(shard_sizes) <= shards
    )
    assert max(shard_sizes.values()) == optimal_shard_capacity(
        list(group_sizes.values()), shards
    )
    row_counts = Counter(row[0] for row in result)
    assert [row[:2] for row in result] == [
        (shard, slot) for shard, count in row_counts.items() for slot in range(count)
    ]


def test_capacity_is_within_tolerance_for_many_shards(spark):
    df = spark.range(200_000).selectExpr("id", "xxhash64(id) AS place", "1 AS size")
    plan = sharding.plan_shards(df, 1000, "place", "size", tolerance=0.03)
    shard_sizes = [end - start for start, end in pairwise([*plan.rows_before, 200_000])]
    assert len(shard_sizes) <= 1000 and 200 <= max(shard_sizes) == plan.capacity <= 206


def test_handles_nulls_duplicate_rows_and_column_collisions(spark, tmp_path):
    rows = [
        (1, None, 5),
        (None, 3, None),
        (2, 3, 2),
        (2, 3, 2),
        (4, 2**63 - 1, -9),
        (5, 2**63 - 1, 5),
    ]
    df = spark.createDataFrame(rows, ROWS_SCHEMA).selectExpr(
        "*", "'old' AS shard", "7 AS at", "8 AS row"
    )
    sharded_df = sharding.assign_shards(df, 3, "place", "size", "id")
    expected = [(0, 0, 1), (1, 0, None), (1, 1, 2), (1, 2, 2), (2, 0, 4), (2, 1, 5)]
    assert collect_tuples(sharded_df, "shard", "slot", "id", "at", "row") == [
        (*row, 7, 8) for row in expected
    ]
    sharding.write_shards(sharded_df, f"{tmp_path}/shards")
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/shards/shard=2"), "id") == [
        (4,),
        (5,),
    ]


def test_handles_empty_input_and_zero_weight_rows(spark):
    assert (
        sharding.assign_shards(
            spark.createDataFrame([], ROWS_SCHEMA), 8, "place", "size", "id"
        ).count()
        == 0
    )
    zero_weight_df = spark.createDataFrame([(1, 1, 0), (2, 2, 0)], ROWS_SCHEMA)
    assert collect_tuples(
        sharding.assign_shards(zero_weight_df, 8, "place", "size", "id"),
        "shard",
        "slot",
    ) == [(0, 0), (0, 1)]
