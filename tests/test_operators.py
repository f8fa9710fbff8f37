"""Test window, ID, lookup, graph and sketch operators against brute-force results."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, sequence

from ledgerfold.functions import arrays
from ledgerfold.operators import bands, bloom, windows
from ledgerfold.operators.graphs import connected_components, page_rank
from ledgerfold.operators.ids import assign_ids, next_id
from ledgerfold.operators.joins import attach, lookup
from ledgerfold.operators.quantiles import exact_median
from ledgerfold.operators.timeline import Timeline
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def readings():
    """Return (key, time, id, value) rows with two hot keys (one of them null) and tied or null times."""
    rng = random.Random(0)
    keys = ["hot"] * 5 + [None] * 3 + ["a", "b"]
    values = [None] * 30 + list(range(-5, 5))
    return [
        (
            rng.choice(keys),
            rng.choice([None, 1, 1, 1, 2, 3]),
            row_id,
            rng.choice(values),
        )
        for row_id in range(500)
    ]


@pytest.fixture
def rows(spark, readings):
    return spark.createDataFrame(readings, "key string, time int, id bigint, value int")


def sort_readings(readings):
    return sorted(readings, key=lambda row: (row[1] or 0, row[2]))


@pytest.mark.parametrize("is_split", [False, True])
@pytest.mark.parametrize("look", [windows.look_back, windows.look_ahead])
def test_window_aggregates_over_preceding_or_following_rows(
    rows, readings, tiny_tasks, look, is_split
):
    timeline = (
        Timeline.of(rows, ["key"], ["time", "id"])
        if is_split
        else Timeline(("key",), ("time", "id"))
    )
    assert bool(timeline.cuts) == is_split
    aggregates = {
        "near": windows.nearest,
        "far": windows.farthest,
        "top": windows.highest,
        "sum": windows.total,
    }
    result_df = look(
        rows,
        timeline,
        **{name: aggregate(col("value")) for name, aggregate in aggregates.items()},
    )

    seen_by_key, expected = {}, []
    for key, _, row_id, value in sort_readings(readings)[
        :: 1 if look is windows.look_back else -1
    ]:
        seen = seen_by_key.setdefault(key, [])
        expected.append(
            (row_id, seen[-1], seen[0], max(seen), sum(seen))
            if seen
            else (row_id, None, None, None, None)
        )
        seen += [] if value is None else [value]
    assert collect_tuples(result_df, "id", *aggregates) == sorted(expected)


def test_top_one_per_key_and_overall(rows, readings):
    latest = {reading[0]: reading for reading in sort_readings(readings)}
    assert set(
        collect_tuples(windows.top_one(rows, ["key"], ["time", "id"], last=True))
    ) == set(latest.values())
    assert (
        collect_tuples(windows.top_one(rows, [], ["time", "id"]))
        == sort_readings(readings)[:1]
    )
    assert collect_tuples(windows.top_one(rows.limit(0), [], ["id"])) == []


@pytest.mark.parametrize(
    ("size", "partitions"), [(0, 1), (1, 1), (3, 2), (500, 1), (500, 7)]
)
def test_assign_ids_follows_sort_order_regardless_of_partitioning(
    rows, readings, tiny_tasks, size, partitions
):
    numbered_df = assign_ids(
        rows.where(f"id < {size}").repartition(partitions),
        ["time", "id"],
        "number",
        2**40,
        -3,
    )
    assert collect_tuples(numbered_df, "id", "number") == sorted(
        (row[2], 2**40 - 3 * i) for i, row in enumerate(sort_readings(readings[:size]))
    )


def test_next_id_increments_max_id_even_if_negative(spark):
    assert next_id("id", spark.range(0)) == 1
    assert next_id("id", spark.range(-9, -4), spark.range(0)) == -4


def test_exact_median_of_hot_keys(rows, readings, tiny_tasks):
    values_by_key = {
        key: [row[3] for row in readings if row[0] == key and row[3] is not None]
        for key in ("hot", None, "a", "b")
    }
    expected = {
        (key, len(values), statistics.median(values))
        for key, values in values_by_key.items()
    }
    assert (
        set(collect_tuples(exact_median(rows, ["key"], "value", "id", "median")))
        == expected
    )


@pytest.mark.parametrize(
    ("size", "unrolled"),
    [(0, 0), (1, 0), (2, 0), (15, 0), (16, 0), (100, 0), (12, 1200)],
)
def test_binary_search(spark, monkeypatch, size, unrolled):
    monkeypatch.setattr(arrays, "_MAX_UNROLLED_CHARACTERS", unrolled)
    items_df = spark.range(-1, size + 1).withColumn(
        "items", sequence(lit(0), lit(size))
    )
    result_df = items_df.select(
        "id", arrays.count_leading("items[{0}] <= id", size).alias("passed")
    )
    assert collect_tuples(result_df) == [
        (value, min(value + 1, size)) for value in range(-1, size + 1)
    ]


@pytest.mark.parametrize("most_constant", [4096, 5])
def test_band_lookup_as_literal_and_as_table(spark, monkeypatch, most_constant):
    monkeypatch.setattr(bands, "MAX_CONSTANT_BANDS", most_constant)
    rng = random.Random(0)
    band_rows = [
        (low, low + rng.randrange(-2, 9), f"band {low}")
        for low in rng.choices(range(200), k=40)
    ]
    values = [None, *range(-2, 212), 7, 7]
    band_lookup = bands.Bands(
        spark.createDataFrame(band_rows, "low int, high int, label string"),
        "low",
        "high",
    )
    result_df = band_lookup.attach(
        spark.createDataFrame([(v,) for v in values], "value int"),
        "value",
        {"name": "label"},
        count="n",
    )

    matches = {
        v: [
            label
            for low, high, label in band_rows
            if v is not None and low <= v <= high
        ]
        for v in values
    }
    assert Counter(collect_tuples(result_df)) == Counter(
        (v, matches[v][0] if len(matches[v]) == 1 else None, len(matches[v]))
        for v in values
    )


def test_lookup_returns_null_for_no_match_and_raises_on_multiple_matches(spark):
    lookup_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (2, "c"), (None, "d")], "key int, label string"
    )
    keys_df = spark.createDataFrame([(1,), (3,), (None,)], "key int")
    assert collect_tuples(lookup(keys_df, lookup_df, ["key"], ["label"])) == [
        (None, None),
        (1, "a"),
        (3, None),
    ]
    with pytest.raises(SparkRuntimeException, match="several rows"):
        lookup(lookup_df.select("key"), lookup_df, ["key"], ["label"]).collect()


def test_composite_join_key_containing_null_does_not_match(spark):
    keys_df = spark.createDataFrame([(1, None), (1, 2)], "a int, b int")
    assert collect_tuples(
        attach(keys_df, keys_df.withColumn("hit", lit(True)), ["a", "b"])
    ) == [(1, None, None), (1, 2, True)]


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(-100, 100), 200)
    star = [(900, leaf) for leaf in range(500, 600)]
    cycle = [(301, 302), (302, 303), (303, 301)]
    edges = [*zip(chain, chain[1:]), *star, *cycle, *cycle]
    result_df = connected_components(
        spark.createDataFrame([*edges, (1000, 1000)], "a bigint, b bigint"), "a", "b"
    )
    components = [chain, [900, *range(500, 600)], [301, 302, 303]]
    assert collect_tuples(result_df) == sorted(
        (node, min(component)) for component in components for node in component
    )


@pytest.mark.parametrize("iterations", [1, 7])
def test_page_rank_with_parallel_edges_source_and_sink(spark, iterations):
    edges = [(1, 2), (1, 2), (1, 3), (2, 1), (3, 4), (5, 1)]
    out_degree, scores = Counter(source for source, _ in edges), dict.fromkeys(
        range(1, 6), 0.2
    )
    for _ in range(iterations):
        contributions = {
            node: scores[4] / 5
            + sum(scores[src] / out_degree[src] for src, dst in edges if dst == node)
            for node in scores
        }
        scores = {node: 0.03 + 0.85 * value for node, value in contributions.items()}
    ranks_df = page_rank(
        spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b", iterations
    )
    assert dict(collect_tuples(ranks_df, "node", "score")) == pytest.approx(
        scores, rel=1e-12
    )


def test_bloom_filter_has_no_false_negatives_and_low_false_positive_rate(spark):
    word_count = bloom.required_word_count(20_000)
    bloom_filter = bloom.build_filter(spark.range(20_000), ["id"], word_count)
    hits_df = bloom.probe_filter(
        spark.range(60_000), bloom_filter, ["id"], word_count, "hit"
    ).where("hit")
    assert hits_df.where("id < 20000").count() == 20_000
    assert hits_df.where("id >= 20000").count() < 0.01 * 40_000
