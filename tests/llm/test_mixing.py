"""Tests that hash-threshold sampling matches sorting by hash and that targets follow source weights."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from ledgerfold.llm import columns, mixing
from tests.llm.corpus import get_executed_plan
from tests.support import collect_tuples

DOCS_SCHEMA = "doc_id long, source string, size long"


def build_mixture_plan(docs_df, **options):
    return mixing.plan_mixture(
        docs_df, mixing.cyclic_weights(docs_df, [5, 2, 1]), col("size"), **options
    )


def test_targets_are_capped_and_excess_is_redistributed(spark):
    # In code point order the weights are B 5, a 2, é 1 and null 5. Source a hits its cap only after B and null do.
    docs_df = spark.createDataFrame(
        [(1, "B", 10), (2, "a", 150), (3, "é", 840), (4, None, 0)], DOCS_SCHEMA
    )
    mixed_df = build_mixture_plan(docs_df).with_copies(docs_df)
    assert collect_tuples(mixed_df, "target", "copies", by="doc_id") == [
        (30, 3),
        (450, 3),
        (520, 1),
        (0, 0),
    ]


def test_nested_budgets_select_hash_ordered_prefix_closest_to_target(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 4)
    rng = random.Random(0)
    rows = [
        (doc_id, rng.choice(["hot", "hot", "b", "c", None]), rng.randrange(1, 90))
        for doc_id in range(600)
    ]
    docs_df = spark.createDataFrame(rows, DOCS_SCHEMA).withColumn(
        "order", mixing._hash("doc_id", 0)
    )
    mixture = build_mixture_plan(docs_df, budgets=[0.2, 1])
    previous_counts = Counter()
    for budget in (0.2, 1):
        mixed_rows = mixture.with_copies(docs_df, budget).orderBy("order").collect()
        targets = {row.source: row.target for row in mixed_rows}
        assert sum(targets.values()) == pytest.approx(
            budget * sum(row[2] for row in rows)
        )
        for source, target in targets.items():
            candidates = [row for row in mixed_rows if row.source == source] * 3
            cutoff = min(
                range(len(candidates) + 1),
                key=lambda count: abs(
                    sum(row.size for row in candidates[:count]) - target
                ),
            )
            assert Counter({row.doc_id: row.copies for row in candidates}) == Counter(
                row.doc_id for row in candidates[:cutoff]
            )
        sampled_counts = Counter(
            row.doc_id for row in mixture.sample(docs_df, budget).collect()
        )
        assert (
            previous_counts
            <= sampled_counts
            == Counter({row.doc_id: row.copies for row in mixed_rows})
        )
        previous_counts = sampled_counts
    assert "Sort" not in get_executed_plan(
        mixture.sample(docs_df)
    ) and "Exchange hash" not in get_executed_plan(mixture.sample(docs_df))


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_handles_nulls_duplicate_rows_unweighted_sources_and_column_collisions(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(columns, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [(1, None, 5), (1, None, 5), (None, None, None), (2, "unweighted", 10)]
    docs_df = spark.createDataFrame(rows, DOCS_SCHEMA).selectExpr(
        "*", "'own' AS copies", "7 AS _quota", "8 AS row"
    )
    weights_df = spark.createDataFrame([(None, 1.0)], "source string, weight double")
    mixture = mixing.plan_mixture(docs_df, weights_df, col("size"))
    assert collect_tuples(
        mixture.with_copies(docs_df), "copies", "_quota", by="doc_id"
    ) == [(2, 7)] * 3 + [(0, 7)]
    assert (
        collect_tuples(mixture.sample(docs_df), "doc_id", "copies", "row")
        == [(None, "own", 8)] * 2 + [(1, "own", 8)] * 4
    )
    with pytest.raises(ValueError, match="not among the planned"):
        mixture.sample(docs_df, 0.5)


def test_handles_empty_input(spark):
    docs_df = spark.createDataFrame([], DOCS_SCHEMA)
    assert build_mixture_plan(docs_df).sample(docs_df).count() == 0
