"""Tests for the approximate nearest neighbour index: high recall against brute force, with exact scores and ranking."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from ledgerfold.llm.centroids import CentroidGraph, balanced_centroids
from ledgerfold.llm.neighbours import build_index, exact_neighbours, recall
from tests.support import collect_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def generate_unit_vectors(clustered, num_vectors=3000):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(num_vectors, 24))
    if clustered:
        # Skew the data: about a third of the vectors fall in one cluster.
        vectors = (
            rng.normal(size=(40, 24))[np.maximum(np.arange(num_vectors) % 60 - 20, 0)]
            + 0.2 * vectors
        )
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def table(spark, vectors):
    return spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    )


def brute_force_neighbours(vectors, k):
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    for query_id in range(0, len(vectors), 50):
        scores = unit_vectors @ unit_vectors[query_id]
        neighbour_ids = [
            vec_id for vec_id in np.argsort(-scores)[: k + 1] if vec_id != query_id
        ]
        for rank, vec_id in enumerate(neighbour_ids, 1):
            yield query_id, rank, vec_id, pytest.approx(scores[vec_id], abs=1e-12)


@pytest.mark.parametrize("clustered", [False, True])
def test_recall_against_brute_force(spark, clustered):
    vectors = (
        generate_unit_vectors(clustered) * np.arange(1, 3001, dtype=np.float32)[:, None]
    )
    vectors_df = table(spark, vectors)
    queries_df = vectors_df.where("vec_id % 50 = 0")
    exact_df = exact_neighbours(queries_df, vectors_df, 5, block_rows=700)
    assert collect_tuples(exact_df) == list(brute_force_neighbours(vectors, 5))

    index = build_index(vectors_df, list_rows=40, sample_rows=1500)
    assert recall(index.search(queries_df, 5, block_rows=50), exact_df) >= 0.9
    replica_stats = index.postings.agg(
        count("*"), F.min(size("lists")), F.max(size("lists"))
    ).first()
    assert replica_stats[:2] == (3000, 1) and 1 < replica_stats[2] <= 4
    if clustered:
        avg_lists_probed = (
            len(index.graph.search(generate_unit_vectors(True), 4, index.ratio).row)
            / 3000
        )
        assert avg_lists_probed < len(index.graph.centroids) / 3


def test_dense_cluster_is_split_across_lists_and_graph_finds_nearest_centroid():
    vectors = generate_unit_vectors(clustered=True)
    graph = CentroidGraph.of(balanced_centroids(vectors, 100, np.random.default_rng(0)))
    nearest_centroids = (vectors @ graph.centroids.T).argmax(axis=1)
    assert np.bincount(nearest_centroids).max() < 4 * 30
    assert (graph.closure(vectors, 4, 1.1)[:, 0] == nearest_centroids).mean() > 0.97


def test_handles_ties_invalid_vectors_duplicate_rows_and_column_collisions(spark):
    valid_rows = [
        (5, [1.0, 0.0]),
        (4, [1e300, 0.0]),
        (3, [1e-300, 0.0]),
        (3, [1e-300, 0.0]),
        (2, [-3.0, 4.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1.0, 0.0, 0.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA).selectExpr(
        "*", "'own' AS lists", "'own' AS score"
    )
    neighbours = collect_tuples(build_index(vectors_df).search(vectors_df, 5))
    assert {row[0] for row in neighbours} == {2, 3, 4, 5}
    assert neighbours[-3:] == [(5, 1, 3, 1), (5, 2, 4, 1), (5, 3, 2, -0.6)]


def test_ties_between_identical_vectors_are_broken_by_id(spark):
    vectors_df = table(spark, np.repeat(generate_unit_vectors(False, 1), 500, axis=0))
    neighbours_df = build_index(vectors_df, list_rows=10).search(
        vectors_df.where("vec_id IN (1, 400)"), 2, block_rows=64
    )
    assert collect_tuples(neighbours_df, "query_id", "rank", "vec_id") == [
        (1, 1, 0),
        (1, 2, 2),
        (400, 1, 0),
        (400, 2, 1),
    ]


def test_pruning_duplicate_vectors_to_smallest_ids_preserves_results(spark):
    vectors = generate_unit_vectors(False, 600)
    vectors[::3] = vectors[0]
    vectors_df = table(spark, vectors)
    vectors_df = vectors_df.union(vectors_df.where("vec_id < 5"))
    index = build_index(vectors_df, list_rows=1000)
    assert collect_tuples(
        index.contenders(3).where("vec_id % 3 = 0").select("vec_id").distinct()
    ) == [(0,), (3,), (6,), (9,)]
    assert collect_tuples(index.search(vectors_df, 3)) == collect_tuples(
        exact_neighbours(vectors_df, vectors_df, 3)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    assert build_index(vectors_df).search(vectors_df, 5).count() == 0
