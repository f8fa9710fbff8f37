"""Approximate nearest neighbour search by cosine similarity, over balanced posting lists.

The design follows Chen et al., "SPANN: Highly-efficient Billion-scale Approximate Nearest Neighbor Search" (2021).
Only the centroids and their graph are held in memory. The posting lists are stored in a DataFrame, with boundary
vectors replicated across several lists. A query probes the lists whose centroid is almost as close as the nearest.

Inputs have the columns ``vec_id`` and ``embedding``; others are ignored. A row is dropped if its id is null or its
vector is null, empty, zero, contains a null or non-finite value, or does not have the most common dimension.
Duplicate rows count once, and an input without valid rows gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    dense_rank,
    desc,
    exists,
    explode,
    expr,
    forall,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from ledgerfold.llm.centroids import CentroidGraph, balanced_centroids
from ledgerfold.llm.columns import with_lookup
from ledgerfold.llm.ragged import lengths_to_offsets
from ledgerfold.llm.samples import sample_by_hash
from ledgerfold.sources.scratch import materialize

BLOCK_ROWS = 16_384
STEP_ROWS = 128
MIN_PROBES = 4
CALIBRATION_QUERIES = 512
CALIBRATION_NEIGHBOURS = 10
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class PostingIndex:
    """An inverted vector index. ``postings`` holds every valid vector with its posting list ids in ``lists``.

    A query probes the lists whose centroid is within ``ratio`` times the distance to the nearest centroid.
    """

    graph: CentroidGraph
    postings: DataFrame
    ratio: float

    def search(
        self, queries: DataFrame, k: int, block_rows: int = BLOCK_ROWS
    ) -> DataFrame:
        """Return each query's approximate top ``k`` neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        The query's own id is excluded. The score is the cosine similarity of the original vectors in double
        precision, and ties go to the smaller id.
        """
        graph, ratio = self.graph, self.ratio

        def select_probe_lists(
            unit_vectors: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray]:
            return graph.search(unit_vectors, MIN_PROBES, ratio)[:2]

        valid_queries = _filter_valid_vectors(queries).where(
            size("embedding") == graph.centroids.shape[1]
        )
        return _search_posting_lists(
            materialize(_with_lists(valid_queries, select_probe_lists)),
            self.contenders(k),
            k,
            block_rows,
        )

    def contenders(self, k: int) -> DataFrame:
        """Return the candidate postings, pruning duplicate vectors that cannot be in any query's top ``k``.

        Identical vectors share the same lists and tie for every query, so only their ``k`` smallest ids are needed,
        plus one in case the query's own id is among them. This bounds the cost of heavily duplicated vectors.
        Each task ranks its own ids before the shuffle, and the ranking does not shuffle any vectors.
        """
        fingerprint = xxhash64("embedding")
        id_rank = dense_rank().over(Window.partitionBy("fingerprint").orderBy("vec_id"))
        ranked = self.postings.select(
            fingerprint.alias("fingerprint"), "vec_id"
        ).withColumn("place", id_rank)
        cutoff_ids = materialize(
            ranked.where(col("place") == k + 1).drop("place").distinct()
        )
        with_cutoff = with_lookup(self.postings, fingerprint, cutoff_ids, "last")
        return with_cutoff.where("last.vec_id IS NULL OR vec_id <= last.vec_id").drop(
            "last"
        )


def build_index(
    vectors: DataFrame,
    list_rows: int = 256,
    replicas: int = 4,
    slack: float = 1.1,
    target_recall: float = 0.97,
    sample_rows: int = 65_536,
    max_lists: int = 4_096,
) -> PostingIndex:
    """Index the valid vectors in at most ``max_lists`` lists, targeting ``list_rows`` rows each before replication.

    The centroids are fitted on a hash sample of at most ``sample_rows`` vectors. On the same sample, the distance
    ratio is calibrated to the smallest value that reaches ``target_recall``, so queries probe few lists on clustered
    data and many on unclustered data. A vector is assigned to up to ``replicas`` lists whose centroid is within a
    factor of ``slack`` of its nearest.
    """
    valid_vectors, num_vectors, dim = _filter_most_common_dimension(vectors)
    embeddings = sample_by_hash(
        valid_vectors, ["vec_id"], sample_rows, num_vectors
    ).toArrow()["embedding"]
    sample = (
        np.unique(_l2_normalize(embeddings).astype(np.float32), axis=0)
        if len(embeddings)
        else np.ones((1, dim), np.float32)
    )
    rng = np.random.default_rng(0)
    num_lists = max(
        min(math.ceil(num_vectors / list_rows), max_lists, len(sample) // 8), 1
    )
    graph = CentroidGraph.of(balanced_centroids(sample, num_lists, rng))

    def assign_lists(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        list_ids = graph.closure(unit_vectors, replicas, slack)
        return np.nonzero(list_ids >= 0)[0], list_ids[list_ids >= 0]

    query_indices = rng.permutation(len(sample))[:CALIBRATION_QUERIES]
    required_ratios = np.concatenate(
        [
            _required_probe_ratios(graph, sample, i, replicas, slack)
            for i in query_indices
        ]
    )
    ratio = (
        max(float(np.quantile(required_ratios, target_recall)), 1.0)
        if len(required_ratios)
        else 1.0
    )
    return PostingIndex(
        graph, materialize(_with_lists(valid_vectors, assign_lists)), ratio
    )


def exact_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Run a blockwise brute-force search, with the same output format as :meth:`PostingIndex.search`."""
    valid_vectors, _, dim = _filter_most_common_dimension(vectors)
    valid_queries = _filter_valid_vectors(queries).where(size("embedding") == dim)
    return _search_posting_lists(
        valid_queries.withColumn("lists", lit([0])),
        valid_vectors.withColumn("lists", lit([0])),
        k,
        block_rows,
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if ``exact`` is empty."""
    hits = exact.join(
        retrieved.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(expr("coalesce(avg(coalesce(hit, 0)), 1D)")).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    df = vectors.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
    return df.where(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _filter_most_common_dimension(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the valid vectors of the most common dimension, their count and that dimension."""
    valid_vectors = _filter_valid_vectors(vectors)
    dim_counts = valid_vectors.groupBy(size("embedding").alias("width")).count()
    dim, num_vectors = dim_counts.orderBy(desc("count"), "width").first() or (1, 0)
    return valid_vectors.where(size("embedding") == dim), num_vectors, dim


def _l2_normalize(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Normalize vectors to unit length in double precision. Prescaling by a power of two avoids overflow."""
    values = np.asarray(pc.list_flatten(embeddings), float).reshape(len(embeddings), -1)
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def _required_probe_ratios(
    graph: CentroidGraph,
    sample: np.ndarray,
    query_index: int,
    replicas: int,
    slack: float,
) -> np.ndarray:
    """For each true neighbour of a sampled query, return the smallest distance ratio that probes one of its lists."""
    nearest = np.argpartition(
        -(sample @ sample[query_index]), min(CALIBRATION_NEIGHBOURS, len(sample) - 1)
    )
    list_ids = graph.closure(
        sample[np.setdiff1d(nearest[: CALIBRATION_NEIGHBOURS + 1], query_index)],
        replicas,
        slack,
    )
    distances = np.linalg.norm(graph.centroids - sample[query_index], axis=1)
    return np.append(distances, np.inf)[list_ids].min(axis=1) / max(
        distances.min(), 1e-6
    )


def _with_lists(
    vectors: DataFrame,
    select_lists: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Add the ``lists`` column. ``select_lists`` maps unit vectors to ascending row indices and matching list ids."""

    def compute_list_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), STEP_ROWS):
                unit_vectors = _l2_normalize(batch[start : start + STEP_ROWS]).astype(
                    np.float32
                )
                row_indices, list_ids = select_lists(unit_vectors)
                offsets = lengths_to_offsets(
                    np.bincount(row_indices, minlength=len(unit_vectors))
                )
                yield pa.ListArray.from_arrays(offsets, list_ids.astype(np.int32))

    return vectors.withColumn(
        "lists", arrow_udf(compute_list_ids, "array<int>")("embedding")
    )


def _search_posting_lists(
    queries: DataFrame, postings: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Compare the queries and vectors of each list in tiles, to spread skewed lists across many tasks."""
    query_blocks = _blocks_per_list(queries, block_rows)
    vector_blocks = _blocks_per_list(postings, block_rows)
    tile_keys = ["list", "query_block", "vector_block"]
    query_tiles = _assign_tiles(
        queries, query_block=query_blocks, vector_block=vector_blocks
    ).groupBy(tile_keys)
    vector_tiles = _assign_tiles(
        postings, vector_block=vector_blocks, query_block=query_blocks
    ).groupBy(tile_keys)
    candidates = query_tiles.cogroup(vector_tiles).applyInArrow(
        lambda left, right: _top_k_in_tile(left, right, k),
        "query_id long, vec_id long, score double",
    )
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(col("rank") <= k)
        .distinct()
    )


def _blocks_per_list(df: DataFrame, block_rows: int) -> Column:
    """Return the block count for the posting list in column ``list``. The centroid count bounds the collect."""
    sizes: Mapping[int, int] = dict(
        df.select(explode("lists").alias("list")).groupBy("list").count().collect()
    )
    block_counts = [
        math.ceil(sizes.get(list_id, 0) / block_rows)
        for list_id in range(max(sizes, default=0) + 1)
    ]
    return get(from_json(lit(str(block_counts)), "array<int>"), "list")


def _assign_tiles(df: DataFrame, **block_counts: Column) -> DataFrame:
    """For each of a row's lists, hash it to one block on the first axis and replicate it across the second."""
    (hashed_col, num_hashed_blocks), (replicated_col, num_replicated_blocks) = (
        block_counts.items()
    )
    return (
        df.select("vec_id", "embedding", explode("lists").alias("list"))
        .where(num_replicated_blocks > 0)
        .withColumn(hashed_col, pmod(F.hash("vec_id"), num_hashed_blocks))
        .withColumn(
            replicated_col, explode(sequence(lit(0), num_replicated_blocks - 1))
        )
    )


def _top_k_in_tile(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    query_ids, vec_ids, scores = [], [], []
    if len(queries) and len(vectors):
        ids, first_indices = np.unique(vectors["vec_id"].to_numpy(), return_index=True)
        unit_vectors = _l2_normalize(vectors["embedding"])[first_indices]
        for batch in queries.to_batches(STEP_ROWS):
            unit_queries = _l2_normalize(batch["embedding"])
            for query_id, query, approx_scores in zip(
                batch["vec_id"].to_pylist(), unit_queries, unit_queries @ unit_vectors.T
            ):
                # Matrix product rounding depends on position. Rescore candidates so identical vectors tie exactly.
                cutoff = (
                    np.partition(approx_scores, -k - 1)[-k - 1]
                    if len(ids) > k
                    else -np.inf
                )
                candidates = np.flatnonzero(
                    (approx_scores >= cutoff - ROUNDING_TOLERANCE) & (ids != query_id)
                )
                exact_scores = (unit_vectors[candidates] * query).sum(axis=1)
                top_k = np.argsort(-exact_scores, kind="stable")[:k]
                query_ids += [query_id] * len(top_k)
                vec_ids += ids[candidates[top_k]].tolist()
                scores += exact_scores[top_k].tolist()
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.table([query_ids, vec_ids, scores], schema=schema)
