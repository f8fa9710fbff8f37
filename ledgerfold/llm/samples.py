"""Deterministic, size-limited sampling for training small models."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, xxhash64

from ledgerfold.llm.ragged import SparseRows, lengths_to_offsets
from ledgerfold.llm.rows import limit_arrow_batch_bytes
from ledgerfold.llm.texts import SLICE_BYTES, map_texts, struct_array
from ledgerfold.operators.frames import summarize
from ledgerfold.operators.joins import attach
from ledgerfold.sources.scratch import materialize


def sample_by_hash(
    df: DataFrame, keys: Sequence[str], limit: int, total_rows: int
) -> DataFrame:
    """Sample the ``limit`` rows with the lowest hash of the first key. ``total_rows`` is the row count of ``df``."""
    return _limit_by_rank(
        df, _hash_fraction(keys[0]) * total_rows, keys, limit, strata=1
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, limit: int, balanced: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for at most ``limit`` distinct ``labels`` rows that match a document.

    If ``balanced``, the sample is stratified with about equally many rows per label, so rare labels are not missed.
    Sampling hashes the ids alone, so only the sampled texts are shuffled.
    """
    keys = ["doc_id", "label"]
    matched_labels = materialize(
        labels.select(*keys)
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .distinct()
    )
    if balanced:
        label_counts = materialize(
            summarize(matched_labels, ["label"], size="count(*)")
        )
        rank = _hash_fraction("doc_id") * col("size")
        sampled = _limit_by_rank(
            attach(matched_labels, label_counts, ["label"]),
            rank,
            keys,
            limit,
            label_counts.count(),
        )
    else:
        sampled = sample_by_hash(matched_labels, keys, limit, matched_labels.count())
    examples = docs.select("doc_id", "text").join(
        broadcast(sampled.select(*keys)), "doc_id"
    )
    return summarize(examples, keys, text="max(text)")


def collect_features(
    examples: DataFrame,
    featurize: Callable[[pa.Array], SparseRows],
    slice_bytes: int = SLICE_BYTES,
) -> tuple[SparseRows, list]:
    """Featurize a :func:`labelled_sample` on the executors, and collect its features and labels in id order."""

    def featurize_batch(texts: pa.Array) -> pa.Array:
        features = featurize(texts)
        return struct_array(
            columns=pa.ListArray.from_arrays(
                features.offsets, features.columns.astype(np.int32)
            ),
            values=pa.ListArray.from_arrays(
                features.offsets, features.values.astype(np.float32)
            ),
        )

    feature_struct = map_texts(
        featurize_batch,
        "columns array<int>, values array<float>",
        col("text"),
        slice_bytes,
    )
    table = (
        limit_arrow_batch_bytes(examples)
        .select("doc_id", "label", feature_struct.alias("row"))
        .toArrow()
    )
    order = pc.sort_indices(table, [("doc_id", "ascending"), ("label", "ascending")])
    rows = [table["row"][i] for i in order.to_pylist()]
    columns, values = (
        [row[name].values.to_numpy() for row in rows] or [[]]
        for name in ("columns", "values")
    )
    offsets = lengths_to_offsets([len(row["columns"]) for row in rows])
    return (
        SparseRows(offsets, np.concatenate(columns), np.concatenate(values)),
        table["label"].take(order).to_pylist(),
    )


def _hash_fraction(key: str) -> Column:
    """Hash the key to a deterministic value in [0, 1)."""
    return shiftrightunsigned(xxhash64(key), 11) / 2**53


def _limit_by_rank(
    df: DataFrame, rank: Column, tiebreakers: Sequence[str], limit: int, strata: int
) -> DataFrame:
    """Return the first ``limit`` rows by expected ``rank`` within their stratum. ``strata`` is the number of strata.

    A prefilter keeps about ``2 * limit`` rows. Without it, every partition would send its own top ``limit`` rows.
    """
    return (
        df.where(rank < 2 * limit / max(strata, 1) + 20)
        .orderBy(rank, *tiebreakers)
        .limit(limit)
    )
