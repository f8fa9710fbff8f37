"""Hashed word shingle sets and a fixed-size sketch of their document frequencies."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from ledgerfold.llm.rows import limit_arrow_batch_bytes
from ledgerfold.llm.texts import hash_strings, mix64, split_words, iter_text_batches

SKETCH_PARTS = 128
MERGE_FAN_IN = 1024
LEVELS_PER_DOUBLING = 6
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ``width``-word shingles of the ASCII-lowercased text.

    A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
    """
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(min(width, len(words))))))


def hashed_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's :func:`shingle_set`."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.distinct)[words.codes]
    ngram_hashes = [mix64(word_hashes)]
    for length in range(1, width):
        ngram_hashes.append(
            mix64(ngram_hashes[-1][:-1] * _MULTIPLIER + word_hashes[length:])
        )
    for start, stop in pairwise(words.offsets.tolist()):
        overlap = max(min(width, stop - start) - 1, 0)
        sorted_hashes = np.sort(ngram_hashes[overlap][start : stop - overlap])
        is_first_occurrence = np.ones(len(sorted_hashes), bool)
        is_first_occurrence[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
        yield sorted_hashes[is_first_occurrence]


def get_sketch_buckets(shingle_hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the bucket index of each shingle hash in a sketch with ``2 ** bits`` buckets."""
    return (shingle_hashes >> np.uint64(64 - bits)).view(np.int64)


def log_scale_counts(counts: np.ndarray | float) -> np.ndarray:
    """Quantize counts to a logarithmic scale that fits in one byte."""
    return np.minimum(LEVELS_PER_DOUBLING * np.log2(1.0 + counts), 255).astype(np.uint8)


def build_frequency_sketch(texts_df: DataFrame, width: int, bits: int) -> np.ndarray:
    """Count the distinct shingles of each ``text`` into buckets and scale the totals with :func:`log_scale_counts`.

    Shingles can collide, so a bucket's level is an upper bound for each shingle in it. Each task builds a partial
    sketch, and these are summed part by part in a two-level tree aggregation. Shuffle volume depends on the number
    of tasks, not the number of shingles.
    """

    def build_partial_sketch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.uint32)
        has_rows = False
        for batch in batches:
            for texts in iter_text_batches(batch["text"]):
                buckets = get_sketch_buckets(
                    np.concatenate(list(hashed_shingle_sets(texts, width))), bits
                )
                np.add.at(counts, buckets, np.uint32(1))
                has_rows = True
        if has_rows:
            parts = [
                _compress_counts(part) for part in np.array_split(counts, SKETCH_PARTS)
            ]
            yield pa.record_batch({"part": range(SKETCH_PARTS), "counts": parts})

    def sum_counts(group: pa.Table) -> pa.Table:
        total = sum(
            _decompress_counts(part.as_py()).astype(np.int64)
            for part in group["counts"]
        )
        return pa.table(
            {
                "part": group["part"][:1],
                "counts": [_compress_counts(np.minimum(total, 2**32 - 1))],
            }
        )

    schema = "part long, counts binary"
    partial_df = limit_arrow_batch_bytes(texts_df.select("text")).mapInArrow(
        build_partial_sketch, schema
    )
    partial_df = partial_df.withColumn(
        "tier", floor(spark_partition_id() / MERGE_FAN_IN)
    )
    merged_df = (
        partial_df.groupBy("part", "tier")
        .applyInArrow(sum_counts, schema)
        .groupBy("part")
        .applyInArrow(sum_counts, schema)
    )
    levels = [
        log_scale_counts(_decompress_counts(row.counts))
        for row in sorted(merged_df.collect())
    ]
    return np.concatenate(levels) if levels else np.zeros(1 << bits, np.uint8)


def _compress_counts(counts: np.ndarray) -> bytes:
    # Byte planes compress much better than whole counters because the high bytes are almost all zero.
    return zstandard.compress(
        counts.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_counts(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        4, -1
    )
    return byte_planes.T.ravel().view("<u4")
