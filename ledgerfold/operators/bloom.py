"""A distributed Bloom filter stored as a table, so it scales with the data and is never built on a single node.

All bits for a key fall in one 64-bit word, so building is a ``bit_or`` grouped by word and probing is an equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

# Four keys per word and six bits per key give a false positive rate of about 0.4%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 6


def required_word_count(key_count: int) -> int:
    """Return the number of 64-bit words needed for a filter with ``key_count`` keys."""
    return key_count // KEYS_PER_WORD + 1


def _with_word_and_mask(
    df: DataFrame, keys: Sequence[str], word_count: int
) -> DataFrame:
    keys_sql = ", ".join(keys)
    mask_expr = " | ".join(
        f"shiftleft(1L, CAST(shiftright(_hash, {6 * i}) & 63 AS int))"
        for i in range(BITS_PER_KEY)
    )
    hashed_df = df.selectExpr("*", f"xxhash64('bits', {keys_sql}) AS _hash")
    return hashed_df.selectExpr(
        *df.columns,
        f"pmod(xxhash64('word', {keys_sql}), {word_count}) AS word",
        f"{mask_expr} AS _mask",
    )


def build_filter(df: DataFrame, keys: Sequence[str], word_count: int) -> DataFrame:
    """Return the filter's nonzero words as ``word`` and ``bits`` columns. Keys containing a null are skipped."""
    hashed_df = _with_word_and_mask(df.select(*keys).dropna(), keys, word_count)
    return hashed_df.groupBy("word").agg(bit_or("_mask").alias("bits"))


def probe_filter(
    df: DataFrame,
    bloom_df: DataFrame,
    keys: Sequence[str],
    word_count: int,
    flag_column: str,
) -> DataFrame:
    """Add ``flag_column``: true for keys in the filter and for false positives; false for keys containing a null."""
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    joined_df = _with_word_and_mask(df, keys, word_count).join(bloom_df, "word", "left")
    return joined_df.selectExpr(
        *df.columns, f"{keys_not_null} AND (bits & _mask) <=> _mask AS {flag_column}"
    )
