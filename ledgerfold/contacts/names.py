"""Find names within edit distance 1 by matching signatures, avoiding pairwise comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, lit, trim

from ledgerfold.functions.text import lower_case
from ledgerfold.operators.joins import attach

BUCKET_KEY = ["date_of_birth", "gap", "rest"]
OVER_BUCKET = f"OVER (PARTITION BY {', '.join(BUCKET_KEY)})"
# Longer signatures are hashed to keep the shuffle size linear in the name length.
_MAX_SIGNATURE_LENGTH = 63


def match_name() -> Column:
    """Build the normalized full name: trimmed first and last names, joined by a space and lowercased."""
    return lower_case(concat(trim("first_name"), lit(" "), trim("last_name")))


def shared_buckets(names: DataFrame) -> DataFrame:
    """Return a row for every bucket that a distinct ``name`` and ``date_of_birth`` pair shares with another.

    A bucket is keyed by a birth date, a string ``rest`` and a code point offset ``gap``. A name belongs to it if
    inserting at most one code point into ``rest`` at ``gap`` produces the name. Two names with the same birth date
    therefore share a bucket if and only if they are at most one edit apart. Bucket size is bounded by the number
    of possible code points, however skewed the birth dates are. ``names`` should be materialized.
    """
    variants = _filter_candidate_names(names).selectExpr(
        "*", "explode(sequence(0, 2 * length(name))) AS _variant"
    )
    gaps = variants.selectExpr(
        *names.columns,
        "shiftright(_variant, 1) AS gap",
        "overlay(name, '', shiftright(_variant, 1) + 1, _variant & 1) AS rest",
    )
    buckets = gaps.withColumn(
        "rest",
        expr(f"IF(length(rest) > {_MAX_SIGNATURE_LENGTH}, sha2(rest, 256), rest)"),
    )
    return (
        buckets.drop("name")
        .selectExpr("*", f"count(*) {OVER_BUCKET} AS _names")
        .where("_names > 1")
        .drop("_names")
    )


def _filter_candidate_names(names: DataFrame) -> DataFrame:
    """Keep names that match another name in two of their three segments, since one edit affects only one segment.

    This prefilter needs six hashes per name, versus two buckets per code point, and eliminates most names.
    Segments are thirds of the shorter name in a pair, so both the name's length and that length minus one are tried.
    """
    hash_exprs = (
        f"""xxhash64(
            date_of_birth, {size}, {segment},
            left(name, {size} * {segment} DIV 3), right(name, {size} - {size} * {segment + 1} DIV 3))"""
        for size in ("length(name)", "(length(name) - 1)")
        for segment in range(3)
    )
    hashed = names.selectExpr(
        "*", f"explode(array({', '.join(hash_exprs)})) AS _outline"
    )
    shared_hashes = hashed.groupBy("_outline").count().where("count > 1")
    return (
        attach(hashed, shared_hashes, ["_outline"], "left_semi")
        .drop("_outline")
        .distinct()
    )
