"""Embed small sorted arrays in a query plan as literals, and binary search them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit, to_json
from pyspark.sql.types import ArrayType, DataType

# The default JSON timestamp formats truncate to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# A longer expression generates a method that is too large for the JVM to compile.
_MAX_UNROLLED_CHARACTERS = 1200


def as_json(record: Column) -> Column:
    """Serialize a struct to JSON that :func:`constant_array` can parse losslessly."""
    return to_json(record, LOSSLESS_JSON_OPTIONS)


def constant_array(records: Iterable[str], kind: DataType) -> Column:
    """Build an array of structs from JSON strings. The optimizer parses it once and constant-folds it to a literal."""
    return from_json(
        lit(f"[{','.join(records)}]"), ArrayType(kind), LOSSLESS_JSON_OPTIONS
    )


def count_leading(condition: str, size: int) -> Column:
    """Count the leading array elements that satisfy a condition, using binary search.

    ``condition`` is SQL with ``{0}`` as a placeholder for the element index. It must be true for a prefix of the
    array and false or null for the rest. Short searches are unrolled so that they take part in whole-stage
    codegen; longer ones loop with ``aggregate``.
    """

    def unroll_search(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"IF({condition.format(mid)}, {unroll_search(mid + 1, high)}, {unroll_search(low, mid)})"

    if size * len(condition) <= _MAX_UNROLLED_CHARACTERS or size == 1:
        return expr(unroll_search(0, size))
    levels = size.bit_length() - 1
    strides = ", ".join(str(1 << level) for level in reversed(range(levels)))
    predicate = f"_at < {size} AND {condition.format('_at')}"
    merge_expr = f"(_at, _stride) -> IF({predicate}, _at + _stride, _at - _stride)"
    finish_expr = f"_at -> IF({predicate}, _at + 1, _at)"
    return expr(
        f"aggregate(array({strides}), {(1 << levels) - 1}, {merge_expr}, {finish_expr})"
    )
