"""Whole texts inside tasks: slices of bounded size, and their words as arrays."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_count

from ledgerfold.llm.ragged import lengths_to_offsets

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2 << 20


def word_count(text: Column) -> Column:
    """The number of words between ASCII white space; 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def iter_text_batches(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Equally large runs of whole texts, each of at most ``limit`` bytes plus one text. Null becomes empty."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    total = int(ends[-1]) + 1 if len(ends) else 1
    starts = np.flatnonzero(
        np.diff(ends * math.ceil(total / limit) // total, prepend=-1)
    )
    for start, stop in pairwise([*starts.tolist(), len(texts)]):
        yield texts[start:stop].fill_null("").cast(pa.string())


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    kind: str,
    text: Column,
    limit: int = SLICE_BYTES,
) -> Column:
    """A column of type ``kind``, which ``function`` computes for one slice of texts at a time."""

    def over_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, iter_text_batches(batch, limit))

    return arrow_udf(over_slices, kind)(text.cast("string"))


def struct_array(**fields) -> pa.StructArray:
    """Equally long arrays as the fields of one."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each string."""
    hashes = (
        xxhash.xxh3_64_intdigest(value, seed)
        for value in strings.cast(pa.binary()).to_numpy(False)
    )
    return np.fromiter(hashes, np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over all others, by the finalizer of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class TokenizedTexts(NamedTuple):
    """The words of several texts: text ``i`` consists of ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts, none of them null, at ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(pieces.values).to_numpy() > 0
    coded = pieces.values.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        coded.dictionary,
        coded.indices.to_numpy(),
        lengths_to_offsets(is_word)[pieces.offsets.to_numpy()],
    )
