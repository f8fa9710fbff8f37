"""Document quality classification by ordinal regression on hashed text features, trained on graded ratings."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from ledgerfold.llm.columns import with_struct_fields
from ledgerfold.llm.ordinal import OrdinalModel, fit_ordinal
from ledgerfold.llm.ragged import SparseRows
from ledgerfold.llm.rows import limit_arrow_batch_bytes
from ledgerfold.llm.samples import collect_features, labelled_sample
from ledgerfold.llm.texts import hash_strings, map_texts, split_words, struct_array

FEATURE_BITS = 19
STEM_LENGTHS = (4, 5, 6, 7)
# A single word is a small fraction of a text, so predictive words must be able to reach large weights.
LEARNING_RATE = 6.0
JUNK, TOXIC, CLEAN = range(3)


def grades_from_flags(labels: DataFrame) -> DataFrame:
    """Map the ``quality`` and ``toxic`` flags to an ordinal ``grade``: junk < well-written but toxic < clean.

    The grade is null if a flag needed to determine it is missing.
    """
    is_good = col("quality") == 1
    grade = when(col("quality") == 0, JUNK).when(is_good & (col("toxic") == 1), TOXIC)
    return labels.select(
        "doc_id", grade.when(is_good & (col("toxic") == 0), CLEAN).alias("grade")
    )


def fit_grader(
    docs: DataFrame, ratings: DataFrame, max_examples: int = 10_000
) -> OrdinalModel | None:
    """Fit a model that predicts the ``grade`` in ``ratings`` from the full ``text``, joined on ``doc_id``.

    Grades can be on any numeric scale. At most ``max_examples`` ratings are used, sampled by hash. Null and NaN
    grades and ratings of unknown documents are ignored. A document may have several ratings, and duplicate rows
    count once. Returns None if there are no valid ratings.
    """
    labels = ratings.select("doc_id", col("grade").cast("double").alias("label")).where(
        "NOT isnan(label)"
    )
    features, grades = collect_features(
        labelled_sample(docs, labels, max_examples), text_features
    )
    return (
        fit_ordinal(features, np.array(grades), 1 << FEATURE_BITS, rate=LEARNING_RATE)
        if grades
        else None
    )


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: float = CLEAN,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Score documents, adding ``expected_grade``, ``tail_probability`` and ``kept``.

    ``tail_probability`` is ``P(grade >= min_grade)``, and a document is kept if that is at least ``min_probability``.

    Texts are scored without truncation or a shuffle. A null text or one without words gets null scores and is not
    kept. Without a model, all scores are null and every text with words is kept. Each input row, including
    duplicates, produces one output row. Existing columns are preserved unless a new one has the same name.
    """

    def grade_batch(texts: pa.Array) -> pa.Array:
        features = text_features(texts)
        is_empty = np.diff(features.offsets) == 0
        if model is None:
            null_scores = pa.nulls(len(texts), pa.float64())
            return struct_array(
                expected_grade=null_scores, tail_probability=null_scores, kept=~is_empty
            )
        probabilities = model.probabilities(features)
        tail_probability = np.minimum(
            probabilities[:, model.grades >= min_grade].sum(axis=1), 1
        )
        return struct_array(
            expected_grade=pa.array(
                (probabilities * model.grades).sum(axis=1), mask=is_empty
            ),
            tail_probability=pa.array(tail_probability, mask=is_empty),
            kept=(tail_probability >= min_probability) & ~is_empty,
        )

    schema = "expected_grade double, tail_probability double, kept boolean"
    return with_struct_fields(
        limit_arrow_batch_bytes(docs), map_texts(grade_batch, schema, col(text_col))
    )


def text_features(texts: pa.Array) -> SparseRows:
    """Extract hashed features for each word: normalized form, stems, suffix, and casing crossed with a repeat flag.

    The repeat flag marks a word equal to the previous one. Stems are fixed-length prefixes, which group inflected
    forms without language-specific rules. Several lengths are emitted, and training selects the predictive ones.
    Each value is the square root of the feature's count per word, which normalizes for text length.
    """
    words = split_words(texts)
    text_indices = words.owners()
    is_repeat = np.zeros(len(text_indices), bool)
    is_repeat[1:] = (words.codes[1:] == words.codes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    case_checks = (pc.utf8_is_upper, pc.utf8_is_title, pc.utf8_is_lower)
    case_flags = sum(
        check(words.distinct).to_numpy(False) * (2 << bit)
        for bit, check in enumerate(case_checks)
    )
    normalized = pc.utf8_trim(pc.utf8_lower(words.distinct), string.punctuation)
    word_forms = [
        normalized,
        *(_word_prefixes(normalized, length) for length in STEM_LENGTHS),
        pc.utf8_slice_codeunits(words.distinct, -2),
    ]
    feature_ids = [
        _hash_features(form, seed)[words.codes] for seed, form in enumerate(word_forms)
    ]
    feature_ids.append(case_flags[words.codes] + is_repeat)
    packed_keys = [
        (text_indices << FEATURE_BITS | ids)[ids >= 0] for ids in feature_ids
    ]
    unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    rows, columns = np.divmod(unique_keys, 1 << FEATURE_BITS)
    values = np.sqrt(counts / np.diff(words.offsets)[rows])
    return SparseRows(np.searchsorted(rows, np.arange(len(texts) + 1)), columns, values)


def _word_prefixes(words: pa.Array, length: int) -> pa.Array:
    """Return the first ``length`` characters of each word, or null for a shorter word."""
    return pc.if_else(
        pc.less(pc.utf8_length(words), length),
        None,
        pc.utf8_slice_codeunits(words, 0, length),
    )


def _hash_features(strings: pa.Array, seed: int) -> np.ndarray:
    """Hash each string to a feature index, or -1 for null."""
    encoded = strings.dictionary_encode()
    buckets = (
        hash_strings(encoded.dictionary, seed) >> np.uint64(64 - FEATURE_BITS)
    ).astype(int)
    return np.append(buckets, -1)[encoded.indices.fill_null(-1).to_numpy()]
