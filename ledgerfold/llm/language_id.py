"""Language identification using averaged hashed subword embeddings and a linear softmax, with calibrated rejection.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). Confidence is calibrated
by temperature scaling on held-out examples, with a temperature that decreases as a text's subword count grows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerfold.llm.columns import with_struct_fields
from ledgerfold.llm.ragged import (
    SparseRows,
    lengths_to_offsets,
    segment_sums,
    segment_indices,
)
from ledgerfold.llm.rows import limit_arrow_batch_bytes
from ledgerfold.llm.samples import collect_features, labelled_sample
from ledgerfold.llm.texts import (
    TokenizedTexts,
    map_texts,
    mix64,
    split_words,
    struct_array,
)

UNDETERMINED = "und"
BUCKET_BITS = 17
DIMENSIONS = 12
SUBWORD_LENGTHS = (2, 3, 4)
MIN_STEPS = 10_000
CALIBRATION_FRACTION = 0.2
# Words per view. Training and calibration use each example's full text, plus excerpts that simulate short texts.
VIEW_WORDS = (2**31, 1, 1, 2, 4, 16)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``embeddings`` has one row per hash bucket and ``output`` one column per language."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    temperature: float = 1.0
    half_trust_subwords: float = 0.0
    min_score: float = 0.0

    def chances(
        self, mean_embeddings: np.ndarray, n_subwords: np.ndarray
    ) -> np.ndarray:
        """Return calibrated language probabilities from each text's mean embedding and subword count."""
        logit_scale = (
            n_subwords / (n_subwords + self.half_trust_subwords) / self.temperature
        )
        return _softmax(
            np.einsum("td,dl->tl", mean_embeddings, self.output, dtype=float)
            * logit_scale[:, None]
        )

    def narrowed(self) -> LanguageModel:
        """Fuse the output layer into the embeddings if that shrinks them. Averaging is linear, so results match."""
        if len(self.languages) >= len(self.output):
            return self
        return replace(
            self,
            embeddings=self.embeddings @ self.output,
            output=np.eye(len(self.languages)),
        )


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 4_000,
    epochs: int = 10,
    learning_rate: float = 2.0,
    precision: float = 0.99,
) -> LanguageModel | None:
    """Train a ``lang`` classifier on the full ``text`` of up to ``max_examples`` documents, balanced by language.

    A fifth of each language's examples is held out to calibrate the scores and then choose the lowest score
    threshold that achieves the given ``precision``. Rows with no id, no language or no letters are ignored, and
    duplicate rows count once. Returns None if there are no valid rows.
    """
    valid_docs = docs.select("doc_id", "text", col("lang").alias("label")).where(
        col("text").rlike(r"\p{L}")
    )
    sample = labelled_sample(docs, valid_docs, max_examples, balanced=True)
    features, labels = collect_features(sample, _featurize_views, slice_bytes=1 << 19)
    if not labels:
        return None
    languages, label_ids = np.unique(labels, return_inverse=True)
    rng = np.random.default_rng(0)
    rows_by_language = (
        rng.permutation(np.flatnonzero(label_ids == label_id))
        for label_id in range(len(languages))
    )
    holdout_rows = np.concatenate(
        [rows[: int(len(rows) * CALIBRATION_FRACTION)] for rows in rows_by_language]
    )
    train_rows = np.setdiff1d(np.arange(len(label_ids)), holdout_rows)
    sampled_rows = rng.choice(train_rows, max(epochs * len(train_rows), MIN_STEPS))
    model = LanguageModel(
        tuple(languages.tolist()),
        *_train_sgd(features, label_ids, sampled_rows, learning_rate, rng),
    )
    return (
        _calibrate(model, features, label_ids, holdout_rows, precision)
        if len(holdout_rows)
        else model
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its calibrated ``score`` and a ``rejected`` flag for low scores.

    Texts are never truncated, and no shuffle is needed. Ties go to the first language by name. A text that is null
    or has no letters is labelled ``und``, scores 0 and is rejected, as is every text if ``model`` is None. Each input
    row, including duplicates, produces one output row. Existing columns are preserved unless overwritten by name.
    """
    model = model and model.narrowed()

    def predict_batch(texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if model is not None:
            has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(False)
            probs = model.chances(*_average_embeddings(model.embeddings, texts))[
                has_letter
            ]
            predictions[has_letter] = np.array(model.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[has_letter] = probs.max(axis=1)
        rejected = (scores == 0) | (scores < (model.min_score if model else 0))
        return struct_array(
            lang_pred=pa.array(predictions, pa.string()),
            score=scores,
            rejected=rejected,
        )

    schema = "lang_pred string, score double, rejected boolean"
    return with_struct_fields(
        limit_arrow_batch_bytes(docs), map_texts(predict_batch, schema, col(text_col))
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words."""
    words = split_words(texts)
    lowercased = pc.utf8_lower(words.distinct).dictionary_encode()
    return TokenizedTexts(
        lowercased.dictionary, lowercased.indices.to_numpy()[words.codes], words.offsets
    )


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the character n-grams of each space-padded word. Return the bucket ids and per-word offsets."""
    padded = " " + "  ".join(words.to_pylist()) + " " * max(SUBWORD_LENGTHS)
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = pc.utf8_length(words).to_numpy() + 2
    offsets = lengths_to_offsets(lengths)
    remaining_chars = np.repeat(offsets[1:], lengths) - np.arange(offsets[-1])
    hashes = np.zeros(len(remaining_chars), np.uint64)
    buckets = []
    for length in range(1, max(SUBWORD_LENGTHS) + 1):
        hashes = mix64(hashes + code_points[length - 1 :][: len(remaining_chars)])
        if length in SUBWORD_LENGTHS:
            buckets.append(hashes >> np.uint64(64 - BUCKET_BITS))
    in_bounds = remaining_chars[:, None] >= np.array(SUBWORD_LENGTHS)
    counts = sum(np.maximum(lengths - length + 1, 0) for length in SUBWORD_LENGTHS)
    return np.stack(buckets, axis=1)[in_bounds].view(np.int64), lengths_to_offsets(
        counts
    )


def _featurize_views(texts: pa.Array) -> SparseRows:
    """Concatenate the subword counts of each text's views into a sparse row. Excerpts are spread across the text."""
    words = _tokenize(texts)
    buckets, offsets = _hash_subwords(words.distinct)
    word_counts = np.diff(words.offsets)[:, None]
    view_sizes = np.minimum(word_counts, VIEW_WORDS)
    starts = words.offsets[:-1, None] + (word_counts - view_sizes) * np.arange(
        len(VIEW_WORDS)
    ) // len(VIEW_WORDS)
    codes = words.codes[segment_indices(starts.ravel(), view_sizes.ravel())]
    lengths = np.diff(offsets)[codes]
    view_ids = np.repeat(
        np.repeat(np.arange(view_sizes.size), view_sizes.ravel()), lengths
    )
    flat_indices, counts = np.unique(
        view_ids << BUCKET_BITS | buckets[segment_indices(offsets[codes], lengths)],
        return_counts=True,
    )
    rows, columns = np.divmod(flat_indices, len(VIEW_WORDS) << BUCKET_BITS)
    return SparseRows(np.searchsorted(rows, np.arange(len(texts) + 1)), columns, counts)


def _average_embeddings(
    embeddings: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mean embedding and subword count. Each distinct word's sum is computed once per batch."""
    words = _tokenize(texts)
    buckets, offsets = _hash_subwords(words.distinct)
    n_subwords = np.maximum(
        segment_sums(np.diff(offsets)[words.codes], words.offsets), 1
    )
    word_sums = (
        segment_sums(np.ascontiguousarray(dimension)[buckets], offsets)
        for dimension in embeddings.T
    )
    text_sums = [
        segment_sums(values.astype(float)[words.codes], words.offsets)
        for values in word_sums
    ]
    return np.stack(text_sums, axis=1) / n_subwords[:, None], n_subwords


def _get_view_features(
    features: SparseRows, row: int, view: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket ids and counts for one view of an example."""
    start, end = features.offsets[row : row + 2]
    view_slice = slice(
        *start
        + np.searchsorted(features.columns[start:end] >> BUCKET_BITS, [view, view + 1])
    )
    return (
        features.columns[view_slice] % (1 << BUCKET_BITS),
        features.values[view_slice],
    )


def _train_sgd(
    features: SparseRows,
    label_ids: np.ndarray,
    rows: np.ndarray,
    learning_rate: float,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy with SGD, one example per step, decaying the learning rate linearly to 0."""
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    output_weights = rng.normal(size=(DIMENSIONS, label_ids.max() + 1)).astype(
        np.float32
    )
    views = rng.integers(len(VIEW_WORDS), size=len(rows))
    schedule = np.linspace(learning_rate, 0, len(rows)).tolist()
    for row, view, step_size in zip(rows, views, schedule):
        buckets, counts = _get_view_features(features, row, view)
        frequencies = (counts / counts.sum()).astype(np.float32)
        mean_embedding = frequencies @ embeddings[buckets]
        logit_grad = _softmax(mean_embedding @ output_weights)
        logit_grad[label_ids[row]] -= 1
        embeddings[buckets] -= np.outer(
            frequencies, step_size * (output_weights @ logit_grad)
        )
        # The output layer is updated every step, so it uses a lower learning rate than the sparsely updated embeddings.
        output_weights -= np.outer(mean_embedding, step_size / DIMENSIONS * logit_grad)
    return embeddings, output_weights


def _calibrate(
    model: LanguageModel,
    features: SparseRows,
    label_ids: np.ndarray,
    rows: np.ndarray,
    precision: float,
) -> LanguageModel:
    """Fit temperature scaling on the held-out ``rows``, then set the lowest score threshold meeting ``precision``."""
    views = [
        _get_view_features(features, row, view)
        for row in rows
        for view in range(len(VIEW_WORDS))
    ]
    label_ids = np.repeat(label_ids[rows], len(VIEW_WORDS))
    n_subwords = np.array([counts.sum() for _, counts in views], float)
    mean_embeddings = (
        np.array([counts @ model.embeddings[buckets] for buckets, counts in views])
        / n_subwords[:, None]
    )

    def log_loss(scaled: LanguageModel) -> float:
        return -np.log(
            scaled.chances(mean_embeddings, n_subwords)[
                np.arange(len(label_ids)), label_ids
            ]
            + 1e-9
        ).sum()

    grid = (
        (temp, midpoint)
        for temp in np.geomspace(0.1, 10, 21).tolist()
        for midpoint in (0, 4, 16, 64, 256)
    )
    model = min(
        (
            replace(model, temperature=temp, half_trust_subwords=midpoint)
            for temp, midpoint in grid
        ),
        key=log_loss,
    )
    probs = model.chances(mean_embeddings, n_subwords)
    order = np.argsort(-probs.max(axis=1), kind="stable")
    precision_at_k = np.cumsum((probs.argmax(axis=1) == label_ids)[order]) / np.arange(
        1, len(order) + 1
    )
    valid_thresholds = probs.max(axis=1)[order][precision_at_k >= precision]
    return replace(model, min_score=float(valid_thresholds.min(initial=1)))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
