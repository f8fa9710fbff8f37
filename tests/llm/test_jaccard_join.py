"""Tests that the Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

import random
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerfold.llm import jaccard_join
from ledgerfold.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from ledgerfold.llm.prefix_signatures import PrefixScheme
from ledgerfold.llm.shingles import hashed_shingle_sets
from ledgerfold.llm.texts import mix64
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_long_text,
    make_documents_df,
    generate_text,
    tokenize_words,
)
from tests.support import collect_tuples

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_shingles(text, width):
    words = tokenize_words((text or "").translate(LOWER))
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_jaccard(texts, width, threshold):
    """Return the similarity of each pair that meets the threshold, and the connected component rows."""
    sets = [reference_shingles(text, width) for text in texts]
    pairs = (
        pair
        for pair in combinations(range(len(sets)), 2)
        if sets[pair[0]] and sets[pair[1]]
    )
    overlaps = {(left, right): len(sets[left] & sets[right]) for left, right in pairs}
    similarities = {
        pair: Fraction(count, len(sets[pair[0]]) + len(sets[pair[1]]) - count)
        for pair, count in overlaps.items()
    }
    edges = {
        pair: float(score)
        for pair, score in similarities.items()
        if score >= Fraction(str(threshold))
    }
    labels = list(range(len(sets)))
    for left, right in edges:
        low, high = sorted([labels[left], labels[right]])
        labels = [low if label == high else label for label in labels]
    return edges, [
        (doc_id, len(shingles), labels[doc_id]) for doc_id, shingles in enumerate(sets)
    ]


def generate_near_duplicates(rng):
    """Generate chains of incrementally edited texts, using a tiny vocabulary so that all shingles are frequent."""
    texts = []
    for length in (1, 2, 3, 5, 9, 17, 33, 64, 66, 130, 300):
        words = rng.choices("abcdefG", k=length)
        for _ in range(9):
            texts.append(" ".join(words))
            pos = rng.randrange(len(words) + 1)
            words = (
                words[:pos]
                + rng.choices("abcdefg", k=rng.randrange(2))
                + words[pos + rng.randrange(2) :]
            )
    return rng.sample(texts, len(texts))


@settings(max_examples=400, deadline=None, database=None)
@given(
    shared=st.integers(1, 300),
    own=st.tuples(st.integers(0, 40), st.integers(0, 40)),
    classes=st.lists(st.integers(1, 3), min_size=4, max_size=4),
    seed=st.integers(0, 2**32),
)
def test_similar_sets_share_signature_within_positional_bound(
    shared, own, classes, seed
):
    tokens = mix64(np.arange(seed, seed + shared + sum(own), dtype=np.uint64))
    sets = np.sort(tokens[: own[0] + shared]), np.sort(tokens[own[0] :])
    scheme = PrefixScheme(
        Fraction(shared, len(tokens)), np.arange(4, dtype=np.uint8), np.sort(classes)
    )
    left, right = (dict(zip(*scheme.signatures(token_set))) for token_set in sets)
    assert any(
        left[signature] <= own[0] and right[signature] <= own[1]
        for signature in left.keys() & right.keys()
    )


def test_frequent_tokens_are_indexed_only_as_linear_number_of_combinations():
    tokens = np.sort(mix64(np.arange(20_000, dtype=np.uint64)))
    for size in (2, 3):
        scheme = PrefixScheme(Fraction(9, 10), np.zeros(2, np.uint8), np.array([size]))
        signatures, _ = scheme.signatures(tokens)
        assert not set(signatures) & set(tokens) and len(signatures) < len(tokens) / 2


def test_hashed_shingle_set_sizes_match_reference():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + generate_near_duplicates(
        random.Random(0)
    )
    for width in (1, 3, 5):
        sizes = [len(tokens) for tokens in hashed_shingle_sets(pa.array(texts), width)]
        assert sizes == [len(reference_shingles(text, width)) for text in texts]


@pytest.mark.parametrize(
    "width, threshold, list_length", [(3, 0.9, 64), (5, 0.8, 0.5), (2, 0.5, 4)]
)
def test_pairs_and_components_match_brute_force(
    spark, monkeypatch, width, threshold, list_length
):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 3)
    boundary_cases = [" ".join(map(str, range(size))) for size in (11, 12, 14)]
    texts = (
        EDGE_CASE_TEXTS
        + generate_near_duplicates(random.Random(width))
        + boundary_cases
    )
    join = JaccardJoin.of(
        make_documents_df(spark, texts),
        width,
        threshold,
        sketch_bits=9,
        list_length=list_length,
    )
    edges, components = brute_force_jaccard(texts, width, threshold)
    assert collect_tuples(join.components()) == components
    representatives = dict(collect_tuples(join.members, "doc_id", "representative"))
    expected_pairs = {
        (*sorted([representatives[left], representatives[right]]), score)
        for (left, right), score in edges.items()
        if score < 1
    }
    assert collect_tuples(join.pairs()) == sorted(expected_pairs)
    assert collect_tuples(join.link_counts()) == [
        (doc_id, sum(doc_id in pair for pair in edges))
        for doc_id in sorted(representatives)
    ]


def test_clusters_large_near_duplicate_group_without_comparing_all_pairs(
    spark, monkeypatch
):
    original_verify = JaccardJoin._verified
    candidate_counts = []

    def count_and_verify(join, candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_verify(join, candidates_df)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    words = tokenize_words(generate_text(random.Random(0), 100))
    texts = [
        " ".join(words[: i % 100] + [f"edit{i}"] + words[i % 100 + 1 :])
        for i in range(400)
    ]
    join = JaccardJoin.of(
        make_documents_df(spark, [*texts, " ".join(words)]), 3, 0.9, sketch_bits=16
    )
    assert collect_tuples(join.components().select("component_id").distinct()) == [(0,)]
    assert sum(candidate_counts) < 10 * len(texts)


def test_handles_long_texts_duplicate_rows_null_ids_and_column_collisions(spark):
    text = generate_long_text()
    partial_duplicate = text[: len(text) // 2] + generate_text(random.Random(1), 30_000)
    rows = [
        (1, text),
        (1, text),
        (2, text + " more"),
        (3, partial_duplicate),
        (None, text),
        (4, None),
        (5, None),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "7 AS component_id", "*", "8 AS _key"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_tuples(deduplicated_df, "doc_id", "component_id", "_key") == [
        (doc_id, 7, 8) for doc_id in (None, 1, 1, 3, 4, 5)
    ]
