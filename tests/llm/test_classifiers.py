"""Tests for the quality and language classifiers: held-out accuracy and edge-case inputs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerfold.llm.language_id import fit_language_model, identify_languages
from ledgerfold.llm.ordinal import fit_ordinal
from ledgerfold.llm.quality_classifier import (
    fit_grader,
    grade_documents,
    grades_from_flags,
    text_features,
)
from ledgerfold.llm.queries import read_table
from ledgerfold.llm.ragged import SparseRows
from ledgerfold.llm.samples import labelled_sample
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_long_text,
    make_documents_df,
    generate_text,
    tokenize_words,
)
from tests.support import collect_tuples

# Syllables for three synthetic languages. The first two share some syllables.
LANGUAGE_SYLLABLES = {
    "aa": "ba de ki lo mu na pe",
    "bb": "ba de ki sch ung ei ch",
    "cc": "жи ло ва ну ст",
}


def test_fit_ordinal_recovers_known_parameters():
    rng = np.random.default_rng(0)
    values = rng.normal(size=(6000, 3))
    weights = np.array([2, -1, 0])
    thresholds = np.array([-2, 0, 0.5, 3])
    ratings = 10 + np.searchsorted(
        thresholds, values @ weights + rng.logistic(size=6000)
    )
    features = SparseRows(
        np.arange(0, 18001, 3), np.tile(np.arange(3), 6000), values.ravel()
    )
    model = fit_ordinal(features, ratings, 3)
    assert model.grades.tolist() == [10, 11, 12, 13, 14]
    assert [*model.weights, *model.thresholds] == pytest.approx(
        [*weights, *thresholds], abs=0.25
    )
    assert model.probabilities(features).sum(axis=1) == pytest.approx(1)


def test_grader_accuracy_on_held_out_documents(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, data_dir / "sf0.1", name) for name in ("documents", "labels")
    )
    grades_df = grades_from_flags(labels_df)
    model = fit_grader(docs_df, grades_df.where("doc_id % 4 != 0"))
    predictions_df = grade_documents(
        docs_df.join(grades_df.where("doc_id % 4 = 0"), "doc_id"), model
    )
    means_by_grade = collect_tuples(
        predictions_df.selectExpr("grade", "int(kept)", "expected_grade")
        .groupBy("grade")
        .avg()
    )
    (
        (_, _, junk_keep_rate, junk_grade),
        (_, _, toxic_keep_rate, toxic_grade),
        (_, _, clean_keep_rate, clean_grade),
    ) = means_by_grade
    assert junk_keep_rate < 0.05 and toxic_keep_rate < 0.1 and clean_keep_rate > 0.98
    assert [junk_grade, toxic_grade, clean_grade] == pytest.approx([0, 1, 2], abs=0.2)


def test_words_share_one_feature_per_common_stem():
    features = text_features(
        pa.array(["marbles", "marblesque", "marbled", "marbx", "mar"])
    )
    first, *others = (set(features.take(np.array([row])).columns) for row in range(5))
    # Subtract one for the casing feature, which all five words share.
    assert [len(first & other) - 1 for other in others] == [4, 3, 1, 0]


def test_maps_flags_to_grades(spark):
    flags = [(0, 0), (0, 1), (0, None), (1, 1), (1, 0), (1, None), (None, 0)]
    labels_df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(flags)],
        "doc_id long, quality int, toxic int",
    )
    assert [grade for _, grade in collect_tuples(grades_from_flags(labels_df))] == [
        0,
        0,
        0,
        1,
        2,
        None,
        None,
    ]


@pytest.mark.parametrize(
    "grades", [[], [None, float("nan")], [2.0], [0.0, 0.0, 0.0, 0.0, 2.0, 1.0, 2.0]]
)
def test_grader_handles_edge_case_texts_and_ratings(spark, grades):
    texts = [*EDGE_CASE_TEXTS, generate_long_text()]
    docs_df = make_documents_df(spark, texts).selectExpr(
        "*", "'old' AS kept", "7 AS label"
    )
    ratings_df = spark.createDataFrame(
        [*enumerate(grades), (999, 5.0), (None, 5.0)] * 2, "doc_id long, grade double"
    )
    model = fit_grader(docs_df.union(docs_df), ratings_df)
    assert (model is None) == (2 not in grades)
    graded_rows = (
        grade_documents(docs_df.union(docs_df), model).orderBy("doc_id").collect()
    )
    assert graded_rows[::2] == graded_rows[1::2]
    for row, text in zip(graded_rows[::2], texts, strict=True):
        if model and tokenize_words(text):
            assert 0 <= row.expected_grade <= 2 and row.kept == (
                0.5 <= row.tail_probability <= 1
            )
        else:
            assert (row.expected_grade, row.tail_probability, row.kept) == (
                None,
                None,
                bool(tokenize_words(text)),
            )
        assert row.label == 7


def make_multilingual_df(spark, seed, num_docs, num_words):
    rng = random.Random(seed)
    languages = rng.choices(list(LANGUAGE_SYLLABLES), k=num_docs)
    rows = [
        (doc_id, generate_text(rng, num_words, LANGUAGE_SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def language_model(spark):
    return fit_language_model(make_multilingual_df(spark, 0, 400, 60), max_examples=300)


def test_identifies_languages_of_unseen_texts(spark, language_model):
    predictions_df = identify_languages(
        make_multilingual_df(spark, 1, 200, 40), language_model
    )
    assert (
        predictions_df.where("lang_pred != lang OR rejected OR score < 0.9").count()
        == 0
    )


def test_single_word_scores_are_calibrated_and_low_confidence_is_rejected(
    spark, language_model
):
    predictions = identify_languages(
        make_multilingual_df(spark, 2, 1500, 1), language_model
    ).toPandas()
    is_correct = predictions.lang_pred == predictions.lang
    assert predictions.score.mean() == pytest.approx(is_correct.mean(), abs=0.06)
    assert (
        is_correct[~predictions.rejected].mean()
        > is_correct.mean()
        > is_correct[predictions.rejected].mean()
    )


def test_language_model_is_unaffected_by_partitioning_duplicates_and_invalid_rows(
    spark, language_model
):
    docs_df = make_multilingual_df(spark, 0, 400, 60)
    invalid_df = spark.createDataFrame(
        [(900, "text", None), (901, None, "dd"), (902, "12 34", "dd")], docs_df.schema
    )
    refitted = fit_language_model(
        docs_df.union(docs_df).union(invalid_df).repartition(5), max_examples=300
    )
    assert refitted.languages == tuple(LANGUAGE_SYLLABLES) and np.array_equal(
        refitted.embeddings, language_model.embeddings
    )
    assert fit_language_model(invalid_df) is None


def test_small_balanced_sample_includes_rare_language(spark):
    docs_df = spark.range(5000).selectExpr(
        "id AS doc_id", "'text' AS text", "IF(id = 7, 'rare', 'usual') AS label"
    )
    sample_df = labelled_sample(docs_df, docs_df, 10, balanced=True)
    assert collect_tuples(sample_df.groupBy("label").count()) == [
        ("rare", 1),
        ("usual", 9),
    ]


def test_identify_languages_handles_edge_cases(spark, language_model):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 500, LANGUAGE_SYLLABLES["aa"])
        + generate_text(rng, 60_000, LANGUAGE_SYLLABLES["cc"]),
    ]
    docs_df = make_documents_df(spark, texts).selectExpr("*", "'old' AS score")
    rows = collect_tuples(
        identify_languages(docs_df.union(docs_df), language_model),
        "lang_pred",
        "score",
        "rejected",
        by="doc_id",
    )
    assert rows[::2] == rows[1::2] and rows[-1][0] == "cc"
    for row, text in zip(rows[::2], texts, strict=True):
        assert (
            row[0] in LANGUAGE_SYLLABLES and 0 < row[1] <= 1
            if any(map(str.isalpha, text or ""))
            else row == ("und", 0, True)
        )
    assert set(
        collect_tuples(
            identify_languages(docs_df, None), "lang_pred", "score", "rejected"
        )
    ) == {("und", 0, True)}
