"""Tests for line rules and document metrics, against a pure Python reference and hand-labelled examples."""

import random
import re
from collections import Counter

import pytest

from ledgerfold.llm.quality_rules import QualityThresholds, clean_lines
from ledgerfold.llm.texts import WORD
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_long_text,
    make_documents_df,
    get_executed_plan,
    generate_text,
    tokenize_words,
)
from tests.support import collect_tuples

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
# Maps each synthetic line to the rule it fails, or None if it passes.
EXPECTED_LINE_LABELS = {
    "Home | News | Sport | Weather": "navigation",
    "Shop > Garden > Tools.": "navigation",
    "Read more…": "navigation",
    "This site uses cookies to work.": "boilerplate",
    "© 2020 Example. ALL RIGHTS RESERVED.": "boilerplate",
    "a heading without any end": "punctuation",
    "Yes. But this sentence then runs on and on and never ends": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win### big$$$ today.": "punctuation",
    'She said, "It costs $5 & rises 3% a year, which is more than anyone here expected."': None,
    "A finished sentence may have a short tail. 555-0100": None,
    "The choice of a | b | c is discussed at length in this sentence, which is far too long to be a menu.": None,
    "这是一个完整的句子。": None,
    " \r": None,
}


def measured(text):
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab#é😀  \n\r", k=rng.randrange(400))) for _ in range(80)
    ]
    unique_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        unique_words[:49],
        unique_words,
        unique_words[:25] + ["x"] * 25,
        unique_words[:25] + ["x"] * 26,
    ]
    texts = (
        EDGE_CASE_TEXTS
        + random_texts
        + [generate_long_text()]
        + [" ".join(words) for words in boundary_cases]
    )
    assert collect_tuples(
        clean_lines(make_documents_df(spark, texts)), *METRIC_COLUMNS, by="doc_id"
    ) == list(map(measured, texts))


def test_failing_lines_are_flagged_by_expected_rule_and_removed(spark):
    docs_df = make_documents_df(
        spark, [f"Before it.\n{line}\nAfter it." for line in EXPECTED_LINE_LABELS]
    )
    rows = clean_lines(docs_df).orderBy("doc_id").collect()
    for row, (line, rule) in zip(rows, EXPECTED_LINE_LABELS.items()):
        failed_rules = [
            name
            for name in ("navigation", "boilerplate", "punctuation")
            if row[f"n_{name}_lines"]
        ]
        assert failed_rules == ([rule] if rule else []), line
        assert row.clean_text == ("Before it.\nAfter it." if rule else row.text)


def test_rejects_document_exceeding_max_lost_share(spark):
    valid_line = "x" * 74 + "."
    docs_df = make_documents_df(
        spark,
        [valid_line, f"{valid_line}\n{'y' * 25}", f"{valid_line}\n{'y' * 26}", None],
    )
    actual = collect_tuples(
        clean_lines(docs_df, QualityThresholds(max_lost_share=0.25, min_words=1)),
        "kept",
        "lost_share",
        by="doc_id",
    )
    assert actual == [
        (True, 0),
        (True, 0.25),
        (False, pytest.approx(26 / 101)),
        (False, 0),
    ]


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    docs_df = make_documents_df(
        spark, [generate_text(random.Random(0), 60)]
    ).selectExpr("*", "'old' AS kept", "7 AS _result", "8 AS line")
    assert (
        collect_tuples(clean_lines(docs_df.union(docs_df)), "kept", "_result", "line")
        == [(True, 7, 8)] * 2
    )
    assert clean_lines(docs_df.limit(0)).count() == 0


def test_filter_tokenizes_once_without_python_udf_or_shuffle(spark):
    plan = get_executed_plan(
        clean_lines(spark.range(3).selectExpr("string(id) AS text")).where("kept")
    )
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count(WORD) == 1
