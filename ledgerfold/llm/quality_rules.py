"""Line-level quality filtering: remove lines that fail a rule, and reject documents that lose too much text.

All logic uses per-row column expressions, so the operator runs entirely in the JVM without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    right,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerfold.llm.columns import let, with_struct_fields
from ledgerfold.llm.texts import WORD

RULES = ("navigation", "boilerplate", "punctuation")

SYMBOL = r"[#*$%&|<>]"
NOISE = r"[#*$%&|<>]|[!?](?=[!?])|(?<=[!?])[!?]"
SENTENCE_END = r"""[.!?…:;]["'”’»)\]]{0,3}(?:\s|$)|[。！？؟।]"""
MENU_SEPARATOR = r"[|•·›→]| [>»/] "
# Prefilter for NOISE and MENU_SEPARATOR. Counting their characters is much cheaper and rules out most lines.
MARK = r"[#*$%&|<>!?/•·›→»]"
# Link and button labels, matched against the whole line.
MENU_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases that mark a short line as site boilerplate rather than content.
NOTICES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "follow us on",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the line and document quality rules. Lengths are in code points."""

    max_noise_share: float = 0.1
    max_menu_item_length: int = 30
    max_notice_length: int = 200
    max_lost_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50


def clean_lines(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    text_col: str = "text",
) -> DataFrame:
    """Add each document's cleaned text, quality metrics and ``kept`` flag.

    A line is removed by the first rule that it fails:

    - ``navigation``: it is a delimited list of short items, or a link label;
    - ``boilerplate``: it is short and contains a boilerplate phrase;
    - ``punctuation``: no sentence ends in its second half, or symbols and repeated ``!?`` make up too much of it.

    ``n_<rule>_lines`` count these lines, ``clean_text`` is the text without them, and ``lost_share`` is their fraction
    of all characters in non-blank lines. The other metrics describe the original text: ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and
    ``n_repeat_words`` (words in trigrams that occur more than once). ``base_failed`` flags texts that are too
    short or too repetitive. A document is kept if it is neither and ``lost_share`` is within its threshold.

    Blank lines are preserved, so a text without failing lines is unchanged. A null text counts as empty: all its
    metrics are 0 and it is too short. Texts are never truncated. Each input row, including duplicates, produces one
    output row. Existing columns are preserved unless a new one has the same name.
    """
    text = coalesce(col(text_col).cast("string"), lit(""))
    metrics = struct(
        let(regexp_extract_all(text, lit(WORD), 0), _word_metrics).alias("words"),
        let(_classify_lines(text, thresholds), _line_metrics).alias("lines"),
    )
    return with_struct_fields(
        docs,
        let(metrics, lambda m: _evaluate_document(text, m.words, m.lines, thresholds)),
    )


def _evaluate_document(
    text: Column, words: Column, lines: Column, thresholds: QualityThresholds
) -> Column:
    is_repetitive = (
        100 * words.n_repeat_words > thresholds.max_repeat_percent * words.n_words
    )
    base_failed = (words.n_words < thresholds.min_words) | is_repetitive
    return struct(
        words.n_words.alias("n_words"),
        words.word_chars.alias("word_chars"),
        regexp_count(text, lit(SYMBOL)).cast("long").alias("n_symbols"),
        lines.n_dup_lines.alias("n_dup_lines"),
        words.n_repeat_words.alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & (lines.lost_share <= thresholds.max_lost_share)).alias("kept"),
        *(lines[rule].alias(f"n_{rule}_lines") for rule in RULES),
        lines.lost_share.alias("lost_share"),
        lines.clean_text.alias("clean_text"),
    )


def _classify_lines(text: Column, thresholds: QualityThresholds) -> Column:
    """Return each ``line`` with its ``verdict``: ``blank``, ``good`` or the first rule that it fails."""
    return transform(
        split(text, "\n"),
        lambda line: struct(
            line.alias("line"), _classify_line(line, thresholds).alias("verdict")
        ),
    )


def _classify_line(line: Column, thresholds: QualityThresholds) -> Column:
    def contains_boilerplate(lowercased: Column) -> Column:
        return reduce(or_, map(lowercased.contains, NOTICES))

    def apply_rules(content: Column, length: Column, num_marks: Column) -> Column:
        num_items = regexp_count(content, lit(MENU_SEPARATOR)) + 1
        is_menu = (num_marks > 1) & (
            num_items >= greatest(lit(3), length / thresholds.max_menu_item_length)
        )
        is_label = btrim(lower(content), lit(" .…»›")).isin(*MENU_LABELS)
        lacks_sentence_end = ~content.endswith(".") & ~right(
            content, (length / 2).cast("int") + 1
        ).rlike(SENTENCE_END)
        max_noise_chars = thresholds.max_noise_share * length
        is_noisy = (num_marks > max_noise_chars) & (
            regexp_count(content, lit(NOISE)) > max_noise_chars
        )
        return (
            when(length == 0, "blank")
            .when(
                is_menu | ((length <= thresholds.max_menu_item_length) & is_label),
                "navigation",
            )
            .when(
                (length <= thresholds.max_notice_length)
                & let(lower(content), contains_boilerplate),
                "boilerplate",
            )
            .when(lacks_sentence_end | is_noisy, "punctuation")
            .otherwise("good")
        )

    def classify_trimmed(content: Column) -> Column:
        char_counts = array(F.length(content), regexp_count(content, lit(MARK)))
        return let(
            char_counts, lambda counts: apply_rules(content, counts[0], counts[1])
        )

    return let(btrim(line, lit(" \t\x0b\x0c\r")), classify_trimmed)


def _line_metrics(judged: Column) -> Column:
    def filter_lines(*verdicts: str) -> Column:
        return F.filter(judged, lambda entry: entry.verdict.isin(*verdicts)).line

    def count_chars(*verdicts: str) -> Column:
        return aggregate(
            filter_lines(*verdicts), lit(0), lambda acc, line: acc + F.length(line)
        )

    non_blank_lines = filter_lines("good", *RULES)
    return struct(
        (size(non_blank_lines) - size(array_distinct(non_blank_lines)))
        .cast("long")
        .alias("n_dup_lines"),
        *(size(filter_lines(rule)).cast("long").alias(rule) for rule in RULES),
        (count_chars(*RULES) / greatest(count_chars("good", *RULES), lit(1))).alias(
            "lost_share"
        ),
        array_join(filter_lines("good", "blank"), "\n").alias("clean_text"),
    )


def _word_metrics(words: Column) -> Column:
    return struct(
        size(words).cast("long").alias("n_words"),
        F.length(concat_ws("", words)).cast("long").alias("word_chars"),
        when(size(words) > 3, _count_repeated_trigram_words(words))
        .otherwise(0)
        .cast("long")
        .alias("n_repeat_words"),
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Sorting integers is far cheaper than sorting strings, so each trigram is first packed into a long, with a hash in
    the high bits and its position in the low bits. Only trigrams that share a hash are then compared as strings.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [get(words, pos), get(words, pos + 1), get(words, pos + 2)]

    def build_trigram_struct(pos: Column) -> Column:
        return struct(
            concat_ws(" ", *get_trigram(pos)).alias("window"), pos.alias("at")
        )

    starts = sequence(lit(0), size(words) - 3)
    packed = transform(
        starts, lambda pos: shiftleft(xxhash64(*get_trigram(pos)), 32).bitwiseOR(pos)
    )
    candidates = _entries_with_duplicate_keys(
        packed, lambda value: shiftright(value, 32)
    )
    candidates = transform(
        candidates,
        lambda value: build_trigram_struct(value.bitwiseAND(2**31 - 1).cast("int")),
    )
    repeated = _entries_with_duplicate_keys(candidates, lambda entry: entry.window)
    return size(
        array_distinct(
            flatten(transform(repeated.at, lambda pos: array(pos, pos + 1, pos + 2)))
        )
    )


def _entries_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Sorting the entries must make equal keys adjacent."""

    def find_duplicates(sorted_entries: Column) -> Column:
        def matches_adjacent(entry: Column, i: Column) -> Column:
            return (key(entry) == key(get(sorted_entries, i - 1))) | (
                key(entry) == key(get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, matches_adjacent)

    return let(sort_array(entries), find_duplicates)
