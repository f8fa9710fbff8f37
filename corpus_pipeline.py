"""From raw documents to token ids: grade, clean, deduplicate, mix and encode.

Each stage takes the session, the documents that the stage before it kept, and the input folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from ledgerfold.llm.jaccard_join import drop_near_duplicates
from ledgerfold.llm.mixing import cyclic_weights, plan_mixture
from ledgerfold.llm.quality_classifier import (
    fit_grader,
    grade_documents,
    grades_from_flags,
)
from ledgerfold.llm.quality_rules import clean_lines
from ledgerfold.llm.queries import SOURCE_WEIGHTS, read_table
from ledgerfold.llm.sentence_pieces import encode_texts, load_model
from ledgerfold.llm.texts import word_count
from ledgerfold.session import build_session
from ledgerfold.sources.scratch import scratch_folder, scratch_scope, write_and_read


def keep_well_graded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop documents that are junk, toxic or have no words.

    If no label is usable, all documents with words are kept. Duplicate rows are kept or dropped together, and
    columns are unchanged.
    """
    model = fit_grader(docs, grades_from_flags(read_table(spark, sf_dir, "labels")))
    return (
        grade_documents(_pack_row_with_text(docs), model)
        .where("kept")
        .select("document.*")
    )


def keep_clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines, and drop documents that lose too much text or are too short, null or repetitive.

    ``text`` and ``n_chars`` are updated to the cleaned text and its length. Duplicate rows are kept or dropped
    together, and other columns are unchanged.
    """
    cleaned = col("document").withField("text", col("clean_text"))
    cleaned = cleaned.withField("n_chars", length("clean_text").cast("long"))
    return (
        clean_lines(_pack_row_with_text(docs))
        .where("kept")
        .select(cleaned.alias("document"))
        .select("document.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the one with the smallest id in each cluster.

    Clusters use a Jaccard similarity threshold of 0.8 on five-word shingles. Documents without words or an id are
    kept. Duplicate rows are kept or dropped together, and columns are unchanged.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to redistribute the total word count across sources by weight.

    A null source is treated as its own source, and null text counts as zero words. Duplicate rows are all counted,
    and columns are unchanged.
    """
    return plan_mixture(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), word_count(col("text"))
    ).sample(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its SentencePiece token ``ids`` and their count, ``n_tokens``. Null text has no tokens."""
    return (
        encode_texts(docs, load_model())
        .withColumn("n_tokens", size("ids").cast("long"))
        .drop("text")
    )


STAGES = [
    ("quality_classifier", keep_well_graded),
    ("quality_rules", keep_clean_lines),
    ("near_duplicates", keep_one_per_group),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's result is written to shared storage and read back by the next stage. The final result is written
    to ``output``, if given.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark)
    for name, stage in STAGES:
        path = output if output and name == STAGES[-1][0] else f"{scratch_dir}/{name}"
        with scratch_scope():
            docs = write_and_read(stage(spark, docs, sf_dir), path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input", required=True, help="the folder that holds documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the token ids"
    )
    args = parser.parse_args()
    run(build_session(), args.input, args.output)


def _pack_row_with_text(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct alongside ``text``, so columns added by operators cannot overwrite the originals."""
    return docs.select(struct("*").alias("document"), "text")


if __name__ == "__main__":
    main()
