"""Queries that run each corpus operator on a full table from an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length

from ledgerfold.llm.html_extraction import extract_main_text
from ledgerfold.llm.jaccard_join import JaccardJoin
from ledgerfold.llm.language_id import fit_language_model, identify_languages
from ledgerfold.llm.mixing import cyclic_weights, plan_mixture
from ledgerfold.llm.neighbours import build_index
from ledgerfold.llm.quality_classifier import (
    fit_grader,
    grade_documents,
    grades_from_flags,
)
from ledgerfold.llm.quality_rules import clean_lines
from ledgerfold.llm.sentence_pieces import encode_texts, load_model
from ledgerfold.llm.sharding import assign_shards
from ledgerfold.llm.texts import word_count
from ledgerfold.llm.web_archives import (
    describe_captures,
    read_index,
    read_records,
    write_packages,
)
from ledgerfold.sources.scratch import materialize, scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN payload_bytes >= 1000 AND page_id < latest THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN payload_bytes >= 1000 AND page_id < latest THEN latest END AS refers_to
FROM payloads
"""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 90 * (a.n_shingles + b.n_shingles - n)
), reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON target = one
)
SELECT doc_id, n_shingles, min(target) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from the input folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five approximate nearest neighbours of every fiftieth embedding by cosine, excluding self-matches."""
    vectors = read_table(spark, folder, "embeddings")
    return build_index(vectors).search(vectors.where("vec_id % 50 = 0"), k=5)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read them back, and return each record's metadata."""
    packages = write_packages(read_table(spark, folder, "pages"), scratch_folder(spark))
    return describe_captures(read_records(read_index(packages)))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, failed line counts per rule, and ``kept`` flag."""
    cleaned = clean_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn("clean_chars", length("clean_text").cast("long")).drop(
        "text", "clean_text"
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return JaccardJoin.of(
        read_table(spark, folder, "documents"), width=3, threshold=0.9
    ).components()


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    texts = read_table(spark, folder, "documents").selectExpr(
        "doc_id", "coalesce(text, '') AS text"
    )
    doc_stats = texts.selectExpr(
        "doc_id",
        "octet_length(text) + 1L AS size",
        "crc32(text) AS text_crc32",
        "xxhash64(text) AS text_hash",
    )
    return assign_shards(
        materialize(doc_stats), 8, group="text_hash", size="size", tie="doc_id"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "text_hash",
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Train a junk/toxic/clean model on the labels, grade every document, and flag likely clean ones as ``kept``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_grader(docs, grades_from_flags(read_table(spark, folder, "labels")))
    return grade_documents(docs, model).drop("text")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page, removing site boilerplate."""
    return extract_main_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip every document through SentencePiece and return digests of the token ids and decoded text."""
    encoded = encode_texts(
        read_table(spark, folder, "documents").select("doc_id", "text"),
        load_model(),
        decode=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, holding out a fifth of the documents from training."""
    held_out = expr("crc32(string(doc_id)) % 5 = 0")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    return identify_languages(
        docs.drop("lang"), fit_language_model(docs.where("NOT held_out"))
    ).drop("text")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words each document contributes to a source-weighted mixture the size of the corpus."""
    docs = read_table(spark, folder, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    mixture = plan_mixture(
        doc_sizes, cyclic_weights(doc_sizes, SOURCE_WEIGHTS), col("size")
    ).with_copies(doc_sizes)
    return mixture.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )
