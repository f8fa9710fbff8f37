"""Synthetic texts and shared helpers for the corpus operator tests."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}
# Nulls, empty strings, unusual whitespace, and Unicode characters with tricky casing or width.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\x0b\x0c\r ",
    "a",
    "A",
    "a b",
    " a  b ",
    "a b c",
    "É é İ ß",
    "😀 😀 😀 😀",
    "\x00 \x1c x",
    "12 34",
]


def tokenize_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng, num_words, syllables="ba de ki lo mu na pe ri so tu va ze"):
    """Generate sentences of random pseudo-words, with up to three sentences per line."""
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def generate_long_text():
    return generate_text(random.Random(99), 60_000)


def make_documents_df(spark, texts):
    """Create a documents DataFrame, using each text's index as its doc_id."""
    ids = pa.array(range(len(texts)), pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    )


def write_corpus(corpus_dir, **rows_by_table):
    """Write each input table as Parquet and return the directory. Omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows_by_table.get(name, [])],
            pa.schema(columns),
        )
        pq.write_table(table, f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
