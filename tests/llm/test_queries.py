"""Tests for the corpus queries and pipeline on sample data, synthetic cases and empty tables."""

import hashlib
import random
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

import corpus_pipeline
from ledgerfold.llm import queries
from ledgerfold.llm.__main__ import main
from ledgerfold.llm.sentence_pieces import load_model
from ledgerfold.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_long_text,
    generate_text,
    tokenize_words,
    write_corpus,
)
from tests.support import assert_same_table, read_rows, collect_tuples

# Maps each query to its input table if it returns one row per input row, otherwise to None.
QUERIES = {
    queries.nearest_neighbours: None,
    queries.archived_pages: "pages",
    queries.line_quality: "documents",
    queries.near_duplicate_components: "documents",
    queries.balanced_shards: "documents",
    queries.quality_grades: "documents",
    queries.main_texts: "pages",
    queries.piece_digests: "documents",
    queries.predicted_languages: "documents",
    queries.source_mixture: "documents",
    corpus_pipeline.run: None,
}
STATEMENTS = {
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
    queries.near_duplicate_components: queries.NEAR_DUPLICATE_COMPONENTS_SQL,
}


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def result(spark, sample, tmp_path_factory):
    """Run every query on the sample and empty datasets, and return a function that looks up the results."""
    input_dirs = {
        "sample": sample,
        "empty": write_corpus(tmp_path_factory.mktemp("empty")),
    }

    def run_query(query, dataset):
        return query(spark, input_dirs[dataset]).toArrow()

    with ThreadPoolExecutor(6) as pool:
        futures = {
            (query, dataset): pool.submit(run_query, query, dataset)
            for dataset in input_dirs
            for query in reversed(QUERIES)
        }
    return lambda query, dataset="sample": futures[query, dataset].result()


@pytest.mark.parametrize("query", QUERIES)
def test_query_covers_all_input_rows_and_handles_empty_input(result, sample, query):
    assert result(query, "empty").num_rows == 0 < result(query).num_rows
    assert result(query, "empty").schema.types == result(query).schema.types
    if QUERIES[query]:
        ids = [next(iter(row.values())) for row in read_rows(sample, QUERIES[query])]
        assert sorted(result(query)[0].to_pylist()) == sorted(ids)


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(result, sample, query):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample}/{QUERIES[query]}.parquet").create_view(
        QUERIES[query]
    )
    assert_same_table(result(query), connection.sql(STATEMENTS[query]).to_arrow_table())


def test_piece_digests(result, sample):
    model = load_model()

    def compute_digests(doc):
        ids = model.encode(doc["text"])
        texts = ",".join(map(str, ids)), model.decode(ids)
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    actual = zip(*result(queries.piece_digests).to_pydict().values())
    assert sorted(actual) == sorted(
        map(compute_digests, read_rows(sample, "documents"))
    )


def test_language_accuracy_on_held_out_documents(result, sample):
    ground_truth = {
        doc["doc_id"]: doc["lang"] for doc in read_rows(sample, "documents")
    }
    held_out = result(queries.predicted_languages).to_pandas().query("held_out")
    assert (
        len(held_out) > 150
        and (held_out.lang_pred == held_out.doc_id.map(ground_truth)).mean() > 0.97
    )


def test_cli_writes_query_result(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, documents=[(1, "Two words.", None, None, None)])
    main(["line_quality", "--input", corpus_dir, "--output", f"{corpus_dir}/result"])
    assert collect_tuples(
        spark.read.parquet(f"{corpus_dir}/result"), "doc_id", "n_words"
    ) == [(1, 2)]


def test_pipeline_applies_each_stage_and_preserves_input_columns(spark, tmp_path):
    rng = random.Random(0)
    clean = [generate_text(rng, 150) for _ in range(60)]
    # The junk and toxic texts are synthetic test data.
    junk = [
        " ".join(word.upper() + "!!" for word in tokenize_words(generate_text(rng, 80)))
        for _ in range(30)
    ]
    toxic = [generate_text(rng, 150).replace(".", " you nitwit.") for _ in range(30)]
    article = generate_text(rng, 150)
    unpunctuated = generate_text(rng, 270).replace(".", "")
    special_cases = [
        clean[0],
        clean[1] + " One more.",
        f"{article}\nRead more",
        unpunctuated,
        generate_long_text(),
        *EDGE_CASE_TEXTS,
    ]
    texts = clean + junk + toxic + special_cases
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3], 0)
        for doc_id, text in enumerate(texts)
    ]
    labels = [
        (doc_id, int(not 60 <= doc_id < 90), int(doc_id >= 90))
        for doc_id in range(120)
        if doc_id % 10
    ]
    corpus_dir = write_corpus(tmp_path, documents=rows + rows[5:6], labels=labels)
    docs_df = queries.read_table(spark, corpus_dir, "documents").selectExpr(
        "*", "1 AS kept", "2 AS copies", "3 AS document"
    )

    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        output_df = outputs[name] = materialize(stage(spark, docs_df, corpus_dir))
        assert output_df.dtypes == docs_df.dtypes or name == "sentencepiece"
        docs_df = output_df
    ids = {
        name: [doc_id for (doc_id,) in collect_tuples(output_df, "doc_id")]
        for name, output_df in outputs.items()
    }
    assert (
        {*range(60), 120, 121, 122, 124}
        <= set(ids["quality_classifier"])
        <= {*range(60), *range(120, len(texts))}
    )
    assert ids["quality_rules"] == sorted([*range(60), 5, 120, 121, 122, 124])
    assert collect_tuples(
        outputs["quality_rules"].where("doc_id = 122"), "text", "n_chars"
    ) == [(article, len(article))]
    assert ids["near_duplicates"] == sorted([*range(60), 5, 122, 124])
    assert (
        ids["source_mixing"].count(0) == 3
        and ids["sentencepiece"] == ids["source_mixing"]
    )
    first_doc = docs_df.where("doc_id = 0").first()
    assert (first_doc.ids, first_doc.kept, first_doc.copies, first_doc.document) == (
        load_model().encode(clean[0]),
        1,
        2,
        3,
    )
