"""Tests that chunked encoding exactly matches SentencePiece's encoding of the full text."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from ledgerfold.llm import sentence_pieces
from ledgerfold.llm.sentence_pieces import (
    build_chunk_table,
    decode_ids,
    encode_texts,
    load_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_long_text,
    make_documents_df,
    get_executed_plan,
)
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def model():
    return load_model()


@pytest.mark.parametrize("table_size", [0, 5, 100_000])
def test_token_ids_and_decoded_texts_match_sentencepiece(
    spark, model, monkeypatch, table_size
):
    monkeypatch.setattr(sentence_pieces, "SLICE_BYTES", 2_000)
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        " " * 17,
        "▁",
        "\n",
        "\r",
        "the",
        "ing",
        "é",
        "ﬁ",
        "😀",
        "<s>",
        "<0x41>",
        "�",
        "1",
        ");",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)
    ]
    texts = (
        EDGE_CASE_TEXTS + random_texts + [generate_long_text(), "x" * 50_000, " " * 999]
    )
    encoded_df = encode_texts(
        make_documents_df(spark, texts), model, table_size, decode=True
    )
    expected = [model.encode(text or "") for text in texts]
    assert collect_tuples(encoded_df, "ids", "decoded", by="doc_id") == [
        (ids, model.decode(ids) or "") for ids in expected
    ]


def test_chunk_table_has_one_row_per_chunk_shared_across_slices(
    spark, model, monkeypatch
):
    monkeypatch.setattr(sentence_pieces, "SLICE_BYTES", 1)
    chunk_table = build_chunk_table(
        make_documents_df(spark, ["the cat the", "the dog", "a dog"]), model, 10
    )
    assert collect_tuples(chunk_table) == [
        (" dog", model.encode("dog")),
        (" the", model.encode("the")),
    ]


def test_decode_ids_round_trips_and_handles_nulls(spark, model):
    ids = model.encode("round  trip 😀")
    encoded_df = spark.createDataFrame(
        [(0, ids), (1, [None, *ids]), (2, []), (3, None)], "number int, ids array<int>"
    )
    assert (
        collect_tuples(decode_ids(encoded_df, model), "decoded", by="number")
        == [("round  trip 😀",)] * 2 + [("",)] * 2
    )


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark, model):
    docs_df = make_documents_df(spark, ["hello"]).selectExpr(
        "*", "'old' AS ids", "7 AS chunk", "8 AS _result"
    )
    encoded_df = encode_texts(docs_df.union(docs_df), model)
    assert (
        collect_tuples(encoded_df, "ids", "chunk", "_result")
        == [(model.encode("hello"), 7, 8)] * 2
    )
    assert "Exchange" not in get_executed_plan(encoded_df)
    assert encode_texts(docs_df.limit(0), model).count() == 0


def test_rejects_model_with_multi_word_pieces(monkeypatch):
    monkeypatch.setattr(SentencePieceProcessor, "id_to_piece", lambda *_: ["▁of▁the"])
    with pytest.raises(ValueError, match="span several words"):
        load_model()
