"""SentencePiece encoding via a broadcast lookup table of distinct chunks, plus decoding.

A chunk is a run of whitespace markers followed by everything up to the next marker. As long as no piece in the
model crosses a chunk boundary, a text's token ids are the concatenation of its chunks' ids. Spark can therefore
deduplicate the chunks in the corpus, encode each one once, and look up the ids for every occurrence.

The lookup table is broadcast, so the texts are never shuffled. Chunks that occur in only one text batch are
excluded, since encoding them in that batch costs no more. The rarest chunks are also excluded if the table would
exceed its size limit. In both cases the ids exactly match those of the sentencepiece library.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce, col
from sentencepiece import SentencePieceProcessor

from ledgerfold.llm.columns import with_struct_fields
from ledgerfold.llm.ragged import lengths_to_offsets
from ledgerfold.llm.rows import limit_arrow_batch_bytes
from ledgerfold.llm.texts import (
    TokenizedTexts,
    map_texts,
    struct_array,
    iter_text_batches,
)
from ledgerfold.sources.scratch import materialize

MARKER = "▁"
MODEL_FILE = "piece_bpe_32k.model"
MAX_TABLE_CHUNK_BYTES = 32
# Each text batch does a lookup against the entire table, so make it as large as an Arrow batch.
SLICE_BYTES = 5 << 20
IDS_TYPE = pa.list_(pa.int32())


def load_model(path: str | None = None) -> SentencePieceProcessor:
    """Load a SentencePiece model, defaulting to the standard one in ``$TOKENIZER_DIR``.

    The model is serialized with the tasks that use it. Raises ``ValueError`` if it cannot encode chunk by chunk.
    """
    model_path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    model = SentencePieceProcessor(model_proto=model_path.read_bytes())
    pieces = model.id_to_piece(list(range(model.vocab_size())))
    if model.normalize("a a") != f"{MARKER}a{MARKER}a" or any(
        MARKER in piece.lstrip(MARKER) for piece in pieces
    ):
        raise ValueError(
            f"{model_path} does not mark the start of every word, or has pieces that span several words"
        )
    return model


def encode_texts(
    docs_df: DataFrame,
    model: SentencePieceProcessor,
    table_size: int = 500_000,
    decode: bool = False,
    text: str = "text",
) -> DataFrame:
    """Add ``ids``, the token ids of the full text without BOS or EOS, and ``decoded`` if ``decode`` is set.

    The broadcast table holds at most ``table_size`` chunks of up to ``MAX_TABLE_CHUNK_BYTES`` each; its size never
    affects the result. Null or empty text yields no ids and decodes to an empty string. Each input row, including
    duplicates, produces one output row. Existing columns are preserved unless a new column has the same name.
    """
    chunk_table = (
        build_chunk_table(docs_df, model, table_size, text).toArrow().combine_chunks()
    )
    broadcast_table = docs_df.sparkSession.sparkContext.broadcast(chunk_table)

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = _concat_chunk_ids(
            model, _split_chunks(model, texts), broadcast_table.value
        )
        return (
            struct_array(ids=ids, decoded=_decode_batch(model, ids))
            if decode
            else struct_array(ids=ids)
        )

    schema = "ids array<int>, decoded string" if decode else "ids array<int>"
    return with_struct_fields(
        docs_df, map_texts(encode_batch, schema, col(text), SLICE_BYTES)
    )


def decode_ids(
    df: DataFrame, model: SentencePieceProcessor, ids: str = "ids"
) -> DataFrame:
    """Add or replace ``decoded`` with each row's decoded text. Null ids are skipped; a null array counts as empty."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_decode_batch(model, batch) for batch in batches)

    non_null_ids = coalesce(array_compact(col(ids).cast("array<int>")), array())
    return limit_arrow_batch_bytes(df).withColumn(
        "decoded", arrow_udf(decode_batches, "string")(non_null_ids)
    )


def build_chunk_table(
    docs_df: DataFrame, model: SentencePieceProcessor, size: int, text: str = "text"
) -> DataFrame:
    """Build a ``chunk`` to ``ids`` lookup table of up to ``size`` short chunks shared by the most text batches."""

    def extract_distinct_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_batches(batch["text"], SLICE_BYTES):
                chunks = _split_chunks(model, texts).distinct
                short_chunks = chunks.filter(
                    pc.less_equal(pc.binary_length(chunks), MAX_TABLE_CHUNK_BYTES)
                )
                yield pa.record_batch({"chunk": short_chunks})

    texts_df = limit_arrow_batch_bytes(
        docs_df.select(col(text).cast("string").alias("text"))
    )
    chunks_df = texts_df.mapInArrow(extract_distinct_chunks, "chunk string")
    shared_df = chunks_df.groupBy("chunk").count().where("count > 1")
    # Pick the frequency cutoff from a histogram of a few hundred levels to avoid sorting the chunks.
    shared_df = materialize(
        shared_df.selectExpr("chunk", "floor(8 * log2(count)) AS level")
    )
    histogram = sorted(shared_df.groupBy("level").count().collect(), reverse=True)
    totals = accumulate(num_chunks for _, num_chunks in histogram)
    shared_df = shared_df.where(
        col("level").isin(
            [level for (level, _), total in zip(histogram, totals) if total <= size]
        )
    )
    ids = map_texts(
        lambda chunks: _encode_chunks(model, chunks), "array<int>", col("chunk")
    )
    return shared_df.select("chunk", ids.alias("ids"))


def _split_chunks(model: SentencePieceProcessor, texts: pa.Array) -> TokenizedTexts:
    """Normalize texts and split them into chunks, replacing each marker with a space."""
    normalized = [
        model.normalize(text).replace(MARKER, " ").encode()
        for text in texts.to_pylist()
    ]
    data = b"".join(normalized)
    text_offsets = lengths_to_offsets([len(text) for text in normalized])
    is_marker = np.frombuffer(data, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_marker[1:] & ~is_marker[:-1]
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    encoded = chunks.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(chunk_offsets, text_offsets),
    )


def _encode_chunks(model: SentencePieceProcessor, chunks: pa.Array) -> pa.Array:
    """Encode each chunk. The leading marker is stripped because the model adds it back, except for empty input."""
    marker_ids = [model.piece_to_id(MARKER)]
    words = pc.utf8_slice_codeunits(chunks, 1).to_pylist()
    return pa.array(
        [ids or marker_ids for ids in model.encode(words, num_threads=1)], IDS_TYPE
    )


def _concat_chunk_ids(
    model: SentencePieceProcessor, chunks: TokenizedTexts, table: pa.Table
) -> pa.Array:
    """Concatenate each text's chunk ids in order, encoding any chunks missing from the lookup table."""
    indices = (
        pc.index_in(chunks.distinct, table["chunk"])
        .fill_null(-1)
        .to_numpy(writable=True, zero_copy_only=False)
    )
    is_missing = indices < 0
    indices[is_missing] = len(table) + np.arange(is_missing.sum())
    chunk_ids = pa.chunked_array(
        [
            *table["ids"].cast(IDS_TYPE).chunks,
            _encode_chunks(model, chunks.distinct.filter(is_missing)),
        ]
    )
    ordered_ids = chunk_ids.take(indices).combine_chunks().take(chunks.codes)
    return pa.ListArray.from_arrays(
        ordered_ids.offsets.take(chunks.offsets), ordered_ids.values
    )


def _decode_batch(model: SentencePieceProcessor, ids: pa.Array) -> pa.Array:
    return pa.array(
        [
            model.decode(row.values.to_numpy().tolist()) if len(row) else ""
            for row in ids
        ],
        pa.string(),
    )
