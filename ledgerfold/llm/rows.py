"""Helpers for sending wide rows to Python workers in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_ROWS = 256
BATCH_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_bytes(df: DataFrame) -> DataFrame:
    """Cap the Arrow batches the session sends to Python workers at ``BATCH_BYTES``, and return ``df`` unchanged.

    Spark's default batch of 10,000 rows suits narrow rows, but a batch of full documents is large and is held in
    several copies in both the JVM and Python. The setting is read at execution time, so it must remain set.
    """
    df.sparkSession.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    return df


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows as dicts, producing rows with the DDL ``schema``.

    Rows are converted to and from Python objects only ``BATCH_ROWS`` at a time.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[start : start + BATCH_ROWS]
            for batch in batches
            for start in range(0, len(batch), BATCH_ROWS)
        )
        results = func(
            chain.from_iterable(batch_slice.to_pylist() for batch_slice in slices)
        )
        while output_rows := list(islice(results, BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return limit_arrow_batch_bytes(df).mapInArrow(map_batches, schema)
