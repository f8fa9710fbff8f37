"""Consume a feed as a stream and publish one release per micro-batch.

State is kept in the published tables, not in Spark's state store. Auctions, cars and employees never expire
and rows can arrive arbitrarily late, so no watermark could bound the state. A stateful operator would also send
all rows for a hot key to one task and disable adaptive query execution. Each micro-batch instead runs the same
skew-resistant operators as the batch jobs, and commits results, rejected rows and state atomically.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerfold.jobs.setup import with_stored_master_tables
from ledgerfold.operators.frames import conform_to_schema
from ledgerfold.sources.inputs import Inputs
from ledgerfold.sources.schemas import Table
from ledgerfold.sources.store import Draft, Store


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job, defined by its source feed and the step that applies each micro-batch to a draft.

    Steps are idempotent: they skip rows processed by an earlier release, so Spark can safely replay a batch
    after a restart. ``job`` names the batch job whose stores the stream can resume from.
    """

    name: str
    feed: Table
    step: Callable[[Draft, Inputs, DataFrame], None]
    job: str | None = None

    def follow(
        self,
        stream_df: DataFrame,
        inputs: Inputs,
        store: Store,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query on any stream that has the feed's columns, resuming from the store's checkpoint.

        With a trigger ``interval``, such as ``"1 minute"``, the query keeps running; otherwise it processes the
        available data and stops. ``inputs`` supplies the master tables, unless the store was set up with its own.
        """

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            with store.publish() as draft:
                draft.expect(job=self.job or self.name)
                draft.notes["batch_id"] = batch_id
                self.step(draft, with_stored_master_tables(inputs, draft), batch_df)

        writer = conform_to_schema(
            stream_df.select(*self.feed.columns), self.feed.columns
        ).writeStream.foreachBatch(publish_batch)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", f"{store.folder}/_checkpoint"
        ).start()

    def start(
        self,
        inputs: Inputs,
        inbox: str,
        store: Store,
        interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Stream the Parquet files that arrive under ``inbox``, reading at most ``max_files`` per micro-batch."""
        reader = inputs.spark.readStream.schema(self.feed.ddl).option(
            "recursiveFileLookup", True
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return self.follow(reader.parquet(inbox), inputs, store, interval)
