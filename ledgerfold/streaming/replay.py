"""Backfill a streaming job from a stored feed, whose files are in no particular order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from ledgerfold.sources.inputs import Inputs
from ledgerfold.sources.scratch import scratch_folder
from ledgerfold.sources.store import Store
from ledgerfold.streaming.follower import StreamingJob


def split_into_micro_batches(
    feed_df: DataFrame, id_column: str, max_batches: int
) -> list[DataFrame]:
    """Split a feed into at most ``max_batches`` contiguous ID ranges with roughly equal row counts."""
    quantiles = [i / max_batches for i in range(1, max_batches)]
    boundaries = (
        feed_df.agg(percentile_approx(id_column, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    batches, remaining_df = [], feed_df
    for boundary in sorted(set(boundaries or ())):
        batches.append(remaining_df.where(col(id_column) <= boundary))
        remaining_df = feed_df.where(col(id_column) > boundary)
    return [*batches, remaining_df]


def replay(
    follower: StreamingJob,
    inputs: Inputs,
    store: Store,
    batches: int = 3,
    inbox: str | None = None,
) -> None:
    """Write the feed to ``inbox`` in arrival-ordered batches, running the stream to completion after each one.

    To resume the stream on live data afterwards, set ``inbox`` to the folder where live files will arrive.
    """
    inbox = inbox or scratch_folder(inputs.spark)
    for batch_df in split_into_micro_batches(
        inputs.read(follower.feed), follower.feed.id, batches
    ):
        batch_df.write.mode("append").parquet(inbox)
        follower.start(inputs, inbox, store).awaitTermination()
