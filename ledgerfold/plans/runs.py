"""Helpers that run jobs against a temporary store and return their output."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from ledgerfold.sources.inputs import Inputs
from ledgerfold.sources.store import Release, Store


def run_job(
    job: Callable[..., None], spark: SparkSession, folder: str, **options
) -> Release:
    """Run a job on an input folder, writing to a temporary store, and return the published release."""
    return run_jobs([partial(job, **options)], spark, folder)


def run_jobs(
    jobs: Sequence[Callable[[Inputs, Store], None]], spark: SparkSession, folder: str
) -> Release:
    """Run jobs sequentially against a shared temporary store and return the final release."""
    store = Store.temporary(spark)
    for job in jobs:
        job(Inputs(spark, folder), store)
    return store.current()
