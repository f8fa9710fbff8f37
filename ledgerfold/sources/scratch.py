"""Intermediate tables, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.sources.files import TransientFolder

_scratch_scope: ContextVar[list[TransientFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerfold-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted on application exit."""
    return TransientFolder(spark, shared_folder(spark)).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized within the block on exit, so they do not accumulate in a long-running stream."""
    scoped_folders = []
    token = _scratch_scope.set(scoped_folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in scoped_folders:
            folder.discard()


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    Uses Parquet rather than an RDD checkpoint so that downstream steps get column pruning, predicate pushdown
    and accurate size statistics for join planning. The data is deleted when the enclosing :func:`scratch_scope`
    exits or, if there is none, on application exit.
    """
    return write_and_read(df, f"{_create_scoped_folder(df.sparkSession).path}/rows")


class IterationCheckpointer:
    """Checkpoints an iterative computation, retaining only the latest iteration's output."""

    def __init__(self):
        self._latest: TransientFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` as :func:`materialize` does, then delete the previous checkpoint."""
        previous_folder, self._latest = self._latest, _create_scoped_folder(
            df.sparkSession
        )
        checkpointed_df = write_and_read(df, f"{self._latest.path}/rows")
        if previous_folder:
            previous_folder.discard()
        return checkpointed_df


def _create_scoped_folder(spark: SparkSession) -> TransientFolder:
    folder = TransientFolder(spark, shared_folder(spark))
    scoped_folders = _scratch_scope.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return folder
