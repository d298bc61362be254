"""Stage intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quotelens.sources.folders import TemporaryFolder
from quotelens.sources.sinks import write_parquet

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch directory on shared storage.

    Data written there is deleted when the enclosing ``scratch_scope`` exits or, outside a scope,
    when the application exits.
    """
    return f"{_get_current_folder(spark).uri}/{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to a scratch table and return a DataFrame that reads from it.

    Besides truncating the lineage, this gives the planner accurate size statistics and enables
    column pruning in downstream steps.
    """
    return write_parquet(df, make_scratch_path(df.sparkSession, label))


class IterationCheckpointer:
    """Checkpoints the state of each iteration, retaining only the latest checkpoint."""

    def __init__(self, label: str):
        self._label = label
        self._newest: TemporaryFolder | None = None

    def stage(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df``, then delete the previous checkpoint, from which it may be derived."""
        spark = df.sparkSession
        folder = TemporaryFolder(spark, _get_current_folder(spark).uri)
        staged_df = write_parquet(df, f"{folder.uri}/{self._label}")
        if self._newest:
            self._newest.remove()
        self._newest = folder
        return staged_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged in the block on exit, so long-running jobs do not leak storage."""
    folder = TemporaryFolder(spark, _get_application_folder(spark).uri)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def _get_current_folder(spark: SparkSession) -> TemporaryFolder:
    return _scope_folder.get() or _get_application_folder(spark)


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    checkpoint_dir = _get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        folder = TemporaryFolder(spark, checkpoint_dir)
        folder.remove_on_exit()
        _application_folders[cache_key] = folder
    return _application_folders[cache_key]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quotelens-"))
    return sc.getCheckpointDir()
