"""File source, checkpointing and startup logic shared by all streaming jobs."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotelens.sources.folders import Folder
from quotelens.sources.scratch import scratch_scope

log = logging.getLogger(__name__)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read Parquet files from a directory or glob pattern as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and tables under ``folder`` on shared storage.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Table writes are
    idempotent per batch ID, so a job restarted on the same ``folder`` neither loses nor duplicates
    rows.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming plan; only filters and projections applied here are pushed down."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes', or else ``availableNow``."""
        entries = Folder(self.spark, self.folder).names()
        if entries and "checkpoint" not in entries:
            # Batch IDs would restart at 0, and the tables would mistake new batches for replays.
            raise ValueError(
                f"{self.folder} is in use but has no checkpoint; choose a new folder"
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._run_batch)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch_df, batch_id)
        log.info("%s: batch %d is stored", type(self).__name__, batch_id)
