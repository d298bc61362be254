"""Shared logic for jobs that recompute a whole call when one of its transcript lines arrives."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelens.operators.dialogs import is_selected, filter_by_calls, transcript_lines
from quotelens.settings import CallSelection
from quotelens.sources.commits import AppendTable, BatchTable, UpsertTable
from quotelens.sources.folders import Folder
from quotelens.sources.frames import create_empty_df
from quotelens.sources.scratch import stage
from quotelens.streaming.base import StreamJob

_LINES_SCHEMA = (
    "dialog_id bigint, phrase_time timestamp_ntz, speakertype string, text string, "
    "loadedat timestamp_ntz"
)


class CallLines:
    """Accumulates the transcript lines of the selected calls.

    ``read_dialogs`` returns the current dialog table and is called for every batch. If a call has
    no dialog row yet, its lines are retained and its ID is recorded once in ``waiting``. The first
    batch after startup scans the full table for these IDs; later batches scan only new files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        read_dialogs: Callable[[], DataFrame],
        selection: CallSelection,
    ):
        self.read_dialogs = read_dialogs
        self.selection = selection
        touched_schema = "dialog_id bigint, is_selected boolean"
        self.touched = AppendTable(spark, f"{folder}/touched", touched_schema)
        self.waiting = UpsertTable(
            spark, f"{folder}/waiting", "dialog_id bigint", ["dialog_id"]
        )
        self.lines = AppendTable(spark, f"{folder}/lines", _LINES_SCHEMA)
        self._searched_files: set[str] = set()

    def add(
        self, lines: DataFrame, batch_id: int, also: DataFrame | None = None
    ) -> DataFrame:
        """Store a batch; return all lines of selected calls that it affects or ``also`` lists."""
        if not self.touched.ends_with(batch_id):
            self._note_touched(
                lines if also is None else lines.unionByName(also, True), batch_id
            )
        affected = self.touched.last_batch()
        is_pending = F.isnull("is_selected")
        self.waiting.upsert(affected.filter(is_pending), batch_id, clearing=affected)
        self.lines.append(
            filter_by_calls(lines, affected.filter(is_pending | F.col("is_selected"))),
            batch_id,
        )
        return filter_by_calls(self.lines.read(), affected.filter("is_selected"))

    def any_found(self) -> bool:
        """Return whether any pending call's dialog row has arrived since the last batch."""
        return not self._found(self.read_dialogs()).isEmpty()

    def _note_touched(self, df: DataFrame, batch_id: int) -> None:
        dialogs = self.read_dialogs()
        ids = stage(
            df.select("dialog_id").union(self._found(dialogs)).distinct(), "calls"
        )
        selected = is_selected(self.selection).eqNullSafe(True).alias("is_selected")
        matched = filter_by_calls(
            dialogs.select(F.col("object_id").alias("dialog_id"), selected), ids
        )
        self.touched.append(ids.join(matched, "dialog_id", "left"), batch_id)
        self._searched_files = set(dialogs.inputFiles())

    def _found(self, dialogs: DataFrame) -> DataFrame:
        new_dialogs = _read_new_files(dialogs, self._searched_files)
        return self.waiting.rows_of(
            new_dialogs.select(F.col("object_id").alias("dialog_id"))
        )


class CallJob(StreamJob):
    """A ``CallLines``-based job whose ``catch_up`` handles pending work even with no new phrases.

    In that case it runs an extra, empty batch. A marker file is written before each extra batch,
    and Spark's batch IDs are offset by the number of markers.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        read_dialogs: Callable[[], DataFrame],
        selection: CallSelection,
    ):
        super().__init__(spark, folder)
        self.said = CallLines(spark, folder, read_dialogs, selection)
        self._extra_batches = Folder(spark, f"{folder}/extra-batches")

    @abstractmethod
    def last_table(self) -> BatchTable:
        """Return the table written last in each batch."""

    def has_open_work(self) -> bool:
        """Return whether there is pending work for an empty batch to process."""
        return self.said.any_found()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return transcript_lines(stream_df).drop("phrase_id")

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        self._finish_extra_batch()
        return super().start(stream_df, every)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        batch_id = self.last_table().next_batch()
        self.start(stream_df).awaitTermination()
        if batch_id == self.last_table().next_batch() and self.has_open_work():
            self._extra_batches.touch(str(batch_id))
            self._finish_extra_batch()
        return self.result()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super()._run_batch(batch_df, batch_id + len(self._extra_batches.names()))

    def _finish_extra_batch(self) -> None:
        batch_id = self.last_table().next_batch()
        if self._extra_batches.holds(str(batch_id)):
            super()._run_batch(create_empty_df(self.spark, _LINES_SCHEMA), batch_id)


def _read_new_files(df: DataFrame, seen_files: set[str]) -> DataFrame:
    """Return at least the rows from unseen files, or all rows if ``df`` is not a plain scan."""
    if not seen_files:
        return df
    try:
        file_name = df.metadataColumn("_metadata")["file_name"]
    except AnalysisException:
        return df
    new_file_names = {
        path.rpartition("/")[2] for path in set(df.inputFiles()) - seen_files
    }
    return df.filter(file_name.isin([*new_file_names, *map(unquote, new_file_names)]))
