"""Parquet-backed tables with atomic, idempotent batch commits.

Each batch is written to its own subdirectory and becomes visible only once its commit marker
exists. As a result, readers never see partial writes, replayed batches are detected by batch ID,
and no write modifies the files of an earlier one. A table must have only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelens.operators.joins import join_skewed, filter_by_keys
from quotelens.schemas import as_struct
from quotelens.sources.folders import Folder
from quotelens.sources.frames import create_empty_df
from quotelens.sources.scratch import stage
from quotelens.sources.sinks import write_parquet

# Number of commits of equal batch span that are compacted into one. This keeps both the number of
# directories to scan and the write amplification logarithmic in the number of batches.
COMPACTION_FAN_IN = 8

_MARKER = "_COMMITTED"
_COMMIT_NAME = re.compile(r"batches-(\d+)-(\d+)-[0-9a-f]+")


class Commit(NamedTuple):
    """A subdirectory containing the batches with IDs ``first`` through ``last``."""

    first: int
    last: int
    name: str


class BatchTable(ABC):
    """Base class for tables stored as numbered batches; subclasses define the write semantics."""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = as_struct(schema).toNullable()
        self._folder = Folder(spark, path)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits."""

    @abstractmethod
    def _write_combined(self, commits: Sequence[Commit], folder: str) -> None:
        """Write the compacted equivalent of the consecutive ``commits`` to ``folder``."""

    def commits(self) -> list[Commit]:
        """Return the active commits, oldest first."""
        active: list[Commit] = []
        for commit in sorted(
            self._subfolders(), key=lambda c: (c.first, -c.last, c.name)
        ):
            is_superseded = bool(active) and commit.last <= active[-1].last
            if not is_superseded and self._folder.holds(f"{commit.name}/{_MARKER}"):
                active.append(commit)
        return active

    def next_batch(self) -> int:
        """Return the next batch ID, or 0 if the table has no commits."""
        commits = self.commits()
        return commits[-1].last + 1 if commits else 0

    def ends_with(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` was committed last, as when a restarted stream replays it."""
        return self.next_batch() == batch_id + 1

    def compact(self) -> None:
        """Compact all commits except the latest, which a restarted stream may need on its own."""
        older = self.commits()[:-1]
        if len(older) > 1:
            self._combine(older)

    def obsolete_paths(self) -> list[str]:
        """List subdirectories superseded by another commit; in-progress writes are excluded."""
        active = self.commits()
        obsolete = [
            other
            for other in self._subfolders()
            if any(
                c != other and c.first <= other.first <= other.last <= c.last
                for c in active
            )
        ]
        return [f"{self.path}/{commit.name}" for commit in sorted(obsolete)]

    def _commit(self, batch_id: int, write: Callable[[str], None]) -> Commit:
        """Call ``write`` on a new directory and commit it, unless the batch is already stored."""
        commits = self.commits()
        if commits and batch_id == commits[-1].last:
            return commits[-1]
        if commits and batch_id < commits[-1].last:
            raise ValueError(
                f"{self.path} is at batch {commits[-1].last} and cannot take {batch_id}"
            )
        self._compact_newest(commits[:-1])
        return self._new_commit(batch_id, batch_id, write)

    def _compact_newest(self, commits: list[Commit]) -> None:
        while len(commits) >= COMPACTION_FAN_IN:
            older = commits[:-COMPACTION_FAN_IN]
            recent = commits[-COMPACTION_FAN_IN:]
            if recent[0].last - recent[0].first > recent[-1].last - recent[-1].first:
                return
            commits = [*older, self._combine(recent)]

    def _combine(self, commits: Sequence[Commit]) -> Commit:
        write = partial(self._write_combined, commits)
        return self._new_commit(commits[0].first, commits[-1].last, write)

    def _new_commit(
        self, first: int, last: int, write: Callable[[str], None]
    ) -> Commit:
        commit = Commit(
            first, last, f"batches-{first:010d}-{last:010d}-{uuid.uuid4().hex}"
        )
        write(f"{self.path}/{commit.name}")
        self._folder.touch(f"{commit.name}/{_MARKER}")
        return commit

    def _subfolders(self) -> list[Commit]:
        matches = filter(None, map(_COMMIT_NAME.fullmatch, self._folder.names()))
        return [Commit(int(match[1]), int(match[2]), match[0]) for match in matches]

    def _scan(
        self, commits: Sequence[Commit], part: str, schema: StructType
    ) -> DataFrame:
        if not commits:
            return create_empty_df(self.spark, schema)
        paths = [f"{self.path}/{commit.name}/{part}" for commit in commits]
        return self.spark.read.schema(schema).parquet(*paths)


class AppendTable(BatchTable):
    """An append-only table."""

    def read(self) -> DataFrame:
        return self._rows(self.commits())

    def last_batch(self) -> DataFrame:
        """Return the rows of the latest batch."""
        return self._rows(self.commits()[-1:])

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append ``df`` unless ``batch_id`` is already committed; return the committed batch."""
        batch_id = self.next_batch() if batch_id is None else batch_id
        return self._rows([self._commit(batch_id, partial(self._write, df))])

    def _write_combined(self, commits: Sequence[Commit], folder: str) -> None:
        self._write(self._rows(commits), folder)

    def _write(self, df: DataFrame, folder: str) -> None:
        _conform_to_schema(df, self.schema).write.parquet(f"{folder}/rows")

    def _rows(self, commits: Sequence[Commit]) -> DataFrame:
        return self._scan(commits, "rows", self.schema)


class UpsertTable(BatchTable):
    """A merge-on-read table in which a batch replaces all rows for the keys it contains.

    Upserts do not rewrite the table. Each commit after the first writes tombstones for the existing
    keys it ``replaced``, and reads filter out their older rows. New keys, the vast majority, need
    no tombstone. Keys must not be null; a key may have any number of rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self._row_schema = StructType(list(self.schema)).add("_batch", "long")
        self._key_schema = StructType([self.schema[key] for key in keys]).add(
            "_replaced", "long"
        )

    def read(self) -> DataFrame:
        return self._current_rows(self.commits()).select(self.schema.names)

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``."""
        return (
            filter_by_keys(self.read(), keys_df, self.keys)
            if self.commits()
            else self.read()
        )

    def upsert(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        clearing: DataFrame | None = None,
    ) -> DataFrame:
        """Replace all rows for the keys in ``df`` and return the committed batch.

        Existing rows for keys in ``clearing`` are deleted even if ``df`` has no replacements. If
        ``batch_id`` is already committed, nothing is written.
        """
        batch_id = self.next_batch() if batch_id is None else batch_id

        def write_batch(folder: str) -> None:
            written_df = self._write_rows(
                df.withColumn("_batch", F.lit(batch_id)), folder
            )
            keys = written_df.select(self.keys)
            if clearing is not None:
                keys = keys.unionByName(clearing.select(self.keys))
            if commits := self.commits():
                replaced = filter_by_keys(
                    self._rows(commits).select(self.keys), keys, self.keys
                )
                self._write_keys(
                    replaced.distinct().withColumn("_replaced", F.lit(batch_id)), folder
                )

        return self._rows([self._commit(batch_id, write_batch)]).select(
            self.schema.names
        )

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> DataFrame:
        """Union ``df`` with the existing rows for its keys, apply ``merge_fn`` and upsert."""
        if self.commits():
            df = stage(df, "changes")
            df = df.unionByName(self.rows_of(df))
        return self.upsert(merge_fn(df), batch_id)

    def _write_combined(self, commits: Sequence[Commit], folder: str) -> None:
        self._write_rows(self._current_rows(commits), folder)
        if commits[0] != self.commits()[0]:
            self._write_keys(self._replaced_keys(commits), folder)

    def _write_rows(self, df: DataFrame, folder: str) -> DataFrame:
        # Sort by key to tighten the min/max statistics, which enables data skipping on lookups.
        sorted_df = _conform_to_schema(df, self._row_schema).sortWithinPartitions(
            self.keys
        )
        return write_parquet(sorted_df, f"{folder}/rows")

    def _write_keys(self, keys: DataFrame, folder: str) -> None:
        _conform_to_schema(keys, self._key_schema).write.parquet(f"{folder}/replaced")

    def _rows(self, commits: Sequence[Commit]) -> DataFrame:
        return self._scan(commits, "rows", self._row_schema)

    def _replaced_keys(self, commits: Sequence[Commit]) -> DataFrame:
        tombstones = self._scan(commits, "replaced", self._key_schema)
        return tombstones.groupBy(self.keys).agg(F.max("_replaced").alias("_replaced"))

    def _current_rows(self, commits: Sequence[Commit]) -> DataFrame:
        if len(commits) < 2:
            return self._rows(commits)
        df = join_skewed(
            self._rows(commits), self._replaced_keys(commits[1:]), self.keys, "left"
        )
        return df.filter(F.col("_batch") >= F.coalesce("_replaced", "_batch"))


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    # Select first so that a missing column raises; ``to`` alone would fill it with nulls.
    return df.select(schema.names).to(schema)
