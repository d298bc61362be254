"""A catalog table with one partition per run, where a rerun overwrites only its own partition."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelens.errors import InvalidBatchError, SchemaError
from quotelens.operators.joins import filter_by_keys
from quotelens.schemas import MART_REQUIRED, validate_columns
from quotelens.sources.catalog import describe_table, quote_sql_string
from quotelens.sources.folders import Folder
from quotelens.sources.frames import create_empty_df

log = logging.getLogger(__name__)

_FOLDER_PREFIX = "published-"


@dataclass(frozen=True)
class SnapshotTable:
    """A Parquet catalog table partitioned by the date column ``snapshot_column``.

    Each snapshot is written to a new directory before its partition location is switched. Readers
    of the catalog table therefore see either the old or the new snapshot, never a mix, and a
    failed write loses no data. Files from replaced snapshots are not deleted.
    """

    spark: SparkSession
    name: str
    snapshot_column: str = "run_date"
    required: Sequence[str] = MART_REQUIRED

    def exists(self) -> bool:
        """Return whether the table is in the catalog; the first non-empty publish creates it."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read all snapshots."""
        return self.spark.table(self.name)

    def snapshots(self) -> set[date]:
        """Return the published snapshot dates, using only catalog metadata."""
        if not self.exists():
            return set()
        self._check_partitioning()
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {date.fromisoformat(row[0].partition("=")[2]) for row in partitions}

    def check(self, schema: str | StructType) -> None:
        """Raise ``SchemaError`` if the table exists with an incompatible schema or partitioning."""
        if self.exists():
            self._check_partitioning()
            empty_df = create_empty_df(self.spark, schema)
            validate_columns(empty_df, self.read().schema, f"batch for {self.name}")

    def publish(self, df: DataFrame, keeping: DataFrame | None = None) -> int:
        """Overwrite the snapshots for the dates in ``df`` and return its row count.

        Existing rows in those snapshots are retained for the calls in ``keeping``. A null in a
        required column rejects the whole batch, and an empty batch only logs a warning. ``df`` is
        evaluated twice, so stage it first if it is expensive to compute.
        """
        self.check(df.schema)
        row_counts = self._checked_sizes(df)
        if not row_counts:
            log.warning("no records to publish; %s is left untouched", self.name)
            return 0
        replaced_dates = self.snapshots() & set(row_counts)
        if not self.exists():
            self.spark.sql(
                f"CREATE TABLE {self.name} ({df.schema.toNullable().toDDL()}) "
                f"USING parquet PARTITIONED BY ({self.snapshot_column})"
            )
        existing_df = self.read()
        df = df.select(existing_df.columns)
        if replaced_dates and keeping is not None:
            previous_df = existing_df.filter(
                F.col(self.snapshot_column).isin(*replaced_dates)
            )
            df = df.unionByName(filter_by_keys(previous_df, keeping, ["dialog_id"]))

        folder = f"{self._location()}/{_FOLDER_PREFIX}{uuid.uuid4().hex}"
        rebalanced_df = df.hint("rebalance", self.snapshot_column)
        rebalanced_df.write.partitionBy(self.snapshot_column).parquet(folder)
        self._point_partitions(sorted(row_counts), replaced_dates, folder)

        n_rows = sum(row_counts.values())
        log.info(
            "published %d records in %d snapshots of %s",
            n_rows,
            len(row_counts),
            self.name,
        )
        return n_rows

    def obsolete_paths(self) -> list[str]:
        """List paths of replaced snapshots and failed writes. Assumes no publish is in progress."""
        root = self._location()
        active_paths = {
            self._location(self._partition(day)) for day in self.snapshots()
        }
        written_paths = [
            f"{root}/{batch_dir}/{partition_dir}"
            for batch_dir in Folder(self.spark, root).names()
            if batch_dir.startswith(_FOLDER_PREFIX)
            for partition_dir in Folder(self.spark, f"{root}/{batch_dir}").names()
            if partition_dir.startswith(f"{self.snapshot_column}=")
        ]
        return sorted(set(written_paths) - active_paths)

    def _check_partitioning(self) -> None:
        columns = self.spark.catalog.listColumns(self.name)
        if [column.name for column in columns if column.isPartition] != [
            self.snapshot_column
        ]:
            raise SchemaError(
                f"{self.name} is not partitioned by {self.snapshot_column}"
            )

    def _checked_sizes(self, df: DataFrame) -> dict[date, int]:
        required = [*self.required, self.snapshot_column]
        has_null = F.array_contains(F.array(*map(F.isnull, required)), True)
        snapshot_stats = (
            df.groupBy(self.snapshot_column)
            .agg(F.count("*"), F.count_if(has_null))
            .collect()
        )
        total_invalid = sum(n_invalid for _, _, n_invalid in snapshot_stats)
        if total_invalid:
            raise InvalidBatchError(
                f"{total_invalid} rows for {self.name} have a null in {required}"
            )
        return {day: n_rows for day, n_rows, _ in snapshot_stats}

    def _partition(self, day: date) -> str:
        return f"PARTITION ({self.snapshot_column} = '{day}')"

    def _location(self, partition_spec: str = "") -> str:
        return describe_table(self.spark, self.name, partition_spec)["Location"]

    def _point_partitions(
        self, days: Sequence[date], published: set[date], folder: str
    ) -> None:
        new_partitions = []
        for day in days:
            partition_spec = self._partition(day)
            location = "LOCATION " + quote_sql_string(
                f"{folder}/{self.snapshot_column}={day}"
            )
            if day in published:
                self.spark.sql(
                    f"ALTER TABLE {self.name} {partition_spec} SET {location}"
                )
            else:
                new_partitions.append(f"{partition_spec} {location}")
        if new_partitions:
            self.spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(new_partitions)}")
        self.spark.catalog.refreshTable(self.name)
