"""Replace rows by call in an existing unpartitioned catalog table."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotelens.errors import SchemaError
from quotelens.operators.joins import join_skewed
from quotelens.schemas import as_struct, validate_columns
from quotelens.sources.catalog import describe_table, read_table, quote_sql_string
from quotelens.sources.folders import Folder

log = logging.getLogger(__name__)

_FORMATS = ("parquet", "orc")

# Readers ignore files and directories whose names start with an underscore.
_VERSIONS = "_versions"


@dataclass(frozen=True)
class ExternalTable:
    """A Parquet or ORC table created outside this application.

    The table is unpartitioned, so every update is a full rewrite. Each version is written to a new
    directory before the table location is switched, so readers see either the old or the new rows
    and a failed write loses no data. Files from previous versions are not deleted.
    """

    spark: SparkSession
    name: str

    def check(self, schema: str) -> None:
        """Raise unless the table can be rewritten and has exactly these columns, in any order."""
        existing_df = read_table(self.spark, self.name)
        validate_columns(existing_df, schema, self.name)
        if extra_columns := set(existing_df.columns) - set(as_struct(schema).names):
            raise SchemaError(
                f"{self.name}: no values for its columns {sorted(extra_columns)}"
            )
        if any(
            c.isPartition or c.isBucket
            for c in self.spark.catalog.listColumns(self.name)
        ):
            raise SchemaError(f"{self.name} is partitioned or bucketed")
        if self._format() not in _FORMATS:
            raise SchemaError(
                f"{self.name} is not a table of {' or '.join(_FORMATS)} files"
            )

    def replace_calls(self, calls: DataFrame, df: DataFrame) -> int:
        """Replace all existing rows for ``calls`` with ``df`` and return its row count.

        If ``df`` is empty, log a warning and leave the table unchanged. ``df`` is evaluated twice.
        """
        n_rows = df.count()
        if not n_rows:
            log.warning("no records to publish; %s is left untouched", self.name)
            return 0
        self.spark.catalog.refreshTable(self.name)
        existing_df = self.spark.table(self.name)
        retained_df = join_skewed(
            existing_df, calls.select("dialog_id"), ["dialog_id"], "left_anti"
        )

        folder = f"{self._root()}/{_VERSIONS}/{uuid.uuid4().hex}"
        retained_df.unionByName(df).to(existing_df.schema).write.format(
            self._format()
        ).save(folder)
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {quote_sql_string(folder)}"
        )
        self.spark.catalog.refreshTable(self.name)
        log.info("published %d records in %s", n_rows, self.name)
        return n_rows

    def obsolete_paths(self) -> list[str]:
        """List paths left by old versions and failed writes. Assumes no write is in progress."""
        root = self._root()
        active = describe_table(self.spark, self.name)["Location"]
        folders = (
            [f"{root}/{_VERSIONS}"] if active == root else [f"{root}/{_VERSIONS}", root]
        )
        paths = {
            f"{path}/{name}"
            for path in folders
            for name in Folder(self.spark, path).names()
        }
        return sorted(paths - {active, *folders})

    def _format(self) -> str:
        return describe_table(self.spark, self.name).get("Provider", "").lower()

    def _root(self) -> str:
        return describe_table(self.spark, self.name)["Location"].partition(
            f"/{_VERSIONS}/"
        )[0]
