"""Read catalog tables and run user-supplied SQL, raising typed errors on failure."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quotelens.errors import ExtractionError, UnresolvedSourceError

_DIALOG_COLUMNS = ("object_id", "split_entityid", "startedat")
_PHRASE_COLUMNS = ("dialog_entityid", "startedat", "speakertype", "text")

_SOURCE_TABLES_CTE = """
WITH dialogs AS (SELECT * FROM IDENTIFIER(:dialogs_table)),
     phrases AS (SELECT * FROM IDENTIFIER(:phrases_table))
"""


@contextmanager
def extracting(source: str) -> Iterator[None]:
    """Wrap analysis errors in ``UnresolvedSourceError`` and other errors in ``ExtractionError``."""
    try:
        yield
    except ExtractionError:
        raise
    except AnalysisException as exc:
        raise UnresolvedSourceError(
            f"cannot resolve {source}: {exc.getMessage()}"
        ) from exc
    except Exception as exc:
        raise ExtractionError(f"reading {source} failed") from exc


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def read_table(spark: SparkSession, name: str, *columns: str) -> DataFrame:
    """Read a catalog table by its qualified name, selecting only ``columns`` if given."""
    with extracting(f"table {name}"):
        df = spark.table(name)
        return df.select(*columns) if columns else df


def reread_table(spark: SparkSession, name: str) -> DataFrame:
    """Refresh and read a table, picking up files added by other writers since the last read."""
    if spark.catalog.tableExists(name):
        spark.catalog.refreshTable(name)
    return read_table(spark, name)


def describe_table(
    spark: SparkSession, name: str, partition_spec: str = ""
) -> dict[str, str]:
    """Return the catalog metadata of a table or partition, such as its ``Location``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name} {partition_spec}").collect()
    # Partition details are listed before table details; reverse so that they take precedence.
    return {row.col_name: row.data_type for row in reversed(rows)}


@dataclass(frozen=True)
class CallTables:
    """Qualified names of the two source tables populated by the call recorder."""

    dialogs: str
    phrases: str

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Read both tables, selecting the columns needed to build transcripts."""
        return (
            read_table(spark, self.dialogs, *_DIALOG_COLUMNS),
            read_table(spark, self.phrases, *_PHRASE_COLUMNS),
        )

    def query(
        self, spark: SparkSession, statement: str, **parameters: object
    ) -> DataFrame:
        """Run a SELECT that can reference the tables as ``dialogs`` and ``phrases``.

        Both aliases are CTEs scoped to this statement. ``parameters`` are bound to its ``:name``
        markers.
        """
        sql = f"{_SOURCE_TABLES_CTE}(\n{statement.strip().rstrip(';')}\n)"
        table_params = {"dialogs_table": self.dialogs, "phrases_table": self.phrases}
        with extracting("the extraction statement"):
            return spark.sql(sql, args=parameters | table_params)
