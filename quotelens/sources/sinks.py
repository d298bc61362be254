"""Write a DataFrame to a new directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotelens.sources.frames import quote_column_names


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and read it back. Fails if ``path`` already exists."""
    df.write.partitionBy(*partition_by).parquet(path, mode="errorifexists")
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(quote_column_names(df))
    )
