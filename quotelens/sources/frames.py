"""Create small DataFrames from Python values without starting a Python worker."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelens.schemas import as_struct


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in as_struct(schema)
    ]
    return spark.range(0).select(columns).limit(0)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few tuples, such as a run's metrics."""
    struct = as_struct(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def quote_column_names(df: DataFrame) -> list[str]:
    """Return backtick-quoted column names so ``select`` does not read ``a.b`` as a nested field."""
    return ["`{}`".format(name.replace("`", "``")) for name in df.columns]
