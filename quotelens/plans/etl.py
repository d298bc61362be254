"""Run user-supplied extract, transform and load stages, validating the output of each."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quotelens.errors import InvalidBatchError
from quotelens.sources.frames import create_small_df

log = logging.getLogger(__name__)


class StageSize(NamedTuple):
    """Row and column counts of a stage's output."""

    stage: str
    n_rows: int
    n_columns: int
    is_empty: bool


class EtlRun(NamedTuple):
    """The loaded table and the output size of each stage."""

    loaded: DataFrame
    sizes: list[StageSize]


def validate_stage(stage: str, df: object) -> StageSize:
    """Log and return a stage's output size. Raise if it is not a DataFrame; warn if it is empty."""
    if not isinstance(df, DataFrame):
        raise InvalidBatchError(f"{stage} is {type(df).__name__}, not a table")
    n_rows = df.count()
    log.info("%s: %d rows, %d columns", stage, n_rows, len(df.columns))
    if not n_rows:
        log.warning("%s is empty", stage)
    return StageSize(stage, n_rows, len(df.columns), not n_rows)


def run_etl(
    extract: Callable[[], DataFrame],
    transform: Callable[[DataFrame], DataFrame],
    load: Callable[[DataFrame], DataFrame],
) -> EtlRun:
    """Run the three stages; ``load`` must write its input and return the stored table.

    Stage errors propagate to the caller, and nothing is loaded unless both earlier stages return
    a DataFrame. Counting rows triggers evaluation, so a stage that is expensive or calls a model
    should return a materialized DataFrame.
    """
    raw_df = extract()
    sizes = [validate_stage("raw_data", raw_df)]
    transformed_df = transform(raw_df)
    sizes.append(validate_stage("transformed_data", transformed_df))
    loaded_df = load(transformed_df)
    sizes.append(validate_stage("loaded_data", loaded_df))
    return EtlRun(loaded_df, sizes)


def size_report(spark: SparkSession, sizes: Iterable[StageSize]) -> DataFrame:
    """Return the stage sizes as a DataFrame."""
    return create_small_df(
        spark, sizes, "stage string, n_rows bigint, n_columns int, is_empty boolean"
    )
