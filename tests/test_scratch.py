"""Test that staging preserves data and that iterations retain only the latest checkpoint."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quotelens.operators.joins import filter_by_keys
from quotelens.sources.scratch import IterationCheckpointer, stage
from tests.support import assert_rows


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_supports_dots_and_backticks_in_column_names(frame):
    columns = ["id", "meta.url", "back`tick"]
    df = frame("a int, b string, c int", [(1, "x", 5), (2, "y", 6)]).toDF(*columns)
    filtered_df = filter_by_keys(
        stage(df, "odd-names"), frame("id int", [(2,)]), ["id"]
    )
    assert filtered_df.columns == columns
    assert_rows(filtered_df, [(2, "y", 6)])


def test_previous_checkpoint_is_deleted_after_next_is_written(spark):
    checkpointer = IterationCheckpointer("counter")
    first_df = checkpointer.stage(spark.range(3))
    first_files = get_input_files(first_df)
    second_df = checkpointer.stage(first_df.withColumn("id", F.col("id") + 1))
    assert first_files and not any(file.exists() for file in first_files)
    assert_rows(second_df, [(1,), (2,), (3,)])


def test_failed_iteration_preserves_previous_checkpoint(spark):
    checkpointer = IterationCheckpointer("counter")
    first_df = checkpointer.stage(spark.range(2))
    with pytest.raises(PySparkException):
        checkpointer.stage(first_df.withColumn("id", F.col("id") / (F.col("id") - 1)))
    assert_rows(first_df, [(0,), (1,)])
