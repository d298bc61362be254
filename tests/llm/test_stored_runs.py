"""Tests that an interrupted pipeline resumes from its checkpoints and never reuses stale ones."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from quotelens.llm.stored_runs import run_checkpointed_stages
from tests.support import assert_rows


def keep_even(docs):
    return docs.filter("id % 2 = 0")


def add_one(docs):
    return docs.withColumn("id", F.col("id") + 1)


def fail_while_writing(docs):
    return docs.withColumn(
        "id", F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error("x"))
    )


def test_rerun_resumes_from_failed_stage(spark, tmp_path):
    docs, work_dir = spark.range(6), str(tmp_path)
    with pytest.raises(SparkRuntimeException):
        run_checkpointed_stages(
            docs, [("even", keep_even), ("shift", fail_while_writing)], work_dir
        )
    stages = [("even", fail_while_writing), ("shift", add_one)]
    for expected in ([True, False], [True, True]):
        results = run_checkpointed_stages(docs, stages, work_dir)
        assert [result.is_reused for result in results] == expected
        assert_rows(spark.read.parquet(results[-1].path), [(1,), (3,), (5,)])


def test_renaming_stage_invalidates_downstream_checkpoints(spark, tmp_path):
    docs, work_dir = spark.range(2), str(tmp_path)
    run_checkpointed_stages(docs, [("first", keep_even), ("shift", add_one)], work_dir)
    results = run_checkpointed_stages(
        docs, [("other", add_one), ("shift", add_one)], work_dir
    )
    assert not any(result.is_reused for result in results)
    assert_rows(results[-1].rows, [(2,), (3,)])


def test_empty_result_is_checkpointed_and_reused(spark, tmp_path):
    for is_reused in (False, True):
        (result,) = run_checkpointed_stages(
            spark.range(0), [("even", keep_even)], str(tmp_path)
        )
        assert result.is_reused == is_reused
        assert (result.rows.columns, result.rows.count()) == (["id"], 0)
