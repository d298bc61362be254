"""Shared fixtures: a local SparkSession and the test tables."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quotelens.plans.transcripts import EXTRACTION_SQL_SETTING
from quotelens.queries.context import create_scratch_database
from quotelens.sources.frames import create_small_df
from tests.awkward_rows import write_tables
from tests.support import connect_duckdb


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A half-hour UTC offset with DST exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    with SparkSession.builder.master("local[*]").config(
        map=spark_conf
    ).getOrCreate() as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(autouse=True)
def default_extraction(monkeypatch):
    monkeypatch.delenv(EXTRACTION_SQL_SETTING, raising=False)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and tuples."""
    return lambda schema, rows: create_small_df(spark, rows, schema)


@pytest.fixture
def database(spark):
    return create_scratch_database(spark)


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium_tables(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tables(data_root, tmp_path_factory):
    """Return a directory containing the smallest sample tables with edge-case rows appended."""
    tables_dir = tmp_path_factory.mktemp("tables")
    write_tables(data_root / "sf0.001", tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def duck(tables):
    return connect_duckdb(tables)
