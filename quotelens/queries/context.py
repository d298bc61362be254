"""Shared settings and table helpers for the predefined queries."""

from __future__ import annotations

import logging
import re
import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.functions.times import timestamp_ntz_lit
from quotelens.inference.builtin_prompt import build_default_template
from quotelens.operators.dialogs import select_calls
from quotelens.settings import CallSelection, Market
from quotelens.sources.catalog import CallTables, quote_sql_string
from quotelens.sources.folders import Folder
from quotelens.sources.scratch import make_scratch_path
from quotelens.sources.templates import DEFAULT_TEMPLATE, find_template
from quotelens.streaming.base import read_parquet_stream

log = logging.getLogger(__name__)

# Deployment settings: the market, call segment, dates and model used for extraction.
MARKET = Market(own_bank="Вельтарис Банк", home_country="Озерания")
SEGMENT = "7c1e5a90-3b42-4d6f-9a18-5e0c2f7b8d31"
INITIAL_DATE = datetime(2025, 12, 1)
RUN_TIME = datetime(2026, 1, 12, 12)
MODEL_NAME = "reader-2"

ALL_CALLS = CallSelection()
WHOLE_SEGMENT = CallSelection(SEGMENT)
SINCE_INITIAL_DATE = CallSelection(SEGMENT, INITIAL_DATE)
LAST_WEEK = CallSelection.calendar_lookback(SEGMENT, RUN_TIME)

# Approximate chunk size, in code points, when transcripts are split for inference.
PART_CHARS = 16_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from the file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(_path(data_dir, name))


def read_calls(
    spark: SparkSession, data_dir: str, selection: CallSelection = ALL_CALLS
) -> DataFrame:
    """Read the selected calls from the dialogs table."""
    return select_calls(table(spark, data_dir, "dialogs"), selection)


def template(spark: SparkSession, data_dir: str) -> str:
    """Return the default prompt template from ``data_dir``, falling back to the built-in one."""
    template_text = find_template(table(spark, data_dir, "prompt_templates"))
    if template_text is None:
        log.warning(
            "there is no prompt template %r; using the built-in one", DEFAULT_TEMPLATE
        )
        return build_default_template(MARKET)
    return template_text


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    """Read the table ``name`` as a file stream."""
    # A file stream needs a directory or a glob; a single-option glob also lets it read one file.
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(data_dir))
    return read_parquet_stream(spark, _path(escaped_dir, f"{{{name}}}"), schema)


def loaded_before(cutoff: datetime) -> Column:
    """Return a predicate matching phrases loaded before ``cutoff``."""
    return F.col("loadedat") < timestamp_ntz_lit(cutoff)


def create_scratch_database(spark: SparkSession) -> str:
    """Create a catalog database in scratch space and return its name."""
    name = f"quotelens_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {quote_sql_string(make_scratch_path(spark, 'database'))}"
    )
    return name


def register_calls(spark: SparkSession, data_dir: str, database: str) -> CallTables:
    """Register the dialogs and phrases in ``data_dir`` as external tables in ``database``."""
    for name in ("dialogs", "phrases"):
        location = Folder(spark, _path(data_dir, name)).uri
        spark.catalog.createTable(f"{database}.{name}", location, "parquet")
    return CallTables(f"{database}.dialogs", f"{database}.phrases")


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
