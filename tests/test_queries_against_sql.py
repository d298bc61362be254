"""Test that each built-in query with reference SQL returns the same rows as DuckDB."""

import pytest

from quotelens.queries import (
    marts_sql,
    model_calls_sql,
    prices_sql,
    records_sql,
    replies_sql,
    steps_sql,
    streams_sql,
    transcripts_sql,
)
from quotelens.queries.registry import all_queries
from tests.support import assert_matches_sql

QUERIES = all_queries()
MODULES = (
    marts_sql,
    transcripts_sql,
    model_calls_sql,
    replies_sql,
    records_sql,
    prices_sql,
    streams_sql,
    steps_sql,
)
STATEMENTS = {
    name: getattr(module, name.upper())
    for module in MODULES
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, tables, duck, name):
    assert_matches_sql(QUERIES[name](spark, tables), duck, STATEMENTS[name])


@pytest.mark.parametrize("name", ["transcripts_calendar_week", "sort_transcripts"])
def test_transcripts_are_sorted_by_dialog_id(spark, tables, name):
    ids = [row.dialog_id for row in QUERIES[name](spark, tables).collect()]
    assert ids == sorted(ids)
