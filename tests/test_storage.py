"""Test output tables, scratch storage and export ingestion."""

import uuid
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quotelens.errors import InvalidBatchError, SchemaError, UnresolvedSourceError
from quotelens.operators.rules import QuoteRules
from quotelens.plans.records import route_records
from quotelens.queries.context import MARKET, table
from quotelens.schemas import DELIVERY_KEY, MART_COLUMNS, PHRASES
from quotelens.sources import commits
from quotelens.sources.catalog import reread_table, quote_sql_string
from quotelens.sources.commits import AppendTable, UpsertTable
from quotelens.sources.exports import ingest_json_files
from quotelens.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    make_scratch_path,
    scratch_scope,
    stage,
)
from quotelens.sources.sinks import write_parquet
from quotelens.sources.snapshots import SnapshotTable
from quotelens.sources.templates import read_template
from tests.support import rows_of

KEY_VALUE_SCHEMA = "key int, value string"
DATED_KEY_VALUE_SCHEMA = f"{KEY_VALUE_SCHEMA}, run_date date"
MONDAY = date(2026, 1, 5)
THURSDAY = date(2026, 1, 8)


def inject_write_failure(df):
    return df.repartition(1).withColumn(
        "value", F.raise_error("made-up failure").cast("string")
    )


@pytest.fixture
def snapshots(spark, frame, tmp_path):
    database = f"test_{uuid.uuid4().hex}"
    location = f"{tmp_path}/it's 100% here"
    spark.sql(f"CREATE DATABASE {database} LOCATION {quote_sql_string(location)}")
    target = SnapshotTable(spark, f"{database}.pairs", required=["key"])
    assert (
        target.publish(
            frame(DATED_KEY_VALUE_SCHEMA, [(1, "a", MONDAY), (2, "b", THURSDAY)])
        )
        == 2
    )
    return target


def test_rerun_overwrites_only_its_snapshot_partition(frame, snapshots):
    for _ in range(2):
        rerun_df = frame(DATED_KEY_VALUE_SCHEMA, [(3, None, THURSDAY)] * 2)
        snapshots.publish(rerun_df.select("run_date", "value", "key"))
        assert rows_of(snapshots.read()) == [
            (1, "a", MONDAY),
            *[(3, None, THURSDAY)] * 2,
        ]
    obsolete = [Path(path.removeprefix("file:")) for path in snapshots.obsolete_paths()]
    assert [path.name for path in obsolete] == [f"run_date={THURSDAY}"] * 2
    assert all(path.is_dir() and "it's 100% here" in path.parts for path in obsolete)


def test_invalid_empty_and_failed_batches_leave_snapshots_unchanged(frame, snapshots):
    valid_df = frame(DATED_KEY_VALUE_SCHEMA, [(3, "c", THURSDAY)])
    with pytest.raises(InvalidBatchError):
        snapshots.publish(
            valid_df.union(frame(DATED_KEY_VALUE_SCHEMA, [(None, "d", THURSDAY)]))
        )
    with pytest.raises(SchemaError):
        snapshots.publish(valid_df.withColumn("key", F.lit("3")))
    with pytest.raises(Exception, match="made-up failure"):
        snapshots.publish(inject_write_failure(valid_df))
    assert snapshots.publish(valid_df.limit(0)) == 0
    assert rows_of(snapshots.read()) == [(1, "a", MONDAY), (2, "b", THURSDAY)]


def test_upsert_replaces_or_deletes_all_rows_for_matching_keys(spark, frame, tmp_path):
    target = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    assert target.read().isEmpty()
    target.upsert(frame(KEY_VALUE_SCHEMA, [(1, "a"), (1, "a"), (2, "b"), (3, "c")]))
    target.upsert(
        frame(KEY_VALUE_SCHEMA, [(1, "x"), (4, "y")]),
        clearing=frame("key int", [(1,), (2,)]),
    )
    assert rows_of(target.read()) == [(1, "x"), (3, "c"), (4, "y")]
    assert rows_of(target.rows_of(frame("key int", [(2,), (3,)]))) == [(3, "c")]


def test_interrupted_upsert_leaves_table_unchanged(spark, frame, tmp_path, monkeypatch):
    target = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    target.upsert(frame(KEY_VALUE_SCHEMA, [(1, "a")]))
    with pytest.raises(Exception, match="made-up failure"):
        target.upsert(inject_write_failure(frame(KEY_VALUE_SCHEMA, [(1, "b")])))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(commits.Folder, "touch", lambda *_: 1 / 0)
        target.upsert(frame(KEY_VALUE_SCHEMA, [(1, "written but not committed")]))
    assert rows_of(target.read()) == [(1, "a")]
    target.upsert(frame(KEY_VALUE_SCHEMA, [(1, "c")]))
    assert rows_of(target.read()) == [(1, "c")]


def test_append_commits_each_batch_exactly_once(spark, frame, tmp_path):
    target = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    target.append(frame(KEY_VALUE_SCHEMA, [(1, "a")]), 0)
    target.append(frame(KEY_VALUE_SCHEMA, [(2, "b")]), 1)
    assert rows_of(target.append(frame(KEY_VALUE_SCHEMA, [(2, "again")]), 1)) == [
        (2, "b")
    ]
    with pytest.raises(ValueError, match="is at batch 1"):
        target.append(frame(KEY_VALUE_SCHEMA, [(3, "from a lost checkpoint")]), 0)
    assert rows_of(target.read()) == [(1, "a"), (2, "b")]


def test_compaction_preserves_rows_without_deleting_files(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(commits, "COMPACTION_FAN_IN", 2)
    target = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    expected = {}
    for batch_id in range(8):
        upsert_key = batch_id * 3 % 5
        delete_key = batch_id % 4
        expected.pop(delete_key, None)
        expected[upsert_key] = str(batch_id)
        deletes_df = frame("key int", [(delete_key,)])
        target.upsert(
            frame(KEY_VALUE_SCHEMA, [(upsert_key, str(batch_id))]), clearing=deletes_df
        )
        assert rows_of(target.read()) == sorted(expected.items())
    assert [commit[:2] for commit in target.commits()] == [
        (0, 3),
        (4, 5),
        (6, 6),
        (7, 7),
    ]

    unfinished_compaction = tmp_path / "batches-0-7-abc"
    unfinished_compaction.mkdir()
    target.compact()
    assert [commit[:2] for commit in target.commits()] == [(0, 6), (7, 7)]
    assert rows_of(target.read()) == sorted(expected.items())
    obsolete = [Path(path) for path in target.obsolete_paths()]
    assert obsolete and all(path.is_dir() for path in obsolete)
    assert unfinished_compaction not in obsolete
    assert not {path.name for path in obsolete} & {
        commit.name for commit in target.commits()
    }


def test_reread_table_discovers_new_files(spark, database, tmp_path):
    pq.write_table(pa.table({"key": [1]}), tmp_path / "first.parquet")
    assert (
        spark.catalog.createTable(f"{database}.keys", str(tmp_path), "parquet").count()
        == 1
    )
    pq.write_table(pa.table({"key": [2]}), tmp_path / "second.parquet")
    for name in (f"{database}.keys", f"parquet.`{tmp_path}`"):
        assert rows_of(reread_table(spark, name)) == [(1,), (2,)]


def test_write_parquet_does_not_overwrite_existing_directory(frame, tmp_path):
    (tmp_path / "precious").write_text("kept")
    with pytest.raises(AnalysisException):
        write_parquet(frame(KEY_VALUE_SCHEMA, [(1, "a")]), str(tmp_path))
    assert (tmp_path / "precious").read_text() == "kept"


def test_stage_writes_to_checkpoint_directory(spark):
    files = stage(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_scope_deletes_only_files_staged_within_it(spark):
    outer_df = stage(spark.range(3), "kept")
    with scratch_scope(spark):
        scoped_files = [
            Path(urlparse(file).path) for file in stage(outer_df, "freed").inputFiles()
        ]
        assert scoped_files and all(path.exists() for path in scoped_files)
    assert not any(path.exists() for path in scoped_files)
    assert stage(outer_df, "after").count() == 3


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        make_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "anything")


def test_missing_template_error_includes_template_name(frame):
    with pytest.raises(UnresolvedSourceError, match="quotes_full"):
        read_template(
            frame("template_name string, template_text string", [("other", "")])
        )


def test_ingests_exports_recursively_and_quarantines_invalid_lines(spark, tmp_path):
    # Synthetic export lines; those mapped to a quarantine reason are intentionally invalid.
    loadedat_field = '"loadedat": "2026-03-08T02:30:00.000001"'
    valid_line = f'{{"object_id": 3, {loadedat_field}}}'
    invalid_lines = {
        valid_line[:-1]: "malformed",
        valid_line + valid_line: "malformed",
        f"{valid_line}, {valid_line}": "malformed",
        f"[{valid_line}]": "malformed",
        valid_line.replace(": 3", ': "x"'): "malformed",
        "null": "malformed",
        f"{{{loadedat_field}}}": "no_object_id",
    }
    files = {
        "top.json": f'{{"object_id": 1, {loadedat_field}, "text": "а\\n\\"б\\"\u2028"}}\n\n',
        "a/day=1/deep/x.json": f'{{"object_id": 2, {loadedat_field}, "text": "", "extra": 1}}\r\n',
        "a/bad.json": "\n".join(invalid_lines),
    }
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(content, encoding="utf-8")
    result = ingest_json_files(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", PHRASES, DELIVERY_KEY
    )
    timestamp = datetime(2026, 3, 8, 2, 30, 0, 1)
    assert rows_of(result.loaded, "text", "loadedat") == [
        ("", timestamp),
        ('а\n"б"\u2028', timestamp),
    ]
    assert rows_of(result.quarantined, "broken_line", "reason") == sorted(
        invalid_lines.items()
    )
    assert all(
        row.source_file.endswith("a/bad.json") for row in result.quarantined.collect()
    )


def test_records_are_routed_to_quotes_or_quarantined_unchanged(spark, tables, tmp_path):
    records_df = table(spark, tables, "staged_records")
    rules = QuoteRules(MARKET, table(spark, tables, "aliases"))
    result = route_records(records_df, rules, str(tmp_path))
    assert result.quotes.columns == list(MART_COLUMNS)
    assert (
        result.quotes.dropna().count() + result.quarantine.count() == records_df.count()
    )
    assert result.quarantine.drop("reason").exceptAll(records_df).isEmpty()
