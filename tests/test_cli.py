"""Tests for the CLI, run in the test suite's Spark session."""

import pytest

from quotelens import cli
from quotelens.queries import fragments_sql as sql
from quotelens.queries import marts_sql, prices_sql, transcripts_sql
from quotelens.queries.context import MARKET, RUN_TIME, SEGMENT
from quotelens.queries.marts import CORRECTED_SPEECH_STATEMENT
from quotelens.queries.registry import all_queries
from quotelens.schemas import MART, MART_COLUMNS
from tests.support import assert_matches_sql

TABLE_OPTIONS = {
    "templates": "prompt_templates",
    "replay": "replies",
    "labels": "dialog_labels",
}
RUN_TIME_ARG = f"--run-time={RUN_TIME}"
MARKET_ARGS = (f"--own-bank={MARKET.own_bank}", f"--home-country={MARKET.home_country}")


@pytest.fixture
def run(spark, tables):
    """Return a CLI runner that points each option in ``inputs`` at its test table."""

    def run_command(*argv, inputs=()):
        options = [
            f"--{option}=parquet.`{tables}/{TABLE_OPTIONS.get(option, option)}.parquet`"
            for option in inputs
        ]
        if "dialogs" in inputs:
            options.append(f"--segment={SEGMENT}")
        args = cli.parse_arguments([*map(str, argv), *options])
        args.command(spark, args)

    return run_command


def test_mart_with_rules(spark, run, duck, database, tmp_path):
    output_args = (f"--target={database}.quotes", f"--work-dir={tmp_path}")
    inputs = ("dialogs", "phrases", "templates", "replay", "aliases")
    run("mart", RUN_TIME_ARG, *output_args, *MARKET_ARGS, inputs=inputs)
    mart = spark.table(f"{database}.quotes").drop("run_date")
    assert_matches_sql(mart, duck, marts_sql.QUOTE_MART_WITH_RULES)

    with pytest.raises(SystemExit, match="--own-bank"):
        run("mart", RUN_TIME_ARG, *output_args, inputs=inputs)


def test_mart_from_sql_statement(spark, run, duck, database, tmp_path):
    output_args = (f"--target={database}.quotes", f"--work-dir={tmp_path}")
    options = ("--offline", "--start=2025-12-01", f"--sql={CORRECTED_SPEECH_STATEMENT}")
    run(
        "mart",
        *output_args,
        *options,
        *MARKET_ARGS,
        inputs=("dialogs", "phrases", "aliases"),
    )
    mart = spark.table(f"{database}.quotes").drop("run_date")
    assert_matches_sql(mart, duck, marts_sql.QUOTE_MART_FROM_SQL)


def test_mart_writes_date_range_into_existing_table(
    spark, run, duck, database, tmp_path
):
    spark.sql(f"CREATE TABLE {database}.quotes ({MART}) USING orc")
    output_args = (
        f"--target={database}.quotes",
        f"--work-dir={tmp_path}",
        "--into-existing",
    )
    inputs = ("dialogs", "phrases", "templates", "replay")
    run("mart", "--start=2025-12-01", "--end=2026-01-12", *output_args, inputs=inputs)
    expected = f"SELECT * EXCLUDE (window_start) FROM ({marts_sql.QUOTE_MART_BACKFILL})"
    assert_matches_sql(spark.table(f"{database}.quotes"), duck, expected)


def test_screen_uses_model_saved_by_train_screen(spark, run, duck, tmp_path):
    model_arg = f"--model-dir={tmp_path}/screen"
    inputs = ("dialogs", "phrases")
    run("train-screen", model_arg, "--end=2026-01-05", inputs=(*inputs, "labels"))
    run(
        "screen",
        model_arg,
        "--start=2026-01-05",
        f"--output={tmp_path}/out",
        inputs=inputs,
    )
    scores = spark.read.parquet(f"{tmp_path}/out").filter("score BETWEEN 0 AND 1")
    assert_matches_sql(scores.drop("score"), duck, f"FROM {sql.ids(sql.IN_LAST_WEEK)}")


def test_backfill(spark, run, duck, database, tmp_path):
    output_args = (f"--target={database}.quotes", f"--work-dir={tmp_path}")
    inputs = ("dialogs", "phrases", "templates", "replay")
    run(
        "backfill",
        "--start=2025-12-01",
        "--end=2026-01-12",
        *output_args,
        inputs=inputs,
    )
    mart = spark.table(f"{database}.quotes").select("window_start", *MART_COLUMNS)
    assert_matches_sql(mart, duck, marts_sql.QUOTE_MART_BACKFILL)


def test_transcripts(spark, run, duck, tmp_path):
    run(
        "transcripts",
        RUN_TIME_ARG,
        f"--output={tmp_path}/out",
        inputs=("dialogs", "phrases"),
    )
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert_matches_sql(output_df, duck, transcripts_sql.TRANSCRIPTS_ROLLING_JOB)


@pytest.mark.parametrize(
    ("job", "source", "reading", "stored"),
    [
        ("phrase-ingest", "phrases", (), "clean"),
        ("transcripts", "phrases", ("dialogs",), "transcripts"),
        ("sessions", "phrases", (), "sessions"),
        ("mentions", "phrases", ("aliases",), "counts"),
        ("calls-to-quotes", "phrases", ("dialogs", "aliases"), "quotes"),
        ("replies-to-quotes", "replies", ("aliases",), "quotes"),
        ("unanswered", "replies", (), "matches"),
        ("latest-prices", "quote_history", (), "board"),
        ("model-health", "http_exchanges", (), "hours"),
    ],
)
def test_streaming_job_writes_output(
    spark, run, tables, tmp_path, job, source, reading, stored
):
    options = ["--offline", "--salvage", *MARKET_ARGS]
    if job == "unanswered":
        options += [f"--dialogs={tables}/dialogs.*", f"--segment={SEGMENT}"]
    run("stream", job, f"{tables}/{source}.*", tmp_path, *options, inputs=reading)
    assert not spark.read.parquet(f"{tmp_path}/{stored}/*/rows").isEmpty()


def test_query(spark, run, tables, duck, tmp_path):
    run("query", "price_cube", tables, f"--output={tmp_path}/out")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), duck, prices_sql.PRICE_CUBE
    )


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(all_queries())
