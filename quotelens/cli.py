"""Command-line interface, with one subcommand per schedulable job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotelens import schemas
from quotelens.analytics.model_quality import build_call_labels
from quotelens.inference.builtin_prompt import build_default_template
from quotelens.inference.chat_service import (
    LIVE_POLICY,
    TOKEN_ENV_VAR,
    ChatEndpoint,
    ChatModel,
)
from quotelens.inference.extractor import Extractor
from quotelens.inference.models import Model
from quotelens.inference.reask import RetryingModel
from quotelens.inference.replay import ReplayModel
from quotelens.inference.rule_based import build_offline_extractor
from quotelens.learning.quote_screen import QuoteScreen
from quotelens.operators.dialogs import select_calls
from quotelens.operators.mentions import competitor_dictionary
from quotelens.operators.rules import (
    QuoteRules,
    RecordCheck,
    check_types,
    judge_replies,
)
from quotelens.plans.backfill import backfill
from quotelens.plans.quote_mart import QuoteMartJob
from quotelens.plans.transcripts import (
    EXTRACTION_SQL_SETTING,
    get_extraction_sql,
    write_recent_transcripts,
)
from quotelens.queries.registry import all_queries
from quotelens.settings import LOOKBACK_DAYS, CallSelection, Market
from quotelens.sources.catalog import CallTables, read_table, reread_table
from quotelens.sources.exports import ingest_json_files
from quotelens.sources.sinks import write_parquet
from quotelens.sources.templates import DEFAULT_TEMPLATE, read_template
from quotelens.streaming import monitors, phrases, quotes
from quotelens.streaming.base import StreamJob, read_parquet_stream

log = logging.getLogger(__name__)

_SQL_HELP = f"replaces the extraction; default ${EXTRACTION_SQL_SETTING}"

# Input schema for each streaming job.
_STREAM_INPUTS = {
    "phrase-ingest": schemas.PHRASES,
    "transcripts": schemas.PHRASES,
    "sessions": schemas.PHRASES,
    "mentions": schemas.PHRASES,
    "calls-to-quotes": schemas.PHRASES,
    "replies-to-quotes": schemas.REPLIES,
    "unanswered": schemas.REPLIES,
    "latest-prices": schemas.QUOTE_HISTORY,
    "model-health": schemas.HTTP_EXCHANGES,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quotelens").setLevel(args.log_level)
    if args.command is _list_queries:
        _list_queries()
        return
    builder = SparkSession.builder.appName("quotelens").config(map=dict(args.conf))
    with builder.getOrCreate() as spark:
        args.command(spark, args)


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command line; ``command`` is the handler, called with a session and the args."""
    parser = argparse.ArgumentParser(
        "quotelens", description="Mine calls for competitors' prices."
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["INFO", "WARNING", "ERROR"]
    )
    parser.add_argument(
        "--conf", action="append", default=[], type=_parse_setting, metavar="KEY=VALUE"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    mart_parser = subparsers.add_parser(
        "mart", help="mine the recent calls into the quote mart"
    )
    mart_parser.set_defaults(command=_run_mart)
    _add_mart_options(mart_parser)
    _add_lookback_options(mart_parser)
    _add_period_options(mart_parser)
    mode_group = mart_parser.add_mutually_exclusive_group()
    mode_group.add_argument("--sql", help=_SQL_HELP)
    mode_group.add_argument(
        "--into-existing",
        action="store_true",
        help="update a plain table of the mart's columns",
    )

    backfill_parser = subparsers.add_parser(
        "backfill", help="fill the quote mart for past weeks"
    )
    backfill_parser.set_defaults(command=_run_backfill)
    _add_mart_options(backfill_parser)
    backfill_parser.add_argument(
        "--start", required=True, type=date.fromisoformat, help="first day"
    )
    backfill_parser.add_argument(
        "--end", required=True, type=date.fromisoformat, help="day after the last"
    )
    backfill_parser.add_argument("--window-days", type=int, default=LOOKBACK_DAYS)
    backfill_parser.add_argument(
        "--repeat", action="store_true", help="publish finished windows again"
    )

    transcripts_parser = subparsers.add_parser(
        "transcripts", help="store the recent calls' transcripts"
    )
    transcripts_parser.set_defaults(command=_run_transcripts)
    _add_source_options(transcripts_parser)
    _add_lookback_options(transcripts_parser)
    transcripts_parser.add_argument("--output", required=True, help="new folder")
    transcripts_parser.add_argument("--sql", help=_SQL_HELP)

    train_parser = subparsers.add_parser(
        "train-screen", help="learn which calls are worth a model call"
    )
    train_parser.set_defaults(command=_run_train_screen)
    _add_screen_options(train_parser)
    train_parser.add_argument(
        "--labels", required=True, help="catalog table of verdicts on calls"
    )

    screen_parser = subparsers.add_parser(
        "screen", help="score calls with a stored screen"
    )
    screen_parser.set_defaults(command=_run_screen)
    _add_screen_options(screen_parser)
    screen_parser.add_argument("--output", required=True, help="new folder")

    ingest_parser = subparsers.add_parser(
        "ingest", help="load nested JSON-lines exports of phrases"
    )
    ingest_parser.set_defaults(command=_run_ingest)
    ingest_parser.add_argument("input", help="root folder of the exports")
    ingest_parser.add_argument("output", help="new folder")

    stream_parser = subparsers.add_parser("stream", help="run a streaming job")
    stream_parser.set_defaults(command=_run_stream)
    _add_stream_options(stream_parser)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query on a folder of tables"
    )
    query_parser.set_defaults(command=_run_query)
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="new folder; without it, the first rows are shown"
    )

    list_parser = subparsers.add_parser("list", help="list the ready-made queries")
    list_parser.set_defaults(command=_list_queries)
    return parser.parse_args(argv)


def _add_source_options(
    parser: argparse.ArgumentParser, needs_segment: bool = True
) -> None:
    parser.add_argument("--dialogs", required=True, help="catalog table of the calls")
    parser.add_argument(
        "--phrases", required=True, help="catalog table of what was said"
    )
    parser.add_argument("--segment", required=needs_segment, help="the segment to read")


def _add_lookback_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--run-time", type=datetime.fromisoformat, default=datetime.now()
    )
    parser.add_argument(
        "--days", type=int, default=LOOKBACK_DAYS, help="how far to look back"
    )


def _add_period_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--start", type=datetime.fromisoformat, help="read calls from this time"
    )
    parser.add_argument(
        "--end", type=datetime.fromisoformat, help="read calls before this time"
    )


def _add_screen_options(parser: argparse.ArgumentParser) -> None:
    _add_source_options(parser, needs_segment=False)
    _add_period_options(parser)
    parser.add_argument("--model-dir", required=True, help="the screen's folder")


def _add_mart_options(parser: argparse.ArgumentParser) -> None:
    _add_source_options(parser)
    parser.add_argument("--target", required=True, help="catalog table to publish to")
    parser.add_argument(
        "--work-dir", required=True, help="the run's folder; reuse it to resume"
    )
    parser.add_argument(
        "--waves", type=int, help="steps to store answers in; default: by size"
    )
    parser.add_argument(
        "--max-failed-share", type=float, help="publish nothing if more fail"
    )
    _add_model_options(parser)


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("job", choices=_STREAM_INPUTS)
    parser.add_argument("input", help="folder in which Parquet files arrive")
    parser.add_argument(
        "folder", help="the job's checkpoint and tables; reuse it to resume"
    )
    parser.add_argument(
        "--every", help="interval such as '5 minutes'; default: catch up and stop"
    )
    parser.add_argument("--files-per-batch", type=int)
    parser.add_argument(
        "--dialogs", help="catalog table; for 'unanswered', an arrival folder"
    )
    parser.add_argument("--segment", help="the segment to read")
    _add_model_options(parser)


def _add_model_options(parser: argparse.ArgumentParser) -> None:
    model_group = parser.add_argument_group("model")
    model_group.add_argument(
        "--templates", help="catalog table of prompts; default: the built-in one"
    )
    model_group.add_argument("--template-name", default=DEFAULT_TEMPLATE)
    model_group.add_argument(
        "--part-chars", type=int, help="cut longer calls; default: never cut"
    )
    model_group.add_argument(
        "--salvage", action="store_true", help="keep whole records of broken JSON"
    )
    backend_group = model_group.add_mutually_exclusive_group()
    backend_group.add_argument(
        "--chat-url", help="base URL of a chat-completion service"
    )
    backend_group.add_argument(
        "--replay", metavar="TABLE", help="play back this log of replies"
    )
    backend_group.add_argument(
        "--offline", action="store_true", help="use the rule-based stand-in"
    )

    chat_group = parser.add_argument_group("chat service")
    chat_group.add_argument("--model-name")
    chat_group.add_argument(
        "--token-variable", default=TOKEN_ENV_VAR, help="'' sends no token"
    )
    chat_group.add_argument(
        "--timeout", type=float, default=ChatEndpoint.timeout_seconds
    )
    for option in ("--ca-file", "--cert-file", "--key-file"):
        chat_group.add_argument(option, help="path on the executors")
    chat_group.add_argument("--tasks", type=int, default=LIVE_POLICY.tasks)
    chat_group.add_argument(
        "--calls-per-task", type=int, default=LIVE_POLICY.calls_per_task
    )
    chat_group.add_argument("--batch-size", type=int, default=LIVE_POLICY.batch_size)
    chat_group.add_argument("--max-retries", type=int, default=LIVE_POLICY.max_retries)
    chat_group.add_argument(
        "--reasks", type=int, default=0, help="further tries at a useless answer"
    )

    rules_group = parser.add_argument_group("rules")
    rules_group.add_argument(
        "--aliases", help="catalog table of names; turns the rules on"
    )
    rules_group.add_argument("--own-bank")
    rules_group.add_argument("--home-country")


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _run_mart(spark: SparkSession, args: argparse.Namespace) -> None:
    lookback = CallSelection.calendar_lookback(args.segment, args.run_time, args.days)
    selection = replace(lookback, start=args.start or lookback.start, end=args.end)
    job = _build_mart_job(spark, args)
    if args.into_existing:
        run = job.update(spark, selection)
    elif statement := args.sql or get_extraction_sql():
        run = job.mine_statement(spark, selection, args.run_time.date(), statement)
    else:
        run = job.mine(spark, selection, args.run_time.date())
    log.info(
        "%d records published, %d quarantined", run.n_published, run.rejects.count()
    )


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.end > date.today():
        raise SystemExit("quotelens: the last window is not over yet")
    job = _build_mart_job(spark, args)
    backfill(
        spark,
        job,
        args.segment,
        args.start,
        args.end,
        args.window_days,
        repeat=args.repeat,
    )


def _run_transcripts(spark: SparkSession, args: argparse.Namespace) -> None:
    sources = CallTables(args.dialogs, args.phrases)
    write_recent_transcripts(
        spark, sources, args.segment, args.run_time, args.output, args.days, args.sql
    )


def _run_train_screen(spark: SparkSession, args: argparse.Namespace) -> None:
    calls_df, phrases_df = _load_screening_inputs(spark, args)
    labels_df = build_call_labels(read_table(spark, args.labels)).join(
        calls_df, "dialog_id", "left_semi"
    )
    QuoteScreen.train(labels_df, phrases_df).save(args.model_dir)


def _run_screen(spark: SparkSession, args: argparse.Namespace) -> None:
    write_parquet(
        QuoteScreen.load(args.model_dir).score(*_load_screening_inputs(spark, args)),
        args.output,
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    result = ingest_json_files(
        spark, args.input, args.output, schemas.PHRASES, schemas.DELIVERY_KEY
    )
    log.info(
        "%d lines loaded, %d quarantined",
        result.loaded.count(),
        result.quarantined.count(),
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    stream_df = read_parquet_stream(
        spark, args.input, _STREAM_INPUTS[args.job], args.files_per_batch
    )
    if args.job == "unanswered":
        selection = _build_call_selection(args)
        calls_df = select_calls(
            read_parquet_stream(spark, args.dialogs, schemas.DIALOGS), selection
        )
        stream_df = monitors.union_calls_and_answers(calls_df, stream_df)
    job = _build_stream_job(spark, args)
    if args.every:
        job.start(stream_df, args.every).awaitTermination()
    else:
        job.catch_up(stream_df)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        write_parquet(result_df, args.output)
    else:
        result_df.show(truncate=60)


def _list_queries() -> None:
    for name, query in all_queries().items():
        print(f"{name:32}{query.__doc__.splitlines()[0]}")


def _build_mart_job(spark: SparkSession, args: argparse.Namespace) -> QuoteMartJob:
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        log.warning(
            "the catalog is in memory, so no later run will find %s", args.target
        )
    sources = CallTables(args.dialogs, args.phrases)
    extractor = _build_extractor(spark, args)
    return QuoteMartJob(
        sources,
        args.target,
        args.work_dir,
        extractor,
        args.waves,
        args.max_failed_share,
    )


def _load_screening_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    dialogs_df, phrases_df = CallTables(args.dialogs, args.phrases).read(spark)
    return (
        select_calls(dialogs_df, CallSelection(args.segment, args.start, args.end)),
        phrases_df,
    )


def _build_stream_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    load_dialogs = partial(reread_table, spark, args.dialogs)
    match args.job:
        case "phrase-ingest":
            return phrases.PhraseIngest(spark, args.folder)
        case "transcripts":
            return phrases.LiveTranscripts(
                spark, args.folder, load_dialogs, _build_call_selection(args)
            )
        case "sessions":
            return phrases.CallSessions(spark, args.folder)
        case "mentions":
            competitors = competitor_dictionary(
                _load_aliases(spark, args), _build_market(args)
            )
            return phrases.SlidingWindowMentions(spark, args.folder, competitors)
        case "calls-to-quotes":
            extractor = _build_extractor(spark, args)
            return quotes.CallsToQuotes(
                spark, args.folder, load_dialogs, _build_call_selection(args), extractor
            )
        case "replies-to-quotes":
            validate_replies = partial(
                judge_replies,
                check=_build_record_check(spark, args),
                salvage=args.salvage,
            )
            return quotes.RepliesToQuotes(spark, args.folder, validate_replies)
        case "unanswered":
            return monitors.UnansweredCalls(spark, args.folder)
        case "latest-prices":
            return quotes.LatestPrices(spark, args.folder)
        case "model-health":
            return monitors.ModelHealth(spark, args.folder)
    raise ValueError(f"unknown streaming job {args.job!r}")


def _build_extractor(spark: SparkSession, args: argparse.Namespace) -> Extractor:
    if args.templates:
        template = read_template(read_table(spark, args.templates), args.template_name)
    else:
        template = build_default_template(_build_market(args))
    if args.offline:
        extractor = build_offline_extractor(
            template, _load_aliases(spark, args), _build_market(args)
        )
    else:
        extractor = Extractor(
            template, _build_model(spark, args), _build_record_check(spark, args)
        )
    return replace(extractor, part_chars=args.part_chars, salvage=args.salvage)


def _build_model(spark: SparkSession, args: argparse.Namespace) -> Model:
    if args.replay:
        return ReplayModel.latest(read_table(spark, args.replay))
    endpoint = ChatEndpoint(
        _require_option(args, "chat_url"),
        args.token_variable or None,
        args.timeout,
        args.ca_file,
        args.cert_file,
        args.key_file,
    )
    policy = replace(
        LIVE_POLICY,
        max_retries=args.max_retries,
        batch_size=args.batch_size,
        tasks=args.tasks,
        calls_per_task=args.calls_per_task,
    )
    model = ChatModel(endpoint, _require_option(args, "model_name"), policy)
    return RetryingModel(model, args.reasks) if args.reasks else model


def _build_record_check(spark: SparkSession, args: argparse.Namespace) -> RecordCheck:
    return (
        QuoteRules(_build_market(args), _load_aliases(spark, args))
        if args.aliases
        else check_types
    )


def _load_aliases(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_table(spark, _require_option(args, "aliases"))


def _build_market(args: argparse.Namespace) -> Market:
    return Market(
        _require_option(args, "own_bank"), _require_option(args, "home_country")
    )


def _build_call_selection(args: argparse.Namespace) -> CallSelection:
    _require_option(args, "dialogs")
    return CallSelection(_require_option(args, "segment"))


def _require_option(args: argparse.Namespace, option: str) -> str:
    """Return the value of a conditionally required option, or exit if it is missing."""
    value = getattr(args, option)
    if not value:
        raise SystemExit(f"quotelens: this needs --{option.replace('_', '-')}")
    return value
