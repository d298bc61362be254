"""DataFrame assertion helpers and pure-Python reference implementations of the rules."""

import json
import math
from pathlib import Path

import duckdb

NO_DATA = "Данные не найдены"


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each Parquet file in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def rows_of(df, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def assert_rows(df, expected):
    """Assert that ``df`` has exactly the expected rows, in any order, within float tolerance."""
    actual = rows_of(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df, connection, query):
    relation = connection.sql(query)
    expected = relation.fetchall()
    assert expected, "the statement gives no rows, so it would check nothing"
    assert df.columns == list(relation.columns)
    assert_rows(df, expected)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(spark, log_dir, action):
    """Count shuffle records written by ``action``, using an event log in the empty ``log_dir``."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )


def wrap_in_code_fence(text):
    return f"```json\n{text}\n```"


def make_quote_json(
    bank="Alder Bank", country="Freedonia", commission=1.5, **extra_fields
):
    """Build a synthetic quote record in the model's JSON output format."""
    fields = {"transfer_country": country, "transfer_commission": commission}
    return json.dumps(
        {**fields, "competitor_bank": bank, **extra_fields}, ensure_ascii=False
    )


def parse_strict_json(text):
    """Parse standard JSON, returning ``None`` for invalid input, including NaN and Infinity."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None


def mentions(text, alias):
    text, alias = f" {text.lower()} ", alias.strip(" ").lower()
    return bool(alias) and any(
        text.startswith(alias, start)
        and not text[start - 1].isalnum()
        and not text[start + len(alias)].isalnum()
        for start in range(1, len(text) - len(alias))
    )


def _sort_key(row):
    def key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.9e}"))
        return (0, 0) if value is None else (1, value)

    return [key(value) for value in row]


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
