"""Tests that sketch-based reports stay within their stated error bounds."""

import re
from collections import Counter
from datetime import date

from pyspark.sql import functions as F

from quotelens.analytics.snapshots import estimate_competitor_reach
from quotelens.operators.frequent import frequent_values
from quotelens.queries import fragments_sql as sql
from quotelens.queries.prices import (
    approx_commission_quantiles,
    approx_competitor_reach,
)
from quotelens.queries.transcripts import (
    approx_frequent_phrases,
    approx_transcript_sizes,
)
from tests.support import assert_matches_sql, get_executed_plan, rows_of


def assert_quantile_ranks(values, estimates, probabilities):
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in values
        assert sum(value < estimate for value in values) <= (probability + 0.01) * len(
            values
        )
        assert sum(value <= estimate for value in values) >= (probability - 0.01) * len(
            values
        )


def assert_frequent_items(result, counts, support, error):
    n_total = counts.total()
    estimates = {
        value: count for value, count, total in result.collect() if total == n_total
    }
    assert {
        value for value, count in counts.items() if count >= support * n_total
    } <= set(estimates)
    for value, estimate in estimates.items():
        assert counts[value] >= (support - error) * n_total
        assert 0 <= estimate - counts[value] <= error * n_total


def test_commission_quantiles(spark, tables, duck):
    query = f"SELECT transfer_country, list(transfer_commission) FROM {sql.QUOTES} GROUP BY 1"
    commissions_by_country = dict(duck.sql(query).fetchall())
    for country, n_quotes, *estimates in approx_commission_quantiles(
        spark, tables
    ).collect():
        values = commissions_by_country.pop(country)
        assert n_quotes == len(values)
        assert_quantile_ranks(values, estimates, (0.1, 0.5, 0.9))
    assert not commissions_by_country


def test_transcript_sizes(spark, tables, duck):
    query = f"""
        SELECT split_entityid, list(length(full_dialog_text))
        FROM {sql.transcripts("split_entityid IS NOT NULL")} JOIN dialogs ON object_id = dialog_id
        GROUP BY 1
    """
    sizes_by_segment = dict(duck.sql(query).fetchall())
    for segment, count, total, max_size, *estimates in approx_transcript_sizes(
        spark, tables
    ).collect():
        sizes = sizes_by_segment.pop(segment)
        assert (count, total, max_size) == (len(sizes), sum(sizes), max(sizes))
        assert_quantile_ranks(sizes, estimates, (0.5, 0.9, 0.95))
    assert not sizes_by_segment


def test_frequent_phrases(spark, tables, duck):
    texts = duck.sql(f"SELECT {sql.normalize_text('text')} FROM phrases").fetchall()
    counts = Counter(text for (text,) in texts if text)
    result = approx_frequent_phrases(spark, tables)
    assert_frequent_items(result, counts, 0.002, 0.0005)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result))


def test_frequent_values_across_batches_and_partitions(spark):
    value_expr = "string(CASE WHEN id % 3 = 0 THEN int(sqrt(id) / 20) WHEN id % 3 = 1 THEN -id END)"
    df = spark.range(0, 90_000, numPartitions=3).selectExpr(f"{value_expr} AS value")
    counts = Counter(df.dropna().toArrow()["value"].to_pylist())
    assert_frequent_items(
        frequent_values(df, F.col("value"), 0.02, 0.005), counts, 0.02, 0.005
    )
    assert frequent_values(df.limit(0), F.col("value"), 0.02, 0.005).isEmpty()


def test_reach_is_exact_at_low_cardinality(spark, tables, duck):
    query = """
        SELECT competitor_bank, run_date, count(*) AS n_rows,
               count(DISTINCT dialog_id) AS dialogs_in_run,
               (SELECT count(DISTINCT dialog_id) FROM quote_history e
                WHERE e.competitor_bank = h.competitor_bank AND e.run_date <= h.run_date)
                   AS dialogs_to_date
        FROM quote_history h GROUP BY 1, 2
    """
    assert_matches_sql(approx_competitor_reach(spark, tables), duck, query)


def test_high_cardinality_reach_is_within_tolerance_and_ignores_duplicates(spark):
    runs = [
        spark.range(start, start + 100_000).select(
            F.col("id").alias("dialog_id"),
            F.lit("bank").alias("competitor_bank"),
            F.lit(date(2026, 1, day)).alias("run_date"),
        )
        for day, start in ((1, 0), (2, 50_000))
    ]
    history = runs[0].union(runs[1])
    columns = ("run_date", "dialogs_in_run", "dialogs_to_date")
    estimates = rows_of(estimate_competitor_reach(history), *columns)
    for (_, in_run, to_date), exact in zip(estimates, (100_000, 150_000), strict=True):
        assert abs(in_run / 100_000 - 1) < 0.05 and abs(to_date / exact - 1) < 0.05
    assert (
        rows_of(
            estimate_competitor_reach(history.union(runs[1]).repartition(3)), *columns
        )
        == estimates
    )
