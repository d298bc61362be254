"""Data skew tests: operators must stay exact and parallel when one key has a third of the rows."""

import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotelens.analytics.prices import compare_banks_pairwise
from quotelens.operators.joins import join_skewed, filter_by_keys
from quotelens.operators.ordering import (
    with_previous,
    with_row_number,
    with_running_total,
)
from quotelens.operators.picks import top_per_key
from quotelens.operators.quantiles import describe
from tests.support import assert_rows, get_executed_plan, rows_of

HOT_KEY_ROW_COUNT = 40


@pytest.fixture(scope="module")
def events(frame):
    rng = random.Random(2)
    keys = [
        rng.choice([0, 0, None, rng.randrange(60), rng.randrange(60)])
        for _ in range(900)
    ]
    rows = [
        (
            key,
            rng.choice([None, rng.randrange(30)]),
            serial,
            rng.choice([serial] + [None] * 60),
        )
        for serial, key in enumerate(keys)
    ]
    return frame("key int, time int, serial int, mark int", rows).repartition(
        4, "serial"
    )


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark session options, and unset them after the test."""
    changed_keys = []

    def set_options(options):
        for key, value in options.items():
            changed_keys.append(key)
            spark.conf.set(key, value)

    yield set_options
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.mark.parametrize("keys", [["key"], []])
def test_skew_aware_windows_match_native_windows(events, keys):
    order_by = ["time", "serial"]
    window = Window.partitionBy(*keys).orderBy(*order_by)
    serial, mark = F.col("serial"), F.col("mark")

    totals = with_running_total(
        events, keys, order_by, serial, "so_far", "all", HOT_KEY_ROW_COUNT
    )
    expected_cols = [
        F.sum(serial).over(window),
        F.sum(serial).over(Window.partitionBy(*keys)),
    ]
    assert_rows(totals, events.select("*", *expected_cols).collect())

    lagged = with_previous(
        events, keys, order_by, {"a": serial, "b": mark}, HOT_KEY_ROW_COUNT
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_cols = [
        F.lag(serial).over(window),
        F.last(mark, True).over(preceding_window),
    ]
    assert_rows(lagged, events.select("*", *expected_cols).collect())


def test_duplicate_rows_get_consecutive_row_numbers_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    duplicates = spark.range(0, 1200, numPartitions=24).selectExpr(
        "1 AS key", "'a' AS t"
    )
    numbered = with_row_number(duplicates, ["key"], ["t"], "n", HOT_KEY_ROW_COUNT)
    assert rows_of(numbered, "n") == [(n,) for n in range(1, 1201)]
    assert (
        max(n for _, n in numbered.groupBy(F.spark_partition_id()).count().collect())
        <= 400
    )


def test_percentiles_are_exact(frame):
    rng = random.Random(3)
    rows = [
        (rng.choice([0, rng.randrange(40)]), rng.randrange(200) / 8) for _ in range(800)
    ]
    groups = defaultdict(list)
    for key, value in sorted(rows):
        groups[key].append(value)
    expected = [
        (key, len(v), v[0], sum(v) / len(v), v[-1])
        + tuple(v[math.ceil(len(v) * percent / 100) - 1] for percent in (50, 95))
        for key, v in groups.items()
    ]
    df = frame("key int, value double", [*rows, (0, None), (99, None)])
    assert_rows(describe(df, ["key"], "value", (50, 95), HOT_KEY_ROW_COUNT), expected)


def test_aqe_skew_join_applies_between_aggregations(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha2(string(id), 512) AS payload"
    )
    joined = join_skewed(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(
        joined.groupBy("key").agg(F.max("payload"), F.max("count"))
    )


@pytest.mark.parametrize(
    ("limit", "strategy"), [(1000, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_filter_keys_are_broadcast_only_within_limit(
    frame, events, configure, limit, strategy
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    filter_keys = frame("key bigint", [(0,), (0,), (7,), (None,), (2**40,)])
    filtered = filter_by_keys(events, filter_keys, ["key"], limit)
    assert strategy in get_executed_plan(filtered)
    assert_rows(filtered, events.filter("key IN (0, 7)").collect())


def test_top_per_key_applies_partial_limit_before_shuffle(events):
    assert "Partial" in get_executed_plan(
        top_per_key(events, ["key"], ["serial"], 3, "rank")
    )


def test_tiled_comparison_counts_each_bank_pair_once(frame):
    prices = {f"bank {index:02d}": float(index % 3) for index in range(30)}
    quotes = frame(
        "dialog_id bigint, transfer_country string, competitor_bank string, "
        "transfer_commission double",
        [
            (1, "X", bank, price + markup)
            for bank, price in prices.items()
            for markup in (0, 0, 5)
        ],
    )
    expected = [
        (
            a,
            b,
            1,
            1,
            int(price_a < price_b),
            int(price_a > price_b),
            int(price_a == price_b),
        )
        for a, price_a in prices.items()
        for b, price_b in prices.items()
        if a < b
    ]
    assert_rows(compare_banks_pairwise(quotes, tile_banks=4), expected)


def test_bank_pairs_of_single_dialog_are_partitioned_by_tile(spark):
    quotes = spark.range(0, 200, numPartitions=1).selectExpr(
        "1 AS dialog_id",
        "'X' AS transfer_country",
        "string(id) AS competitor_bank",
        "1D AS transfer_commission",
    )
    plan = get_executed_plan(compare_banks_pairwise(quotes))
    n_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    pattern = rf"hashpartitioning\(.*row#\w+, column#\w+, {n_partitions}\), REPARTITION_BY_NUM"
    assert len(re.findall(pattern, plan)) == 2
