"""Tests that source mixing meets per-source targets with whole, quality-weighted documents."""

import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from quotelens.llm import queries
from quotelens.llm.mixing import (
    assign_cyclic_weights,
    expand_mix_plan,
    plan_mix,
    prose_ratio,
    word_count,
)
from tests.llm.texts import LONG_TEXT, EDGE_CASE_TEXTS
from tests.support import assert_rows, get_executed_plan, rows_of

SIZED_DOCUMENTS_SCHEMA = "doc_id bigint, source string, size bigint, quality double"
WEIGHTS_SCHEMA = "source string, weight double"


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_reference_targets(sizes, weights):
    targets, remaining_budget = {}, sum(sizes.values())
    while uncapped := [source for source in sizes if source not in targets]:
        scale = remaining_budget / sum(weights[source] for source in uncapped)
        over_cap = [
            source for source in uncapped if scale * weights[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= {source: 3 * sizes[source] for source in over_cap}
        remaining_budget -= sum(3 * sizes[source] for source in over_cap)
    return targets


def assert_meets_targets(rows, weights):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    for source, target in compute_reference_targets(sizes, weights).items():
        group = by_source[source]
        assert {row.source_size for row in group} == {sizes[source]}
        assert group[0].target == pytest.approx(target)
        sampled_size = sum(row.size * row.copies for row in group)
        assert abs(sampled_size - target) <= max(row.size for row in group) / 2
        epochs = int(target // sizes[source]) if sizes[source] else 0
        assert {row.copies for row in group} <= {epochs, min(epochs + 1, 3)}


def build_mixing_plan(docs, weights, **kwargs):
    plan = plan_mix(docs, weights, F.col("size"), F.col("quality"), **kwargs)
    return plan.select("document.doc_id", "document.source", *plan.columns[1:])


def test_redistributes_excess_budget_until_no_target_exceeds_cap(frame):
    n_docs = {"tiny": 1, "small": 62, "middle": 150, "hot": 700, None: 87}
    weights = {"tiny": 3, "small": 2, "middle": 3, "hot": 1, None: 1, "blank": 2}
    sources = [source for source, n in n_docs.items() for _ in range(n)]
    rows = [(i, source, 5 + i % 11, 1.0) for i, source in enumerate(sources)]
    docs = frame(SIZED_DOCUMENTS_SCHEMA, [*rows, (-1, "blank", 0, 1.0)])
    weights_df = frame(WEIGHTS_SCHEMA, weights.items())
    plan = build_mixing_plan(docs, weights_df)
    assert_meets_targets(plan.collect(), weights)
    assert rows_of(plan.filter("source = 'small'").select("copies").distinct()) == [
        (3,)
    ]
    assert rows_of(build_mixing_plan(docs.repartition(5), weights_df)) == rows_of(plan)


def test_samples_documents_in_proportion_to_quality(frame):
    qualities = [4.0, 1.0, 0.0, None, float("nan")]
    docs = frame(
        SIZED_DOCUMENTS_SCHEMA, [(i, "web", 1, qualities[i % 5]) for i in range(30_000)]
    )
    plan = build_mixing_plan(
        docs, frame(WEIGHTS_SCHEMA, [("web", 1)]), budget_share=0.03
    )
    sample_counts = Counter(
        row.doc_id % 5 for row in plan.filter("copies = 1").collect()
    )
    assert sample_counts.total() == 900 and set(sample_counts) == {0, 1}
    assert 3.2 < sample_counts[0] / sample_counts[1] < 4.6


def test_handles_edge_cases_duplicates_and_column_collisions(frame):
    rows = [(i, None, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, None, "no id"), (50, None, "said twice"), (50, None, "said twice")]
    schema = "doc_id bigint, source string, text string, size int, key int, document int, col int"
    docs = frame(
        schema, [(*row, 1, 2, 3, None) for row in [*rows, (99, "unlisted", LONG_TEXT)]]
    )
    text = F.col("text")
    plan = plan_mix(
        docs, frame(WEIGHTS_SCHEMA, [(None, 1)]), word_count(text), prose_ratio(text)
    )
    assert_rows(
        plan.select("size"), [(count_words(row.text),) for row in docs.collect()]
    )
    mixed_df = expand_mix_plan(plan)
    assert mixed_df.columns == docs.columns
    assert_rows(mixed_df, [(*row, 1, 2, 3, None) for row in rows] * 3)


def test_handles_empty_input(frame):
    docs = frame(SIZED_DOCUMENTS_SCHEMA, [])
    assert build_mixing_plan(docs, assign_cyclic_weights(docs, [1, 2])).collect() == []


def test_weights_cycle_by_code_point_with_null_last(frame):
    sources = ["", "B", "a", "\uffff", "🙂", None]
    docs = frame("source string", [(source,) for source in sources[::-1] * 2])
    assert_rows(
        assign_cyclic_weights(docs, [1, 2, 3, 4]), zip(sources, cycle([1, 2, 3, 4]))
    )


def test_query_meets_all_targets_without_python_udfs(spark, medium_tables, sample):
    result = queries.source_mix(spark, medium_tables)
    rows, docs = result.collect(), sample("documents")
    sizes = [(doc["doc_id"], count_words(doc["text"])) for doc in docs]
    assert sorted(row[:2] for row in rows) == sorted(sizes)
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_meets_targets(
        rows, dict(zip(sorted({d["source"] for d in docs}), cycle([1, 2, 3])))
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result))
