"""Tests that each corpus pipeline stage applies its transform and preserves clean documents."""

from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from quotelens.queries.context import table
from quotelens.sources.scratch import stage
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CLEAN, COPY, NEAR_COPY, TOXIC, LEAKY = range(10**6, 10**6 + 5)

# Synthetic test data, including the insults and the password.
TEST_DOCUMENTS = {
    CLEAN: generate_text(1, 3000),
    COPY: generate_text(1, 3000),
    NEAR_COPY: generate_text(1, 3000) + " more",
    TOXIC: generate_text(2, 60) + " you stup1d worthless idiot",
    LEAKY: generate_text(3, 60) + " password=made.up.for.a.test",
}


@pytest.fixture(scope="module")
def results(spark, frame, medium_tables, tmp_path_factory):
    """Run the pipeline once on sample and synthetic documents and return each stage's rows."""
    texts = [*TEST_DOCUMENTS.items(), *enumerate(EDGE_CASE_TEXTS, 2 * 10**6)]
    texts += [(None, "no id"), (CLEAN, TEST_DOCUMENTS[CLEAN])]
    synthetic_df = frame(DOCUMENTS_SCHEMA, [(*row, None, None, None) for row in texts])
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = table(spark, medium_tables, "documents").union(synthetic_df)
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, medium_tables, "labels").write.parquet(f"{corpus_dir}/labels.parquet")

    stage_outputs = {}

    def capture_stage(df, name):
        return stage_outputs.setdefault(name, stage(df, name))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "stage", capture_stage)
        assert corpus_pipeline.run(spark, str(corpus_dir)) is stage_outputs["byte_bpe"]
    return {name: df.collect() for name, df in stage_outputs.items()}


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_intermediate_stages_preserve_document_columns(results, sample):
    assert list(results) == [name for name, _ in corpus_pipeline.STAGES]
    for rows in list(results.values())[:-1]:
        assert list(rows[0].asDict()) == list(sample("documents")[0])


def test_drops_toxic_documents_and_retains_clean_ones(results, sample):
    retained_ids = ids(results["toxicity"])
    assert [doc_id for doc_id in TEST_DOCUMENTS if doc_id not in retained_ids] == [
        TOXIC
    ]
    clean_retained = [
        label["doc_id"] in retained_ids
        for label in sample("labels")
        if not label["toxic"]
    ]
    assert sum(clean_retained) >= 0.98 * len(clean_retained)


def test_keeps_one_document_per_duplicate_group(results):
    rows = results["simhash_near_dedup"]
    assert [ids(rows)[doc_id] for doc_id in (CLEAN, COPY, NEAR_COPY, None)] == [
        1,
        0,
        0,
        1,
    ]
    assert len({row.text for row in rows}) == len(rows) > 0.8 * len(results["toxicity"])


def test_redacts_secrets_and_preserves_other_texts(results):
    before = {row.doc_id: row.text for row in results["simhash_near_dedup"]}
    after = {row.doc_id: row for row in results["secret_scan"]}
    assert after.keys() == before.keys()
    assert after[LEAKY].text == generate_text(3, 60) + " [REDACTED]"
    assert after[LEAKY].n_chars == len(after[LEAKY].text)
    assert all(
        row.text == before[doc_id] or "[REDACTED]" in row.text
        for doc_id, row in after.items()
    )


def test_source_mixing_resamples_documents_and_preserves_word_count(results):
    before = results["secret_scan"]
    after = results["source_mixing"]
    assert set(after) < set(before) and set(ids(after).values()) == {1, 2, 3}
    word_counts = [
        sum(len((row.text or "").split()) for row in rows) for rows in (before, after)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], rel=0.03)


def test_tokenizes_every_row_after_source_mixing(results, tiktoken_ids):
    texts = {row.doc_id: row.text or "" for row in results["source_mixing"]}
    assert ids(results["byte_bpe"]) == ids(results["source_mixing"])
    for row in results["byte_bpe"]:
        assert row.token_ids == tiktoken_ids(texts[row.doc_id])
        assert row.decoded_sha256 == sha256(texts[row.doc_id].encode()).hexdigest()


@pytest.mark.parametrize(
    "apply", [transform for _, transform in corpus_pipeline.STAGES]
)
def test_stage_handles_empty_tables_with_column_name_collisions(
    spark, frame, tmp_path, apply
):
    docs_df = frame(
        f"{DOCUMENTS_SCHEMA}, toxic int, row int, size int, key int, encoding int", []
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    frame("doc_id bigint, toxic int", []).write.parquet(f"{tmp_path}/labels.parquet")
    result_df = apply(spark, docs_df, str(tmp_path))
    assert result_df.collect() == []
    assert result_df.columns == docs_df.columns or apply is corpus_pipeline.tokenize


def test_stages_preserve_extra_columns_of_any_name_and_type(spark, frame, tmp_path):
    extra_cols = {
        "meta.url": "u",
        "back`tick": "t",
        "group": "g",
        "_key_copy": "k",
        "id_hash": "h",
    }
    schema = ", ".join(
        [DOCUMENTS_SCHEMA, "tags map<string,int>", *(f"c{i} string" for i in range(5))]
    )
    rows = [
        (i, generate_text(i, 50), None, "web", 0, [("a", i)], *extra_cols.values())
        for i in (1, 2, 2)
    ]
    docs_df = frame(schema, rows)
    docs_df = docs_df.toDF(*docs_df.columns[: -len(extra_cols)], *extra_cols)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    frame("doc_id bigint, toxic int", [(1, 0)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, str(tmp_path)), name)
    output_rows = docs_df.orderBy("doc_id").collect()
    assert [(row.doc_id, row.tags) for row in output_rows] == [
        (1, {"a": 1}),
        (2, {"a": 2}),
    ]
    assert all(
        row[name] == value for row in output_rows for name, value in extra_cols.items()
    )
    assert ids(
        corpus_pipeline.tokenize(spark, docs_df, str(tmp_path)).collect()
    ) == ids(output_rows)


def test_rerun_reuses_checkpoints(spark, frame, tmp_path, tiktoken_ids):
    docs_df = frame(
        DOCUMENTS_SCHEMA,
        [(i, generate_text(i % 2, 50), None, "web", 0) for i in range(3)],
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    frame("doc_id bigint, toxic int", []).write.parquet(f"{tmp_path}/labels.parquet")
    for is_reused in (False, True):
        results = corpus_pipeline.run_with_checkpoints(
            spark, str(tmp_path), f"{tmp_path}/run"
        )
        assert [result.is_reused for result in results] == [is_reused] * 5
        tokens = {row.doc_id: row.token_ids for row in results[-1].rows.collect()}
        assert tokens == {i: tiktoken_ids(generate_text(i, 50)) for i in range(2)}
