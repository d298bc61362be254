"""Tests that token shards round-trip the ``tokenizers`` library's IDs in document order."""

import io
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from quotelens.llm import queries
from quotelens.llm.plane_files import DOCUMENT_DTYPE, ShardReader, ShardWriter
from quotelens.llm.token_shards import read_token_shards, write_token_shards
from quotelens.llm.vocabulary import TOKENIZER_FILE, tokenizer_path
from tests.llm.texts import LONG_TEXT, EDGE_CASE_TEXTS
from tests.support import assert_rows


def build_expected_rows(docs, end_id, tokenizer_file=TOKENIZER_FILE):
    """Return ``(doc_id, start, n_tokens, packed_ids)`` rows for sorted ``(doc_id, text)`` pairs."""
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in docs], add_special_tokens=False
    )
    id_arrays = [np.array([*encoding.ids, end_id], "<u4") for encoding in encodings]
    offsets = accumulate(map(len, id_arrays), initial=0)
    return [
        (doc[0], offset, len(ids), ids.tobytes())
        for doc, offset, ids in zip(docs, offsets, id_arrays)
    ]


def serialize_shard(ids, block_ids):
    buffer = io.BytesIO()
    writer = ShardWriter(buffer, block_ids)
    for doc_id, chunk in enumerate(np.array_split(ids, 7)):
        writer.append(np.array([(doc_id, True, len(chunk))], DOCUMENT_DTYPE), chunk)
    writer.finish()
    return buffer.getvalue()


@pytest.mark.parametrize("n_ids", [7, 64, 1000])
def test_reader_supports_random_access(n_ids):
    ids = np.random.default_rng(0).integers(0, 2**32, n_ids, np.uint32)
    reader = ShardReader(io.BytesIO(serialize_shard(ids, block_ids=16)))
    assert reader.documents["n_tokens"].sum() == n_ids
    for start, stop in [
        (0, n_ids),
        (3, 5),
        (5, 5),
        (n_ids // 2, n_ids),
        (n_ids - 1, n_ids),
    ]:
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()


def test_unused_high_bytes_add_negligible_storage_overhead():
    ids = np.random.default_rng(0).integers(0, 2**12, 200_000, np.uint32)
    assert len(serialize_shard(ids, block_ids=2**16)) < 1.55 * len(ids)


def test_reader_rejects_invalid_file_format():
    with pytest.raises(ValueError, match="not a token shard"):
        ShardReader(io.BytesIO(bytes(100)))


def test_handles_edge_cases_duplicates_and_column_collisions(spark, frame, tmp_path):
    docs = [
        (None, "no id"),
        (-(2**62), "least"),
        *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT]),
    ]
    docs += [(2**62, "twice")] * 2
    schema = "doc_id bigint, text string, digest int, start int"
    df = frame(schema, [(*doc, 1, 2) for doc in reversed(docs)])
    output_dir = str(tmp_path / "with space")
    write_token_shards(df, output_dir, end_id=2**31 + 5, block_ids=1000)
    assert_rows(
        read_token_shards(spark, output_dir), build_expected_rows(docs, 2**31 + 5)
    )
    with pytest.raises(FileExistsError):
        write_token_shards(df, output_dir, end_id=2)


def test_rolls_over_full_shards_and_ignores_orphan_files(spark, frame, tmp_path):
    docs = [(doc_id, f"Text  number {doc_id}") for doc_id in range(25_000)]
    tokenizer_file = "word_bpe_49k.json"
    (tmp_path / "tokens-000000-0000-lost.bin").write_bytes(
        b"left by a task that was lost"
    )
    df = frame("doc_id bigint, text string", docs)
    manifest = write_token_shards(
        df, str(tmp_path), 2, tokenizer_path(tokenizer_file), shard_ids=100
    )
    assert any("-0001-" in shard.file for shard in manifest.collect())
    assert_rows(
        read_token_shards(spark, str(tmp_path)),
        build_expected_rows(docs, 2, tokenizer_file),
    )


def test_empty_input_produces_empty_manifest(spark, frame, tmp_path):
    assert write_token_shards(
        frame("doc_id bigint, text string", []), str(tmp_path), 2
    ).isEmpty()
    assert read_token_shards(spark, str(tmp_path)).collect() == []


def test_query_round_trips_all_documents(spark, medium_tables, sample):
    docs = sorted((doc["doc_id"], doc["text"]) for doc in sample("documents"))
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in build_expected_rows(docs, queries.END_ID)
    ]
    assert_rows(queries.token_shard_contents(spark, medium_tables), expected)
