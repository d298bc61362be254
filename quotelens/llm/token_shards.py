"""Write a corpus as compressed token-id shards in document order, and read it back.

A single range shuffle sorts the texts; each task then tokenizes its partition and writes its own
shards in the ``plane_files`` format. The manifest, a Parquet table that Spark commits last, lists
the valid shards, so orphaned files from failed or retried tasks are never read.

Tasks access the folder through ``pyarrow.fs``, so it can be on a shared disk, HDFS, S3 or GCS.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from quotelens.llm.batches import (
    limit_arrow_batch_size,
    split_bytes,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    cache_per_worker,
    text_or_empty,
)
from quotelens.llm.plane_files import DOCUMENT_DTYPE, ShardReader, ShardWriter
from quotelens.llm.vocabulary import ID_LISTS, TOKENIZER_FILE, WordCache, tokenizer_path
from quotelens.operators.ordering import with_running_total
from quotelens.sources.folders import Folder
from quotelens.sources.scratch import stage
from quotelens.sources.sinks import write_parquet

BLOCK_IDS = 2**16
SHARD_IDS = 2**26
MANIFEST = "manifest"

_IDS_PER_READ = 2**20
_TEXTS_PER_CALL = 64
_WORDS_PER_TEXT = 128

# Maps a batch of texts to one list of token ids per text.
Encoder = Callable[[pa.Array], pa.ListArray]


def write_token_shards(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_ids: int = BLOCK_IDS,
    shard_ids: int = SHARD_IDS,
) -> DataFrame:
    """Write each full text's token ids plus ``end_id`` to a new folder, sorted by integer doc id.

    Returns the manifest: ``file, start, n_docs, n_tokens``, where ``start`` is the shard's global
    token offset. A shard is closed once it reaches ``shard_ids`` tokens. Special token strings
    are encoded as ordinary text. A null or empty text yields only ``end_id``. Null document ids
    sort first; rows with duplicate ids are all written, ordered by a hash of the text. Empty input
    produces an empty manifest, and other columns are ignored.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.holds(MANIFEST):
        raise FileExistsError(f"{folder} already holds token shards")
    limit_arrow_batch_size(spark)
    definition = Path(tokenizer_file or tokenizer_path(TOKENIZER_FILE)).read_text(
        "utf-8"
    )
    encoder = cache_per_worker(spark, partial(_build_encoder, definition))
    write_partition = partial(
        _write_shards, target.uri, encoder, end_id, block_ids, shard_ids
    )

    texts = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    shard_stats = _sort_by_doc_id(texts).mapInArrow(
        write_partition,
        "task int, part int, file string, n_docs bigint, n_tokens bigint",
    )
    shards = with_running_total(
        stage(shard_stats, "shards"), [], ["task", "part"], F.col("n_tokens"), "stop"
    )
    start = (F.col("stop") - F.col("n_tokens")).alias("start")
    return write_parquet(
        shards.select("file", start, "n_docs", "n_tokens"), f"{folder}/{MANIFEST}"
    )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, packed_ids`` for every document in a shard folder.

    ``start`` is the document's global token offset. ``packed_ids`` holds its token ids, including
    the end id, as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema("file string, start bigint").parquet(
        f"{folder}/{MANIFEST}"
    )
    return shards.repartition(max(shards.count(), 1), "start").mapInArrow(
        partial(_read_shards, Folder(spark, folder).uri),
        "doc_id bigint, start bigint, n_tokens bigint, packed_ids binary",
    )


def _sort_by_doc_id(texts: DataFrame) -> DataFrame:
    # Range bounds are sampled from these compact keys. "origin" acts as a salt for duplicate rows.
    keyed = texts.withColumns(
        {"digest": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    partitioned = keyed.repartitionByRange("doc_id", "digest", "origin")
    return partitioned.sortWithinPartitions("doc_id", "digest").select("doc_id", "text")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        return FileSystem.from_uri(uri.removeprefix("file:"))
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _build_encoder(definition: str) -> Encoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> pa.ListArray:
        encodings = chain.from_iterable(
            tokenizer.encode_batch_fast(list(batch), add_special_tokens=False)
            for batch in batched(texts, _TEXTS_PER_CALL)
        )
        return pa.array([encoding.ids for encoding in encodings], ID_LISTS)

    if not _is_plain_byte_level(tokenizer):
        return lambda texts: encode(texts.to_pylist())
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_words(words: list[str]) -> pa.ListArray:
        """Encode words, concatenating the space-prefixed ones to halve tokenizer time."""
        starts = [
            i
            for i, word in enumerate(words)
            if i % _WORDS_PER_TEXT == 0 or word[0] != " " or not word[1:2].isalnum()
        ]
        ids = encode(
            ["".join(words[a:b]) for a, b in pairwise([*starts, len(words)])]
        ).values
        _, word_offsets = flatten_bytes(pa.array(words, pa.string()))
        offsets = np.searchsorted(
            lengths_to_offsets(token_lengths[ids.to_numpy()]), word_offsets
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    return WordCache(encode_words).encode


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Check that the tokenizer splits only on the byte-level pattern and tokens are raw bytes."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _tokenize(
    batches: Iterator[pa.RecordBatch], encoder: Callable[[], Encoder], end_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        ids, offsets = flatten_lists(encoder()(batch["text"]))
        documents = np.empty(len(batch), DOCUMENT_DTYPE)
        documents["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
        documents["has_id"] = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        documents["n_tokens"] = np.diff(offsets) + 1
        yield documents, np.insert(ids.to_numpy().view(np.uint32), offsets[1:], end_id)


def _write_shards(
    uri: str,
    encoder: Callable[[], Encoder],
    end_id: int,
    block_ids: int,
    shard_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(uri)
    partition_id = TaskContext.get().partitionId()
    tokenized = _tokenize(batches, encoder, end_id)
    for part, first_batch in enumerate(tokenized):
        filename = f"tokens-{partition_id:06d}-{part:04d}-{uuid.uuid4().hex}.bin"
        fs.create_dir(root)
        with fs.open_output_stream(f"{root}/{filename}") as file:
            writer = ShardWriter(file, block_ids)
            writer.append(*first_batch)
            while writer.n_tokens < shard_ids and (next_batch := next(tokenized, None)):
                writer.append(*next_batch)
            writer.finish()
        entry = {
            "task": np.int32(partition_id),
            "part": np.int32(part),
            "file": filename,
        }
        counts = {"n_docs": writer.n_docs, "n_tokens": writer.n_tokens}
        yield pa.RecordBatch.from_pylist([entry | counts])


def _read_shards(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{root}/{entry['file']}") as file:
            yield from _read_documents(ShardReader(file), entry["start"])


def _read_documents(reader: ShardReader, shard_start: int) -> Iterator[pa.RecordBatch]:
    doc_offsets = lengths_to_offsets(reader.documents["n_tokens"])
    _, batch_starts = np.unique(doc_offsets[:-1] // _IDS_PER_READ, return_index=True)
    for start, stop in pairwise([*batch_starts, len(reader.documents)]):
        documents = reader.documents[start:stop]
        offsets = doc_offsets[start : stop + 1]
        ids = reader.read(int(offsets[0]), int(offsets[-1]))
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=~documents["has_id"]
                ),
                "start": shard_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "packed_ids": split_bytes(ids, 4 * (offsets - offsets[0])),
            }
        )
