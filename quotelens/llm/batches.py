"""Helpers for processing text in Python workers using size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit.

    A worker needs tens of times the batch size in memory. An oversized text gets its own batch.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter that calls ``factory`` once per worker and caches the result across tasks.

    The cache is a broadcast variable, which a worker retains as long as its tasks reference it.
    """
    cache = spark.sparkContext.broadcast([])

    def get() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get


def text_or_empty(text_col: str) -> Column:
    """Return the text as valid UTF-8, replacing invalid bytes with U+FFFD and null with ``""``."""
    return F.coalesce(F.make_valid_utf8(F.col(text_col).cast("string")), F.lit(""))


def map_text_batches(
    docs: DataFrame,
    text_col: str,
    func: Callable[[list[str]], Iterable],
    result_type: str,
) -> Column:
    """Apply ``func`` to batches of texts in an Arrow UDF; it must return one result per text."""
    limit_arrow_batch_size(docs.sparkSession)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(list(func(texts.to_pylist())), arrow_type)

    return F.arrow_udf(process_batch, result_type)(text_or_empty(text_col))


def map_texts(
    docs: DataFrame, text_col: str, func: Callable[[str], object], result_type: str
) -> Column:
    """Apply ``func`` to each text in an Arrow UDF."""
    return map_text_batches(docs, text_col, lambda texts: map(func, texts), result_type)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of a list array, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` into a binary array at the given byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group of consecutive lists delimited by ``group_offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)
