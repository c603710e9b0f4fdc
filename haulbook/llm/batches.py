"""Run Python over a text column in size-bounded slices, and hash the words in each slice."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable, Iterator
from contextlib import suppress
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulbook.llm.expressions import to_valid_text

SLICE_BYTES = 1 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Per-row overhead added to the text size, which caps the number of rows in a slice.
ROW_BYTES = 128

# 2^64 divided by the golden ratio, used as the base for polynomial hashing of sequences.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

SliceWorker = Callable[[pa.Array], list]


def limit_arrow_batch_size(
    spark: SparkSession, max_bytes: int = 2 * SLICE_BYTES
) -> None:
    """Limit Arrow batches to about ``max_bytes``, unless the session already sets a limit.

    A running task holds several copies of its batch, all off-heap, and texts are processed one
    slice at a time anyway. The limit does not affect results.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, str(max_bytes))


def release_memory() -> None:
    """Return freed memory to the OS, so that a reused worker does not stay at its peak usage."""
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available, and only needed, with glibc.
    with suppress(OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a batch into contiguous slices of whole texts, at most ``slice_bytes`` plus one text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    )
    slice_starts = np.flatnonzero(np.diff(end_offsets // slice_bytes, prepend=-1))
    for start, stop in pairwise([*slice_starts.tolist(), len(texts)]):
        yield texts[start:stop]


def map_text_batches(
    df: DataFrame,
    text_col: str,
    worker_factory: Callable[[], SliceWorker],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns declared in ``output_ddl``, computed from ``text_col``.

    Each task calls ``worker_factory`` once and applies the returned worker to every slice of
    texts. The worker returns one array per output field. Only the text column is sent to Python.
    """
    schema = StructType.fromDDL(output_ddl)
    field_names = schema.fieldNames()

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker = worker_factory()
        for batch in batches:
            for texts in iter_slices(batch, slice_bytes):
                yield pa.StructArray.from_arrays(worker(texts), field_names)
        del worker
        release_memory()

    result = F.arrow_udf(process_batches, schema)(to_valid_text(text_col))
    return df.withColumns({name: result[name] for name in field_names})


def count_keys(
    df: DataFrame,
    text_col: str,
    extract_keys: Callable[[pa.Array], np.ndarray],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the ``count`` of each 64-bit ``key`` that ``extract_keys`` finds in the texts.

    Counts are pre-aggregated per slice and again per task before the shuffle.
    """

    def count_per_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_slices(batch.column(0), slice_bytes):
                keys, counts = np.unique(extract_keys(texts), return_counts=True)
                yield pa.record_batch([keys.view(np.int64), counts], ["key", "count"])
        release_memory()

    partial_counts = df.select(to_valid_text(text_col).alias("text")).mapInArrow(
        count_per_slice, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def build_frequency_filter(
    counts: DataFrame, budget: int, row_size: Column | int = 1
) -> Column:
    """Return a predicate that keeps the highest-``count`` rows whose total size fits ``budget``.

    Rows are kept in whole log-scale count buckets, four per power of two, to avoid a global sort.
    """
    buckets = counts.groupBy(F.floor(4 * F.log2("count")))
    bucket_stats = buckets.agg(F.max("count"), F.sum(F.lit(row_size))).collect()
    for _, max_count, bucket_size in sorted(bucket_stats, reverse=True):
        budget -= bucket_size
        if budget < 0:
            return F.col("count") > max_count
    return F.lit(True)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, in order, and the index of the text containing it.

    Words are delimited by ASCII whitespace. Hashing is vectorised, eight bytes at a time, except
    for the few words longer than 32 bytes, which are hashed individually.
    """
    encoded_texts = texts.cast(pa.large_binary()).to_pylist()
    data = b" ".join([b"", *encoded_texts, b" " * 8])
    byte_values = np.frombuffer(data, np.uint8)
    boundaries = (
        np.flatnonzero(np.diff((byte_values == 32) | (byte_values - 9 < 5))) + 1
    )
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    hashes = mix_hash64(windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
    pending = np.flatnonzero(lengths > 8)
    for offset in (8, 16, 24):
        chunks = windows[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            lengths[pending] - offset, mode="clip"
        )
        hashes[pending] = mix_hash64(hashes[pending] ^ chunks)
        pending = pending[lengths[pending] > offset + 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])

    word_offsets = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in encoded_texts)])
    )
    text_indices = np.repeat(np.arange(len(encoded_texts)), np.diff(word_offsets))
    return mix_hash64(hashes + lengths.view(np.uint64)), text_indices


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit values."""
    # Shifts and multipliers are from the SplitMix64 finaliser.
    values = values ^ values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def to_list_array(values: np.ndarray, lengths: np.ndarray | list[int]) -> pa.ListArray:
    """Split ``values`` into an Arrow array of consecutive lists with the given ``lengths``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


class BoundedCache(dict):
    """Memoise a function, clearing the cache once the total key length exceeds ``capacity``."""

    def __init__(self, function: Callable, capacity: int = 4_000_000):
        super().__init__()
        self._function = function
        self._room = capacity
        self._used = 0

    def __missing__(self, key: Hashable):
        if self._used > self._room:
            self.clear()
            self._used = 0
        self._used += max(len(key), 10)
        self[key] = result = self._function(key)
        return result
