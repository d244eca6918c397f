"""Helpers for processing Arrow batches of text in size-bounded chunks within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES = 14 * 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Per-row overhead added to the text size, so that batches of empty texts are bounded too.
_BYTES_PER_ROW = 256


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous index ranges. A range may exceed ``limit`` by less than its last item's size."""
    chunk_ids = lengths_to_offsets(sizes)[:-1] // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def release_memory() -> None:
    """Return unused memory to the OS. Workers outlive their tasks and would otherwise hold memory the JVM needs."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already sets a limit.

    With Spark's default, each task holds several off-heap copies of up to 64 MB. The setting is not restored,
    because plans are lazy and run after the function that built them has returned.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches that each hold about ``max_bytes`` of a non-null text column."""
    # Share the system allocator with NumPy; Arrow's own allocator retains freed pages in a separate pool.
    pa.set_memory_pool(pa.system_memory_pool())
    buffered, buffered_bytes = [], 0
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).to_numpy().astype(np.int64) + _BYTES_PER_ROW
        )
        for start, stop in chunk_ranges(sizes, max_bytes // 8):
            buffered.append(batch.slice(start, stop - start))
            buffered_bytes += sizes[start:stop].sum()
            if buffered_bytes >= max_bytes:
                buffered = [pa.concat_batches(buffered)]
                buffered_bytes = 0
                yield buffered.pop()
    if buffered:
        buffered = [pa.concat_batches(buffered)]
        yield buffered.pop()
    release_memory()


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a buffer into a binary array at the given byte offsets, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def gather_token_ids(
    word_token_ids: pa.ListArray, word_indices: pa.Array, text_offsets: np.ndarray
) -> pa.ListArray:
    """Build each text's token ids from the token ids of each distinct word.

    ``word_indices`` holds an index into ``word_token_ids`` for every word of every text. ``text_offsets``
    holds each text's start offset in ``word_indices``, followed by the final end offset.
    """
    gathered = word_token_ids.take(word_indices[text_offsets[0] : text_offsets[-1]])
    return pa.ListArray.from_arrays(
        gathered.offsets.take(text_offsets - text_offsets[0]), gathered.values
    )
