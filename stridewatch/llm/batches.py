"""NumPy views of the Arrow batches that tasks receive.

A ragged array is a ``(values, offsets)`` pair: the flattened values and the offsets of the row boundaries.
"""

import ctypes
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import wraps

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from stridewatch.session import apply_config_defaults

SLICE_BYTES = 2**20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batches at 8 MB unless a limit is already set. Return ``df`` unchanged."""
    apply_config_defaults(
        df.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 * SLICE_BYTES)},
    )
    return df


def releasing_memory(
    transform: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap a batch transform so that it releases unused memory to the OS after the task's last batch.

    Python workers are reused across tasks, so their allocators would otherwise hold it through later stages.
    """

    @wraps(transform)
    def transform_and_release(batches: Iterator) -> Iterator:
        yield from transform(batches)
        pa.default_memory_pool().release_unused()
        # malloc_trim is only available in glibc.
        with suppress(AttributeError, OSError):
            ctypes.CDLL("libc.so.6").malloc_trim(0)

    return transform_and_release


def to_ragged_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary Arrow array without nulls to a ragged byte array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one value per row."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes`` to bound memory use. An oversized row gets its own slice."""
    _, offsets = to_ragged_bytes(values)
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def chain_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit values element-wise into order-sensitive 64-bit hashes."""
    mixed = first * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    mixed *= _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split each row on ASCII whitespace and return a ragged array of 64-bit word hashes."""
    in_word = (data != 32) & ((data < 9) | (data > 13))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word)
    words = to_binary_array(
        data[in_word], lengths_to_offsets(ends - starts + 1)
    ).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(False)), np.uint64
    )
    return hashes[words.indices.to_numpy()], np.searchsorted(starts, offsets)
