"""Vectorized helpers for processing Arrow batches in Spark tasks: hashing, ragged ranges and word splitting."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to 64-bit integers so that similar inputs produce uncorrelated bits."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``j < lengths[i]``, in order, as two arrays."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(lengths)[parent_indices],
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def rows_to_binary(matrix: np.ndarray) -> pa.Array:
    """Encode each row of ``matrix`` as one binary value."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def iter_chunk_slices(
    texts: pa.Array, max_bytes: int, max_rows: int = 1 << 20
) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` within the byte and row limits. An oversized text gets its own slice."""
    offsets, start = flatten_bytes(texts)[1], 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def release_memory_after(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a task's output ``batches``, then release unused memory to the operating system.

    Spark reuses Python workers, whose allocators would otherwise retain the memory through all later stages.
    """
    yield from batches
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table for membership in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def find_words(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each word: a maximal run of non-separator bytes within a single text."""
    is_word_byte = ~separators[data]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(is_word_byte[1:] & is_word_byte[:-1])
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
    return starts, np.flatnonzero(is_word_byte & is_boundary[1:]) + 1 - starts


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded past the end of ``data``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span. Spans must be non-empty."""
    block_counts = (lengths + 7) >> 3
    span_idx, block_idx = expand_indices(block_counts)
    blocks = (
        sliding_uint64_view(data)[starts[span_idx] + 8 * block_idx]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - 8 * block_idx, 8)]
    )
    sums = np.add.reduceat(
        mix64(blocks + block_idx.astype(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(block_counts)[:-1],
    )
    return mix64(sums + lengths.astype(np.uint64))
