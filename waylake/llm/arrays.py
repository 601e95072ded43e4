"""NumPy and Arrow helpers for vectorised text processing within a task."""

import gc
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

T = TypeVar("T")

# Intermediate arrays use tens of bytes per byte of text, so tasks process slices of this size.
SLICE_BYTES = 2**20

# Masks that keep the first 0 to 8 bytes of a big-endian integer.
PREFIX_MASKS = np.array([2**64 - 2 ** (64 - 8 * n) for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and every row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def chunk_bounds_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive ranges with a total size of at most ``limit`` plus one item."""
    return pairwise(run_bounds(lengths_to_offsets(sizes)[:-1] // limit).tolist())


def slice_bounds(
    texts: pa.Array, n_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return consecutive row ranges of at most ``n_bytes`` plus one text. Texts are never split."""
    return chunk_bounds_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), n_bytes
    )


def iter_with_memory_release(batches: Iterable[T]) -> Iterator[T]:
    """Yield each batch, releasing unused memory to the OS before and after it.

    Python workers are reused across tasks, and Arrow and NumPy each retain freed memory. Their peak
    usage would otherwise add up, along with models that earlier tasks left in reference cycles.
    """

    def release_memory() -> None:
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    gc.collect()
    release_memory()
    for batch in batches:
        yield batch
        release_memory()


def slice_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices bounded by the byte size of their ``text`` column."""
    for batch in iter_with_memory_release(batches):
        for start, stop in slice_bounds(batch["text"], n_bytes):
            yield batch[start:stop]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. The inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded big-endian uint64 at every byte offset, including the end offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function for 64-bit integers."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment, modulo 2**64. Empty segments sum to 0."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each arbitrary-length slice of ``data``."""
    n_words = (lengths + 7) >> 3
    offsets = concat_ranges(0, n_words) << 3
    remaining = np.repeat(lengths, n_words) - offsets
    words = (
        sliding_uint64(data)[np.repeat(starts, n_words) + offsets]
        & PREFIX_MASKS[remaining.clip(0, 8)]
    )
    return segment_sums(mix64(words + mix64(remaining)), lengths_to_offsets(n_words))


def lookup_byte_pairs(data: np.ndarray, pair_table: np.ndarray) -> np.ndarray:
    """Return ``pair_table[data[i - 1], data[i]]`` at each byte boundary, and False at both ends."""
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = pair_table.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    return mask
