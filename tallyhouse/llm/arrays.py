"""NumPy and Arrow helpers for processing record batches on executors."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SortedHashIndex:
    """Index of sorted, uniformly distributed hashes, optimized for bulk lookups that mostly miss."""

    keys: np.ndarray

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each matching value's input index, first index in ``keys``, and match count."""
        candidates = np.flatnonzero(
            self._seen[values.view(np.int64) & (len(self._seen) - 1)]
        )
        start, end = (
            np.searchsorted(self.keys, values[candidates], side)
            for side in ("left", "right")
        )
        is_match = end > start
        return candidates[is_match], start[is_match], (end - start)[is_match]

    @cached_property
    def _seen(self) -> np.ndarray:
        """Bitmap prefilter on the keys' low bits that rejects most misses without a binary search."""
        bitmap = np.zeros(2 ** max(18, len(self.keys).bit_length() + 3), bool)
        bitmap[self.keys.view(np.int64) & (len(bitmap) - 1)] = True
        return bitmap


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return distinct values in ascending order. Sorting is faster than hashing for integers."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def slice_by_total_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield contiguous slices totaling at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, followed by the total size."""
    return np.cumulative_sum(np.asarray(sizes, np.int64), include_initial=True)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each repeat's zero-based position."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - sizes_to_offsets(counts)[indices]


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def list_array_to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``values`` as a zero-copy Arrow binary array, split into rows at ``offsets``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    array: pa.Array, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's flat values and row offsets. Inverse of :func:`to_binary_array`."""
    array = array.cast(pa.binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(array) + 1, 4 * array.offset).astype(
        np.int64
    )
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
