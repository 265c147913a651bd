"""NumPy helpers for vectorised processing of variable-length rows in Spark tasks.

Rows are stored as one flat array plus `offsets`, where row i spans offsets[i]:offsets[i + 1].
"""

import ctypes
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text per slice. Bounds the size of temporary arrays regardless of Spark's batch size.
SLICE_BYTES = 1 << 20
_ROW_BYTES = 64


def slice_by_size(sizes: np.ndarray, budget: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most `budget` bytes; an oversized row gets its own."""
    offsets = counts_to_offsets(sizes + _ROW_BYTES)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", budget: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `budget` bytes of the given column."""
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch[column]), budget):
            yield batch[row_slice]
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS, since the worker process is reused for other tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each value in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and row offsets, treating null text as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from bytes and offsets. Inverse of `to_utf8_buffers`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array, missing: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a column of numeric lists into values and offsets, treating null lists as empty."""
    offsets = counts_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    return lists.flatten().fill_null(missing).to_numpy(), offsets


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at `starts[i]`."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of integers. Empty rows sum to 0 and unsigned sums wrap on overflow."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def find_sorted_indices(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Binary search a sorted array and return the index of each value, or -1 if not found."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


class HashLookup:
    """Lookup over sorted 64-bit hashes.

    A bitmap prefilter rejects most misses before the binary search in `find_sorted_indices`.
    """

    def __init__(self, sorted_hashes: np.ndarray):
        self.ordered = sorted_hashes
        self.mask = (1 << (16 * len(sorted_hashes)).bit_length()) - 1
        self.maybe = np.zeros(self.mask + 1, bool)
        self.maybe[sorted_hashes & self.mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches, both in `hashes` and in the sorted array."""
        candidates = np.flatnonzero(self.maybe[hashes & self.mask])
        indices = find_sorted_indices(self.ordered, hashes[candidates])
        return candidates[indices >= 0], indices[indices >= 0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection with good avalanche behaviour."""
    values = values.view(np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (values ^ (values >> np.uint64(31))).view(np.int64)
