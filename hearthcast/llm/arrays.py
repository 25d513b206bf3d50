"""NumPy and Arrow helpers used inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate bytes of text a task processes at a time, regardless of Spark's Arrow batch size.
SLICE_BYTES = 1 << 21


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, times: int = 1
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices containing about ``times * SLICE_BYTES`` bytes of ``column``, or one oversized value."""
    for batch in batches:
        if batch.num_rows:
            slice_ids = np.cumsum(
                pc.binary_length(batch[column]).fill_null(0).to_numpy()
            ) // (times * SLICE_BYTES)
            for start, stop in pairwise([*find_run_starts(slice_ids), batch.num_rows]):
                yield batch.slice(start, stop - start)


def values(column: pa.Array | pa.ChunkedArray) -> Iterator:
    """Lazily convert the values of ``column`` to Python objects."""
    return (value.as_py() for value in column)


def find_run_starts(items: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal items."""
    is_run_start = np.ones(len(items), bool)
    is_run_start[1:] = items[1:] != items[:-1]
    return np.flatnonzero(is_run_start)


def offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(items: np.ndarray, list_offsets: np.ndarray) -> pa.ListArray:
    """Build a ListArray whose element ``i`` is ``items[list_offsets[i]:list_offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), items)


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. ``column`` must not contain nulls."""
    column = column.cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset :][
        : len(column) + 1
    ]
    return (
        np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_words(
    data: np.ndarray,
    text_offsets: np.ndarray,
    is_delimiter: np.ndarray,
    split_points: np.ndarray | None = None,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split ``flatten_bytes`` output into dictionary-encoded words, and return them with each text's word offsets.

    Bytes flagged in ``is_delimiter`` separate words and are dropped. A new word also starts at each of ``split_points``.
    """
    is_word_start = np.append(True, is_delimiter)
    is_word_start[text_offsets] = True
    if split_points is not None:
        is_word_start[split_points] = True
    is_word_start = is_word_start[:-1] & ~is_delimiter
    word_bytes = data[~is_delimiter]
    bounds = np.append(np.flatnonzero(is_word_start[~is_delimiter]), len(word_bytes))
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(word_bytes)],
    )
    return words.dictionary_encode(), np.searchsorted(
        np.flatnonzero(is_word_start), text_offsets
    )


def mix64(numbers: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    numbers = (numbers ^ (numbers >> 30)) * 0xBF58476D1CE4E5B9
    numbers = (numbers ^ (numbers >> 27)) * 0x94D049BB133111EB
    return numbers ^ (numbers >> 31)


_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))


def byte_hashes(content: bytes) -> np.ndarray:
    return _BYTE_HASHES.take(np.frombuffer(content, np.uint8))


def _reduce_windows(items: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` items in log2(width) passes, doubling the window on each pass."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        items = combine(items[:-step], items[step:])
        current_width += step
    return items


def chain_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    combined = first >> 29
    combined ^= first
    combined *= 0x9E3779B97F4A7C15
    combined += second
    return combined


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` items. Each hash depends only on the window's content."""
    return _reduce_windows(hashes, width, chain_hashes)


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes, taking the leftmost on ties.

    Identical windows select the same item, as do most adjacent windows (winnowing).
    """
    sort_keys = (hashes & 0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    return (_reduce_windows(sort_keys, width, np.minimum) & 0xFFFFFFFF).view(np.int64)


def union_find_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each of ``size`` nodes to the lowest id in its connected component, given edges ``(left[i], right[i])``."""
    parent = np.arange(size)
    while len(left):
        low = np.minimum(parent[left], parent[right])
        high = np.maximum(parent[left], parent[right])
        left, right = low[low != high], high[low != high]
        np.minimum.at(parent, right, left)
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent
