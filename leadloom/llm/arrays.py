"""NumPy and Arrow helpers for work inside a task.

Lists of varying length are held as one flat array plus ``bounds``: list ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Working arrays are a multiple of the text they describe, so texts are handled in small slices.
SLICE_BYTES = 1 << 20


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """The bounds of consecutive lists of these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """For each value, the number of the list that holds it."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=dtype), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    is_edge = np.ones(len(values) + 1, bool)
    is_edge[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_edge)


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of a string or binary array without nulls. The bytes are not copied."""
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    width = (
        np.int64 if values.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    bounds = np.frombuffer(offsets, width, values.offset + len(values) + 1)[
        values.offset :
    ]
    content = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return content, bounds.astype(np.int64) - bounds[0]


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per list, holding the list's raw bytes."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One Arrow list per list."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def flatten_values(lists: pa.ChunkedArray) -> np.ndarray:
    """All values of a column of lists."""
    return lists.combine_chunks().flatten().to_numpy()


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut the rows into slices of at most ``max_bytes``. A longer text is a slice of its own."""
    _, bounds = byte_view(texts)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``text`` is cut by :func:`slices_of`."""
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], max_bytes):
            yield batch[rows]


def smallest_linked(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes, the smallest node that the links ``left``-``right`` reach."""
    roots = np.arange(count)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, further := roots[roots]):
            roots = further
        apart = roots[left] != roots[right]
        left = roots[left[apart]]
        right = roots[right[apart]]
    return roots
