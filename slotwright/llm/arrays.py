"""Vectorized helpers for variable-length values, such as strings, stored as a flat array plus offsets.

Segment ``i`` of a flat array spans ``offsets[i]`` to ``offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range indices and positions, with one entry per position."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment. Empty segments sum to 0."""
    totals = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=np.float64
    )
    return totals


def lookup_sorted(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the keys found in ``sorted_keys`` and the index of each match in that array."""
    indices = np.searchsorted(sorted_keys, keys)
    found = indices < len(sorted_keys)
    found[found] = sorted_keys[indices[found]] == keys[found]
    return found, indices[found]


def batch_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Group segments into batches of at most ``size`` elements. An oversized segment gets its own batch."""
    start = 0
    while start < len(offsets) - 1:
        end = max(start + 1, int(parent_indices(offsets, offsets[start] + size)))
        yield slice(start, end)
        start = end


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array, along with its offsets."""
    is_large_type = values.type in (pa.large_string(), pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64 if is_large_type else np.int32)[
        values.offset :
    ][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment, without copying the data."""
    offset_buffer = pa.array(
        np.asarray(offsets) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(values)]
    )


def text_batch_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Group texts into batches of at most ``size`` bytes. An oversized text gets its own batch."""
    return batch_slices(flatten_bytes(texts)[1], size)


def classify_bytes(data: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    """Map each byte to its class using a 256-byte lookup table."""
    return np.frombuffer(data.tobytes().translate(class_table.tobytes()), np.uint8)


def split_words(
    data: np.ndarray, offsets: np.ndarray, class_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words, and return it with each text's offsets into that array.

    ``class_table`` maps all 256 byte values to classes. A word is a run of same-class bytes; class 0 marks delimiters.
    """
    byte_classes = classify_bytes(data, class_table)
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(byte_classes[starts[:-1]])
    return to_binary_array(data, starts).take(word_indices), np.searchsorted(
        starts[word_indices], offsets
    )
