"""Ragged array helpers for use within a task. Lists are stored as flat values plus *offsets* marking their bounds."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are several times larger than the input text, so tasks process about this many bytes at a time.
SLICE_BYTES = 4 * 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_sums(values: np.ndarray, offsets: np.ndarray, dtype: type) -> np.ndarray:
    """Sum each list along the last axis. Empty lists sum to 0."""
    sums = np.zeros((*values.shape[:-1], len(offsets) - 1), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[..., non_empty] = np.add.reduceat(
        values, offsets[non_empty], axis=-1, dtype=dtype
    )
    return sums


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into one or more contiguous slices, each smaller than ``target_size`` excluding its last item."""
    boundaries = (
        np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // target_size)) + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def map_slices(
    func: Callable[[pa.Array], pa.Array],
    texts: pa.Array,
    target_bytes: int = SLICE_BYTES,
) -> pa.Array:
    """Apply ``func``, which returns one value per text, to slices of whole texts of about ``target_bytes`` each."""
    return pa.concat_arrays(
        [func(texts[chunk]) for chunk in text_slices(texts, target_bytes)]
    )


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' UTF-8 bytes and offsets, treating nulls as empty strings."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array with the raw bytes of each list."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def as_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings. Nulls become empty strings, and invalid UTF-8 becomes the replacement character."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_numpy(False)
    ]


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
