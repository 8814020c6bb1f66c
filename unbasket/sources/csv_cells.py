"""Vectorised, byte-level parser for batches of very wide CSV records.

Spark's CSV parser silently repairs bad quoting and allocates an object per cell, although most basket cells
are empty or not needed. This parser validates records strictly and copies only the requested non-empty cells.

This module is serialised by value and runs inside Spark tasks, so it must not import from the rest of the library.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sentinel position for a cell that is missing from the records. It always reads as empty.
UNLISTED = -1

# Intermediate arrays are several times the input size, so batches are parsed in slices that fit in the CPU cache.
BYTES_PER_PIECE = 2**18

_WELL_FORMED_CELLS = r'^(?:(?:[^",\r\n]*|(?:"[^"]*")+),)*$'
_BLANK = r"^[\x00-\x20]*$"
_COMMA, _QUOTE = b',"'


class Records:
    """A batch of CSV records with balanced quotes and a comma after every cell, including the last."""

    def __init__(self, records: pa.BinaryArray, width: int):
        _, offsets_buffer, data_buffer = records.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int32, len(records) + 1, 4 * records.offset
        )
        self.text = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
        in_quotes = np.logical_xor.accumulate(self.text == _QUOTE)
        self.cell_starts = np.flatnonzero(
            np.append(True, (self.text == _COMMA) & ~in_quotes)
        )
        first_cells = np.searchsorted(self.cell_starts, offsets - offsets[0])
        self.has_width = np.diff(first_cells) == width
        self.first_cells = first_cells[:-1][self.has_width]
        self.width = width

    def count_filled(self) -> pa.Array:
        """Count the non-empty cells in each record, returning null for records of the wrong width."""
        non_empty = np.flatnonzero(
            self._has_text(self.cell_starts[:-1], self.cell_starts[1:])
        )
        counts = np.searchsorted(
            non_empty, self.first_cells + self.width
        ) - np.searchsorted(non_empty, self.first_cells)
        return scatter_with_nulls(pa.array(counts, pa.int32()), self.has_width)

    def by_position(self, positions: np.ndarray) -> pa.Array:
        """For each record of the expected width, map the non-empty ``positions`` to their values."""
        has_value, values = self._read(positions)
        keys = positions[np.flatnonzero(has_value) % len(positions)]
        return pa.MapArray.from_arrays(_offsets(has_value.sum(axis=1)), keys, values)

    def by_group(
        self, positions: np.ndarray, blank_is_empty: np.ndarray, group_sizes: np.ndarray
    ) -> pa.Array:
        """For each record of the expected width, map the index of each non-empty group to all of its cells."""
        has_value, values = self._read(positions)
        value_indices = np.flatnonzero(has_value)
        drop_mask = blank_is_empty[value_indices % len(positions)]
        drop_mask[drop_mask] = pc.match_substring_regex(
            values.filter(drop_mask), _BLANK
        ).to_numpy(zero_copy_only=False)
        has_value.put(value_indices[drop_mask], False)
        group_mask = np.logical_or.reduceat(
            has_value, _offsets(group_sizes)[:-1], axis=1
        )
        group_indices = np.nonzero(group_mask)[1].astype(np.int32)
        cells = scatter_with_nulls(
            values.filter(~drop_mask),
            has_value[np.repeat(group_mask, group_sizes, axis=1)],
        )
        groups = pa.ListArray.from_arrays(_offsets(group_sizes[group_indices]), cells)
        return pa.MapArray.from_arrays(
            _offsets(group_mask.sum(axis=1)), group_indices, groups
        )

    def _read(self, positions: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Return the non-empty mask and unquoted values at ``positions`` for records of the expected width."""
        cell_indices = self.first_cells[:, None] + positions.clip(0)
        has_value = self._has_text(
            self.cell_starts.take(cell_indices), self.cell_starts[1:].take(cell_indices)
        )
        has_value &= positions != UNLISTED
        value_indices = cell_indices.take(np.flatnonzero(has_value))
        buffers = [None, pa.py_buffer(self.cell_starts), pa.py_buffer(self.text)]
        cells = pa.Array.from_buffers(
            pa.large_binary(), len(self.cell_starts) - 1, buffers
        ).take(value_indices)
        is_quoted = self.text.take(self.cell_starts.take(value_indices)) == _QUOTE
        unquoted = pc.replace_substring(
            pc.binary_slice(cells.filter(is_quoted), 1, -2), '""', '"'
        )
        values = pc.replace_with_mask(
            pc.binary_slice(cells, 0, -1), is_quoted, unquoted
        )
        return has_value, values.cast(pa.string(), safe=False)

    def _has_text(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        sizes = stops - starts
        return (sizes != len(",")) & (
            (sizes != len('"",')) | (self.text.take(starts) != _QUOTE)
        )


def split_records(lines: pa.Array, width: int) -> Iterator[Records]:
    """Parse the lines in slices. A line that is not a valid RFC 4180 record is treated as having no cells."""
    for line_slice in slice_by_bytes(lines, BYTES_PER_PIECE):
        terminated_lines = pc.binary_join_element_wise(
            lines[line_slice].cast(pa.binary()), b"", b","
        )
        is_well_formed = pc.match_substring_regex(
            terminated_lines, _WELL_FORMED_CELLS
        ).fill_null(False)
        yield Records(pc.if_else(is_well_formed, terminated_lines, b""), width)


def slice_by_bytes(lines: pa.Array, n_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``n_bytes`` covering all lines. An oversized line gets its own slice."""
    byte_offsets = np.append(
        0, np.cumsum(pc.binary_length(lines).fill_null(0).to_numpy(), dtype=np.int64)
    )
    start = 0
    while start < len(lines):
        stop = max(
            start + 1,
            int(np.searchsorted(byte_offsets, byte_offsets[start] + n_bytes, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def scatter_with_nulls(values: pa.Array, is_present: np.ndarray) -> pa.Array:
    """Scatter ``values`` to the positions where ``is_present`` is true, filling the rest with nulls."""
    return values.take(
        pa.array(np.cumsum(is_present, dtype=np.int32) - 1, mask=~is_present)
    )


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes)).astype(np.int32)
