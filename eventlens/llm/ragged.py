"""Ragged arrays stored as flat values and offsets, used by tasks to process texts in batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


class RaggedArray:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Null Arrow rows become empty rows."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> RaggedArray:
        """Build a ragged byte array from Arrow binary values or UTF-8 strings."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array, fill_value: int = -1) -> RaggedArray:
        values = lists.flatten().fill_null(fill_value).to_numpy()
        return cls.of_lengths(values, lists.value_lengths().fill_null(0).to_numpy())

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self):
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def first_positions(self) -> np.ndarray:
        """Return the start offset of each non-empty row."""
        return self.offsets[:-1][self.lengths() > 0]

    def take(self, indices: np.ndarray) -> RaggedArray:
        starts = self.offsets[indices]
        return gather(self.values, starts, self.offsets[indices + 1] - starts)

    def keep(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean ``mask``, preserving the number of rows."""
        positions = np.flatnonzero(mask)
        return RaggedArray(
            self.values[positions], np.searchsorted(positions, self.offsets)
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
    """Gather slices of ``values`` into a ragged array, one row per (start, length) pair."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    positions = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
    return RaggedArray(values[positions], offsets)


def matrix_to_ragged(matrix: np.ndarray) -> RaggedArray:
    return RaggedArray(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
