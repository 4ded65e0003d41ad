"""Ragged arrays: variable-length sequences in one flat NumPy array, for use within a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Ragged(NamedTuple):
    """A ragged array in which sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array, dtype: type = np.uint8) -> Ragged:
        """Read the bytes of a string or binary column as ``dtype``. Nulls become empty sequences."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per sequence."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.size, buffers).cast(
            pa.binary()
        )

    @property
    def size(self) -> int:
        """The number of sequences."""
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets).astype(np.int64, copy=False)

    def firsts(self) -> np.ndarray:
        """Return the start offsets of the non-empty sequences."""
        return self.offsets[:-1][self.lengths > 0]

    def owners(self) -> np.ndarray:
        """Return the parent sequence index of every value."""
        return np.repeat(np.arange(self.size), self.lengths)

    def owners_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the parent sequence indices of the values at ``positions``."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` per sequence. ``terms`` must be aligned with ``values``."""
        totals = np.zeros(
            self.size, np.float64 if terms.dtype.kind == "f" else np.int64
        )
        totals[self.lengths > 0] = np.add.reduceat(
            terms, self.firsts(), dtype=totals.dtype
        )
        return totals

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> Ragged:
        """Copy ranges of the values, which may overlap, into new sequences."""
        return Ragged(
            self.values[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    positions = np.arange(offsets[-1])
    positions += np.repeat(starts - offsets[:-1], lengths)
    return positions


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that split an array into runs of equal values."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def encode(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values`` and return the zero-based indices and the dictionary."""
    encoded = (
        values if isinstance(values, pa.Array) else pa.array(values)
    ).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def find(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the query keys found in ``sorted_keys`` and the indices of the matches."""
    indices = np.searchsorted(sorted_keys, query_keys)
    is_found = indices < len(sorted_keys)
    is_found[is_found] = sorted_keys[indices[is_found]] == query_keys[is_found]
    return is_found, indices[is_found]


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
