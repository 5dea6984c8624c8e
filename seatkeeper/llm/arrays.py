"""Ragged arrays stored as flat `values` and row offsets (`bounds`): row i is `values[bounds[i]:bounds[i + 1]]`."""

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit integers. The mapping is collision-free."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_to_exponential(hashes: np.ndarray) -> np.ndarray:
    """Map the upper 40 bits of each hash to a standard exponential variate."""
    return -np.log(((hashes >> 24).view(np.int64) + 0.5) * 2.0**-40)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to cumulative row offsets."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    bounds = lengths_to_bounds(lengths)
    indices = np.repeat(starts - bounds[:-1], lengths)
    indices += np.arange(len(indices))
    return indices


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row bounds of a string or binary column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize a ragged array to an Arrow binary column with one entry per row."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
