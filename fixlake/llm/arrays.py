"""NumPy helpers for ragged arrays, stored as flattened values and per-row lengths."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset, followed by the last row's end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``range(start, start + length)`` for all rows."""
    row_offsets = offsets(lengths)
    return np.arange(row_offsets[-1]) + np.repeat(starts - row_offsets[:-1], lengths)


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each row's integers or booleans. An empty row sums to 0."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets(lengths)])


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 bits using the SplitMix64 output function."""
    bits = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return bits ^ bits >> 31


def composite_key(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Hash integer columns into one 64-bit key per row. A single column is returned unchanged."""
    return reduce(lambda acc, column: splitmix64(acc).view(np.int64) ^ column, columns)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row lengths of an Arrow list column without nulls."""
    lengths = np.asarray(pc.list_value_length(lists), np.int64)
    return np.asarray(pc.list_flatten(lists)), lengths


def to_lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)
