"""Compress integer columns so that a batch can be shuffled as a few small rows."""

from collections.abc import Iterable, Iterator
from io import BytesIO

import numpy as np
import zstandard

from fixlake.llm import arrays

# Values in [0, WIDE) take at most two bytes. WIDE is the sentinel for values stored at full width.
WIDE = 2**16 - 1


def pack(first_column: np.ndarray, *other_columns: np.ndarray) -> bytes:
    """Compress columns of arbitrary lengths by byte plane, delta-encoding the first column."""
    parts = []
    for column in (np.diff(first_column, prepend=0), *other_columns):
        values = column.astype("<u8")
        parts += [np.minimum(values, WIDE).astype("<u2"), values[values >= WIDE]]
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = [
        compressor.compress(np.array([len(parts), *map(len, parts)], "<i8").tobytes())
    ]
    for part in filter(len, parts):
        for plane in part.view(np.uint8).reshape(-1, part.itemsize).T:
            chunks.append(compressor.compress(plane.copy()))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack(payload: bytes) -> list[np.ndarray]:
    """Decompress the output of :func:`pack` into the original columns."""
    data = BytesIO(zstandard.ZstdDecompressor().decompressobj().decompress(payload))
    lengths = np.frombuffer(
        data.read(8 * int.from_bytes(data.read(8), "little")), "<i8"
    )
    columns = []
    for n_values, n_wide in lengths.reshape(-1, 2):
        low, high = np.frombuffer(data.read(2 * n_values), np.uint8).reshape(2, -1)
        wide = np.frombuffer(data.read(8 * n_wide), np.uint8).reshape(8, -1)
        column = high.astype(np.int64) << 8 | low
        column[column == WIDE] = np.stack(wide, axis=1).view("<i8").ravel()
        columns.append(column)
    return [np.cumsum(columns[0]), *columns[1:]]


def sum_by_key(payloads: Iterable[bytes], width: int = 1) -> list[np.ndarray]:
    """Group the packed rows by their first ``width`` columns and sum the remaining columns.

    With a single key column, the result is sorted by key. Buffered payloads are merged whenever
    they outgrow the running aggregate, so memory use scales with the number of distinct keys.
    """
    partials, pending_rows = [], 0
    for payload in payloads:
        partials.append(unpack(payload))
        pending_rows += len(partials[-1][0])
        if pending_rows > len(partials[0][0]):
            partials = [_merged(partials, width)]
            pending_rows = 0
    return _merged(partials, width)


def group_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard id with its row indices in ascending order."""
    # NumPy uses a linear-time radix sort for narrow integer types.
    sort_indices = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    for start, length in zip(*arrays.runs(shards[sort_indices])):
        yield int(shards[sort_indices[start]]), sort_indices[start : start + length]


def _merged(partials: list[list[np.ndarray]], width: int) -> list[np.ndarray]:
    """Merge ``partials`` by key, clearing the list in place to free columns once they are copied."""
    columns = [*map(np.concatenate, zip(*partials))]
    partials.clear()
    keys = arrays.composite_key(columns[:width])
    sort_indices = np.argsort(keys)
    starts, lengths = arrays.runs(keys[sort_indices])
    key_columns = [columns.pop(0)[sort_indices[starts]] for _ in range(width)]
    return [
        *key_columns,
        *(arrays.row_sums(column[sort_indices], lengths) for column in columns),
    ]
