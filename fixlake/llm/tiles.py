"""Compare the left and right rows of arbitrarily large groups in tiles of bounded size.

Each side of a group is hash-partitioned into chunks, and each pair of left and right chunks forms
a tile. This spreads a large group across many tasks without materializing pairs as rows.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr, greatest, lit, pmod, row_number, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fixlake.llm import arrays
from fixlake.llm.workers import map_batches

_OUTPUT_ROWS = 10_000
_VALUES_PER_CHUNK = 4096


@dataclass(frozen=True)
class Side:
    """One side of a comparison: its row membership predicate and its chunk count per group."""

    holds: Column
    chunks: Column


@dataclass(frozen=True)
class Tile:
    """A batch of rows and the row indices of each side. A row may belong to both sides."""

    rows: pa.RecordBatch
    left: np.ndarray
    right: np.ndarray

    def overlaps(self, column: str) -> np.ndarray:
        """Return the set intersection size for each left/right pair. Not valid for self-pairs."""
        values, lengths = arrays.from_lists(self.rows[column])
        order = np.argsort(values)
        _, frequencies = arrays.runs(values[order])
        row_indices = arrays.owners(lengths)[order][
            np.repeat(frequencies > 1, frequencies)
        ]
        shared_value_ids = arrays.owners(frequencies[frequencies > 1])
        counts = np.zeros((len(self.left), len(self.right)), np.int64)
        for start, length in zip(*arrays.runs(shared_value_ids // _VALUES_PER_CHUNK)):
            col_indices = shared_value_ids[start : start + length] % _VALUES_PER_CHUNK
            incidence = np.zeros((len(lengths), col_indices[-1] + 1), np.float32)
            incidence[row_indices[start : start + length], col_indices] = 1
            counts += (incidence[self.left] @ incidence[self.right].T).astype(np.int64)
        return counts


def map_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    sides: tuple[Side, Side],
    passthrough_cols: Sequence[str],
    compare: Callable[[Tile], Iterable[Sequence[np.ndarray]]],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to each tile with rows on both sides and return the columns it yields.

    Tiles contain ``passthrough_cols``, the first of which is hashed to assign rows to chunks.
    """
    chunked_df = df
    for name, side in zip(("left", "right"), sides):
        num_chunks = greatest(ceil(side.chunks), lit(1)).cast("int")
        chunk_id = when(side.holds, pmod(F.hash(passthrough_cols[0]), num_chunks))
        chunked_df = chunked_df.withColumns(
            {f"{name}_chunks": num_chunks, f"{name}_chunk": chunk_id}
        )
    tiles = expr("""inline(array_union(
        transform(sequence(0, right_chunks - 1), n -> (left_chunk AS tile_row, n AS tile_column)),
        transform(sequence(0, left_chunks - 1), n -> (n AS tile_row, right_chunk AS tile_column))
    ))""")
    tiled_df = chunked_df.select(
        *group_cols, *passthrough_cols, "left_chunk", "right_chunk", tiles
    )
    tile_window = Window.partitionBy(*group_cols, "tile_row", "tile_column").orderBy(
        passthrough_cols[0]
    )
    ordered_df = tiled_df.dropna(subset=["tile_row", "tile_column"]).select(
        *passthrough_cols,
        (row_number().over(tile_window) == 1).alias("opens_tile"),
        expr("left_chunk <=> tile_row AS on_left"),
        expr("right_chunk <=> tile_column AS on_right"),
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(parts: list[Sequence[np.ndarray]]) -> pa.RecordBatch:
        return pa.record_batch(
            list(map(np.concatenate, zip(*parts))), schema=arrow_schema
        )

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, num_rows = [], 0
        for tile_batch in _rebatch_by_tile(batches):
            left, right = (
                np.flatnonzero(tile_batch[side]) for side in ("on_left", "on_right")
            )
            for part in (
                compare(Tile(tile_batch, left, right))
                if len(left) and len(right)
                else ()
            ):
                parts.append(part)
                num_rows += len(part[0])
            if num_rows >= _OUTPUT_ROWS:
                yield build_batch(parts)
                parts, num_rows = [], 0
        if parts:
            yield build_batch(parts)

    return map_batches(ordered_df, compare_tiles, schema)


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches by tile. Most tiles are tiny, and a grouped map would send each separately."""
    pending = []
    for batch in batches:
        start = 0
        for boundary in np.flatnonzero(batch["opens_tile"]):
            if pending or boundary:
                yield pa.concat_batches([*pending, batch[start:boundary]])
            pending, start = [], boundary
        pending.append(batch[start:])
    if pending:
        yield pa.concat_batches(pending)
