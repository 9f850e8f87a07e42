"""Run NumPy and Arrow code in Python workers and release unused memory after each task.

Spark reuses workers, and their allocators retain the memory freed by the largest task so far.
NumPy and Arrow cannot reuse each other's memory, and the JVM can use neither. Without releasing it,
an executor running a chain of operators would need the sum of their peak memory usage.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow``, running each task inside :func:`use_system_memory_pool`."""

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        with use_system_memory_pool():
            yield from func(batches)

    return df.mapInArrow(run, schema)


def use_system_memory_pool() -> ExitStack:
    """Make Arrow share NumPy's allocator in a ``with`` block, and release unused memory on exit.

    Arrow's default allocator requests huge pages, which Linux may repopulate in an idle worker.
    """
    stack = ExitStack()
    stack.callback(release_memory)
    stack.callback(pa.set_memory_pool, pa.default_memory_pool())
    pa.set_memory_pool(pa.system_memory_pool())
    # Only the active pool can release memory, so release before and after restoring the original.
    stack.callback(release_memory)
    return stack


def release_memory() -> None:
    """Release unused memory from Arrow's active memory pool."""
    pa.default_memory_pool().release_unused()
