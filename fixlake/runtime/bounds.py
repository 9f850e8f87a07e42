"""Collect and broadcast helpers that enforce size limits."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_BYTES = 256 * 1024 * 1024
MAX_BROADCAST_SHARE_OF_HEAP = 1 / 16


class LimitExceededError(RuntimeError):
    """Raised when job metadata, such as configs or partition names, exceeds its size limit."""


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising :class:`LimitExceededError` instead of truncating at ``limit``."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise LimitExceededError(f"there are more than {limit} {description}")
    return collected


def fits_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether ``size`` bytes is within the broadcast limit.

    Building a broadcast takes several times its size in memory, so a small driver heap lowers the
    limit.
    """
    max_heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return size <= min(
        MAX_BROADCAST_BYTES, max_heap_bytes * MAX_BROADCAST_SHARE_OF_HEAP
    )


def broadcast_within_limit(rows: DataFrame, size: int) -> DataFrame:
    """Hint a broadcast join if ``size`` bytes is within the limit, otherwise a sort-merge join."""
    return (
        broadcast(rows)
        if fits_broadcast(rows.sparkSession, size)
        else rows.hint("merge")
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it starts no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, spark_schema), spark_schema)


def create_lookup_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a lookup DataFrame from local rows, broadcast if it fits and shuffled otherwise."""
    spark_schema = StructType.fromDDL(schema)
    table = _to_arrow_table(rows, spark_schema)
    return broadcast_within_limit(
        spark.createDataFrame(table, spark_schema), table.nbytes
    )


def _to_arrow_table(rows: Sequence[tuple], spark_schema: StructType) -> pa.Table:
    columns = [[row[i] for row in rows] for i in range(len(spark_schema))]
    return pa.table(columns, schema=to_arrow_schema(spark_schema))
