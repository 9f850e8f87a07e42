"""Helpers for joining per-key results back to their source rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join on identically named key columns using null-safe equality.

    ``lookup_df`` should be read from storage rather than aggregated in the same plan. Spark can
    then broadcast it if it is small, or otherwise split skewed partitions across tasks.
    """
    aliases = {key: f"{key} of the facts" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def wrap_rows_in_struct(df: DataFrame, *columns) -> DataFrame:
    """Select ``columns`` plus the full row, nested in a ``row`` struct to avoid name collisions."""
    return df.select(struct("*").alias("row"), *columns)
