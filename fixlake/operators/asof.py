"""A skew-resistant as-of join with a time tolerance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, isnull, last


def asof_join(df: DataFrame, key_cols: Sequence[str], tolerance: int) -> DataFrame:
    """Match each distinct probe to the latest event at most ``tolerance`` before it.

    ``df`` has the ``key_cols``, an integer timestamp ``at``, and ``match``, which is null for probe
    rows and holds the value to return for events. Both bounds are inclusive. Timestamp ties are
    broken by the largest ``match``. Negate the timestamps to match the earliest following event.

    Each probe matches at most one event. Time is divided into buckets of width ``tolerance``, each
    event is replicated to the next bucket, and rows with the same timestamp are aggregated before
    the shuffle. Each window partition thus covers one bucket of one key, with one row per timestamp.
    """
    bucket = f"(at - pmod(at, {tolerance})) DIV {tolerance}"
    target_buckets = f"sequence({bucket}, {bucket} + int(match IS NOT NULL))"
    by_timestamp = (
        df.selectExpr(
            *key_cols, "at", "match", f"explode_outer({target_buckets}) AS slice"
        )
        .groupBy(*key_cols, "slice", "at")
        .agg(F.max("match").alias("event"), bool_or(isnull("match")).alias("probed"))
    )
    bucket_window = Window.partitionBy(*key_cols, "slice").orderBy("at")
    running_window = bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    timestamped_event = expr("IF(event IS NULL, NULL, struct(at, event))")
    return (
        by_timestamp.withColumn(
            "latest", last(timestamped_event, ignorenulls=True).over(running_window)
        )
        .filter("probed")
        .selectExpr(
            *key_cols,
            "at",
            f"IF(at - latest.at <= {tolerance}, latest.event, NULL) AS match",
        )
    )
