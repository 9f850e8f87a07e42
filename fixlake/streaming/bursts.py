"""Sessionize each connection's traffic into bursts, exposing the inactivity gaps between them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fixlake.functions.values import TIMESTAMP
from fixlake.operators.columns import read_tags
from fixlake.operators.decode import intact
from fixlake.runtime.scratch import Scratch
from fixlake.sinks.tables import Table
from fixlake.sources.lines import log_records
from fixlake.streaming.runner import StreamOptions, start_foreach_batch
from fixlake.streaming.traffic import CONNECTION_KEY

MAX_GAP_SECONDS = 120

_COUNT_COLUMNS = ["messages", "heartbeats", "logouts"]
_DAILY_BURSTS_SCHEMA = """
    exchange_name string, sender string, target string, first_time timestamp_ntz,
    last_time timestamp_ntz, messages bigint, heartbeats bigint, logouts bigint, batch_id bigint,
    day date"""


def start_session_bursts(
    lines: DataFrame, table_name: str, options: StreamOptions
) -> StreamingQuery:
    """Group each connection's messages into bursts separated by gaps of more than two minutes.

    Each batch is pre-aggregated by connection and two-minute tumbling window, whose messages always
    belong to one burst. These rows are merged with that day's stored bursts, so even the busiest
    connection has at most 1,440 rows per window partition, and a late message can still merge two
    bursts. Stored bursts are split at midnight so each day can be rewritten independently;
    :func:`read_bursts` merges them on read.
    """
    table = Table(lines.sparkSession, table_name, ("day",))
    messages = (
        read_tags(
            intact(log_records(lines)), sender=49, target=56, sent=(52, TIMESTAMP)
        )
        .dropna(subset=["sender", "target", "sent"])
        .select(*CONNECTION_KEY, "sent", "msg_type")
    )

    def update_bursts(batch_df: DataFrame, batch_id: int) -> None:
        # Avoid double counting on retry: a burst stored by this batch already includes its counts.
        agg_template = (
            f"coalesce(max({{0}}) FILTER (WHERE batch_id = {batch_id}), sum({{0}}))"
        )

        def merge_with_existing(existing_df: DataFrame) -> DataFrame:
            intervals = existing_df.unionByName(window_counts, allowMissingColumns=True)
            bursts = _merge_intervals(intervals, [*CONNECTION_KEY, "day"], agg_template)
            return table.well_sized(bursts.withColumn("batch_id", lit(batch_id)))

        with Scratch(batch_df.sparkSession) as scratch:
            window_counts = scratch.stage(_aggregate_by_window(batch_df)).rows
            table.rewrite(window_counts, merge_with_existing)

    table.prepare(StructType.fromDDL(_DAILY_BURSTS_SCHEMA))
    return start_foreach_batch(messages, update_bursts, options)


def read_bursts(spark: SparkSession, table_name: str) -> DataFrame:
    """Return one row per burst, merged across days. Only bursts near midnight are shuffled."""
    max_gap = f"INTERVAL {MAX_GAP_SECONDS} SECONDS"
    near_midnight = expr(f"date(first_time - {max_gap}) < date(last_time + {max_gap})")
    daily_bursts = Table(spark, table_name).read()
    merged_bursts = _merge_intervals(
        daily_bursts.filter(near_midnight), CONNECTION_KEY, "sum({0})"
    )
    return merged_bursts.union(
        daily_bursts.filter(~near_midnight).select(merged_bursts.columns)
    )


def _aggregate_by_window(messages: DataFrame) -> DataFrame:
    return (
        messages.groupBy(*CONNECTION_KEY, window("sent", f"{MAX_GAP_SECONDS} seconds"))
        .agg(
            F.min("sent").alias("first_time"),
            F.max("sent").alias("last_time"),
            count("*").alias("messages"),
            expr("count_if(msg_type = '0') AS heartbeats"),
            expr("count_if(msg_type = '5') AS logouts"),
        )
        .selectExpr("* EXCEPT (window)", "date(first_time) AS day")
    )


def _merge_intervals(
    intervals: DataFrame, key_columns: Sequence[str], agg_template: str
) -> DataFrame:
    """Merge intervals at most ``MAX_GAP_SECONDS`` apart; ``agg_template`` aggregates each count."""
    window_spec = Window.partitionBy(key_columns).orderBy("first_time")
    preceding_rows = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    exceeds_gap = f"first_time > reached + INTERVAL {MAX_GAP_SECONDS} SECONDS"
    return (
        intervals.withColumn("reached", F.max("last_time").over(preceding_rows))
        .withColumn("burst", count_if(expr(exceeds_gap)).over(window_spec))
        .groupBy(*key_columns, "burst")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            *(
                expr(agg_template.format(column)).alias(column)
                for column in _COUNT_COLUMNS
            ),
        )
        .drop("burst")
    )
