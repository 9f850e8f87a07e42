"""Order monitors. Each consumes a stream of log lines and keeps one table up to date."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when
from pyspark.sql.streaming import StreamingQuery

from fixlake.functions import times
from fixlake.functions.sql import is_in
from fixlake.functions.values import DECIMAL, INTEGER, TIMESTAMP
from fixlake.operators.asof import asof_join
from fixlake.operators.columns import read_tags
from fixlake.operators.decode import filter_intact_by_type
from fixlake.operators.latest import greatest_per_key
from fixlake.operators.spans import Spans
from fixlake.runtime.scratch import Scratch
from fixlake.sinks.changes import ChangeLog
from fixlake.sinks.tables import Table
from fixlake.sources.lines import log_records
from fixlake.streaming.runner import StreamOptions, start_foreach_batch

CLOCK_DRIFT_SECONDS = 1
ACK_TIMEOUT_SECONDS = 60

# The OrdStatus codes of an order that can still trade: new, partially filled and replaced.
WORKING_STATUSES = ("0", "1", "5")

_MATCH_TOLERANCE_SECONDS = CLOCK_DRIFT_SECONDS + ACK_TIMEOUT_SECONDS
_IS_WORKING = is_in("ord_status", WORKING_STATUSES)
_ORDER_KEY = ["exchange_name", "order_id"]
_CLIENT_ORDER_KEY = ["exchange_name", "sender", "cl_ord_id", "day"]


def start_open_orders(
    lines: DataFrame, table_name: str, options: StreamOptions
) -> StreamingQuery:
    """Track working orders using the latest execution report for each order.

    For a closed order, the state keeps only enough to stop a late or resent report from reopening
    it. Each batch appends to a changelog; :func:`read_open_orders` resolves the current state, and
    compaction removes closed orders from the table.
    """
    detail_columns = ["symbol", "order_qty", "cum_qty"]
    reports = (
        read_tags(
            filter_intact_by_type(log_records(lines), "8"),
            order_id=37,
            ord_status=39,
            originally_sent=(122, TIMESTAMP),
            sent=(52, TIMESTAMP),
            seq_num=(34, INTEGER),
            symbol=55,
            order_qty=(38, DECIMAL),
            cum_qty=(14, DECIMAL),
        )
        .withColumn("event_time", coalesce("originally_sent", "sent"))
        .dropna(subset=["order_id", "ord_status", "event_time"])
        .withColumns(
            {name: when(expr(_IS_WORKING), col(name)) for name in detail_columns}
        )
        .select(
            *_ORDER_KEY,
            "event_time",
            "ord_status",
            *detail_columns,
            "seq_num",
            "line_id",
        )
    )
    latest_reports = greatest_per_key(
        reports, _ORDER_KEY, ["event_time", "seq_num", "line_id"]
    )
    changes = latest_reports.drop("seq_num", "line_id")
    changelog = _open_orders_changelog(lines.sparkSession, table_name)
    changelog.prepare(changes.schema)
    return start_foreach_batch(
        changes, partial(changelog.apply, compact_every=options.compact_every), options
    )


def read_open_orders(spark: SparkSession, table_name: str) -> DataFrame:
    """Return one row per working order."""
    return _open_orders_changelog(spark, table_name).read()


def start_ack_latencies(
    lines: DataFrame, table_name: str, options: StreamOptions
) -> StreamingQuery:
    """Track each new order with the latency and status of its first acknowledgement, if any.

    Either may arrive days before the other, so both are stored in ``<table_name>_events``,
    partitioned by order date. Each batch reads the events within two minutes of its own, rematches
    only the affected client order IDs, and appends the results for :func:`read_ack_latencies`.
    Duplicate events written by a replayed batch do not affect the results.
    """
    changelog = _ack_latencies_changelog(lines.sparkSession, table_name)
    events_table = changelog.table.beside("events", "day")
    events = _extract_orders_and_acks(lines)

    def update_latencies(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(batch_df.sparkSession) as scratch:
            new_events = scratch.stage(batch_df).rows
            events_table.append(
                events_table.well_sized(new_events, "exchange_name", "second")
            )
            hourly_spans = Spans.covering(new_events, "second", times.SECONDS_PER_HOUR)
            spans = hourly_spans.bridged(times.SECONDS_PER_HOUR)
            nearby_events = events_table.read().filter(
                spans.seconds_within(2 * _MATCH_TOLERANCE_SECONDS)
            )
            # Only orders within the tolerance have all their possible acks in nearby_events.
            candidates = nearby_events.filter(
                f"NOT is_order OR {spans.seconds_within(_MATCH_TOLERANCE_SECONDS)}"
            )
            affected_keys = new_events.select(_CLIENT_ORDER_KEY).distinct()
            affected_events = candidates.join(affected_keys, _CLIENT_ORDER_KEY, "semi")
            changelog.apply(
                _compute_latencies(affected_events), batch_id, options.compact_every
            )

    events_table.prepare(events.schema)
    changelog.prepare(_compute_latencies(events_table.read()).schema)
    return start_foreach_batch(events, update_latencies, options)


def read_ack_latencies(spark: SparkSession, table_name: str) -> DataFrame:
    """Return one row per order, with its acknowledgement if one has arrived."""
    return _ack_latencies_changelog(spark, table_name).read()


def _open_orders_changelog(spark: SparkSession, table_name: str) -> ChangeLog:
    return ChangeLog(
        Table(spark, table_name, ("exchange_name",)), _ORDER_KEY, _IS_WORKING
    )


def _ack_latencies_changelog(spark: SparkSession, table_name: str) -> ChangeLog:
    return ChangeLog(
        Table(spark, table_name, ("day",)), [*_CLIENT_ORDER_KEY, "order_time"]
    )


def _extract_orders_and_acks(lines: DataFrame) -> DataFrame:
    """Extract order and ack events. Acks near midnight are emitted for both possible order dates."""
    messages = read_tags(
        filter_intact_by_type(log_records(lines), "D", "8"),
        source=49,
        target=56,
        cl_ord_id=11,
        sent=(52, TIMESTAMP),
        ord_status=39,
    )
    order_days = f"""IF(msg_type = 'D', array(date(sent)), array_distinct(array(
        date(sent - INTERVAL {ACK_TIMEOUT_SECONDS} SECONDS),
        date(sent + INTERVAL {CLOCK_DRIFT_SECONDS} SECONDS))))"""
    return messages.dropna(subset=["source", "target", "cl_ord_id", "sent"]).selectExpr(
        "exchange_name",
        "IF(msg_type = 'D', source, target) AS sender",
        "cl_ord_id",
        "msg_type = 'D' AS is_order",
        "sent",
        f"{times.epoch_seconds('sent')} AS second",
        "line_id",
        "ord_status",
        f"explode({order_days}) AS day",
    )


def _compute_latencies(events: DataFrame) -> DataFrame:
    """Compute the latency from each order to its first acknowledgement.

    Times and line IDs are inverted so the as-of join picks the earliest ack, breaking ties by
    lowest line ID.
    """
    sent_micros = times.epoch_micros("sent")
    drift_micros = CLOCK_DRIFT_SECONDS * times.MICROS_PER_SECOND
    ack_struct = f"struct(~line_id AS precedence, {sent_micros} AS micros, ord_status)"
    inverted_events = events.selectExpr(
        *_CLIENT_ORDER_KEY,
        f"IF(is_order, {drift_micros}, 0) - {sent_micros} AS at",
        f"IF(is_order, NULL, {ack_struct}) AS match",
    )
    tolerance_micros = _MATCH_TOLERANCE_SECONDS * times.MICROS_PER_SECOND
    return asof_join(inverted_events, _CLIENT_ORDER_KEY, tolerance_micros).selectExpr(
        *_CLIENT_ORDER_KEY,
        f"{times.from_epoch_micros(f'{drift_micros} - at')} AS order_time",
        f"match.micros - ({drift_micros} - at) AS latency_us",
        "match.ord_status",
    )
