"""Message traffic monitors. Each consumes a stream of log lines and keeps one table up to date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, octet_length, window
from pyspark.sql.streaming import StreamingQuery

from fixlake.functions.times import SECONDS_PER_HOUR, epoch_seconds
from fixlake.functions.values import INTEGER, TIMESTAMP
from fixlake.operators.columns import read_tags
from fixlake.operators.decode import FAULTS, decode, intact
from fixlake.operators.latest import least_per_key
from fixlake.operators.spans import Spans
from fixlake.runtime.scratch import Scratch
from fixlake.sinks.tables import Table
from fixlake.sources.configs import TEXT
from fixlake.sources.exchanges import Exchanges
from fixlake.sources.lines import log_records, selected
from fixlake.streaming.runner import StreamOptions, start_foreach_batch

CONNECTION_KEY = ["exchange_name", "sender", "target"]


def start_message_rates(
    lines: DataFrame, table_name: str, options: StreamOptions
) -> StreamingQuery:
    """Count intact messages per exchange in one-minute windows of sending time.

    The state has one row per exchange and minute. Each batch rewrites only the affected days.
    """
    minute_counts = (
        read_tags(intact(log_records(lines)), sent=(52, TIMESTAMP), poss_dup=43)
        .groupBy("exchange_name", window("sent", "1 minute"))
        .agg(
            count("*").alias("messages"),
            expr("count_if(msg_type = 'D') AS orders"),
            expr("count_if(poss_dup = 'Y') AS resends"),
            F.sum(octet_length("fix_message")).alias("message_bytes"),
        )
    )
    return _upsert_totals(minute_counts, "minute_start", table_name, options)


def start_quarantine_alerts(
    lines: DataFrame, exchanges: Exchanges, table_name: str, options: StreamOptions
) -> StreamingQuery:
    """Flag sliding windows in which more than 10% of an exchange's records are invalid.

    Windows cover 24 hours of landing time and slide every 6 hours.
    """
    fault_counts_sql = ", ".join(
        f"struct(-count_if(fault = '{f}') AS rank, '{f}' AS name)" for f in FAULTS
    )
    window_counts = (
        decode(log_records(selected(lines, exchanges, TEXT)), exchanges.protocols)
        .groupBy("exchange_name", window("landed_at", "24 hours", "6 hours"))
        .agg(
            count("*").alias("total"),
            count("fault").alias("quarantined"),
            expr("10 * count(fault) > count(*) AS alert"),
            expr(
                f"IF(count(fault) > 0, least({fault_counts_sql}).name, NULL) AS top_fault"
            ),
        )
    )
    return _upsert_totals(window_counts, "window_start", table_name, options)


def start_resend_dedup(
    lines: DataFrame, table_name: str, options: StreamOptions
) -> StreamingQuery:
    """Deduplicate resent and redelivered messages, appending each message once.

    Each batch is anti-joined against the target table, which avoids an unbounded state store.
    Duplicates share the original sending time, and files are sorted by it, so a batch scans only
    the time ranges it covers.
    """
    dedup_key = [*CONNECTION_KEY, "seq_num", "msg_type", "first_sent"]
    table = Table(lines.sparkSession, table_name, ("day",))
    messages = (
        read_tags(
            intact(log_records(lines)),
            sender=49,
            target=56,
            seq_num=(34, INTEGER),
            originally_sent=(122, TIMESTAMP),
            sent=(52, TIMESTAMP),
        )
        .withColumn("first_sent", coalesce("originally_sent", "sent"))
        .dropna(subset=dedup_key)
        .selectExpr(*dedup_key, "line_id", "fix_message", "date(first_sent) AS day")
        .withColumn("second", expr(epoch_seconds("first_sent")))
    )

    def append_new_messages(batch_df: DataFrame, _: int) -> None:
        with Scratch(batch_df.sparkSession) as scratch:
            deduped_df = scratch.stage(
                least_per_key(batch_df, dedup_key, ["line_id"])
            ).rows
            spans = Spans.covering(deduped_df, "second", SECONDS_PER_HOUR)
            new_messages = deduped_df.join(
                table.read().filter(spans.seconds_within(0)), dedup_key, "anti"
            )
            table.append(table.well_sized(new_messages, "exchange_name", "second"))

    table.prepare(messages.schema)
    return start_foreach_batch(messages, append_new_messages, options)


def _upsert_totals(
    totals: DataFrame, time_column: str, table_name: str, options: StreamOptions
) -> StreamingQuery:
    """Upsert the updated windows. Rows hold running totals, so replaying a batch is idempotent."""
    table = Table(totals.sparkSession, table_name, ("day",))
    output_df = totals.selectExpr(
        "exchange_name",
        f"window.start AS {time_column}",
        "* EXCEPT (exchange_name, window)",
        "date(window.start) AS day",
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(batch_df, ["exchange_name", time_column])

    table.prepare(output_df.schema)
    return start_foreach_batch(output_df, upsert_batch, options)
