"""Completeness and duplicate checks on loaded tables, sequence numbers and drop copies."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    to_date,
)

from fixlake.functions.sql import percent
from fixlake.functions.times import from_weekday_number, weekday_number
from fixlake.functions.values import DECIMAL, INTEGER, TIMESTAMP
from fixlake.functions.wire import SOH
from fixlake.operators.columns import read_tags
from fixlake.operators.decode import decode, intact, filter_intact_by_type
from fixlake.operators.gaps import find_gaps
from fixlake.sources.configs import CSV, TEXT
from fixlake.sources.lake import Lake


def post_write_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parsed and quarantined rows per exchange, and the rows parsed by the latest load."""
    load_counts = (
        _union_parsed_and_quarantined(Lake(spark, data_dir))
        .groupBy("exchange_name", "parsed_at")
        .agg(
            count_if("parsed").alias("parsed"), count_if(~col("parsed")).alias("other")
        )
    )
    return load_counts.groupBy("exchange_name").agg(
        F.sum("parsed").alias("parsed_rows"),
        F.sum("other").alias("quarantine_rows"),
        count("parsed_at").alias("loads"),
        F.max("parsed_at").alias("last_parsed_at"),
        expr("coalesce(max_by(parsed, parsed_at), 0) AS last_load_rows"),
        expr(f"{percent('sum(parsed)', 'sum(parsed + other)')} AS success_rate"),
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each file's row numbers occur exactly once across parsed and quarantined rows."""
    row_counts = (
        _union_parsed_and_quarantined(Lake(spark, data_dir))
        .filter("row_num >= 1")
        .groupBy("exchange_name", "file_name", "row_num")
        .agg(
            count_if("parsed").alias("parsed"), count_if(~col("parsed")).alias("other")
        )
    )
    file_stats = row_counts.groupBy("exchange_name", "file_name").agg(
        expr("max(row_num) AS last_row"),
        expr("count_if(other = 0) AS parsed_only"),
        expr("count_if(parsed = 0) AS quarantined_only"),
        expr("count_if(parsed > 0 AND other > 0) AS in_both"),
        expr("max(row_num) - count(*) AS missing"),
        expr("sum(greatest(parsed - 1, 0) + greatest(other - 1, 0)) AS surplus"),
    )
    return file_stats.selectExpr(
        "*", "in_both = 0 AND missing = 0 AND surplus = 0 AS balanced"
    )


def newest_parsed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently parsed rows per exchange."""
    order_by = desc("parsed_at"), "file_name", "row_num", "json_data"
    return _top_n_per_exchange(
        Lake(spark, data_dir).table("stored_messages"), 5, *order_by
    ).select("exchange_name", "place", "file_name", "row_num", "json_data", "parsed_at")


def quarantine_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most recently quarantined rows per exchange for manual review."""
    order_by = desc("quarantined_at"), "file_name", "row_num", "fix_message"
    return _top_n_per_exchange(
        Lake(spark, data_dir).table("stored_quarantine"), 20, *order_by
    ).select("exchange_name", "file_name", "row_num", "fix_message", "quarantined_at")


def quarantine_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode quarantined messages again and count them by exchange, day and failure reason."""
    lake = Lake(spark, data_dir)
    is_live = lake.protocols.covers()
    daily_total = "sum(row_count) OVER (PARTITION BY exchange_name, load_date)"
    return (
        decode(lake.stored_quarantine(), lake.protocols)
        .groupBy(
            "exchange_name",
            expr("date(quarantined_at) AS load_date"),
            expr(f"IF({is_live}, coalesce(fault, 'VALID'), 'NOT_LIVE') AS reason"),
        )
        .agg(
            count("*").alias("row_count"),
            count_distinct("file_name", "row_num").alias("records"),
            count_distinct("file_name").alias("file_names"),
        )
        .selectExpr("*", f"{percent('row_count', daily_total)} AS share")
    )


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing sequence numbers per daily session and direction.

    A gap is ``announced`` if a sequence reset just before it skips past its end.
    """
    session_key = ["exchange_name", "sender", "target", "session_date"]
    messages = read_tags(
        intact(Lake(spark, data_dir).records(TEXT)),
        sender=49,
        target=56,
        number=(34, INTEGER),
        sent=(52, TIMESTAMP),
        new_number=(36, INTEGER),
    )
    sequence_numbers = (
        messages.dropna(subset=["sender", "target", "number", "sent"])
        .withColumn("session_date", to_date("sent"))
        .groupBy(*session_key, "number")
        .agg(expr("max(new_number) FILTER (WHERE msg_type = '4') AS note"))
    )
    return find_gaps(sequence_numbers, session_key).selectExpr(
        *session_key,
        "gap_start",
        "gap_end",
        "gap_end - gap_start + 1 AS missing",
        "coalesce(note > gap_end, FALSE) AS announced",
    )


def missing_session_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of weekdays with no messages between a connection's active weekdays.

    Sequence numbers reset daily, so a log that never landed does not cause a sequence gap.
    """
    connection_key = ["exchange_name", "sender", "target"]
    messages = read_tags(
        intact(Lake(spark, data_dir).records(TEXT)),
        sender=49,
        target=56,
        sent=(52, TIMESTAMP),
    )
    daily_counts = (
        messages.dropna(subset=["sender", "target"])
        .filter("weekday(date(sent)) < 5")
        .groupBy(*connection_key, expr(f"{weekday_number('date(sent)')} AS number"))
        .agg(count("*").alias("note"))
    )
    # Each connection has few enough days to fit in a single window partition.
    return find_gaps(daily_counts, connection_key, range_bits=()).selectExpr(
        *connection_key,
        f"{from_weekday_number('gap_start')} AS first_day",
        f"{from_weekday_number('gap_end')} AS last_day",
        "gap_end - gap_start + 1 AS weekdays",
        "note AS messages_the_day_before",
    )


def drop_copy_reconciliation(
    spark: SparkSession,
    data_dir: str,
    exchange: str = "VELDRA",
    drop_copy: str = "VELDRA_DC",
) -> DataFrame:
    """Reconcile the executions in an exchange's text logs against its CSV drop copy feed."""
    lake = Lake(spark, data_dir)
    log_records = lake.records(TEXT).filter(col("exchange_name") == exchange)
    drop_copy_records = lake.records(CSV).filter(col("exchange_name") == drop_copy)
    records = log_records.withColumn("side", lit("log")).unionByName(
        drop_copy_records.withColumn("side", lit("copy"))
    )
    reports = filter_intact_by_type(
        records.filter(f"contains(fix_message, concat({SOH}, '32='))"), "8"
    )
    parsed_reports = read_tags(reports, exec_id=17, qty=(32, DECIMAL), px=(31, DECIMAL))
    executions = parsed_reports.filter("exec_id IS NOT NULL AND qty > 0")
    pivoted = executions.groupBy("exec_id").agg(
        *(
            expr(f"{agg_expr} FILTER (WHERE side = '{side}') AS {side}_{name}")
            for name, agg_expr in (
                ("qty", "min_by(qty, line_id)"),
                ("px", "min_by(px, line_id)"),
                ("records", "count(*)"),
            )
            for side in ("log", "copy")
        )
    )
    return pivoted.selectExpr(
        "*",
        """CASE WHEN copy_records = 0 THEN 'LOG_ONLY' WHEN log_records = 0 THEN 'COPY_ONLY'
                WHEN log_qty = copy_qty AND log_px <=> copy_px THEN 'MATCHED'
                ELSE 'DIFFERENT' END AS status""",
    )


def _union_parsed_and_quarantined(lake: Lake) -> DataFrame:
    parsed = lake.table("stored_messages").withColumn("parsed", lit(True))
    quarantined = lake.table("stored_quarantine").withColumn("parsed", lit(False))
    return parsed.unionByName(quarantined, allowMissingColumns=True)


def _top_n_per_exchange(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``n`` rows per exchange. Spark applies the limit per task before shuffling."""
    window = Window.partitionBy("exchange_name").orderBy(*order_by)
    return df.withColumn("place", row_number().over(window)).filter(col("place") <= n)
