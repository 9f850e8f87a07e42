"""Queries over landed files, their records and their redeliveries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, lead

from fixlake.functions.text import file_name
from fixlake.jobs.daily import build_run_calendar
from fixlake.operators.numbering import FILE_KEY, number_by_line_id
from fixlake.runtime.scratch import materialize_lookup
from fixlake.sources.archives import decode_archived_lines
from fixlake.sources.configs import CSV, TEXT
from fixlake.sources.lake import LINE_TABLES, Lake
from fixlake.sources.lines import (
    parse_csv_records,
    filter_csv_record_lines,
    selection_status,
)
from fixlake.sources.schedules import Schedule

SCHEDULE_OVERRIDES = {
    "OSTREL": Schedule("30 2 * * *", "America/New_York"),
    "KIRMEX": Schedule("0 8 * * *", "Asia/Tokyo"),
    "MARVOX": Schedule("0 11 * * *", "Europe/London"),
}


def source_file_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which landed files match each exchange's patterns and why the others are skipped."""
    lake = Lake(spark, data_dir)

    def get_file_statuses(source_format: str) -> DataFrame:
        lines = lake.table(LINE_TABLES[source_format])
        return (
            lines.groupBy("file_path", "exchange_name")
            .agg(count("*").alias("line_count"))
            .selectExpr(
                f"'{source_format}' AS source_format",
                "*",
                f"{selection_status(lake.exchanges, source_format)} AS status",
            )
        )

    return get_file_statuses(TEXT).union(get_file_statuses(CSV))


def csv_message_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the FIX message from each CSV record, with its file and row number."""
    lake = Lake(spark, data_dir)
    records = number_by_line_id(
        parse_csv_records(lake.table("csv_lines"), lake.configs)
    )
    return records.select(
        "file_path", "row_num", "exchange_name", "file_name", "fix_message"
    )


def encoded_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode archived log lines using each exchange's encoding, validating the original bytes."""
    lake = Lake(spark, data_dir)
    return decode_archived_lines(lake.table("log_blobs"), lake.configs)


def file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and deliveries, grouped and sorted by exchange and file name."""
    lake = Lake(spark, data_dir)
    return (
        _summarize_files(
            lake.table("log_lines").union(
                filter_csv_record_lines(lake.table("csv_lines"))
            )
        )
        .groupBy("exchange_name", "file_name")
        .agg(
            F.sum("line_count").alias("record_count"),
            count("*").alias("deliveries"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .orderBy("exchange_name", "file_name")
    )


def exchange_run_calendar(
    spark: SparkSession,
    data_dir: str,
    overrides: Mapping[str, Schedule] = SCHEDULE_OVERRIDES,
) -> DataFrame:
    """Assign selected files to scheduled runs in each exchange's time zone.

    Runs with no files are included. ``overrides`` replace the configured schedules.
    """
    lake = Lake(spark, data_dir)
    schedules = {
        config.exchange_name: config.schedule for config in lake.configs
    } | dict(overrides)
    return build_run_calendar(
        lake.selected_lines(TEXT).union(lake.selected_lines(CSV)), schedules
    )


def redelivered_file_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each redelivered log with its previous delivery, line by line.

    Only the lines of files that were delivered more than once are numbered and joined.
    """
    lines = Lake(spark, data_dir).table("log_lines")
    window = Window.partitionBy("exchange_name", "file_name").orderBy(
        "landed_at", "file_path"
    )
    deliveries = _summarize_files(lines).select(
        "file_path",
        "line_count",
        lag("file_path").over(window).alias("previous_path"),
        lag("line_count").over(window).alias("previous_count"),
        lead("file_path").over(window).alias("next_path"),
    )
    redelivered = deliveries.filter(
        "previous_path IS NOT NULL OR next_path IS NOT NULL"
    )
    files = materialize_lookup(redelivered, "deliveries")
    # Comparisons are keyed by the newer file's path. Each line belongs to at most two of them.
    comparisons = files.selectExpr(
        "file_path",
        "array_compact(array(IF(previous_path IS NULL, NULL, file_path), next_path)) AS newer",
    )
    match_counts = (
        number_by_line_id(lines.join(comparisons, "file_path"))
        .selectExpr("explode(newer) AS file_path", "row_num", "line_text")
        .groupBy("file_path", "row_num", "line_text")
        .count()
        .groupBy("file_path")
        .agg(count_if(col("count") == 2).alias("same"))
    )
    return (
        files.join(match_counts, "file_path")
        .selectExpr(
            "file_path",
            "previous_path",
            "same",
            "least(line_count, previous_count) - same AS changed",
            "greatest(line_count - previous_count, 0) AS added",
            "greatest(previous_count - line_count, 0) AS removed",
        )
        .selectExpr(
            "*",
            """CASE WHEN changed > 0 THEN 'CHANGED' WHEN added > 0 THEN 'EXTENDED'
                    WHEN removed > 0 THEN 'SHORTENED' ELSE 'IDENTICAL' END AS verdict""",
        )
    )


def _summarize_files(lines: DataFrame) -> DataFrame:
    line_counts = lines.groupBy(FILE_KEY).agg(count("*").alias("line_count"))
    return line_counts.withColumn("file_name", expr(file_name("file_path")))
