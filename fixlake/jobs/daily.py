"""Catch-up for daily incremental loads, where each run loads the files landed since the last.

Triggering the job is left to a scheduler. This module only determines which run a file belongs to.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, expr, lead, zeroifnull
from pyspark.sql.types import StructType

from fixlake.dictionary.protocols import Protocols
from fixlake.functions.sql import literal, percent
from fixlake.functions.times import MICROS_PER_SECOND, epoch_micros
from fixlake.jobs.resume import resume_load
from fixlake.runtime.scratch import Scratch
from fixlake.sinks.outcomes import FILE_KEY, PARSED, QUARANTINED, OutcomeTables
from fixlake.sinks.tables import Table
from fixlake.sources.schedules import Schedule, schedule_expr_by_exchange

RUN_LOG_SCHEMA = """
    run_date date, exchange_name string, file_path string, parsed bigint, quarantined bigint"""


def with_run_dates(files_df: DataFrame, schedules: Mapping[str, Schedule]) -> DataFrame:
    """Add ``run_date``: the local date of the exchange's first run at or after ``landed_at``."""
    run_date = schedule_expr_by_exchange(
        schedules, lambda schedule: schedule.run_date("landed_at")
    )
    return files_df.withColumn("run_date", expr(run_date))


def build_run_calendar(
    lines_df: DataFrame, schedules: Mapping[str, Schedule]
) -> DataFrame:
    """List each exchange's runs and their backlog, from its first run with files to its last."""
    files_df = with_run_dates(
        lines_df.groupBy(*FILE_KEY, "landed_at").count(), schedules
    )
    runs_df = files_df.groupBy("exchange_name", col("run_date").alias("busy_date")).agg(
        count("*").alias("files"),
        F.sum("count").alias("line_count"),
        F.min("landed_at").alias("first_landed_at"),
    )
    next_date = lead("busy_date").over(
        Window.partitionBy("exchange_name").orderBy("busy_date")
    )
    wait_micros = f"{epoch_micros('run_at')} - {epoch_micros('first_landed_at')}"
    return (
        runs_df.withColumn(
            "idle_days", zeroifnull(datediff(next_date, "busy_date") - 1)
        )
        .selectExpr("*", "explode(sequence(0, idle_days)) AS later")
        .selectExpr("*", "date_add(busy_date, later) AS run_date")
        .selectExpr(
            "exchange_name",
            "run_date",
            f"{schedule_expr_by_exchange(schedules, lambda schedule: literal(schedule.time_zone))} AS time_zone",
            f"{schedule_expr_by_exchange(schedules, lambda schedule: schedule.run_at('run_date'))} AS run_at",
            "IF(later = 0, files, 0) AS files",
            "IF(later = 0, line_count, 0) AS line_count",
            f"IF(later = 0, ({wait_micros}) DIV {MICROS_PER_SECOND}, NULL) AS max_wait",
        )
    )


def catch_up(
    records_df: DataFrame,
    protocols: Protocols,
    tables: OutcomeTables,
    run_log: Table,
    end_date: date,
    schedules: Mapping[str, Schedule] | None = None,
) -> int:
    """Process all runs through ``end_date`` in one batch, and return the number of new files.

    ``run_log`` gets one row per file, after the file's rows are written to the tables. If the job
    fails in between, the next call completes the file without creating duplicates.
    """
    tables.prepare()
    run_log.prepare(StructType.fromDDL(RUN_LOG_SCHEMA))
    files_df = with_run_dates(
        records_df.select(*FILE_KEY, "landed_at").distinct(), schedules or {}
    )
    due_df = files_df.filter(col("run_date") <= end_date)
    with Scratch(records_df.sparkSession) as scratch:
        pending_df = due_df.join(run_log.read(), FILE_KEY, "anti")
        new_files = scratch.stage_lookup(
            pending_df, "string(date(min(landed_at))) AS since"
        )
        if not new_files.size:
            return 0
        start_date = date.fromisoformat(new_files.facts["since"])
        runs_df = new_files.rows.select(*FILE_KEY, "run_date")
        date_filter = f"landed_at >= TIMESTAMP_NTZ '{start_date}'"
        resume_load(
            records_df.filter(date_filter).join(runs_df, FILE_KEY, "semi"),
            protocols,
            tables,
        )
        run_log.append(
            tables.read()
            .filter(col("landed_date") >= start_date)
            .groupBy(FILE_KEY)
            .agg(
                count_if(col("outcome") == PARSED).alias("parsed"),
                count_if(col("outcome") == QUARANTINED).alias("quarantined"),
            )
            .join(runs_df, FILE_KEY)
        )
        return new_files.size


def summarize_runs(run_log: Table) -> DataFrame:
    """Aggregate counts by run and exchange, with a running total of parsed rows per exchange."""
    cumulative_window = Window.partitionBy("exchange_name").orderBy("run_date")
    return (
        run_log.read()
        .groupBy("run_date", "exchange_name")
        .agg(
            count("*").alias("files"),
            F.sum("parsed").alias("parsed"),
            F.sum("quarantined").alias("quarantined"),
        )
        .withColumn("success_rate", expr(percent("parsed", "parsed + quarantined")))
        .withColumn("parsed_to_date", F.sum("parsed").over(cumulative_window))
    )
