"""Onboarding checks that validate an exchange's configuration before ingestion."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit, row_number

from fixlake.dictionary.files import OK, validate_dictionary_files
from fixlake.functions.sql import literal, percent, switch
from fixlake.functions.text import csv_cells
from fixlake.jobs.configure import get_latest_configs
from fixlake.operators.decode import decode
from fixlake.operators.numbering import limit_rows_per_file
from fixlake.operators.patterns import join_patterns
from fixlake.runtime.bounds import create_local_df
from fixlake.sources.configs import CSV, DEFAULT_CSV_COLUMN, TEXT, flatten_configs
from fixlake.sources.exchanges import BAD_CONFIG, BAD_DICTIONARY, NO_FILES
from fixlake.sources.lake import Lake
from fixlake.sources.lines import filter_csv_record_lines
from fixlake.sources.requests import validate_requests

READY_SUCCESS_RATE = 90


def config_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each JSON config into one row of trimmed settings, without applying defaults."""

    def qualify_table_name(table_column: str) -> str:
        return f"concat(catalog_name, '.', schema_name, '.', {table_column})"

    return flatten_configs(Lake(spark, data_dir).table("exchange_configs")).selectExpr(
        "exchange_name",
        "readable",
        "upper(config_name) AS config_name",
        "fix_version",
        "dictionary_mode",
        "transport_dict_path",
        "application_dict_path",
        "source_format",
        "source_path",
        "csv_fix_column",
        "file_glob_pattern",
        "encoding",
        f"{qualify_table_name('parsed_name')} AS target_table",
        f"{qualify_table_name('quarantine_name')} AS quarantine_table",
        "write_mode",
        "partition_columns",
    )


def run_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all validation errors for each run request so they can be fixed in one pass."""
    requests_df = validate_requests(Lake(spark, data_dir).table("run_requests"))
    return requests_df.selectExpr(
        "request_id", "exchange_name", "errors", "size(errors) = 0 accepted"
    )


def config_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a JSON config for scheduling each exchange from its latest accepted run request."""
    return get_latest_configs(Lake(spark, data_dir).table("run_requests"))


def run_request_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each request's source glob matches files and its dictionaries exist and load."""
    lake = Lake(spark, data_dir)
    requests_df = validate_requests(lake.table("run_requests"))
    files_df = lake.landed_lines().groupBy("file_path").count()
    source_counts_df = (
        join_patterns(files_df, requests_df.selectExpr("source_path AS pattern"))
        .groupBy(col("pattern").alias("source_path"))
        .agg(count("*").alias("files"), F.sum("count").alias("line_count"))
    )
    preflight_df = requests_df.join(source_counts_df, "source_path", "left").fillna(
        {"files": 0, "line_count": 0}
    )
    statuses_df = validate_dictionary_files(lake.table("dictionary_files"))
    for layer in ("transport", "application"):
        path_col = f"{layer}_dict_path"
        status_col = f"{layer}_status"
        layer_status_df = statuses_df.selectExpr(
            f"dict_path AS {path_col}", f"status AS {status_col}"
        )
        preflight_df = preflight_df.join(layer_status_df, path_col, "left").withColumn(
            status_col,
            expr(
                f"IF({path_col} IS NULL, 'UNSET', coalesce({status_col}, 'NOT_FOUND'))"
            ),
        )
    return preflight_df.selectExpr(
        "request_id",
        "files",
        "line_count",
        "transport_status",
        "IF(dictionary_mode = 'dual', application_status, NULL) AS application_status",
        f"""files > 0 AND transport_status = '{OK}'
            AND (dictionary_mode != 'dual' OR application_status = '{OK}') AS ready""",
    )


def csv_column_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the CSV columns containing FIX messages per exchange and flag the configured one."""
    lake = Lake(spark, data_dir)
    column_by_exchange = {
        config.exchange_name: literal(config.csv_fix_column) for config in lake.configs
    }
    configured_column = switch(
        "exchange_name", column_by_exchange, literal(DEFAULT_CSV_COLUMN)
    )
    fix_positions = f"""array_compact(transform({csv_cells("line_text")}, (cell, n) ->
        IF(startswith(cell, '8=FIX') OR startswith(cell, '"8=FIX'), n, NULL)))"""
    window = Window.partitionBy("exchange_name")
    # Append a sentinel position of -1 to every record to get the total count in the same pass.
    return (
        filter_csv_record_lines(lake.table("csv_lines"))
        .selectExpr(
            "exchange_name", f"explode(array_append({fix_positions}, -1)) AS position"
        )
        .groupBy("exchange_name", "position")
        .agg(count("*").alias("hits"))
        .withColumn("records", F.max("hits").over(window))
        .filter("position >= 0")
        .withColumn(
            "place", row_number().over(window.orderBy(desc("hits"), "position"))
        )
        .selectExpr(
            "exchange_name",
            "concat('_c', position) AS csv_column",
            "hits",
            "records",
            "place = 1 AS best",
            f"concat('_c', position) = {configured_column} AS configured",
        )
    )


def onboarding_trial_run(
    spark: SparkSession, data_dir: str, rows_per_file: int = 20
) -> DataFrame:
    """Dry-run each exchange's configuration on the first rows of its files without writing output.

    Returns one row per exchange and validation result, with an example record. An exchange with no
    records to test gets one row identifying the blocker: its config, dictionaries or files.
    """
    lake = Lake(spark, data_dir)
    blockers_df = _find_onboarding_blockers(lake)
    results_df = (
        decode(
            limit_rows_per_file(lake.selected_records(TEXT, CSV), rows_per_file),
            lake.protocols,
        )
        .groupBy("exchange_name", coalesce("fault", lit("VALID")).alias("verdict"))
        .agg(
            count("*").alias("messages"),
            expr("min(struct(file_path, row_num)) AS example"),
        )
    )
    return blockers_df.join(results_df, "exchange_name", "left").selectExpr(
        "exchange_name",
        "coalesce(verdict, obstacle) AS result",
        "coalesce(messages, 0) AS messages",
        "example.file_path AS example_path",
        "bigint(example.row_num) AS example_row",
    )


def onboarding_checklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each configured exchange's onboarding progress and its ``next_step``.

    Scheduling requires a complete config, loadable dictionaries, files matching the source patterns
    and a parse success rate of at least 90%. ``leading_fault`` is the most frequent error, which
    should be investigated first.
    """
    lake = Lake(spark, data_dir)
    parse_stats_df = (
        decode(lake.selected_records(TEXT, CSV), lake.protocols)
        .groupBy("exchange_name", "fault")
        .count()
        .groupBy("exchange_name")
        .agg(
            F.sum("count").alias("records"),
            expr(
                f"{percent('sum(IF(fault IS NULL, count, 0))', 'sum(count)')} AS success_rate"
            ),
            expr(
                "min_by(fault, struct(fault IS NULL, -count, fault)) AS leading_fault"
            ),
        )
    )
    return (
        _find_onboarding_blockers(lake)
        .join(parse_stats_df, "exchange_name", "left")
        .selectExpr(
            "exchange_name",
            "coalesce(records, 0) AS records",
            "success_rate",
            "leading_fault",
            f"""CASE WHEN obstacle = '{BAD_CONFIG}' THEN 'COMPLETE_CONFIG'
                WHEN obstacle = '{BAD_DICTIONARY}' THEN 'REPAIR_DICTIONARY'
                WHEN success_rate IS NULL THEN 'DELIVER_FILES'
                WHEN success_rate < {READY_SUCCESS_RATE} THEN 'REVIEW_QUARANTINE'
                ELSE 'SCHEDULE' END AS next_step""",
        )
    )


def _find_onboarding_blockers(lake: Lake) -> DataFrame:
    """Return the blocker to report for each configured exchange if it has no selected records."""
    statuses = {config.exchange_name: NO_FILES for config in lake.configs}
    statuses |= {
        name: rejection.status for name, rejection in lake.exchanges.refusals.items()
    }
    return create_local_df(
        lake.spark, [*statuses.items()], "exchange_name string, obstacle string"
    )
