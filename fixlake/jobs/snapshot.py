"""Snapshot configs, dictionaries, landed files and loaded rows into a lake for reporting."""

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from fixlake.jobs.exports import export_messages, export_quarantine
from fixlake.operators.numbering import number_by_split
from fixlake.runtime.bounds import create_local_df
from fixlake.runtime.scratch import Scratch
from fixlake.sinks.outcomes import OutcomeTables
from fixlake.sources.configs import TEXT, read_config_files
from fixlake.sources.exchanges import dictionary_paths, read_dictionary_files
from fixlake.sources.files import read_visible_files, check_no_hidden_files
from fixlake.sources.lake import LINE_TABLES, SCHEMAS, Lake


def snapshot_lake(spark: SparkSession, config_pattern: str, data_dir: str) -> Lake:
    """Write a new lake from the JSON configs matching a pattern and the data they reference.

    The lake includes every visible file in each exchange's landing folders, even unselected files
    and those of exchanges whose dictionaries fail to load, because the reports cover both cases.
    """
    lake = Lake(spark, data_dir)
    for name, schema in SCHEMAS.items():
        create_local_df(spark, [], schema).write.parquet(lake.path(name))
    lake.append("exchange_configs", read_config_files(spark, config_pattern))
    lake.append(
        "dictionary_files", read_dictionary_files(spark, dictionary_paths(lake.configs))
    )
    for source_format in LINE_TABLES:
        _append_lines(lake, source_format)
    for config in filter(lambda c: c.complete, lake.configs):
        tables = OutcomeTables.of(spark, config)
        exchange_filter = col("exchange_name") == config.exchange_name
        if tables.parsed.exists() and tables.quarantine.exists():
            lake.append(
                "stored_messages", export_messages(tables).filter(exchange_filter)
            )
            lake.append(
                "stored_quarantine", export_quarantine(tables).filter(exchange_filter)
            )
    return lake


def _append_lines(lake: Lake, source_format: str) -> None:
    configs = [
        c for c in lake.configs if c.source_path and c.source_format == source_format
    ]
    check_no_hidden_files(lake.spark, configs)
    unfiltered_configs = [
        replace(
            config,
            source_format=TEXT,
            source_path=config.source_path[: config.source_path.rfind("/") + 1] + "*",
            file_glob_pattern=None,
        )
        for config in configs
    ]
    with Scratch(lake.spark) as scratch:
        raw_lines = read_visible_files(lake.spark, unfiltered_configs)
        lines = number_by_split(raw_lines, scratch, across_files=True).rows
        renamed = lines.withColumnsRenamed(
            {"row_num": "line_id", "fix_message": "line_text"}
        )
        lake.append(LINE_TABLES[source_format], renamed)
