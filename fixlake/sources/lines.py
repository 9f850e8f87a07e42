"""Extract records from tables that hold one row per line of a landed file.

A *record* is any log line or a non-blank CSV line. Regardless of source, it has the columns
``exchange_name``, ``file_path``, ``file_name``, ``landed_at`` and ``fix_message``, and is assigned
a ``row_num`` by :mod:`fixlake.operators.numbering`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fixlake.functions import text
from fixlake.functions.sql import is_in, literal, switch
from fixlake.sources.configs import DEFAULT_CSV_COLUMN, ExchangeConfig
from fixlake.sources.exchanges import Exchanges

_FILE_NAME = f"{text.file_name('file_path')} AS file_name"


def log_records(lines: DataFrame) -> DataFrame:
    """Convert text log lines to records, treating each line as one message."""
    return lines.selectExpr(
        "* EXCEPT (line_text)", _FILE_NAME, "line_text AS fix_message"
    )


def filter_csv_record_lines(lines: DataFrame) -> DataFrame:
    """Filter out blank CSV lines, which do not count as records."""
    return lines.filter(f"NOT {text.is_blank('line_text')}")


def parse_csv_records(lines: DataFrame, configs: Sequence[ExchangeConfig]) -> DataFrame:
    """Parse CSV records. The message is the configured cell, or null if it is empty or missing."""

    def build_cell_expr(column: str) -> str:
        index = text.csv_column_index(column)
        return "''" if index is None else text.csv_cell("line_text", index)

    overrides = {
        config.exchange_name: build_cell_expr(config.csv_fix_column)
        for config in configs
        if config.csv_fix_column != DEFAULT_CSV_COLUMN
    }
    cell_expr = switch("exchange_name", overrides, build_cell_expr(DEFAULT_CSV_COLUMN))
    return (
        filter_csv_record_lines(lines)
        .selectExpr("* EXCEPT (line_text)", _FILE_NAME, f"{cell_expr} AS cell")
        .selectExpr(
            "* EXCEPT (cell)",
            f"nullif({text.unquote_csv_cell('cell')}, '') AS fix_message",
        )
    )


def pattern_status(config: ExchangeConfig) -> str:
    """Return a SQL expression for the status of ``file_path`` under the path and name patterns."""
    path_matches = text.matches_pattern("file_path", literal(config.source_path))
    name_matches = "TRUE"
    if config.file_glob_pattern:
        name_matches = text.name_matches(
            text.file_name("file_path"), config.file_glob_pattern
        )
    return f"""CASE
        WHEN NOT {path_matches} THEN 'PATH_MISMATCH'
        WHEN NOT {name_matches} THEN 'NAME_MISMATCH'
        ELSE 'SELECTED' END"""


def selection_status(exchanges: Exchanges, source_format: str) -> str:
    """Return a SQL expression giving SELECTED, or the reason a file of this format is skipped."""

    def build_status_expr(config: ExchangeConfig) -> str:
        if config.exchange_name in exchanges.refusals:
            return "'NOT_LIVE'"
        if config.source_format != source_format:
            return "'WRONG_FORMAT'"
        return pattern_status(config)

    status_exprs = {
        config.exchange_name: build_status_expr(config) for config in exchanges.configs
    }
    return switch("exchange_name", status_exprs, "'NO_CONFIG'")


def selected(lines: DataFrame, exchanges: Exchanges, source_format: str) -> DataFrame:
    """Return the lines from files selected by the live exchanges' configs."""
    live_configs = [
        config for config in exchanges.live if config.source_format == source_format
    ]
    status_exprs = {
        config.exchange_name: pattern_status(config) for config in live_configs
    }
    return lines.filter(is_in("exchange_name", status_exprs)).filter(
        f"{switch('exchange_name', status_exprs)} = 'SELECTED'"
    )
