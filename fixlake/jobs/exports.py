"""Conversion between a load's tables and the flat exports used by reports."""

from pyspark.sql import DataFrame

from fixlake.functions.times import epoch_micros, from_epoch_micros
from fixlake.operators.columns import with_documents
from fixlake.sinks.outcomes import OutcomeTables, with_stored_names
from fixlake.sources.lake import RECORD_KEY


def import_exports(
    messages_df: DataFrame, quarantine_df: DataFrame, tables: OutcomeTables
) -> None:
    """Append exported rows to the parsed and quarantine tables, restoring the VARIANT column."""

    def to_table_schema(df: DataFrame, time_column: str) -> DataFrame:
        timestamp_expr = (
            f"timestamp_micros({epoch_micros(time_column)}) AS {time_column}"
        )
        return with_stored_names(
            df.selectExpr(f"* EXCEPT ({time_column})", timestamp_expr)
        )

    tables.prepare()
    tables.parsed.append(to_table_schema(with_documents(messages_df), "parsed_at"))
    tables.quarantine.append(to_table_schema(quarantine_df, "quarantined_at"))


def export_messages(tables: OutcomeTables) -> DataFrame:
    """Return the parsed table in the schema of a lake's ``stored_messages``."""
    return tables.read_parsed().selectExpr(
        *RECORD_KEY, "json_data", _to_utc("parsed_at")
    )


def export_quarantine(tables: OutcomeTables) -> DataFrame:
    """Return the quarantine table in the schema of a lake's ``stored_quarantine``."""
    df = tables.read_quarantine()
    cause_expr = (
        "review_cause"
        if "review_cause" in df.columns
        else "string(NULL) AS review_cause"
    )
    return df.selectExpr(
        *RECORD_KEY, "fix_message", _to_utc("quarantined_at"), cause_expr
    )


def _to_utc(time_column: str) -> str:
    return f"{from_epoch_micros(f'unix_micros({time_column})')} AS {time_column}"
