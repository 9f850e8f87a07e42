"""Reprocess quarantined messages after a dictionary revision."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fixlake.dictionary.protocols import Protocols
from fixlake.functions.wire import restore_delimiters
from fixlake.operators.decode import decode_to_json
from fixlake.operators.latest import greatest_per_key
from fixlake.runtime.scratch import keep
from fixlake.sinks.outcomes import (
    OutcomeTables,
    new_run_id,
    parsed_rows,
    with_stored_names,
)
from fixlake.sources.lake import RECORD_KEY

_FILE_NAME_KEY = ["exchange_name", "file_name"]


def replay_quarantine(tables: OutcomeTables, protocols: Protocols) -> DataFrame:
    """Repair delimiters, decode again, and move newly valid messages to the parsed table.

    Returns one row per record key with its ``outcome``: ALREADY_PARSED, NOT_LIVE, RECOVERED or
    KEPT. The quarantine table keeps one row with the original text for each NOT_LIVE or KEPT key.
    The parsed table is written first, so after a failure the next replay finds the recovered keys
    already parsed and only removes them from quarantine.
    """
    tables.prepare()
    quarantined = tables.read_quarantine()
    classified = keep(
        _classify_quarantined(quarantined, tables.read_parsed(), protocols), "replay"
    )
    recovered = parsed_rows(classified.filter("outcome = 'RECOVERED'"), new_run_id())
    tables.parsed.append(tables.parsed.well_sized(recovered))
    unresolved = classified.filter("outcome IN ('NOT_LIVE', 'KEPT')").withColumn(
        "fix_message", col("original")
    )
    remaining = with_stored_names(unresolved.select(quarantined.columns))
    tables.quarantine.overwrite(tables.quarantine.well_sized(remaining))
    return classified.select(*RECORD_KEY, "fix_message", "outcome", "fault")


def _classify_quarantined(
    quarantined: DataFrame, parsed: DataFrame, protocols: Protocols
) -> DataFrame:
    latest = greatest_per_key(
        quarantined.drop("fault", "detail"),
        RECORD_KEY,
        ["quarantined_at", "fix_message"],
    )
    parsed_keys = (
        parsed.join(
            quarantined.select(_FILE_NAME_KEY).distinct(), _FILE_NAME_KEY, "semi"
        )
        .selectExpr(*RECORD_KEY, "TRUE AS already_parsed")
        .distinct()
    )
    repaired = latest.join(parsed_keys, RECORD_KEY, "left").withColumns(
        {
            "original": col("fix_message"),
            "fix_message": expr(restore_delimiters("fix_message")),
        }
    )
    outcome_expr = f"""CASE
        WHEN already_parsed THEN 'ALREADY_PARSED'
        WHEN NOT {protocols.covers()} THEN 'NOT_LIVE'
        WHEN fault IS NULL THEN 'RECOVERED'
        ELSE 'KEPT' END"""
    return (
        decode_to_json(repaired, protocols)
        .withColumn("outcome", expr(outcome_expr))
        .withColumns(
            {c: expr(f"IF(outcome = 'KEPT', {c}, NULL)") for c in ("fault", "detail")}
        )
    )
