"""Backfill loaded tables by reparsing their stored raw messages with revised dictionaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    ifnull,
    isnotnull,
    try_parse_json,
    when,
)

from fixlake.operators.decode import decode_to_json
from fixlake.runtime.scratch import Scratch, keep
from fixlake.runtime.session import UNSORTED_WRITE, adjusted
from fixlake.sinks.outcomes import (
    QUARANTINED,
    RECORD_KEY,
    OutcomeTables,
    with_stored_names,
)
from fixlake.sinks.tables import Table
from fixlake.sources.exchanges import Exchanges

_IDENTITY = "struct(exchange_name, file_path, file_name, row_num, run_id)"
_CHANGE = f"""CASE
    WHEN outcome = '{QUARANTINED}' THEN IF(fault IS NULL, 'RECOVERED', 'UNCHANGED')
    WHEN fault IS NOT NULL THEN 'REJECTED'
    WHEN old_json = json_data THEN 'UNCHANGED'
    WHEN to_json(try_parse_json(old_json)) = to_json(try_parse_json(json_data)) THEN 'UNCHANGED'
    ELSE 'REWRITTEN' END"""


def roll_out_revisions(tables: OutcomeTables, exchanges: Exchanges) -> DataFrame:
    """Reparse the stored rows of exchanges with revised dictionaries, and update both tables.

    Returns the changed records with their ``change``: RECOVERED from quarantine, REJECTED from
    the parsed table, or REWRITTEN with different JSON. Rows without a raw message are left
    unchanged. A row is written to its new table before being removed from the old one, so a
    failure loses no data and the next rollout completes the move.
    """
    current = exchanges.protocols
    revised = exchanges.revised
    names = [
        name for name, files in revised.files.items() if files != current.files[name]
    ]
    is_affected = col("exchange").isin(names) & isnotnull("fixMessage")

    def rewrite_table(
        table: Table, stale_df: DataFrame, new_df: DataFrame, **derived: Column
    ) -> None:
        """Replace affected rows, computing ``derived`` columns last to avoid shuffling them."""

        def merge_rows(stored: DataFrame) -> DataFrame:
            updates = with_stored_names(new_df).select(
                [c for c in stored.columns if c not in derived]
            )
            merged = stored.filter(~is_affected).unionByName(
                updates, allowMissingColumns=True
            )
            exprs = {
                c: when(is_affected, expr).otherwise(col(c))
                for c, expr in derived.items()
            }
            return table.well_sized(merged).withColumns(exprs)

        table.rewrite(with_stored_names(stale_df), merge_rows)

    tables.prepare()
    stored = (
        tables.read()
        .filter(col("exchange_name").isin(names))
        .dropna(subset="fix_message")
    )
    previous = stored.withColumnsRenamed(
        {"json_data": "old_json", "fault": "old_fault"}
    )
    decoded = decode_to_json(previous.drop("document", "detail"), revised.only(names))
    with Scratch(stored.sparkSession) as scratch, adjusted(
        stored.sparkSession, UNSORTED_WRITE
    ):
        classified = scratch.stage(
            decoded.withColumn("change", F.expr(_CHANGE)).drop("old_json")
        ).rows
        changed = classified.filter("change != 'UNCHANGED'")
        deduped = _fill_load_timestamps(_exclude_completed_moves(classified, scratch))
        valid = deduped.filter("fault IS NULL")
        invalid = deduped.filter("fault IS NOT NULL")
        rejected = with_stored_names(invalid.filter("change = 'REJECTED'"))
        if not rejected.isEmpty():
            columns = tables.quarantine.read().columns
            tables.quarantine.append(
                tables.quarantine.well_sized(rejected.select(columns))
            )
        rewrite_table(
            tables.parsed, changed, valid, fixVariant=try_parse_json("jsonData")
        )
        outdated = classified.filter(
            f"outcome = '{QUARANTINED}' AND (fault = old_fault) IS NOT TRUE"
        )
        rewrite_table(tables.quarantine, outdated, invalid)
        return keep(changed.select(*RECORD_KEY, "change"), "rollout")


def _exclude_completed_moves(classified: DataFrame, scratch: Scratch) -> DataFrame:
    """Exclude rows that an interrupted rollout has already copied to their new table."""
    needs_move = col("change").isin("RECOVERED", "REJECTED")
    keyed = classified.withColumn("identity", F.expr(_IDENTITY))
    to_move = keyed.filter(needs_move)
    retained = keyed.filter(~needs_move)
    move_keys = scratch.stage_lookup(to_move.select("identity")).rows
    copied = scratch.stage_lookup(
        retained.select("identity").join(move_keys, "identity", "semi")
    )
    return retained.unionByName(to_move.join(copied.rows, "identity", "anti"))


def _fill_load_timestamps(df: DataFrame) -> DataFrame:
    timestamp_cols = ("parsed_at", "quarantined_at")
    return df.withColumns(
        {name: ifnull(name, current_timestamp()) for name in timestamp_cols}
    )
