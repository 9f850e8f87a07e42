"""Idempotent load that can resume after any failure by appending only the missing records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from fixlake.dictionary.protocols import Protocols
from fixlake.jobs.load import CountMismatchError
from fixlake.operators.decode import decode_to_json
from fixlake.runtime.scratch import Scratch
from fixlake.sinks.ledger import build_date_pruning_filter
from fixlake.sinks.outcomes import (
    DELIVERY_KEY,
    FILE_KEY,
    RECORD_KEY,
    OutcomeTables,
    new_run_id,
)


def resume_load(records: DataFrame, protocols: Protocols, tables: OutcomeTables) -> int:
    """Append the numbered records missing from both tables, and return their count.

    The tables are the only state, and reads are pruned to the dates of the input files. Per-file
    counts identify incomplete files, so messages from fully loaded files are neither shuffled nor
    decoded.
    """

    def read_stored_keys() -> DataFrame:
        return tables.read().filter(date_filter).select(RECORD_KEY)

    tables.prepare()
    with Scratch(records.sparkSession) as scratch:
        files = scratch.stage(
            records.groupBy(DELIVERY_KEY).agg(count("*").alias("records"))
        ).rows
        date_filter = build_date_pruning_filter(tables, files)
        counts = _count_rows_by_file(
            files.select(*FILE_KEY, "records"), read_stored_keys()
        )
        pending = scratch.stage_lookup(
            counts.filter("stored < records"), "sum(stored) AS stored"
        )
        if not pending.size:
            return 0
        missing = records.join(pending.rows, FILE_KEY, "semi")
        if pending.facts["stored"]:
            missing = missing.join(
                read_stored_keys().join(pending.rows, FILE_KEY, "semi"),
                RECORD_KEY,
                "anti",
            )
        decoded = scratch.stage(decode_to_json(missing, protocols))
        tables.gathering_partitions().append(decoded.rows, new_run_id())
        counts = _count_rows_by_file(pending.rows.drop("stored"), read_stored_keys())
        if file := counts.filter("stored != records").first():
            raise CountMismatchError(
                f"{file.file_path}: {file.records} records but {file.stored} rows"
            )
        return decoded.size


def _count_rows_by_file(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each file's total expected ``records`` (null if none) and ``stored`` row count."""
    return (
        expected.unionByName(stored.select(FILE_KEY), allowMissingColumns=True)
        .groupBy(FILE_KEY)
        .agg(
            F.sum("records").alias("records"),
            expr("count_if(records IS NULL) AS stored"),
        )
    )
