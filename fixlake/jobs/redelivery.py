"""Load files that may be redelivered under the same name, by row upsert or full replacement.

In both modes the latest delivery takes precedence, with ties broken by the greatest path. Run
order therefore does not matter, and a partially failed run can be repaired by rerunning it. Rows
are deleted only after the rows that supersede them have been written.

A delivery's rows are numbered from 1 to its row count, so row counts alone determine which rows
later deliveries supersede, and the merge plan needs only one row per file. Planning shuffles no
messages, and only messages that will be written are decoded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit

from fixlake.dictionary.protocols import Protocols
from fixlake.operators.decode import decode_to_json
from fixlake.runtime.scratch import Scratch
from fixlake.runtime.session import use_small_partitions
from fixlake.sinks.ledger import build_date_pruning_filter
from fixlake.sinks.outcomes import DELIVERY_KEY, FILE_KEY, OutcomeTables, new_run_id

_ALL_ROWS = 2**63 - 1


def merge_records(
    records: DataFrame, protocols: Protocols, tables: OutcomeTables
) -> int:
    """Upsert records by exchange, file name and row number, and return the changed row count.

    ``records`` must be the numbered records of complete files. A key whose message becomes valid or
    invalid moves to the other table, and rows past the end of a shorter redelivery are kept. For
    tables partitioned by ``landedDate``, only partitions with superseded rows are rewritten.
    """
    return _load_deliveries(records, protocols, tables, reach=col("last_row"))


def reload_files(
    records: DataFrame, protocols: Protocols, tables: OutcomeTables
) -> int:
    """Replace all rows stored under each delivered file name, and return the written row count.

    For tables partitioned by ``fileName``, no other file's rows are rewritten.
    """
    return _load_deliveries(records, protocols, tables, reach=lit(_ALL_ROWS))


def _load_deliveries(
    records: DataFrame, protocols: Protocols, tables: OutcomeTables, reach: Column
) -> int:
    """Load deliveries, each superseding the rows of earlier ones up to row number ``reach``."""
    tables.prepare()
    with Scratch(records.sparkSession) as scratch:
        incoming = scratch.stage(
            records.groupBy(DELIVERY_KEY).agg(count("*").alias("length"))
        ).rows
        stored = tables.read().filter(build_date_pruning_filter(tables, incoming))
        plan = scratch.stage_lookup(
            _plan_changes(_summarize_deliveries(incoming, stored), reach),
            "bool_or(loading) AS loading",
            "bool_or(loading AND losing) AS remnants",
            "bool_or(losing AND NOT loading) AS superseded",
        )
        rows_written = 0
        if plan.facts["loading"]:
            files_to_load = plan.rows.filter("loading").select(*FILE_KEY, "superseded")
            latest_records = records.join(files_to_load, FILE_KEY).filter(
                "row_num > superseded"
            )
            with use_small_partitions(records.sparkSession):
                decoded = scratch.stage(decode_to_json(latest_records, protocols))
            if plan.facts["remnants"]:
                tables.delete_first_rows(plan.rows.filter("loading AND losing"))
            tables.gathering().append(decoded.rows, new_run_id())
            rows_written = decoded.size
        if plan.facts["superseded"]:
            tables.delete_first_rows(plan.rows.filter("losing AND NOT loading"))
        return rows_written


def _summarize_deliveries(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one row per delivery that is incoming or stored under an incoming file name."""
    rows = stored.select(*DELIVERY_KEY, "row_num").unionByName(
        incoming, allowMissingColumns=True
    )
    deliveries = rows.groupBy(DELIVERY_KEY).agg(
        expr("count(length) > 0 AS arriving"),
        expr("count(row_num) AS stored_rows"),
        expr("min(row_num) AS first_stored"),
        expr("greatest(max(row_num), max(length)) AS last_row"),
    )
    return deliveries.join(incoming, ["exchange_name", "file_name"], "semi")


def _plan_changes(deliveries: DataFrame, reach: Column) -> DataFrame:
    """Return deliveries that need inserts (``loading``) or deletes (``losing``).

    Deletes run up to ``last_stale``. A delivery left incomplete by a failed run is fully reloaded.
    """
    newer_window = (
        Window.partitionBy("exchange_name", "file_name")
        .orderBy(desc("landed_at"), desc("file_path"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_complete = (
        "first_stored - 1 <= superseded AND stored_rows = last_row - first_stored + 1"
    )
    return (
        deliveries.withColumn(
            "superseded", coalesce(F.max(reach).over(newer_window), lit(0))
        )
        .selectExpr(
            "*",
            f"arriving AND superseded < last_row AND ({is_complete}) IS NOT TRUE loading",
        )
        .selectExpr("*", "IF(loading, last_row, superseded) AS last_stale")
        .selectExpr("*", "(first_stored <= last_stale) IS TRUE AS losing")
        .filter("loading OR losing")
    )
