"""An index of file deliveries in the parsed and quarantine tables, so merges avoid a full scan.

The ledger has one row per delivery. It is refreshed incrementally from data files written since
the last refresh, so it adds no overhead to regular loads and is rebuilt automatically if lost.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fixlake.operators.columns import union_all
from fixlake.operators.spans import Spans, days_between
from fixlake.sinks.outcomes import OutcomeTables
from fixlake.sinks.tables import Table

CLOCK_DRIFT_SECONDS = 900

_FILE_NAME_KEY = ["exchange_name", "file_name"]
_DELIVERY_KEY = [*_FILE_NAME_KEY, "landed_date"]
_SCHEMA = "exchange_name string, file_name string, landed_date date, written_at bigint"


def build_date_pruning_filter(tables: OutcomeTables, files_df: DataFrame) -> str:
    """Build a date predicate covering all existing and incoming rows for the given file names.

    It enables partition pruning on ``landedDate``, or otherwise data skipping via file statistics.
    """
    incoming = files_df.selectExpr(*_FILE_NAME_KEY, "date(landed_at) AS landed_date")
    existing = (
        _refresh_ledger(tables)
        .read()
        .join(incoming, _FILE_NAME_KEY, "semi")
        .select(_DELIVERY_KEY)
    )
    date_ranges = Spans.covering(
        incoming.union(existing), "unix_date(landed_date)", step=1
    )
    return f"(landed_date IS NULL OR {date_ranges.condition(partial(days_between, 'landed_date'))})"


def _refresh_ledger(tables: OutcomeTables) -> Table:
    ledger = tables.parsed.beside("ledger")
    ledger.prepare(StructType.fromDDL(_SCHEMA))
    ledger_df = ledger.read()
    (watermark,) = ledger_df.selectExpr(
        f"zeroifnull(max(written_at)) - {CLOCK_DRIFT_SECONDS}"
    ).first()
    written_at_expr = "unix_seconds(_metadata.file_modification_time) AS written_at"
    recent_df = union_all(
        df.selectExpr(*_DELIVERY_KEY, written_at_expr).filter(
            f"written_at > {watermark}"
        )
        for df in (tables.read_parsed(), tables.read_quarantine())
    )
    deliveries = (
        recent_df.dropna()
        .groupBy(_DELIVERY_KEY)
        .agg(F.max("written_at").alias("written_at"))
    )
    ledger.append(deliveries.join(ledger_df, _DELIVERY_KEY, "anti"))
    return ledger
