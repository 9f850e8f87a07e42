"""Empty sandbox tables for dry-running a job without touching the configured tables."""

import hashlib
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fixlake.functions.sql import literal
from fixlake.runtime.scratch import create_scratch_dir
from fixlake.sinks.outcomes import OutcomeTables
from fixlake.sinks.tables import Table
from fixlake.sources.configs import ExchangeConfig


class Sandbox:
    """A uniquely named schema whose tables are stored in a new shared scratch directory."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.schema = f"fixlake_{uuid.uuid4().hex}"
        scratch_dir = create_scratch_dir(spark, "sandbox")
        spark.sql(f"CREATE SCHEMA {self.schema} LOCATION {literal(str(scratch_dir))}")

    def table(self, name: str, *partition_columns: str) -> Table:
        """Return a sandbox table, which is created on first write."""
        return Table(self._spark, f"{self.schema}.{name}", partition_columns)

    def outcome_tables(self, *partition_columns: str) -> OutcomeTables:
        """Return parsed and quarantine tables shared by all exchanges."""
        return OutcomeTables(
            self.table("fix_messages", *partition_columns),
            self.table("fix_quarantine", *partition_columns),
        )

    def redirect(self, config: ExchangeConfig) -> ExchangeConfig:
        """Return a copy of ``config`` that targets sandbox tables."""
        prefix = f"{self.schema}.x{hashlib.sha256(config.exchange_name.encode()).hexdigest()[:16]}"
        return replace(
            config,
            target_table=f"{prefix}_fix_messages",
            quarantine_table=f"{prefix}_fix_quarantine",
            table_location=None,
        )


class SimulatedOutageError(RuntimeError):
    """The write failure injected by :func:`with_quarantine_outage`."""


class _UnwritableTable(Table):
    def append(self, df: DataFrame) -> None:
        raise SimulatedOutageError(f"rehearsed outage of {self.name}")

    overwrite = append


def with_quarantine_outage(tables: OutcomeTables) -> OutcomeTables:
    """Return a copy that fails between the parsed and quarantine writes, to test recovery."""
    table = tables.quarantine
    unwritable = _UnwritableTable(
        table.spark, table.name, table.partition_columns, table.location
    )
    return replace(tables, quarantine=unwritable)
