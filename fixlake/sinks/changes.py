"""Incrementally maintain a keyed table, with cost proportional to the changes, not its size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from fixlake.operators.latest import greatest_per_key
from fixlake.sinks.tables import Table


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read table to which each batch appends its changed rows and batch ID.

    Reads return the latest row for each key, provided it satisfies the ``present`` predicate.
    Compaction removes all other rows. A key must never move between partitions.
    """

    table: Table
    key: Sequence[str]
    present: str = "TRUE"

    def prepare(self, schema: StructType) -> None:
        """Create the table with ``schema`` plus a ``batch_id`` column if it does not exist."""
        self.table.prepare(StructType(list(schema)).add("batch_id", "long"))

    def apply(self, changes: DataFrame, batch_id: int, compact_every: int) -> None:
        """Append a batch and periodically compact recently changed partitions. Safe to replay."""
        self.table.append(
            self.table.well_sized(changes.withColumn("batch_id", lit(batch_id)))
        )
        if (batch_id + 1) % compact_every == 0:
            recent_df = self.table.read().filter(
                col("batch_id") > batch_id - compact_every
            )
            self.table.rewrite_holding(
                recent_df, lambda df: self.table.well_sized(self._net(df))
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding rows that fail ``present``."""
        return self._net(self.table.read()).drop("batch_id")

    def _net(self, changes: DataFrame) -> DataFrame:
        return greatest_per_key(changes, self.key, ["batch_id"]).filter(self.present)
