"""The output tables of a load: parsed messages and quarantined records."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, to_date, try_parse_json
from pyspark.sql.types import StructType

from fixlake.functions.sql import literal
from fixlake.sinks.tables import Table
from fixlake.sources.configs import UTF8, ExchangeConfig

PARSED = "parsed"
QUARANTINED = "quarantined"

# Keys for a landed file and its records. Redeliveries share a file name but not a path.
FILE_KEY = ["exchange_name", "file_path"]
RECORD_KEY = [*FILE_KEY, "row_num"]
DELIVERY_KEY = [*FILE_KEY, "file_name", "landed_at"]

_LINEAGE_SCHEMA = "filePath string, landedAt timestamp_ntz, landedDate date, runId string, encoding string"
PARSED_SCHEMA = f"""
    fixMessage string, jsonData string, fixVariant variant, fileName string, rowNumber bigint,
    exchange string, parsedAt timestamp, {_LINEAGE_SCHEMA}"""
QUARANTINE_SCHEMA = f"""
    fixMessage string, fileName string, rowNumber bigint, exchange string,
    quarantinedAt timestamp, fault string, detail string, {_LINEAGE_SCHEMA}"""

# Maps internal column names to the names stored in the tables.
_STORED_NAMES = {
    "fix_message": "fixMessage",
    "json_data": "jsonData",
    "document": "fixVariant",
    "file_name": "fileName",
    "row_num": "rowNumber",
    "exchange_name": "exchange",
    "parsed_at": "parsedAt",
    "quarantined_at": "quarantinedAt",
    "file_path": "filePath",
    "landed_at": "landedAt",
    "landed_date": "landedDate",
    "run_id": "runId",
}
_INTERNAL_NAMES = {stored: internal for internal, stored in _STORED_NAMES.items()}


def new_run_id() -> str:
    """Generate a unique ID for the rows written by one run."""
    return uuid.uuid4().hex


def with_stored_names(df: DataFrame) -> DataFrame:
    """Rename columns from their internal names to their stored names."""
    return df.withColumnsRenamed(_STORED_NAMES)


@dataclass(frozen=True)
class OutcomeTables:
    """A table pair that routes valid messages to ``parsed`` and the rest to ``quarantine``.

    The write methods expect row-numbered records decoded with the JSON rendering. The input is
    evaluated once per table, so stage it to avoid recomputation. If ``gathers`` is set, rows are
    rebalanced into a few files per partition; otherwise they are written without a shuffle.
    """

    parsed: Table
    quarantine: Table
    gathers: bool = False

    @classmethod
    def named(
        cls,
        spark: SparkSession,
        parsed_name: str,
        quarantine_name: str,
        partition_columns: Sequence[str] = (),
        location: str | None = None,
    ) -> "OutcomeTables":
        """Build the pair from names and an optional location. New tables share a partitioning."""
        columns = tuple(partition_columns)
        return cls(
            *(
                Table(spark, name, columns, location)
                for name in (parsed_name, quarantine_name)
            )
        )

    @classmethod
    def of(cls, spark: SparkSession, config: ExchangeConfig) -> "OutcomeTables":
        """Return the tables configured for an exchange."""
        names = config.target_table, config.quarantine_table
        return cls.named(spark, *names, config.partition_columns, config.table_location)

    def prepare(self) -> None:
        """Ensure both tables exist, so each is readable even if it never receives a row."""
        self.parsed.prepare(StructType.fromDDL(PARSED_SCHEMA))
        self.quarantine.prepare(StructType.fromDDL(QUARANTINE_SCHEMA))

    def gathering(self) -> "OutcomeTables":
        """Return a copy that rebalances on write, for records no longer grouped by source file."""
        return replace(self, gathers=True)

    def gathering_partitions(self) -> "OutcomeTables":
        """Return a copy for staged records, which need rebalancing only for partitioned tables."""
        return replace(
            self, gathers=self.parsed.is_partitioned or self.quarantine.is_partitioned
        )

    def append(self, decoded_df: DataFrame, run_id: str) -> None:
        """Append valid records to the parsed table, then invalid ones to the quarantine table."""
        parsed_df, quarantine_df = self._split(decoded_df, run_id)
        self.parsed.append(parsed_df)
        self.quarantine.append(quarantine_df)

    def overwrite(self, decoded_df: DataFrame, run_id: str) -> None:
        """Overwrite both tables. Neither changes until the data for both has been written."""
        parsed_df, quarantine_df = self._split(decoded_df, run_id)
        with self.parsed.replacing(parsed_df):
            self.quarantine.overwrite(quarantine_df)

    def delete_first_rows(self, files_df: DataFrame) -> None:
        """Delete each file's rows up to and including row ``last_stale`` from both tables."""
        stale_df = with_stored_names(
            files_df.withColumn("landed_date", to_date("landed_at"))
        )
        condition = expr(
            """stored.exchange = stale.exchange
            AND stored.fileName = stale.fileName AND stored.filePath <=> stale.filePath
            AND stored.landedAt <=> stale.landedAt AND stored.rowNumber <= stale.last_stale"""
        )
        self.parsed.delete(stale_df, condition)
        self.quarantine.delete(stale_df, condition)

    def read_parsed(self) -> DataFrame:
        """Read the parsed table with internal column names."""
        return self.parsed.read().withColumnsRenamed(_INTERNAL_NAMES)

    def read_quarantine(self) -> DataFrame:
        """Read the quarantine table with internal column names."""
        return self.quarantine.read().withColumnsRenamed(_INTERNAL_NAMES)

    def read(self) -> DataFrame:
        """Return the union of both tables with an added ``outcome`` column."""
        parsed_df = self.read_parsed().withColumn("outcome", lit(PARSED))
        quarantine_df = self.read_quarantine().withColumn("outcome", lit(QUARANTINED))
        return parsed_df.unionByName(quarantine_df, allowMissingColumns=True)

    def read_exchange(self, exchange_name: str) -> DataFrame:
        """Read one exchange's rows, with partition pruning if partitioned by ``exchange``."""
        return self.read().filter(col("exchange_name") == exchange_name)

    def _split(self, df: DataFrame, run_id: str) -> tuple[DataFrame, DataFrame]:
        parsed_df = parsed_rows(df, run_id)
        quarantine_df = quarantine_rows(df, run_id)
        if not self.gathers:
            return parsed_df, quarantine_df
        self.prepare()
        # Build the VARIANT after the shuffle so the JSON payload is shuffled only once.
        rebalanced_df = self.parsed.well_sized(parsed_df.drop("fixVariant"))
        variant = try_parse_json("jsonData")
        return rebalanced_df.withColumn(
            "fixVariant", variant
        ), self.quarantine.well_sized(quarantine_df)


def parsed_rows(decoded_df: DataFrame, run_id: str) -> DataFrame:
    """Return the valid records in the parsed table's schema."""
    valid_df = decoded_df.filter("fault IS NULL").withColumn(
        "document", try_parse_json("json_data")
    )
    return _to_table_schema(valid_df, run_id, "parsed_at", PARSED_SCHEMA)


def quarantine_rows(decoded_df: DataFrame, run_id: str) -> DataFrame:
    """Return the invalid records in the quarantine table's schema."""
    invalid_df = decoded_df.filter("fault IS NOT NULL")
    return _to_table_schema(invalid_df, run_id, "quarantined_at", QUARANTINE_SCHEMA)


def _to_table_schema(
    df: DataFrame, run_id: str, load_time_column: str, schema: str
) -> DataFrame:
    audit_exprs = {
        load_time_column: "current_timestamp()",
        "landed_date": "date(landed_at)",
        "run_id": literal(run_id),
        "encoding": "encoding" if "encoding" in df.columns else literal(UTF8),
    }
    column_map = {
        name: _INTERNAL_NAMES.get(name, name)
        for name in StructType.fromDDL(schema).names
    }
    return df.selectExpr(
        *(f"{audit_exprs.get(src, src)} AS {name}" for name, src in column_map.items())
    )
