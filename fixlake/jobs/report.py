"""Per-exchange load reports."""

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fixlake.runtime.bounds import create_local_df
from fixlake.sinks.outcomes import OutcomeTables

LOADED = "LOADED"
UPDATED = "UPDATED"
FAILED = "FAILED"
SAMPLE_SIZE = 5


@dataclass(frozen=True)
class LoadReport:
    """The result of a load. All counts are 0 unless the status is LOADED.

    ``total`` counts the records read. ``parsed`` and ``quarantined`` count this run's rows as read
    back from the tables. The two ``table_`` fields count the exchange's rows across all runs.
    """

    exchange_name: str
    status: str
    detail: str | None = None
    files: int = 0
    total: int = 0
    parsed: int = 0
    quarantined: int = 0
    table_parsed: int = 0
    table_quarantined: int = 0
    run_id: str | None = None
    tables: OutcomeTables | None = None

    @property
    def success_rate(self) -> Decimal | None:
        """The percentage of records that were parsed, or None if there were no records."""
        if not self.total:
            return None
        return (Decimal(100 * self.parsed) / self.total).quantize(
            Decimal("0.1"), ROUND_HALF_UP
        )

    def records_per_file(self) -> DataFrame:
        """Count this run's records by file name."""
        return (
            self._of_run(self.tables.read())
            .groupBy("file_name")
            .count()
            .orderBy("file_name")
        )

    def parsed_sample(self) -> DataFrame:
        """Return up to five rows parsed by this run."""
        df = self._of_run(self.tables.read_parsed())
        return df.select("file_name", "row_num", "json_data").limit(SAMPLE_SIZE)

    def quarantine_sample(self) -> DataFrame:
        """Return up to five rows quarantined by this run."""
        df = self._of_run(self.tables.read_quarantine())
        return df.select("file_name", "row_num", "fault", "fix_message").limit(
            SAMPLE_SIZE
        )

    @property
    def headline(self) -> str:
        """A one-line summary of the load."""
        if self.status != LOADED:
            detail = f" ({self.detail})" if self.detail else ""
            return f"{self.exchange_name}: {self.status}{detail}"
        return (
            f"{self.exchange_name}: {self.total} records in {self.files} files,"
            f" {self.parsed} parsed ({self.success_rate}%), {self.quarantined} quarantined;"
            f" it now has {self.table_parsed} rows in {self.tables.parsed.name}"
            f" and {self.table_quarantined} in {self.tables.quarantine.name}"
        )

    def lines(self) -> Iterator[str]:
        """Yield a human-readable report with lazily fetched per-file counts and sample rows."""
        yield self.headline
        if self.status == LOADED:
            sections = {
                "records per file": self.records_per_file().toLocalIterator(),
                "parsed sample": self.parsed_sample().collect(),
                "quarantine sample": self.quarantine_sample().collect(),
            }
            for title, rows in sections.items():
                yield f"  {title}:"
                yield from (f"    {tuple(row)}" for row in rows)

    def _of_run(self, df: DataFrame) -> DataFrame:
        return df.filter(col("run_id") == self.run_id)


def raise_failures(reports: list[LoadReport]) -> list[LoadReport]:
    """Raise if any load failed, otherwise return the reports. Refusals are not failures."""
    if failures := [report.headline for report in reports if report.status == FAILED]:
        raise RuntimeError("; ".join(failures))
    return reports


def build_summary_table(spark: SparkSession, reports: list[LoadReport]) -> DataFrame:
    """Return one row per exchange with its status, counts and success rate."""
    rows = [
        (
            r.exchange_name,
            r.status,
            r.files,
            r.total,
            r.parsed,
            r.quarantined,
            r.success_rate,
        )
        for r in reports
    ]
    schema = """
        exchange_name string, status string, files bigint, total bigint, parsed bigint,
        quarantined bigint, success_rate decimal(4, 1)"""
    return create_local_df(spark, rows, schema)
