"""A directory of Parquet tables holding landed lines, configs, dictionaries and previous loads."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fixlake.dictionary.protocols import Protocols
from fixlake.operators.columns import union_all
from fixlake.operators.numbering import number_by_line_id
from fixlake.sources import lines
from fixlake.sources.configs import CSV, TEXT, ExchangeConfig, collect_configs
from fixlake.sources.exchanges import Exchanges, load_exchanges
from fixlake.sources.requests import PARAMETER_SCHEMA

LINE_SCHEMA = """
    line_id bigint, exchange_name string, file_path string, landed_at timestamp_ntz,
    line_text string"""
LINE_TABLES = {TEXT: "log_lines", CSV: "csv_lines"}
RECORD_KEY = ["exchange_name", "file_name", "row_num"]

_RECORD_KEY_SCHEMA = "exchange_name string, file_name string, row_num bigint"
SCHEMAS = {
    "log_lines": LINE_SCHEMA,
    "csv_lines": LINE_SCHEMA,
    "log_blobs": "file_path string, exchange_name string, file_bytes binary",
    "stored_messages": f"{_RECORD_KEY_SCHEMA}, json_data string, parsed_at timestamp_ntz",
    "stored_quarantine": f"""
        {_RECORD_KEY_SCHEMA}, fix_message string, quarantined_at timestamp_ntz,
        review_cause string""",
    "run_requests": f"request_id bigint, requested_at timestamp_ntz, {PARAMETER_SCHEMA}",
    "exchange_configs": "exchange_name string, config_json string",
    "dictionary_files": "dict_path string, file_bytes binary",
}


class Lake:
    """The tables in one directory, each stored at ``<name>.parquet``. Timestamps are naive UTC.

    If provided, ``configs`` overrides the configs stored in the lake.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        configs: tuple[ExchangeConfig, ...] | None = None,
    ):
        self.spark = spark
        self._data_dir = data_dir
        self._given_configs = configs

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self._data_dir}/{name}.parquet"

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, dropping columns that are not in its schema."""
        columns = StructType.fromDDL(SCHEMAS[name]).names
        df.select(columns).write.mode("append").parquet(self.path(name))

    def table(self, name: str) -> DataFrame:
        """Read one of the tables in :data:`SCHEMAS`."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream, picking up files as they are added."""
        return self.spark.readStream.schema(SCHEMAS[name]).parquet(self.path(name))

    @cached_property
    def configs(self) -> list[ExchangeConfig]:
        """All exchange configs, including invalid ones."""
        if self._given_configs is not None:
            return list(self._given_configs)
        return collect_configs(self.table("exchange_configs"))

    @cached_property
    def exchanges(self) -> Exchanges:
        """All configured exchanges with their dictionaries validated and loaded."""
        return load_exchanges(self.spark, self.configs, self.table("dictionary_files"))

    @property
    def protocols(self) -> Protocols:
        """The dictionaries of the live exchanges."""
        return self.exchanges.protocols

    def stored_messages(self) -> DataFrame:
        """Return the parsed messages from previous loads."""
        return self.table("stored_messages")

    def stored_quarantine(self) -> DataFrame:
        """Return the quarantined messages from previous loads."""
        return self.table("stored_quarantine")

    def landed_lines(self) -> DataFrame:
        """Return the lines of all landed text and CSV files."""
        return self.table("log_lines").union(self.table("csv_lines"))

    def records(self, *formats: str) -> DataFrame:
        """Return all records of the given formats, without row numbers."""
        return self._records(formats, self._lines)

    def live_records(self, *formats: str) -> DataFrame:
        """Return the records of live exchanges, whether or not their files are selected."""
        return self.records(*formats).filter(self.protocols.covers())

    def selected_lines(self, source_format: str) -> DataFrame:
        """Return all lines, including blank ones, from the files selected by the configs."""
        return lines.selected(self._lines(source_format), self.exchanges, source_format)

    def selected_records(self, *formats: str) -> DataFrame:
        """Return the records from the files selected by the configs, without row numbers."""
        return self._records(formats, self.selected_lines)

    def records_to_load(self, *formats: str) -> DataFrame:
        """Return the records from the selected files, with row numbers."""
        return number_by_line_id(self.selected_records(*formats))

    def _lines(self, source_format: str) -> DataFrame:
        return self.table(LINE_TABLES[source_format])

    def _records(
        self, formats: Sequence[str], read_lines: Callable[[str], DataFrame]
    ) -> DataFrame:
        def read_records(source_format: str) -> DataFrame:
            df = read_lines(source_format)
            return (
                lines.parse_csv_records(df, self.configs)
                if source_format == CSV
                else lines.log_records(df)
            )

        return union_all(map(read_records, formats))
