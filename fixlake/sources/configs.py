"""Exchange configs: one nested JSON document per exchange."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from fixlake.functions.documents import is_object
from fixlake.functions.sql import literal
from fixlake.functions.text import trim_to_null
from fixlake.operators.columns import compute_once
from fixlake.runtime.bounds import collect_at_most
from fixlake.sources.schedules import Schedule

TEXT = "text"
CSV = "csv"
UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"
DEFAULT_CSV_COLUMN = "_c11"
MAX_EXCHANGES = 10_000

CONFIG_SCHEMA = """
    exchange struct<name: string>,
    fix_protocol struct<version: string, dictionary_mode: string,
        transport_dictionary_path: string, application_dictionary_path: string>,
    source struct<format: string, path: string, csv_fix_column: string,
        file_glob_pattern: string, encoding: string, delimiter: string>,
    target struct<catalog: string, schema: string, table: string, quarantine_table: string,
        write_mode: string, partition_columns: array<string>, location: string>,
    pipeline struct<schedule: struct<cron: string, timezone: string>>"""

_SETTING_PATHS = {
    "config_name": "exchange.name",
    "fix_version": "fix_protocol.version",
    "dictionary_mode": "fix_protocol.dictionary_mode",
    "transport_dict_path": "fix_protocol.transport_dictionary_path",
    "application_dict_path": "fix_protocol.application_dictionary_path",
    "source_format": "source.format",
    "source_path": "source.path",
    "csv_fix_column": "source.csv_fix_column",
    "file_glob_pattern": "source.file_glob_pattern",
    "encoding": "source.encoding",
    "delimiter": "source.delimiter",
    "catalog_name": "target.catalog",
    "schema_name": "target.schema",
    "parsed_name": "target.table",
    "quarantine_name": "target.quarantine_table",
    "write_mode": "target.write_mode",
    "table_location": "target.location",
    "cron": "pipeline.schedule.cron",
    "time_zone": "pipeline.schedule.timezone",
}


@dataclass(frozen=True)
class Mirror:
    """A directory with copies of landed files, which may be nested or renamed.

    ``landed_path`` is a SQL expression template that maps a copy's relative path, ``{}``, to its
    original landing path. Only the original path is used for matching and stored in loaded rows.
    """

    folder: str
    landed_path: str = "concat('/', {})"


@dataclass(frozen=True)
class ExchangeConfig:
    """The settings for one exchange, with defaults applied.

    Attributes:
        delimiter: the field delimiter used in lines that contain no SOH.
        mirror: an optional location to read files from instead of ``source_path``.
        table_location: the tables' base directory; defaults to the schema's warehouse directory.
    """

    exchange_name: str
    fix_version: str | None = None
    transport_dict_path: str | None = None
    application_dict_path: str | None = None
    dual: bool = False
    source_format: str = TEXT
    source_path: str | None = None
    mirror: Mirror | None = None
    csv_fix_column: str = DEFAULT_CSV_COLUMN
    file_glob_pattern: str | None = None
    encoding: str = UTF8
    delimiter: str | None = None
    target_table: str | None = None
    quarantine_table: str | None = None
    write_mode: str = "append"
    partition_columns: tuple[str, ...] = ()
    table_location: str | None = None
    schedule: Schedule = Schedule()

    @property
    def dictionary_paths(self) -> tuple[str | None, ...]:
        """The transport dictionary path, plus the application dictionary path in dual mode."""
        if self.dual:
            return self.transport_dict_path, self.application_dict_path
        return (self.transport_dict_path,)

    @property
    def complete(self) -> bool:
        """Whether all settings required for a load are present."""
        required = (
            *self.dictionary_paths,
            self.source_path,
            self.target_table,
            self.quarantine_table,
        )
        return all(required)


def read_config_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read one row per JSON config file. The exchange name falls back to the file name."""
    name_expr = trim_to_null("get_json_object(value, '$.exchange.name')")
    return spark.read.text(pattern, wholetext=True).selectExpr(
        f"coalesce(upper({name_expr}), _metadata.file_name) AS exchange_name",
        "value AS config_json",
    )


def flatten_configs(configs_df: DataFrame) -> DataFrame:
    """Flatten each config into a row of trimmed settings, all null if it is not a JSON object."""
    parsed_df = compute_once(
        configs_df.selectExpr("*", f"{is_object('config_json')} AS readable"),
        config=f"IF(readable, from_json(config_json, {literal(CONFIG_SCHEMA)}), NULL)",
    )
    return parsed_df.selectExpr(
        "exchange_name",
        "readable",
        *(
            f"{trim_to_null('config.' + path)} AS {name}"
            for name, path in _SETTING_PATHS.items()
        ),
        "config.target.partition_columns",
    )


def collect_configs(configs_df: DataFrame) -> list[ExchangeConfig]:
    """Collect configs to the driver as :class:`ExchangeConfig` objects, sorted by exchange name."""
    rows = collect_at_most(
        flatten_configs(configs_df), MAX_EXCHANGES, "exchange configs"
    )
    names = [row.exchange_name for row in rows]
    if len(set(names)) < len(names):
        raise ValueError("two configs name the same exchange")
    return sorted(map(_config, rows), key=lambda config: config.exchange_name)


def _config(row: Row) -> ExchangeConfig:
    def qualify_table_name(table: str | None) -> str | None:
        return table and ".".join(
            filter(None, (row.catalog_name, row.schema_name, table))
        )

    return ExchangeConfig(
        exchange_name=row.exchange_name,
        fix_version=row.fix_version,
        transport_dict_path=row.transport_dict_path,
        application_dict_path=row.application_dict_path,
        dual=row.dictionary_mode == "dual",
        source_format=CSV if row.source_format == CSV else TEXT,
        source_path=row.source_path,
        csv_fix_column=row.csv_fix_column or DEFAULT_CSV_COLUMN,
        file_glob_pattern=row.file_glob_pattern,
        encoding=LATIN1 if row.encoding == LATIN1 else UTF8,
        delimiter=row.delimiter,
        target_table=qualify_table_name(row.parsed_name),
        quarantine_table=qualify_table_name(row.quarantine_name),
        write_mode="overwrite" if row.write_mode == "overwrite" else "append",
        partition_columns=tuple(filter(None, row.partition_columns or ())),
        table_location=row.table_location,
        schedule=Schedule(
            row.cron or Schedule.cron, row.time_zone or Schedule.time_zone
        ),
    )
