"""Run request parameters and their validation rules."""

from dataclasses import astuple, dataclass, fields

from pyspark.sql import DataFrame, Row, SparkSession

from fixlake.functions.text import trim_to_null
from fixlake.runtime.bounds import create_local_df
from fixlake.sources.configs import DEFAULT_CSV_COLUMN, UTF8
from fixlake.sources.schedules import Schedule

_VALIDATION_RULES = {
    "NO_EXCHANGE": "exchange_name IS NULL",
    "NO_TRANSPORT_DICT": "transport_dict_path IS NULL",
    "NO_SOURCE_PATH": "source_path IS NULL",
    "NO_TARGET_TABLE": "target_table IS NULL",
    "NO_QUARANTINE_TABLE": "quarantine_table IS NULL",
    "NO_APPLICATION_DICT": "dictionary_mode = 'dual' AND application_dict_path IS NULL",
    "BAD_VERSION": "fix_version NOT IN ('4.0', '4.2', '4.4', '5.0SP2')",
    "BAD_MODE": "dictionary_mode NOT IN ('single', 'dual')",
    "BAD_FORMAT": "source_format NOT IN ('text', 'csv')",
    "MODE_MISMATCH": """fix_version = '5.0SP2' AND dictionary_mode = 'single'
        OR fix_version IN ('4.0', '4.2', '4.4') AND dictionary_mode = 'dual'""",
}

# These errors only concern the declared version. Parsing uses the dictionary's version.
VERSION_LABEL_ERRORS = frozenset({"BAD_VERSION", "MODE_MISMATCH"})

# True if both table names are fully qualified (catalog.schema.table) and in the same schema.
TABLES_IN_SAME_SCHEMA = r"""(
    target_table RLIKE r'^[^.]+\.[^.]+\.[^.]+\z'
    AND quarantine_table RLIKE r'^[^.]+\.[^.]+\.[^.]+\z'
    AND substring_index(target_table, '.', 2) = substring_index(quarantine_table, '.', 2))"""


@dataclass(frozen=True)
class RunRequest:
    """Raw user-supplied parameters for one run. None means use the default."""

    exchange_name: str | None = None
    fix_version: str | None = None
    dictionary_mode: str | None = None
    transport_dict_path: str | None = None
    application_dict_path: str | None = None
    source_format: str | None = None
    source_path: str | None = None
    csv_fix_column: str | None = None
    target_table: str | None = None
    quarantine_table: str | None = None

    def checked(self, spark: SparkSession) -> Row:
        """Return this request normalized and validated by :func:`validate_requests`."""
        return validate_requests(
            create_local_df(spark, [astuple(self)], PARAMETER_SCHEMA)
        ).first()


PARAMETER_SCHEMA = ", ".join(
    f"{parameter.name} string" for parameter in fields(RunRequest)
)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Trim the parameters, apply defaults and add an ``errors`` array of failed rules."""
    normalized_exprs = {
        "exchange_name": f"upper({trim_to_null('exchange_name')})",
        "fix_version": "coalesce(fix_version, '4.4')",
        "dictionary_mode": "coalesce(dictionary_mode, 'single')",
        "transport_dict_path": trim_to_null("transport_dict_path"),
        "application_dict_path": trim_to_null("application_dict_path"),
        "source_format": "coalesce(source_format, 'text')",
        "source_path": trim_to_null("source_path"),
        "csv_fix_column": f"coalesce({trim_to_null('csv_fix_column')}, '{DEFAULT_CSV_COLUMN}')",
        "target_table": trim_to_null("target_table"),
        "quarantine_table": trim_to_null("quarantine_table"),
    }
    errors_sql = ", ".join(
        f"IF({condition}, '{error}', NULL)"
        for error, condition in _VALIDATION_RULES.items()
    )
    return requests.selectExpr(
        f"* EXCEPT ({', '.join(normalized_exprs)})",
        *(f"{expression} AS {name}" for name, expression in normalized_exprs.items()),
    ).selectExpr("*", f"array_compact(array({errors_sql})) AS errors")


def with_config_json(requests: DataFrame) -> DataFrame:
    """Add ``config_json``, the exchange config that reproduces each validated request's run.

    A config has one catalog and schema for both tables. Tables that do not share them keep their
    full names.
    """
    same_schema = TABLES_IN_SAME_SCHEMA
    config_expr = f"""to_json(named_struct(
        'exchange', struct(exchange_name AS name, lower(exchange_name) AS name_lower),
        'fix_protocol', struct(
            fix_version AS version,
            dictionary_mode,
            transport_dict_path AS transport_dictionary_path,
            IF(dictionary_mode = 'dual', application_dict_path, NULL)
                AS application_dictionary_path),
        'source', struct(
            source_format AS format,
            source_path AS path,
            IF(source_format = 'csv', csv_fix_column, NULL) AS csv_fix_column,
            IF(source_format = 'text', '*.log', NULL) AS file_glob_pattern,
            '{UTF8}' AS encoding),
        'target', named_struct(
            'catalog', IF({same_schema}, parsed[0], NULL),
            'schema', IF({same_schema}, parsed[1], NULL),
            'table', IF({same_schema}, parsed[2], target_table),
            'quarantine_table', IF({same_schema}, quarantine[2], quarantine_table),
            'write_mode', 'append',
            'partition_columns', array('fileName')),
        'pipeline', named_struct(
            'schedule', struct('{Schedule.cron}' AS cron, '{Schedule.time_zone}' AS timezone))))"""
    return requests.selectExpr(
        "*",
        "split(target_table, '[.]') AS parsed",
        "split(quarantine_table, '[.]') AS quarantine",
    ).selectExpr(*requests.columns, f"{config_expr} AS config_json")
