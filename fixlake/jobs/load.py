"""Basic load: read and decode records, write both tables, and reconcile row counts.

A basic load processes every selected record on each run. The other jobs in this package support
reruns without duplicating rows.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    when,
)

from fixlake.dictionary.protocols import Protocols
from fixlake.functions.sql import is_in
from fixlake.jobs.report import FAILED, LOADED, LoadReport
from fixlake.operators.decode import decode_to_json
from fixlake.operators.numbering import number_by_split
from fixlake.runtime.parallel import run_concurrently
from fixlake.runtime.scratch import Scratch
from fixlake.runtime.session import UNSORTED_WRITE, adjusted, use_small_partitions
from fixlake.runtime.storage import PARQUET_OPTIONS, Location
from fixlake.sinks.outcomes import PARSED, QUARANTINED, OutcomeTables, new_run_id
from fixlake.sources.archives import decode_archived_records
from fixlake.sources.configs import ExchangeConfig
from fixlake.sources.exchanges import NO_FILES, Exchanges, load_exchanges
from fixlake.sources.files import has_landing_folder, read_files
from fixlake.sources.requests import VERSION_LABEL_ERRORS, RunRequest

logger = logging.getLogger(__name__)

# In a partitioned write each task sorts its whole input, so limit it to one staged row group.
# Scale the file open cost down to match, or each small file would get its own task.
_ROW_GROUP_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": PARQUET_OPTIONS["parquet.block.size"],
    "spark.sql.files.openCostInBytes": "256k",
}


class LoadRefused(ValueError):
    """The run was rejected because of its parameters or dictionaries. Nothing was written."""


class CountMismatchError(RuntimeError):
    """The number of rows written does not match the number of records read."""


class ReadCounts(NamedTuple):
    """The number of files and records read for one exchange."""

    files: int
    total: int


class StagedRecords(NamedTuple):
    """Decoded records in scratch space, with per-exchange counts and their physical layout."""

    rows: DataFrame
    read: Mapping[str, ReadCounts]
    by_file_name: bool


def run_load(
    spark: SparkSession,
    request: RunRequest,
    dictionary_files: DataFrame | None = None,
    **config_overrides,
) -> LoadReport:
    """Load one exchange's files, given the ten run parameters.

    Dictionaries are read from the ``dictionary_files`` table if given, otherwise from their paths.
    ``config_overrides`` are fields of :class:`ExchangeConfig`, such as ``delimiter``.
    """
    config = replace(_config_from_request(spark, request), **config_overrides)
    exchanges = load_exchanges(spark, [config], dictionary_files)
    if refusal := exchanges.refusals.get(config.exchange_name):
        raise LoadRefused(f"{config.exchange_name}: {refusal.detail}")
    return load_files(spark, config, exchanges.protocols)


def load_files(
    spark: SparkSession, config: ExchangeConfig, protocols: Protocols
) -> LoadReport:
    """Load a live exchange's landed files with one scan, one decode and no message shuffle."""
    if not has_landing_folder(spark, config):
        return LoadReport(config.exchange_name, NO_FILES)
    with Scratch(spark) as scratch:
        decoded = number_by_split(
            decode_to_json(read_files(spark, [config]), protocols), scratch
        )
        counts = ReadCounts(decoded.facts["files"], decoded.size)
        return _write_exchange_tables(
            decoded.rows, counts, config, OutcomeTables.of(spark, config)
        )


def load_all_files(spark: SparkSession, exchanges: Exchanges) -> list[LoadReport]:
    """Load the landed files of every exchange into its own tables."""
    job = partial(load_files, spark, protocols=exchanges.protocols)
    return for_each_exchange(spark, exchanges, job)


@contextmanager
def staged_records(
    records: DataFrame, protocols: Protocols, by_file_name: bool = False
) -> Iterator[StagedRecords]:
    """Decode numbered records once for all calls to :func:`load_records` in a ``with`` block.

    The staged data is partitioned by exchange and outcome, so each write scans only its own rows.
    """
    partition_cols = ["exchange_name", "outcome"]
    outcome = when(isnull("fault"), PARSED).otherwise(QUARANTINED)
    if by_file_name:
        records = records.hint("rebalance", "exchange_name", "file_name")
    decoded = decode_to_json(records, protocols).withColumn("outcome", outcome)
    if by_file_name:
        decoded = decoded.sortWithinPartitions(*partition_cols, "file_name")
    with Scratch(records.sparkSession) as scratch:
        staged_df = scratch.stage(decoded, partitioned_by=partition_cols).rows
        yield StagedRecords(staged_df, _count_by_exchange(staged_df), by_file_name)


def load_records(
    records: DataFrame | StagedRecords, exchanges: Exchanges, by_file_name: bool = False
) -> list[LoadReport]:
    """Load numbered records from multiple exchanges into each exchange's own tables.

    Set ``by_file_name`` when the tables are partitioned by ``fileName``. It repartitions the
    records before decoding to avoid shuffling their JSON. Records from :func:`staged_records`
    keep the layout they were staged with.
    """
    if isinstance(records, StagedRecords):
        return _write_staged(records, exchanges)
    with staged_records(records, exchanges.protocols, by_file_name) as staged:
        return _write_staged(staged, exchanges)


def load_to_shared_tables(
    records: DataFrame, protocols: Protocols, tables: OutcomeTables
) -> list[LoadReport]:
    """Append numbered records to one shared pair of tables and return a report per exchange."""
    return _append_shared(decode_to_json(records, protocols), tables)


def load_archives(
    blobs: DataFrame, exchanges: Exchanges, tables: OutcomeTables
) -> list[LoadReport]:
    """Append all archived logs of the live exchanges, compacting small logs into few files.

    A line with invalid bytes for its exchange's encoding is quarantined as UNDECODABLE.
    """
    records = decode_archived_records(
        blobs.filter(exchanges.protocols.covers()), exchanges.live
    )
    error = {"fault": "UNDECODABLE", "detail": "some bytes are not of the encoding"}
    decoded = decode_to_json(records.drop("as_sent"), exchanges.protocols).withColumns(
        {
            name: when(col("lossy"), value).otherwise(col(name))
            for name, value in error.items()
        }
    )
    return _append_shared(decoded, tables)


def for_each_exchange(
    spark: SparkSession,
    exchanges: Exchanges,
    job: Callable[[ExchangeConfig], LoadReport],
) -> list[LoadReport]:
    """Run a job for each live exchange. A refused or failed exchange does not stop the others.

    The jobs run concurrently unless any exchanges share a table.
    """

    def run_job(config: ExchangeConfig) -> LoadReport:
        name = config.exchange_name
        if name in exchanges.refusals:
            return LoadReport(name, *exchanges.refusals[name])
        try:
            return job(config)
        except Exception as error:
            logger.exception("the load of %s failed", name)
            return LoadReport(name, FAILED, str(error))

    if has_shared_table(exchanges.live):
        return [run_job(config) for config in exchanges.configs]
    return run_concurrently(spark, run_job, exchanges.configs)


def has_shared_table(configs: Sequence[ExchangeConfig]) -> bool:
    """Return whether any target or quarantine table name appears more than once."""
    names = [
        name.lower() for c in configs for name in (c.target_table, c.quarantine_table)
    ]
    return len(set(names)) < len(names)


def _config_from_request(spark: SparkSession, request: RunRequest) -> ExchangeConfig:
    validated = request.checked(spark)
    if fatal_errors := [
        error for error in validated.errors if error not in VERSION_LABEL_ERRORS
    ]:
        raise LoadRefused(f"the run parameters are refused: {', '.join(fatal_errors)}")
    for error in validated.errors:
        logger.warning(
            "%s: %s; going by the dictionary's version", validated.exchange_name, error
        )
    source_path = validated.source_path
    if Location(spark, source_path).is_folder():
        source_path = f"{source_path.rstrip('/')}/*"
    return ExchangeConfig(
        exchange_name=validated.exchange_name,
        transport_dict_path=validated.transport_dict_path,
        application_dict_path=validated.application_dict_path,
        dual=validated.dictionary_mode == "dual",
        source_format=validated.source_format,
        source_path=source_path,
        csv_fix_column=validated.csv_fix_column,
        target_table=validated.target_table,
        quarantine_table=validated.quarantine_table,
    )


def _write_staged(staged: StagedRecords, exchanges: Exchanges) -> list[LoadReport]:
    spark = staged.rows.sparkSession

    def write_exchange(config: ExchangeConfig) -> LoadReport:
        exchange_df = staged.rows.filter(col("exchange_name") == config.exchange_name)
        counts = staged.read.get(config.exchange_name, ReadCounts(0, 0))
        tables = OutcomeTables.of(spark, config).gathering_partitions()
        if staged.by_file_name:
            tables = replace(
                tables, parsed=tables.parsed.for_rows_gathered_by("fileName")
            )
        return _write_exchange_tables(exchange_df, counts, config, tables)

    with adjusted(spark, _ROW_GROUP_SPLIT_SETTINGS if staged.by_file_name else {}):
        return for_each_exchange(spark, exchanges, write_exchange)


def _append_shared(decoded: DataFrame, tables: OutcomeTables) -> list[LoadReport]:
    with Scratch(decoded.sparkSession) as scratch:
        with use_small_partitions(decoded.sparkSession):
            staged_df = scratch.stage(decoded).rows
            run_id = new_run_id()
        with adjusted(decoded.sparkSession, UNSORTED_WRITE):
            tables.gathering().append(staged_df, run_id)
        return _reconcile_counts(tables, run_id, _count_by_exchange(staged_df))


def _write_exchange_tables(
    decoded: DataFrame,
    counts: ReadCounts,
    config: ExchangeConfig,
    tables: OutcomeTables,
) -> LoadReport:
    name, run_id = config.exchange_name, new_run_id()
    if not counts.total:
        return LoadReport(name, NO_FILES)
    if config.write_mode == "overwrite":
        tables.prepare()
        if not tables.read().filter(col("exchange_name") != name).isEmpty():
            raise LoadRefused(
                f"{name}: overwriting would remove the rows of other exchanges"
            )
        tables.overwrite(decoded, run_id)
    else:
        tables.append(decoded, run_id)
    return _reconcile_counts(tables, run_id, {name: counts})[0]


def _count_by_exchange(records: DataFrame) -> dict[str, ReadCounts]:
    counts = records.groupBy("exchange_name").agg(
        count_distinct("file_path"), count("*")
    )
    return {name: ReadCounts(files, total) for name, files, total in counts.collect()}


def _reconcile_counts(
    tables: OutcomeTables, run_id: str, expected: Mapping[str, ReadCounts]
) -> list[LoadReport]:
    """Count the given exchanges' stored rows and check this run's counts against ``expected``."""
    predicates = {
        "parsed": f"outcome = '{PARSED}' AND run_id = '{run_id}'",
        "quarantined": f"outcome = '{QUARANTINED}' AND run_id = '{run_id}'",
        "table_parsed": f"outcome = '{PARSED}'",
        "table_quarantined": f"outcome = '{QUARANTINED}'",
    }
    by_exchange = (
        tables.read().filter(is_in("exchange_name", expected)).groupBy("exchange_name")
    )
    rows = by_exchange.agg(
        *(count_if(expr(pred)) for pred in predicates.values())
    ).collect()
    actual = {name: dict(zip(predicates, counts)) for name, *counts in rows}
    reports = [
        LoadReport(
            name, LOADED, None, *expected[name], run_id=run_id, tables=tables, **counts
        )
        for name, counts in sorted((dict.fromkeys(expected, {}) | actual).items())
    ]
    for report in reports:
        if (rows_written := report.parsed + report.quarantined) != report.total:
            message = f"read {report.total} records but wrote {rows_written} rows"
            raise CountMismatchError(f"{report.exchange_name}: {message}")
    return reports
