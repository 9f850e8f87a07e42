"""Load FIX logs into parsed and quarantine tables, look after those tables, and report on them."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fixlake.dictionary.files import OK, validate_dictionary_files
from fixlake.functions.sql import is_in
from fixlake.jobs.compaction import compact_messages
from fixlake.jobs.configure import get_latest_configs, write_config_files
from fixlake.jobs.daily import catch_up
from fixlake.jobs.load import (
    LoadRefused,
    for_each_exchange,
    load_all_files,
    load_archives,
    run_load,
)
from fixlake.jobs.order_state import merge_reports
from fixlake.jobs.redelivery import merge_records, reload_files
from fixlake.jobs.replay import replay_quarantine
from fixlake.jobs.report import FAILED, UPDATED, LoadReport
from fixlake.jobs.resume import resume_load
from fixlake.jobs.rollout import roll_out_revisions
from fixlake.jobs.snapshot import snapshot_lake
from fixlake.operators.numbering import number_by_split
from fixlake.plans import find_queries
from fixlake.runtime.scratch import Scratch
from fixlake.runtime.session import get_session, use_small_partitions
from fixlake.sinks.outcomes import OutcomeTables
from fixlake.sinks.tables import Table
from fixlake.sources.configs import ExchangeConfig, collect_configs, read_config_files
from fixlake.sources.exchanges import Exchanges, load_exchanges, read_dictionary_files
from fixlake.sources.files import HiddenFiles, read_files
from fixlake.sources.lake import Lake
from fixlake.sources.requests import RunRequest
from fixlake.streaming import bursts, orders, traffic
from fixlake.streaming.ingest import start_ingest
from fixlake.streaming.runner import StreamOptions

_UPDATES = {"missing": resume_load, "merge": merge_records, "reload": reload_files}
_MONITORS = {
    "message-rates": traffic.start_message_rates,
    "quarantine-alerts": traffic.start_quarantine_alerts,
    "resend-dedup": traffic.start_resend_dedup,
    "session-bursts": bursts.start_session_bursts,
    "open-orders": orders.start_open_orders,
    "ack-latencies": orders.start_ack_latencies,
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The result is 0 if all went well, 1 after a failure and 2 if refused."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("fixlake").setLevel(logging.INFO)
    spark = get_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )
    try:
        return options.command(spark, options) or 0
    except (LoadRefused, HiddenFiles) as refusal:
        print(refusal)
        return 2


def load(spark: SparkSession, options: Namespace) -> int:
    """Load one exchange's files, given the ten run parameters."""
    request = RunRequest(
        **{each.name: getattr(options, each.name) for each in fields(RunRequest)}
    )
    further = {name: getattr(options, name) for name in ("delimiter", "table_location")}
    return _print_reports([run_load(spark, request, **further)])


def load_all(spark: SparkSession, options: Namespace) -> int:
    """Load the files of every configured exchange in its write mode."""
    return _print_reports(
        load_all_files(spark, _load_configured_exchanges(spark, options))
    )


def update(spark: SparkSession, options: Namespace) -> int:
    """Load without doubling rows: add what is missing, merge by row, or reload by file."""
    exchanges = _load_configured_exchanges(spark, options)

    def job(records: DataFrame, config: ExchangeConfig) -> str:
        tables = OutcomeTables.of(spark, config)
        return f"{_UPDATES[options.how](records, exchanges.protocols, tables)} rows written"

    return _update_exchanges(spark, exchanges, options.landed_since, job)


def daily(spark: SparkSession, options: Namespace) -> int:
    """Catch up each exchange's daily runs, logging each file in the table <target table>_runs."""
    exchanges = _load_configured_exchanges(spark, options)
    given = {
        name: value
        for name in ("cron", "time_zone")
        if (value := getattr(options, name))
    }

    def job(records: DataFrame, config: ExchangeConfig) -> str:
        schedules = {config.exchange_name: replace(config.schedule, **given)}
        tables = OutcomeTables.of(spark, config)
        run_log = tables.parsed.beside("runs")
        files = catch_up(
            records, exchanges.protocols, tables, run_log, options.until, schedules
        )
        return f"{files} new files"

    return _update_exchanges(spark, exchanges, options.landed_since, job)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Load only new files, with one stream for each pair of tables."""
    exchanges = _load_configured_exchanges(spark, options)
    queries = []
    with use_small_partitions(spark):
        for tables, configs in _group_by_tables(spark, exchanges):
            settings = StreamOptions(
                f"{options.checkpoint}/{tables.parsed.name}", options.interval
            )
            queries.append(
                start_ingest(spark, configs, exchanges.protocols, tables, settings)
            )
        while queries:
            queries = [
                query for query in queries if not query.awaitTermination(timeout=1)
            ]


def replay(spark: SparkSession, options: Namespace) -> None:
    """Decode the quarantine again with delimiters repaired and dictionary revisions applied."""
    exchanges = _load_configured_exchanges(spark, options)
    for tables, _ in _group_by_tables(spark, exchanges):
        outcomes = replay_quarantine(tables, exchanges.revised)
        outcomes.groupBy("exchange_name", "outcome").count().show(truncate=False)


def roll_out(spark: SparkSession, options: Namespace) -> None:
    """Parse both tables again under the dictionary revisions, moving rows in both directions."""
    exchanges = _load_configured_exchanges(spark, options)
    for tables, _ in _group_by_tables(spark, exchanges):
        changes = roll_out_revisions(tables, exchanges)
        changes.groupBy("exchange_name", "change").count().show(truncate=False)


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Append a lake's archived logs to the tables of their exchanges."""
    lake = Lake(spark, options.data_dir)
    for tables, configs in _group_by_tables(spark, lake.exchanges):
        own = is_in("exchange_name", [config.exchange_name for config in configs])
        _print_reports(
            load_archives(lake.table("log_blobs").filter(own), lake.exchanges, tables)
        )


def configure(spark: SparkSession, options: Namespace) -> None:
    """Save each exchange's latest accepted run request in a lake as a config, if it has none."""
    configs = get_latest_configs(Lake(spark, options.data_dir).table("run_requests"))
    for path in write_config_files(configs, options.folder):
        print(path)


def check_dictionaries(spark: SparkSession, options: Namespace) -> int:
    """Say whether each dictionary file loads, and why not."""
    checked = validate_dictionary_files(read_dictionary_files(spark, options.paths))
    verdicts = dict(
        checked.selectExpr("dict_path", "concat_ws(': ', status, detail)").collect()
    )
    for path in options.paths:
        print(f"{path}: {verdicts.get(path, 'the file is missing or empty')}")
    return int(any(verdicts.get(path) != OK for path in options.paths))


def snapshot(spark: SparkSession, options: Namespace) -> None:
    """Gather configs, dictionaries, landed files and loaded rows into a new lake for queries."""
    snapshot_lake(spark, options.configs, options.data_dir)


def monitor(spark: SparkSession, options: Namespace) -> None:
    """Keep a monitor's table current as lines are added to a lake's log_lines."""
    lake = Lake(spark, options.data_dir)
    start = _MONITORS[options.name]
    needs = [lake.exchanges] if start is traffic.start_quarantine_alerts else []
    settings = StreamOptions(options.checkpoint, options.interval)
    start(lake.stream("log_lines"), *needs, options.table, settings).awaitTermination()


def compact(spark: SparkSession, options: Namespace) -> None:
    """Write a lake's parsed messages to a new table, without rerun duplicates and well sized."""
    target = Table(spark, options.table, ("exchange_name",))
    compact_messages(Lake(spark, options.data_dir).table("stored_messages"), target)


def order_state(spark: SparkSession, options: Namespace) -> None:
    """Merge the execution reports among a lake's parsed messages into a table of orders."""
    table = Table(spark, options.table, ("event_date",))
    print(
        f"{merge_reports(Lake(spark, options.data_dir).stored_messages(), table)} orders changed"
    )


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query on a lake, and show its first rows or write all as Parquet."""
    result = find_queries()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="fixlake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf", action="append", default=[], help="a Spark setting: name=value"
    )
    commands = parser.add_subparsers(required=True)

    def add(command: Callable, configured: bool = True) -> Callable:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        own = commands.add_parser(name, help=purpose, description=purpose)
        own.set_defaults(command=command)
        if configured:
            own.add_argument(
                "configs", help="a path or pattern of JSON exchange configs"
            )
        if command in (update, daily):
            own.add_argument(
                "--landed-since", type=date.fromisoformat, help="open no older file"
            )
        if command in (stream, monitor):
            own.add_argument(
                "--checkpoint", required=True, help="a shared folder for the progress"
            )
            own.add_argument(
                "--interval", help="such as '1 minute'; else stop when up to date"
            )
        if command in (monitor, compact, order_state):
            own.add_argument("data_dir")
            own.add_argument("table")
        return own.add_argument

    argument = add(load, configured=False)
    for parameter in fields(RunRequest):
        argument(f"--{parameter.name.replace('_', '-')}")
    argument(
        "--delimiter", help="what stands for SOH in lines that have none, such as '|'"
    )
    argument(
        "--table-location", help="the folder of the tables, if not in the warehouse"
    )
    add(load_all)
    add(update)("--how", choices=_UPDATES, default="missing")
    argument = add(daily)
    argument(
        "--until",
        type=date.fromisoformat,
        required=True,
        help="the date of the last run",
    )
    argument("--cron", help="'MINUTE HOUR * * *', in place of the configured schedules")
    argument("--time-zone", help="in place of the configured ones")
    add(stream)
    add(replay)
    add(roll_out)
    add(backfill, configured=False)("data_dir")
    argument = add(configure, configured=False)
    argument("data_dir")
    argument("folder")
    add(check_dictionaries, configured=False)("paths", nargs="+")
    add(snapshot)("data_dir")
    add(monitor, configured=False)("--name", choices=_MONITORS, required=True)
    add(compact, configured=False)
    add(order_state, configured=False)
    argument = add(query, configured=False)
    argument("name", choices=find_queries(), metavar="name", help="one of: %(choices)s")
    argument("data_dir")
    argument("--output")
    return parser


def _load_configured_exchanges(spark: SparkSession, options: Namespace) -> Exchanges:
    return load_exchanges(
        spark, collect_configs(read_config_files(spark, options.configs))
    )


def _group_by_tables(
    spark: SparkSession, exchanges: Exchanges
) -> list[tuple[OutcomeTables, list[ExchangeConfig]]]:
    """The live exchanges by the tables that they share. The refused ones are reported."""
    _print_reports(
        [LoadReport(name, *refusal) for name, refusal in exchanges.refusals.items()]
    )
    sharing = {}
    for config in exchanges.live:
        sharing.setdefault((config.target_table, config.quarantine_table), []).append(
            config
        )
    return [
        (OutcomeTables.of(spark, configs[0]), configs) for configs in sharing.values()
    ]


def _update_exchanges(
    spark: SparkSession,
    exchanges: Exchanges,
    landed_since: date | None,
    job: Callable[[DataFrame, ExchangeConfig], str],
) -> int:
    def run(config: ExchangeConfig) -> LoadReport:
        records = read_files(spark, [config])
        if landed_since:
            records = records.filter(f"landed_at >= TIMESTAMP_NTZ '{landed_since}'")
        with Scratch(spark) as scratch:
            done = job(number_by_split(records, scratch).rows, config)
        return LoadReport(config.exchange_name, UPDATED, done)

    return _print_reports(for_each_exchange(spark, exchanges, run))


def _print_reports(reports: Sequence[LoadReport]) -> int:
    for report in reports:
        for line in report.lines():
            print(line)
    return int(any(report.status == FAILED for report in reports))
