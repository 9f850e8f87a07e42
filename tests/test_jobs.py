"""Tests for write jobs: idempotency, out-of-order runs and failure recovery."""

import json
from datetime import date

import pytest

from fixlake.jobs.compaction import compact_messages
from fixlake.jobs.daily import catch_up, summarize_runs
from fixlake.jobs.exports import import_exports
from fixlake.jobs.load import load_to_shared_tables
from fixlake.jobs.redelivery import merge_records, reload_files
from fixlake.jobs.replay import replay_quarantine
from fixlake.jobs.rollout import roll_out_revisions
from fixlake.operators.decode import decode_to_json
from fixlake.runtime import bounds
from fixlake.sinks.ledger import build_date_pruning_filter
from fixlake.sinks.sandbox import SimulatedOutageError, with_quarantine_outage
from fixlake.sinks.tables import Table
from fixlake.sources.lake import RECORD_KEY, Lake
from tests.comparing import assert_same_rows
from tests.made_up.files import make_file_records, make_heartbeat
from tests.plain.wire import build_message

GOOD = make_heartbeat("fine")
BAD = "made-up noise"


def stored(tables):
    return tables.read().selectExpr("file_name", "row_num", "day(landed_at)", "outcome")


def fail(*_):
    raise SimulatedOutageError


@pytest.mark.parametrize("days", [(1, 2, 3), (3, 1, 2)])
def test_merge_is_independent_of_run_order(spark, exchanges, sandbox, days):
    messages_by_day = {1: [GOOD, BAD, GOOD, GOOD], 2: [GOOD, GOOD, BAD], 3: [BAD]}
    tables = sandbox.outcome_tables("landedDate")
    written_counts = [
        merge_records(
            make_file_records(spark, day, "a", messages_by_day[day]),
            exchanges.protocols,
            tables,
        )
        for day in (*days, 1)
    ]
    latest_rows = [
        (1, 3, "quarantined"),
        (2, 2, "parsed"),
        (3, 2, "quarantined"),
        (4, 1, "parsed"),
    ]
    assert_same_rows(stored(tables), [("a", *row) for row in latest_rows])
    assert written_counts[-1] == 0


def test_merge_recovers_from_failure_with_broadcast_disabled(
    spark, exchanges, sandbox, monkeypatch
):
    monkeypatch.setattr(bounds, "MAX_BROADCAST_BYTES", -1)
    tables = sandbox.outcome_tables()
    updates_df = make_file_records(spark, 2, "a", [GOOD, BAD])
    merge_records(
        make_file_records(spark, 1, "a", [BAD, GOOD, GOOD]), exchanges.protocols, tables
    )
    with pytest.raises(SimulatedOutageError):
        merge_records(updates_df, exchanges.protocols, with_quarantine_outage(tables))
    merge_records(updates_df, exchanges.protocols, tables)
    expected = [
        ("a", 1, 2, "parsed"),
        ("a", 2, 2, "quarantined"),
        ("a", 3, 1, "parsed"),
    ]
    assert_same_rows(stored(tables), expected)


def test_reload_replaces_one_file_and_leaves_the_others_untouched(
    spark, exchanges, sandbox
):
    tables = sandbox.outcome_tables("fileName")
    initial_df = make_file_records(spark, 1, "a +%", [GOOD, GOOD]).union(
        make_file_records(spark, 1, "b", [GOOD])
    )
    reload_files(initial_df, exchanges.protocols, tables)
    untouched_files = [
        path for path in tables.parsed.read().inputFiles() if "fileName=b" in path
    ]
    reload_files(
        make_file_records(spark, 2, "a +%", [BAD]), exchanges.protocols, tables
    )
    assert_same_rows(
        stored(tables), [("a +%", 1, 2, "quarantined"), ("b", 1, 1, "parsed")]
    )
    assert tables.parsed.read().inputFiles() == untouched_files


def test_daily_runs_load_each_file_exactly_once_after_failure(
    spark, exchanges, sandbox
):
    tables = sandbox.outcome_tables("landedDate")
    run_log = sandbox.table("runs")
    records_df = make_file_records(spark, 1, "a", [GOOD, BAD]).union(
        make_file_records(spark, 3, "a", [GOOD])
    )

    def run_catch_up(target_tables, day):
        return catch_up(
            records_df, exchanges.protocols, target_tables, run_log, date(2025, 3, day)
        )

    with pytest.raises(SimulatedOutageError):
        run_catch_up(with_quarantine_outage(tables), 2)
    assert [run_catch_up(tables, 3), run_catch_up(tables, 3)] == [2, 0]
    history_df = summarize_runs(run_log).selectExpr(
        "day(run_date)", "quarantined", "parsed_to_date"
    )
    assert_same_rows(history_df, [(1, 1, 1), (3, 0, 2)])
    assert tables.read().count() == 3


def test_replay_moves_recovered_rows_and_is_idempotent(
    spark, odd_dir, exchanges, sandbox
):
    lake = Lake(spark, odd_dir)
    tables = sandbox.outcome_tables()
    import_exports(
        lake.table("stored_messages"), lake.table("stored_quarantine"), tables
    )
    parsed_keys = tables.read_parsed().select(RECORD_KEY).collect()
    outcomes = replay_quarantine(tables, exchanges.revised).collect()
    recovered_keys = [row[:3] for row in outcomes if row.outcome == "RECOVERED"]
    unrecovered = [row for row in outcomes if row.outcome in ("KEPT", "NOT_LIVE")]
    assert recovered_keys and unrecovered
    assert_same_rows(replay_quarantine(tables, exchanges.revised), unrecovered)
    assert_same_rows(
        tables.read_parsed().select(RECORD_KEY), parsed_keys + recovered_keys
    )
    assert_same_rows(
        tables.read_quarantine().select(RECORD_KEY), [row[:3] for row in unrecovered]
    )


def test_compaction_is_idempotent(spark, odd_dir, sandbox):
    first_pass, second_pass = (
        sandbox.table(name, "exchange_name") for name in ("once", "twice")
    )
    compact_messages(Lake(spark, odd_dir).stored_messages(), first_pass)
    compact_messages(first_pass.read(), second_pass)
    columns = [*RECORD_KEY, "json_data"]
    assert_same_rows(
        second_pass.read().select(columns), first_pass.read().select(columns).collect()
    )
    assert (
        len(first_pass.read().inputFiles())
        == first_pass.read().select("exchange_name").distinct().count()
    )
    with pytest.raises(ValueError, match="exists already"):
        compact_messages(first_pass.read(), second_pass)


def test_failed_overwrite_leaves_both_tables_unchanged(spark, exchanges, sandbox):
    tables = sandbox.outcome_tables("landedDate")
    load_to_shared_tables(
        make_file_records(spark, 1, "a", [GOOD, BAD]), exchanges.protocols, tables
    )
    replacement_df = decode_to_json(
        make_file_records(spark, 2, "b", [GOOD]), exchanges.protocols
    )
    with pytest.raises(SimulatedOutageError):
        with_quarantine_outage(tables).overwrite(replacement_df, "failed")
    assert_same_rows(
        stored(tables), [("a", 1, 1, "parsed"), ("a", 2, 1, "quarantined")]
    )
    tables.overwrite(replacement_df, "second")
    assert_same_rows(stored(tables), [("b", 1, 2, "parsed")])


def test_repartitioned_input_writes_one_file_per_table_partition(
    spark, exchanges, sandbox
):
    tables = sandbox.outcome_tables("landedDate")
    records_df = make_file_records(spark, 1, "a", [GOOD, BAD] * 50).union(
        make_file_records(spark, 2, "a", [GOOD] * 50)
    )
    (report,) = load_to_shared_tables(
        records_df.repartition(8), exchanges.protocols, tables
    )
    assert (report.files, report.parsed, report.quarantined) == (2, 100, 50)
    assert len(tables.read().inputFiles()) == 3


def test_merge_prunes_date_partitions_by_file_name(spark, exchanges, sandbox):
    tables = sandbox.outcome_tables("landedDate")
    for day, name in enumerate("aba", start=1):
        load_to_shared_tables(
            make_file_records(spark, day, name, [GOOD]), exchanges.protocols, tables
        )
        date_filter = build_date_pruning_filter(
            tables, make_file_records(spark, 9, "a", [GOOD])
        )
    assert_same_rows(
        tables.read().filter(date_filter).selectExpr("day(landed_at)"), [(1,), (3,)]
    )
    assert tables.parsed.beside("ledger").read().count() == 3


def test_interrupted_rollout_completes_on_retry(spark, exchanges, sandbox, monkeypatch):
    def make_message(msg_type, *body):
        header = [
            (35, msg_type),
            (49, "A"),
            (56, "B"),
            (34, 1),
            (52, "20250303-10:00:00"),
        ]
        return build_message("FIX.4.4", [*header, *body])

    def run_interrupted_rollout(failing_table):
        def patched_overwrite(table, df, original=Table.overwrite):
            (fail if table == failing_table else original)(table, df)

        with monkeypatch.context() as patch, pytest.raises(SimulatedOutageError):
            patch.setattr(Table, "overwrite", patched_overwrite)
            roll_out_revisions(tables, exchanges)
        assert tables.read().select("row_num").distinct().count() == 5

    order = make_message("D", (11, "C"), (55, "S"), (54, 1), (1, "K"))
    tables = sandbox.outcome_tables()
    messages = [GOOD, BAD, make_message("0"), make_message("Z"), order]
    load_to_shared_tables(
        make_file_records(spark, 1, "a", messages), exchanges.protocols, tables
    )
    run_interrupted_rollout(tables.parsed)
    run_interrupted_rollout(tables.quarantine)
    roll_out_revisions(tables, exchanges)
    actual_df = tables.read().selectExpr(
        "row_num", "outcome", "ifnull(fault, document:Client::string)"
    )
    quarantined = [
        (2, "quarantined", "MALFORMED_PAIR"),
        (3, "quarantined", "MISSING_REQUIRED"),
    ]
    parsed = [(1, "parsed", None), (4, "parsed", None), (5, "parsed", "K")]
    assert_same_rows(actual_df, parsed + quarantined)
    files_before = set(actual_df.inputFiles())
    assert roll_out_revisions(tables, exchanges).isEmpty()
    assert set(tables.read().inputFiles()) == files_before
