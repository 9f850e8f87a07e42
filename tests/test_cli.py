"""End-to-end CLI tests, from files on disk to catalog tables."""

import subprocess
import sys
from datetime import datetime

import pytest

from fixlake.cli import main
from fixlake.plans.audits import load_reconciliation
from fixlake.sinks.outcomes import OutcomeTables
from tests.comparing import assert_same_rows
from tests.made_up.files import LandingZone, make_heartbeat
from tests.made_up.lake import write_lake
from tests.plain.wire import SOH

LINES = [make_heartbeat("één"), "", make_heartbeat("two").replace(SOH, "|")]


@pytest.fixture
def site(tmp_path, sandbox):
    return LandingZone(tmp_path, sandbox.schema)


def load(site, *extra_args):
    options = {
        "--exchange-name": " alpha ",
        "--transport-dict-path": str(site.dictionary),
        "--source-path": str(site.folder / "in"),
        "--target-table": f"{site.schema}_new.messages",
        "--quarantine-table": f"{site.schema}_new.quarantine",
    }
    return main(
        ["load", *(arg for pair in options.items() for arg in pair), *extra_args]
    )


def test_load_writes_both_tables_and_prints_summary(spark, site, capsys):
    site.land("in/a b+%.csv", [f'x,"{line}",y' for line in LINES] + ["", "short"])
    assert load(site, "--source-format", "csv", "--csv-fix-column", "_c1") == 0
    assert (
        "ALPHA: 4 records in 1 files, 1 parsed (25.0%), 3 quarantined"
        in capsys.readouterr().out
    )
    df = spark.table(f"{site.schema}_new.messages")
    lineage_df = df.selectExpr(
        "exchange", "fileName", "rowNumber", "fixVariant:Text::string"
    )
    assert_same_rows(lineage_df, [("ALPHA", "a b+%.csv", 1, "één")])
    errors_df = spark.table(f"{site.schema}_new.quarantine").select(
        "rowNumber", "fault"
    )
    assert_same_rows(errors_df, [(2, "BLANK"), (3, "MALFORMED_PAIR"), (4, "BLANK")])


@pytest.mark.parametrize(
    ("change", "reason"),
    [
        (["--target-table", " "], "NO_TARGET_TABLE"),
        (["--dictionary-mode", "dual"], "NO_APPLICATION_DICT"),
        (["--transport-dict-path", __file__], "MALFORMED_XML"),
        (["--transport-dict-path", "/made/up.xml"], "NOT_FOUND"),
    ],
)
def test_load_rejects_invalid_arguments_before_writing(
    spark, site, capsys, change, reason
):
    site.land("in/a.log", LINES)
    assert load(site, *change) == 2
    assert reason in capsys.readouterr().out
    assert not spark.catalog.databaseExists(f"{site.schema}_new")


def test_load_all_loads_latin1_exchange_when_another_fails(spark, site, capsys):
    site.configure("LATIN", encoding="ISO-8859-1")
    site.land("LATIN/a.log", [make_heartbeat("déjà", encoding="latin-1")], "latin-1")
    site.configure("CORRUPT")
    site.land("CORRUPT/a.log.gz", ["made up, and not compressed at all"])
    site.configure("IDLE")
    assert main(["load-all", site.configs]) == 1
    output = capsys.readouterr().out
    assert "CORRUPT: FAILED" in output and "IDLE: NO_FILES" in output
    text_df = spark.table(f"{site.schema}.latin_messages").selectExpr(
        "fixVariant:Text::string"
    )
    assert_same_rows(text_df, [("déjà",)])


def test_overwrite_preserves_rows_from_other_exchanges(spark, site):
    shared_target = {"table": "messages", "quarantine_table": "quarantine"}
    for name, mode in (("A", "append"), ("B", "overwrite")):
        site.configure(name, shared_target | {"write_mode": mode})
        site.land(f"{name}/a.log", LINES)
    assert main(["load-all", site.configs]) == 1
    assert_same_rows(
        spark.table(f"{site.schema}.messages").select("exchange"), [("A",)]
    )


def test_commands_interoperate_on_shared_tables(spark, site):
    site.configure("A", {"partition_columns": ["landedDate"]})
    commands = [
        ["stream", site.configs, "--checkpoint", str(site.folder / "progress")],
        ["update", site.configs, "--landed-since", "2020-01-01"],
        ["daily", site.configs, "--until", "2999-01-01"],
    ]
    assert main(commands[0]) == 0
    for index, command in enumerate(commands):
        site.land(f"A/{index}.log", LINES)
        assert main(command) == 0
    assert main(["replay", site.configs]) == 0
    site.land("A/skipped.tmp", LINES)
    lake = str(site.folder / "lake")
    output = str(site.folder / "output")
    assert main(["snapshot", site.configs, lake]) == 0
    assert main(["query", "source_file_selection", lake, "--output", output]) == 0
    selection_df = spark.read.parquet(output).select("line_count", "status")
    assert_same_rows(selection_df, [(3, "SELECTED")] * 3 + [(3, "PATH_MISMATCH")])
    audit_df = load_reconciliation(spark, lake).select(
        "parsed_only", "quarantined_only", "balanced"
    )
    assert_same_rows(audit_df, [(2, 1, True)] * 3)
    alerts = f"{site.schema}.alerts"
    checkpoint_arg = f"--checkpoint={site.folder}/alerts"
    assert (
        main(["monitor", lake, alerts, "--name", "quarantine-alerts", checkpoint_arg])
        == 0
    )
    assert spark.table(alerts).selectExpr("sum(total)", "sum(quarantined)").first() == (
        36,
        24,
    )
    for command, row_count in (("compact", 6), ("order-state", 0)):
        assert main([command, lake, f"{site.schema}.of_{row_count}"]) == 0
        assert spark.table(f"{site.schema}.of_{row_count}").count() == row_count


def test_new_process_resumes_from_previous_run(spark, site, pytestconfig):
    site.configure("A", {"schema": "lasting", "partition_columns": ["landedDate"]})
    spark_conf = {
        "spark.sql.warehouse.dir": site.folder / "warehouse",
        "spark.checkpoint.dir": site.folder / "shared",
        "spark.sql.shuffle.partitions": 2,
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
    }
    spark_args = [
        "--master=local[2]",
        *(f"--conf={k}={v}" for k, v in spark_conf.items()),
    ]
    commands = [
        ["stream", site.configs, f"--checkpoint={site.folder}/progress"],
        ["update", site.configs, "--how=merge"],
        ["daily", site.configs, "--until=2999-01-01"],
    ]
    for day in "12":
        site.land(f"A/{day}.log", LINES)
        site.land(f"{day}/by_hand_{day}.log", LINES)
        manual_load = [
            "load",
            "--exchange-name=A",
            f"--transport-dict-path={site.dictionary}",
        ]
        manual_load += [
            f"--source-path={site.folder}/{day}",
            "--target-table=lasting.a_messages",
        ]
        manual_load += ["--quarantine-table=lasting.a_quarantine"]
        calls = [spark_args + command for command in [manual_load, *commands]]
        script = f"import sys; from fixlake.cli import main; sys.exit(max(map(main, {calls})))"
        subprocess.run(
            [sys.executable, "-c", script], cwd=pytestconfig.rootpath, check=True
        )
    names = f"{site.schema}.a_messages", f"{site.schema}.a_quarantine"
    tables = OutcomeTables.named(
        spark, *names, location=f"{site.folder}/warehouse/lasting.db"
    )
    files = ["1.log", "2.log", "by_hand_1.log", "by_hand_2.log"]
    assert_same_rows(
        tables.read().groupBy("file_name").count(), [(name, 3) for name in files]
    )
    assert tables.parsed.beside("runs").read().count() == 2


def test_load_with_delimiter_parses_pipes_and_reports_every_file(spark, site, capsys):
    for index in range(30):
        site.land(f"in/{index}.log", LINES)
    assert load(site, "--delimiter", "|") == 0
    assert capsys.readouterr().out.count(".log', 3)\n") == 30
    parsed_df = spark.table(f"{site.schema}_new.messages").filter("fileName = '0.log'")
    text_df = parsed_df.selectExpr("fixMessage", "fixVariant:Text::string")
    assert_same_rows(text_df, [(LINES[0], "één"), (LINES[2], "two")])


def test_replay_uses_source_file_encoding(spark, site):
    site.configure("LATIN", encoding="ISO-8859-1")
    site.land(
        "LATIN/a.log",
        [make_heartbeat("déjà", encoding="latin-1").replace(SOH, "|")],
        "latin-1",
    )
    assert main(["load-all", site.configs]) == main(["replay", site.configs]) == 0
    text_df = spark.table(f"{site.schema}.latin_messages").selectExpr(
        "fixVariant:Text::string"
    )
    assert_same_rows(text_df, [("déjà",)])


def test_saved_configs_are_loadable_and_not_overwritten(spark, site, capsys):
    site.land("in/a.log", LINES)
    tables = [
        f"spark_catalog.{site.schema}.{name}" for name in ("messages", "quarantine")
    ]
    params = (
        "_a/b",
        None,
        None,
        str(site.dictionary),
        None,
        None,
        f"{site.folder}/in/*",
        None,
    )
    lake = write_lake(
        site.folder, run_requests=[(1, datetime(2025, 3, 1), *params, *tables)]
    )
    for _ in range(2):
        assert main(["configure", lake, str(site.folder)]) == 0
    assert capsys.readouterr().out.count("%5Fa%2Fb-config.json") == 1
    assert main(["load-all", site.configs]) == main(["roll-out", site.configs]) == 0
    assert_same_rows(
        spark.table(tables[0]).select("exchange", "fileName"), [("_A/B", "a.log")]
    )


def test_backfill_appends_archives_to_configured_tables(spark, site):
    site.configure("A")
    lake = write_lake(
        site.folder,
        exchange_configs=[("A", (site.folder / "A.json").read_text())],
        dictionary_files=[(str(site.dictionary), site.dictionary.read_bytes())],
        log_blobs=[("/old.log", "A", LINES[0].encode() + b"\r\xff")],
    )
    assert main(["backfill", lake]) == 0
    quarantined_df = spark.table(f"{site.schema}.a_quarantine").select(
        "rowNumber", "fault"
    )
    assert_same_rows(quarantined_df, [(2, "UNDECODABLE")])


def test_check_dictionaries(spark, site, capsys):
    assert main(["check-dictionaries", str(site.dictionary)]) == 0
    assert (
        main(["check-dictionaries", str(site.dictionary), __file__, "/made/up.xml"])
        == 1
    )
    assert "MALFORMED_XML" in capsys.readouterr().out
