"""Regression tests for optimizations that let jobs scale to large tables. Logs are synthetic."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count_distinct, expr, spark_partition_id

from fixlake.functions import bulk, content
from fixlake.functions.documents import object_keys
from fixlake.jobs.compaction import compact_messages
from fixlake.jobs.load import load_records, load_to_shared_tables, staged_records
from fixlake.jobs.redelivery import merge_records
from fixlake.jobs.resume import resume_load
from fixlake.operators.columns import union_all
from fixlake.operators.decode import decode_to_json
from fixlake.operators.spans import Spans
from fixlake.runtime import scratch, session
from fixlake.runtime.bounds import create_local_df
from fixlake.runtime.scratch import keep
from fixlake.sinks.sandbox import Sandbox
from fixlake.sinks.tables import Table
from fixlake.sources.configs import ExchangeConfig
from fixlake.sources.lake import Lake
from fixlake.streaming.ingest import run_ingest, start_ingest
from fixlake.streaming.runner import StreamOptions
from tests.comparing import assert_same_rows
from tests.made_up.files import make_file_records, make_heartbeat
from tests.test_decode import VALIDATION_CASES, order


def test_compaction_writes_without_post_shuffle_sort(
    spark, odd_dir, sandbox, monkeypatch
):
    original_insert, plans = Table._insert, []

    def insert_spy(table, df, overwrite):
        statement = f"EXPLAIN INSERT INTO {table.name} SELECT * FROM {{rows}}"
        plans.append(spark.sql(statement, rows=df).first().plan)
        original_insert(table, df, overwrite)

    monkeypatch.setattr(Table, "_insert", insert_spy)
    compact_messages(
        Lake(spark, odd_dir).stored_messages(), sandbox.table("kept", "exchange_name")
    )
    post_shuffle_plan = plans[0].split("Exchange hashpartitioning")[0]
    assert "WriteFiles" in post_shuffle_plan and "Sort" not in post_shuffle_plan


@pytest.fixture
def only_in_bulk(monkeypatch):
    error_expr = "struct(string(raise_error(fix_message)) AS problem, '' AS json_data)"
    monkeypatch.setattr(content, "examine", lambda *_, **__: error_expr)


def create_numbered_messages_df(spark, messages):
    rows = [(index, "VELDRA", message) for index, message in enumerate(messages)]
    return create_local_df(
        spark, rows, "number int, exchange_name string, fix_message string"
    )


def test_typical_messages_use_bulk_validation(spark, exchanges, only_in_bulk):
    messages = [
        order(),
        order("44=1.5|453=2|448=é=x|802=2|523=s|523=t|448=Q|802=0|78=0"),
    ]
    rows = decode_to_json(
        create_numbered_messages_df(spark, messages), exchanges.protocols
    ).collect()
    assert [row.fault for row in rows] == [None, None] and all(
        row.json_data for row in rows
    )


def test_bulk_validation_accepts_only_valid_content_across_slices(spark, exchanges):
    non_content_errors = (None, "VERSION_MISMATCH", "BAD_BODY_LENGTH", "BAD_CHECKSUM")
    invalid = [
        text for text, error, _ in VALIDATION_CASES if error not in non_content_errors
    ]
    messages = [message for text in invalid for message in (text, order())] * 400
    assert sum(len(message or "") for message in messages) > bulk.SLICE_BYTES
    check = bulk.fast_validate(
        exchanges.protocols.shared_members(), "exchange_name", "fix_message"
    )
    rows = (
        create_numbered_messages_df(spark, messages)
        .coalesce(1)
        .select("number", check)
        .collect()
    )
    assert [index for index, result in rows if result] == [*range(1, len(messages), 2)]


def test_large_table_file_has_multiple_row_groups(spark, sandbox):
    table = sandbox.table("wide")
    table.append(
        spark.range(400_000, numPartitions=1).selectExpr(
            "sha2(string(id), 512) AS text"
        )
    )
    (path,) = table.read().inputFiles()
    assert pq.read_metadata(path).num_row_groups > 1


def test_object_keys_returns_top_level_variant_keys(spark):
    json_texts = ['{"b": "1", "é": [{"c": "2"}], "A": []}', "{}", "[1]", None]
    df = create_local_df(spark, [(text,) for text in json_texts], "text string")
    rows = df.selectExpr(object_keys("try_parse_json(text)")).collect()
    assert [keys for (keys,) in rows] == [["A", "b", "é"], [], None, None]


@pytest.fixture
def gathered(monkeypatch):
    original_well_sized, tables = Table.well_sized, []

    def well_sized_spy(table, *args):
        tables.append(table)
        return original_well_sized(table, *args)

    monkeypatch.setattr(Table, "well_sized", well_sized_spy)
    return tables


@pytest.mark.parametrize(("columns", "shuffles"), [((), 0), (("fileName",), 2)])
def test_load_shuffles_only_if_partitioned(
    spark, exchanges, sandbox, gathered, columns, shuffles
):
    sandboxed = exchanges.adjusted(
        lambda c: replace(sandbox.redirect(c), partition_columns=columns)
    )
    reports = load_records(
        make_file_records(spark, 1, "a", [make_heartbeat("fine"), "noise"]), sandboxed
    )
    assert [(r.parsed, r.quarantined) for r in reports if r.total] == [(1, 1)]
    assert len(gathered) == shuffles


@pytest.fixture
def parsed_writes(monkeypatch):
    """Capture the query plan of every insert into a parsed table."""
    original_insert, plans = Table._insert, []

    def insert_spy(table, df, overwrite):
        if "jsonData" in df.columns:
            statement = f"EXPLAIN INSERT INTO {table.name} SELECT * FROM {{rows}}"
            plans.append(table.spark.sql(statement, rows=df).first().plan)
        original_insert(table, df, overwrite)

    monkeypatch.setattr(Table, "_insert", insert_spy)
    return plans


def create_edge_case_records_df(spark):
    """Create shuffled records with null messages, a duplicate file and empty or null file names."""
    messages = [make_heartbeat("fine"), "noise", None, ""] * 5
    file_dfs = [
        make_file_records(spark, day, name, messages)
        for day, name in ((1, "a"), (2, "a"), (2, ""))
    ]
    null_name_df = make_file_records(spark, 1, "b", messages).withColumn(
        "file_name", expr("string(NULL)")
    )
    return union_all([*file_dfs, file_dfs[0], null_name_df]).repartition(8)


def read_loaded_rows(report):
    return report.tables.read().selectExpr(
        "* EXCEPT (run_id, parsed_at, quarantined_at, document)", "to_json(document)"
    )


@pytest.mark.parametrize("column", ["fileName", "landedDate"])
def test_repartitioning_before_decoding_produces_same_tables(spark, exchanges, column):
    def load(**options):
        redirect = Sandbox(spark).redirect
        sandboxed = exchanges.adjusted(
            lambda c: replace(redirect(c), partition_columns=(column,))
        )
        (report,) = [
            r for r in load_records(records_df, sandboxed, **options) if r.total
        ]
        return report

    records_df = create_edge_case_records_df(spark)
    prepartitioned = load(by_file_name=True)
    baseline = load()
    assert (
        prepartitioned.files,
        prepartitioned.parsed,
        prepartitioned.quarantined,
    ) == (4, 25, 75)
    assert_same_rows(
        read_loaded_rows(prepartitioned), read_loaded_rows(baseline).collect()
    )
    assert len(prepartitioned.tables.read().inputFiles()) == 4


def test_writes_one_file_per_partition_beyond_concurrent_writer_limit(
    spark, exchanges, sandbox
):
    many_files_df = make_file_records(
        spark, 3, "c", [make_heartbeat("fine")] * 40
    ).withColumn("file_name", expr("string(row_num % 20)"))
    tables = sandbox.outcome_tables("fileName")
    (report,) = load_to_shared_tables(
        create_edge_case_records_df(spark).union(many_files_df),
        exchanges.protocols,
        tables,
    )
    assert (report.parsed, report.quarantined) == (65, 75)
    assert len(tables.read().inputFiles()) == 24


@pytest.mark.parametrize("size", [0, 10, 5000])
def test_hash_join_lookup_scales_partitions_and_preserves_results(
    spark, monkeypatch, size
):
    monkeypatch.setattr(scratch, "TASK_BYTES", 5000)
    large_df = spark.range(6000).selectExpr("nullif(id % 5500, 3) AS key")
    lookup_df = keep(
        spark.range(size).selectExpr("nullif(id % 4990, 3) AS key", "id"), "lookup"
    )
    joined_df = large_df.join(
        scratch.prepare_hash_join_lookup(lookup_df, ["key"]), "key", "left"
    )
    assert_same_rows(joined_df, large_df.join(lookup_df, "key", "left").collect())
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count_distinct("id")
    )
    assert max(count for _, count in partition_counts_df.collect()) < 400


@pytest.mark.parametrize(("mode", "copies"), [("append", 2), ("overwrite", 1)])
def test_staged_records_can_be_reloaded(spark, exchanges, sandbox, mode, copies):
    sandboxed = exchanges.adjusted(
        lambda c: replace(sandbox.redirect(c), write_mode=mode)
    )
    df = create_edge_case_records_df(spark)
    columns = ["file_path", "row_num", "fix_message"]
    with staged_records(df, sandboxed.protocols) as staged:
        load_records(staged, sandboxed)
        (report,) = [r for r in load_records(staged, sandboxed) if r.total]
    assert (report.files, report.parsed, report.quarantined) == (4, 25, 75)
    assert (report.table_parsed, report.table_quarantined) == (25 * copies, 75 * copies)
    expected = df.select(columns).collect() * copies
    assert_same_rows(report.tables.read().select(columns), expected)


def test_staged_files_do_not_mix_parsed_and_quarantined_rows(spark, exchanges):
    with staged_records(
        create_edge_case_records_df(spark), exchanges.protocols
    ) as staged:
        file_outcomes_df = staged.rows.selectExpr(
            "input_file_name()", "fault IS NULL"
        ).distinct()
        assert file_outcomes_df.count() == len(staged.rows.inputFiles())


@pytest.mark.parametrize("by_file_name", [False, True])
def test_empty_load_creates_no_tables(spark, exchanges, sandbox, by_file_name):
    sandboxed = exchanges.adjusted(sandbox.redirect)
    reports = load_records(
        make_file_records(spark, 1, "a", []), sandboxed, by_file_name
    )
    assert sum(r.status == "NO_FILES" for r in reports) == len(sandboxed.live)
    assert not spark.catalog.listTables(sandbox.schema)


def test_merge_uses_bulk_validation(spark, exchanges, sandbox, only_in_bulk):
    df = make_file_records(spark, 1, "a", [order()])
    assert (
        merge_records(df, exchanges.protocols, sandbox.outcome_tables("landedDate"))
        == 1
    )


def test_stream_uses_bulk_validation(spark, exchanges, sandbox, tmp_path, only_in_bulk):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "a.log").write_text(f"{order()}\n")
    configs = [ExchangeConfig("VELDRA", source_path=f"{tmp_path}/logs/*.log")]
    tables = sandbox.outcome_tables()
    options = StreamOptions(str(tmp_path / "progress"))
    start_ingest(
        spark, configs, exchanges.protocols, tables, options
    ).awaitTermination()
    assert tables.read_parsed().count() == 1


def test_consecutive_active_hours_merge_into_one_range(spark):
    rows = [("A", 10), ("B", 3_600), ("A", 7_200), ("A", 90_000)]
    events_df = create_local_df(spark, rows, "exchange_name string, second bigint")
    spans = Spans.covering(events_df, "second", 3_600).bridged(3_600)
    assert [span[1:] for span in spans.ranges] == [
        (10, 7_200, ["A", "B"]),
        (90_000, 90_000, ["A"]),
    ]


def test_shared_table_load_uses_bulk_validation(
    spark, exchanges, sandbox, only_in_bulk
):
    df = make_file_records(spark, 1, "a", [order()])
    tables = sandbox.outcome_tables("landedDate")
    assert [
        r.parsed for r in load_to_shared_tables(df, exchanges.protocols, tables)
    ] == [1]


def test_resume_skips_shuffle_for_unpartitioned_tables(
    spark, exchanges, sandbox, gathered
):
    df = make_file_records(spark, 1, "a", [make_heartbeat("fine"), "noise"])
    assert resume_load(df, exchanges.protocols, sandbox.outcome_tables()) == 2
    assert not gathered


def test_use_small_partitions_preserves_explicit_session_config(spark):
    file_key, shuffle_key = session._TASK_SIZES
    with session.adjusted(spark, {file_key: "1g"}), session.use_small_partitions(spark):
        assert [*map(spark.conf.get, (file_key, shuffle_key))] == [
            "1g",
            str(session.TASK_BYTES),
        ]
    assert spark.conf.get(shuffle_key, None) is None


def test_stream_splits_large_file_across_tasks(
    spark, exchanges, sandbox, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "TASK_BYTES", 1000, raising=False)
    (tmp_path / "logs").mkdir()
    line_counts = {"a+b.log": 200, "c+d %41.log": 1}
    for name, line_count in line_counts.items():
        (tmp_path / "logs" / name).write_text(f"{order()}\n" * line_count)
    configs = [ExchangeConfig("VELDRA", source_path=f"{tmp_path}/logs/*.log")]
    tables = sandbox.outcome_tables()
    options = StreamOptions(str(tmp_path / "progress"))
    run_ingest(spark, configs, exchanges.protocols, tables, options)
    parsed_df = tables.read_parsed().select("file_path", "row_num")
    assert sorted(parsed_df.collect()) == [
        (f"{tmp_path}/logs/{name}", n + 1)
        for name in line_counts
        for n in range(line_counts[name])
    ]
    assert len(parsed_df.inputFiles()) > 10


def test_shared_table_load_decodes_in_more_tasks_than_cores(
    spark, exchanges, sandbox, monkeypatch
):
    monkeypatch.setattr(session, "TASK_BYTES", 100_000, raising=False)
    stored_df = keep(
        make_file_records(spark, 1, "a", [order()] * 120).repartition(12), "records"
    )
    df = stored_df.selectExpr(
        "* EXCEPT (file_name)", "string(spark_partition_id()) AS file_name"
    )
    tables = sandbox.outcome_tables("landedDate")
    load_to_shared_tables(df, exchanges.protocols, tables)
    assert tables.read_parsed().select("file_name").distinct().count() == 12
