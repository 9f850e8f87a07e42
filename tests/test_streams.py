"""Tests for streaming queries on synthetic messages, with late data and every batch replayed."""

from datetime import datetime
from itertools import count

import pytest

from fixlake.runtime.bounds import create_local_df
from fixlake.sources.configs import ExchangeConfig
from fixlake.sources.lake import LINE_SCHEMA
from fixlake.streaming import bursts, orders, traffic
from fixlake.streaming.ingest import start_ingest
from fixlake.streaming.runner import StreamOptions
from tests.comparing import assert_same_rows
from tests.made_up.files import LandingZone, make_heartbeat
from tests.plain.wire import build_message


def run_and_replay_stream(start, checkpoint_dir):
    """Process available data, then replay the last batch to simulate a crash before its commit."""
    start(StreamOptions(str(checkpoint_dir), state_partitions=2)).awaitTermination()
    last_batch_id = max(
        int(file.name) for file in checkpoint_dir.glob("commits/[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)
    query = start(StreamOptions(str(checkpoint_dir)))
    query.awaitTermination()
    assert query.recentProgress[0]["batchId"] == last_batch_id


@pytest.fixture
def monitor(spark, sandbox, tmp_path):
    def run_batches(start, *batches):
        table = sandbox.table("monitor")
        source_dir = str(tmp_path / "feed")
        line_ids = count()
        for day, messages in enumerate(batches, start=1):
            file_metadata = (
                "VELDRA",
                f"/landing/veldra/{day}/a.log",
                datetime(2025, 3, 1, 7),
            )
            batch_df = create_local_df(
                spark,
                [(next(line_ids), *file_metadata, text) for text in messages],
                LINE_SCHEMA,
            )
            batch_df.write.mode("append").parquet(source_dir)
            stream_df = spark.readStream.schema(LINE_SCHEMA).parquet(source_dir)
            run_and_replay_stream(
                lambda options: start(stream_df, table.name, options),
                tmp_path / "progress",
            )
        return table

    return run_batches


def order(cl_ord_id, sending_time="20250303-23:59:30"):
    return build_message(
        "FIX.4.4",
        [(35, "D"), (49, "A"), (56, "B"), (11, cl_ord_id), (52, sending_time)],
    )


def build_execution_report(order_id, status, sending_time, *extra_fields):
    id_fields = [(49, "B"), (56, "A"), (11, order_id), (37, order_id)]
    return build_message(
        "FIX.4.4",
        [(35, "8"), *id_fields, (39, status), (52, sending_time), *extra_fields],
    )


def test_ingest_writes_each_record_exactly_once(spark, exchanges, sandbox, tmp_path):
    landing_zone = LandingZone(tmp_path, sandbox.schema)
    tables = sandbox.outcome_tables()
    configs = [ExchangeConfig("VELDRA", source_path=f"{tmp_path}/in/*.log")]

    def start(options):
        return start_ingest(spark, configs, exchanges.protocols, tables, options)

    for name in ("a", "b"):
        landing_zone.land(f"in/{name}.log", [make_heartbeat("fine"), ""])
        run_and_replay_stream(start, tmp_path / "progress")
    expected = [
        (f"{n}.log", *row) for n in "ab" for row in [(1, "parsed"), (2, "quarantined")]
    ]
    assert_same_rows(tables.read().select("file_name", "row_num", "outcome"), expected)


def test_ingest_rejects_non_live_exchange(spark, exchanges, sandbox, tmp_path):
    tables = sandbox.outcome_tables()
    options = StreamOptions(str(tmp_path))
    with pytest.raises(ValueError, match="CYCLIC"):
        start_ingest(spark, exchanges.configs, exchanges.protocols, tables, options)
    assert not tables.parsed.exists()


def test_late_messages_are_counted_in_their_event_time_window(monitor):
    older = make_heartbeat("x", "20250101-10:00:59")
    newer = make_heartbeat("x", "20250303-10:01:00")
    table = monitor(traffic.start_message_rates, [older, newer, "noise"], [older])
    assert_same_rows(
        table.read().selectExpr("month(minute_start)", "messages"), [(1, 2), (3, 1)]
    )


def test_alert_requires_quarantine_rate_above_ten_percent(monitor, exchanges):
    def start(stream_df, table_name, options):
        return traffic.start_quarantine_alerts(
            stream_df, exchanges, table_name, options
        )

    windows_df = monitor(start, [""], [make_heartbeat("fine")] * 9).read()
    assert_same_rows(
        windows_df.select("total", "alert", "top_fault"), [(10, False, "BLANK")] * 4
    )


def test_resent_messages_are_deduplicated(monitor):
    original = build_execution_report("O1", "0", "20250303-23:59:59", (34, 7))
    resent = build_execution_report(
        "O1", "0", "20250305-08:00:00", (34, "07"), (122, "20250303-23:59:59.000")
    )
    table = monitor(
        traffic.start_resend_dedup,
        [original, original],
        [resent, make_heartbeat("new")],
    )
    assert_same_rows(table.read().select("line_id"), [(0,), (3,)])


def test_late_message_merges_bursts_across_midnight(spark, monitor):
    times = [
        "20250303-23:58:30",
        "20250304-00:02:30",
        "20250304-00:04:30.001",
        "20250304-00:00:30",
    ]
    messages = [make_heartbeat("x", time) for time in times]
    table = monitor(bursts.start_session_bursts, messages[:3], messages[3:])
    assert_same_rows(
        bursts.read_bursts(spark, table.name).select("messages"), [(3,), (1,)]
    )


def test_stale_execution_report_does_not_reopen_order(spark, monitor):
    table = monitor(
        orders.start_open_orders,
        [
            build_execution_report("O1", "2", "20250303-10:00:02"),
            build_execution_report("O2", "0", "20250303-10:00:00"),
        ],
        [
            build_execution_report(
                "O1", "0", "20250303-10:00:09", (122, "20250303-10:00:01")
            ),
            build_execution_report("O2", "4", "20250303-10:00:01"),
            build_execution_report("O3", "1", "20250303-10:00:01"),
        ],
    )
    assert_same_rows(
        orders.read_open_orders(spark, table.name).select("order_id"), [("O3",)]
    )


def test_ack_arriving_before_its_order_is_matched(spark, monitor):
    table = monitor(
        orders.start_ack_latencies,
        [
            build_execution_report("O1", "0", "20250304-00:00:30"),
            order("O2"),
            order("O3"),
        ],
        [
            order("O1"),
            build_execution_report("O2", "8", "20250303-23:59:29"),
            build_execution_report("O3", "0", "20250304-00:00:31"),
        ],
    )
    expected = [("O1", 60_000_000, "0"), ("O2", -1_000_000, "8"), ("O3", None, None)]
    latencies_df = orders.read_ack_latencies(spark, table.name)
    assert_same_rows(
        latencies_df.select("cl_ord_id", "latency_us", "ord_status"), expected
    )


def test_reused_order_id_preserves_earlier_acks(spark, monitor):
    first_batch = [
        order("O1", "20250303-10:00:00"),
        build_execution_report("O1", "0", "20250303-09:59:59"),
    ]
    table = monitor(
        orders.start_ack_latencies, first_batch, [order("O1", "20250303-10:02:02")]
    )
    latencies_df = orders.read_ack_latencies(spark, table.name)
    assert_same_rows(latencies_df.select("latency_us"), [(-1_000_000,), (None,)])


@pytest.mark.parametrize(
    "start",
    [orders.start_open_orders, orders.start_ack_latencies, traffic.start_resend_dedup],
)
def test_incremental_batch_does_not_rewrite_existing_files(monitor, start):
    sending_time = "20250303-23:59:30"
    messages = [
        text
        for n in range(1000)
        for text in (order(n), build_execution_report(n, "0", sending_time, (34, n)))
    ]
    files_before = set(monitor(start, messages).read().inputFiles())
    assert files_before < set(
        monitor(start, [build_execution_report(7, "2", sending_time, (34, 1000))])
        .read()
        .inputFiles()
    )
