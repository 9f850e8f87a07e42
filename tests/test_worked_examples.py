"""Test report tie-breaking and boundary cases on synthetic rows with hand-computed results."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from fixlake.plans import audits, documents, landing, messages, onboarding, trading
from fixlake.sources.schedules import Schedule
from tests.comparing import assert_same_rows
from tests.made_up.lake import make_config_tables, write_lake
from tests.plain.wire import SOH, build_message

EARLY = datetime(2025, 3, 1)
LATE = datetime(2025, 3, 2)
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
TEN_AM_TIMESTAMP = "20250303-10:00:00"
MINIMAL_MESSAGE = "8=FIX.4.4|9=5|35=0|10=163|"


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, expected, **tables):
        assert_same_rows(query(spark, write_lake(tmp_path, **tables)), expected)

    return assert_query_result


def message(body):
    return build_message("FIX.4.4", [field.split("=") for field in body.split("|")])


def build_log_rows(
    *texts, path="/a.log", landed_at=EARLY, first_id=1, exchange="VELDRA"
):
    return [
        (n, exchange, path, landed_at, text) for n, text in enumerate(texts, first_id)
    ]


def with_soh(*texts):
    return build_log_rows(*(text.replace("|", SOH) for text in texts))


def stored(*docs):
    json_texts = (doc if isinstance(doc, str) else json.dumps(doc) for doc in docs)
    return [("X", "a", n, text, EARLY) for n, text in enumerate(json_texts, start=1)]


def build_fill(
    exec_id, price, quantity="1", time=TEN_AM_TIMESTAMP, symbol="S", **extra_fields
):
    trade = {
        "Symbol": symbol,
        "TransactTime": time,
        "LastPx": price,
        "LastQty": quantity,
    }
    return {"MsgType": "8", "ExecID": exec_id, **trade, **extra_fields}


def test_post_write_validation(check):
    parsed = [("X", "a", 1, "{", ts) for ts in (EARLY, LATE, LATE)] + [
        ("Y", "a", 1, "", EARLY)
    ]
    quarantined = [
        (exchange, "a", 1, None, EARLY, None) for exchange in ["Y"] * 15 + ["Z"]
    ]
    expected = [
        ("X", 3, 0, 2, LATE, 2, 100),
        ("Y", 1, 15, 1, EARLY, 1, Decimal("6.3")),
        ("Z", 0, 1, 0, None, 0, 0),
    ]
    query = audits.post_write_validation
    check(query, expected, stored_messages=parsed, stored_quarantine=quarantined)


def test_load_reconciliation(check):
    keys = [("a", 0), ("a", 1), ("a", 1), ("a", 2), ("b", 1), ("c", -1)]
    parsed = [("X", *key, "{}", EARLY) for key in keys]
    quarantined = [("X", "a", n, None, EARLY, None) for n in (2, 5, 5, 5)]
    expected = [("X", "a", 5, 1, 1, 1, 2, 3, False), ("X", "b", 1, 1, 0, 0, 0, 0, True)]
    query = audits.load_reconciliation
    check(query, expected, stored_messages=parsed, stored_quarantine=quarantined)


def test_newest_parsed_sample(check):
    top_rows = [("z", 9, "{", LATE), ("B", 10, "1", EARLY), ("a", 2, "1", EARLY)]
    top_rows += [("a", 2, "1", EARLY), ("a", 2, "2", EARLY)]
    rows = [("X", *row) for row in [("a", 10, "0", EARLY), *reversed(top_rows)]]
    expected = [("X", rank, *row) for rank, row in enumerate(top_rows, start=1)]
    check(audits.newest_parsed_sample, expected, stored_messages=rows)


def test_quarantine_sample(check):
    repeated_row = ("X", "a", 1, None, EARLY)
    single_row = ("Y", "a", 1, " " * 9999, EARLY)
    rows = [(*row, None) for row in [repeated_row] * 21 + [single_row]]
    check(
        audits.quarantine_sample,
        [repeated_row] * 20 + [single_row],
        stored_quarantine=rows,
    )


def test_sequence_gaps(check):
    bodies = [
        "35=0|34=3",
        "35=4|34=5|36=9",
        "35=4|34=9|36=11",
        "35=0|34=12",
        "35=0|34=013",
    ]
    texts = [message(f"{body}|49=A|56=B|52={TEN_AM_TIMESTAMP}") for body in bodies]
    texts += [
        message(f"35=0|34=4|49=B|56=A|52={TEN_AM_TIMESTAMP}"),
        texts[0].replace("34=3", "34=4"),
    ]
    texts += [message("35=0|34=4|49=A|56=B|52=20250304-00:00:00")]
    gaps = [(4, 4, 1, False), (6, 8, 3, True), (10, 11, 2, False)]
    expected = [("VELDRA", "A", "B", MONDAY, *gap) for gap in gaps]
    check(audits.sequence_gaps, expected, log_lines=build_log_rows(*texts))


def test_missing_session_days(check):
    days = ["0228", "0303", "0306", "0306", "0308", "0311"]
    lines = build_log_rows(
        *(message(f"35=0|49=A|56=B|52=2025{day}-10:00:00") for day in days)
    )
    gaps = [
        (TUESDAY, date(2025, 3, 5), 2, 1),
        (date(2025, 3, 7), date(2025, 3, 10), 2, 2),
    ]
    expected = [("VELDRA", "A", "B", *gap) for gap in gaps]
    check(audits.missing_session_days, expected, log_lines=lines)


def test_drop_copy_reconciliation(check):
    log_bodies = [
        "17=a|32=1.5|31=2",
        "17=a|32=9",
        "17=b|32=1",
        "17=c|32=1|31=2",
        "17=d|32=1",
        "17=e|32=0",
    ]
    copy_bodies = ["17=a|32=1.500|31=02", "17=b|32=1|31=x", "17=c|32=1", "17=e|32=1"]
    log_rows = build_log_rows(*(message(f"35=8|{body}") for body in log_bodies))
    copy_rows = build_log_rows(
        *("x,y," + message(f"35=8|{body}") for body in copy_bodies),
        exchange="VELDRA_DC",
    )
    expected = [
        ("a", 1.5, 1.5, 2, 2, 2, 1, "MATCHED"),
        ("b", 1, 1, None, None, 1, 1, "MATCHED"),
        ("c", 1, 1, 2, None, 1, 1, "DIFFERENT"),
        ("d", 1, None, None, None, 1, 0, "LOG_ONLY"),
        ("e", None, 1, None, None, 0, 1, "COPY_ONLY"),
    ]
    check(
        audits.drop_copy_reconciliation,
        expected,
        log_lines=log_rows,
        csv_lines=copy_rows,
        **make_config_tables(),
    )


def test_variant_order_extract(check):
    order = {
        "MsgType": "D",
        "ClOrdID": " c ",
        "Side": 1,
        "symbol": "S",
        "OrderQty": "1e3",
    }
    order |= {
        "Price": "-0.5",
        "TransactTime": TEN_AM_TIMESTAMP,
        "NoAllocs": [{}, {"AllocAccount": "second"}],
    }
    suffixes = [',"end of text"', ',"end of text"]', "}", " {}"]
    malformed = [
        '{"MsgType":"D","a":1,"a":1}',
        *('{"MsgType":"D"}' + suffix for suffix in suffixes),
    ]
    rows = stored(order, ' {"MsgType":"\\u0044"} ', {"MsgType": "d"}, *malformed)
    expected = [
        (
            "X",
            "a",
            1,
            None,
            " c ",
            None,
            None,
            None,
            None,
            -0.5,
            datetime(2025, 3, 3, 10),
            2,
            None,
        ),
        ("X", "a", 2, *[None] * 8, 0, None),
    ]
    check(documents.variant_order_extract, expected, stored_messages=rows)


def test_variant_party_activity(check):
    sub_ids = [{"PartySubID": "s"}, {"PartySubID": "s"}, {}]
    parties = [
        {"PartyID": "P", "PartyRole": "01", "NoPartySubIDs": sub_ids},
        {"PartyRole": "1"},
    ]
    sides = [
        {"NoPartyIDs": [{"PartyID": "P", "PartyRole": role} for role in ("1", "x")]}
    ]
    rows = stored(
        {"Symbol": "S", "NoPartyIDs": parties, "NoSides": sides}, {"NoSides": sides}
    )
    expected = [("X", "P", 1, 3, 2, 1, 1), ("X", "P", None, 2, 2, 0, 1)]
    check(documents.variant_party_activity, expected, stored_messages=rows + rows[:1])


def test_file_profile(check):
    log_rows = build_log_rows("", "x", "x", path="/1/a") + build_log_rows(
        "y", path="/2\\a", landed_at=LATE, first_id=9
    )
    csv_rows = build_log_rows("", ",", path="/3/b") + build_log_rows(
        " \t", path="/3/blank", first_id=9
    )
    expected = [("VELDRA", "a", 4, 2, EARLY, LATE), ("VELDRA", "b", 1, 1, EARLY, EARLY)]
    check(landing.file_profile, expected, log_lines=log_rows, csv_lines=csv_rows)


def test_redelivered_file_diff(check):
    redeliveries = [["x", ""], ["x", "", "y"], ["x"], ["X", "y"]]
    lines = build_log_rows("x", "", path="/9/a")
    for n, texts in enumerate(redeliveries, start=1):
        lines += build_log_rows(*texts, path=f"/{n}/a", landed_at=LATE, first_id=10 * n)
    expected = [
        ("/1/a", "/9/a", 2, 0, 0, 0, "IDENTICAL"),
        ("/2/a", "/1/a", 2, 0, 1, 0, "EXTENDED"),
        ("/3/a", "/2/a", 1, 0, 0, 2, "SHORTENED"),
        ("/4/a", "/3/a", 0, 1, 1, 0, "CHANGED"),
    ]
    check(landing.redelivered_file_diff, expected, log_lines=lines)


def test_exchange_run_calendar_handles_dst_transitions(check):
    overrides = {
        "VELDRA": Schedule("30 2 * * *", "America/New_York"),
        "LATIN": Schedule("30 1 * * *", "America/New_York"),
    }
    landings = [
        ("VELDRA", datetime(2025, 3, 9, 7, 30)),
        ("VELDRA", datetime(2025, 3, 10, 6, 30, 0, 1)),
        ("LATIN", datetime(2025, 11, 2, 6, 0)),
    ]
    lines = [
        (n, exchange, f"/landing/{exchange.lower()}/{n}/a.log", landed_at, "")
        for n, (exchange, landed_at) in enumerate(landings)
    ]
    runs = [
        ("VELDRA", datetime(2025, 3, 9, 7, 30), 1, 1, 0),
        ("VELDRA", datetime(2025, 3, 10, 6, 30), 0, 0, None),
        ("VELDRA", datetime(2025, 3, 11, 6, 30), 1, 1, 86_399),
        ("LATIN", datetime(2025, 11, 3, 6, 30), 1, 1, 88_200),
    ]
    check(
        lambda spark, data_dir: landing.exchange_run_calendar(
            spark, data_dir, overrides
        ),
        [
            (exchange, run_at.date(), "America/New_York", run_at, *metrics)
            for exchange, run_at, *metrics in runs
        ],
        log_lines=lines,
        **make_config_tables(),
    )


def test_tag_values(check):
    lines = build_log_rows(f"{SOH}58=a=b|c{SOH}{SOH}={SOH}bare{SOH}58=", SOH, "")
    expected = [
        (1, 1, "58", "a=b|c"),
        (1, 2, "", ""),
        (1, 3, None, "bare"),
        (1, 4, "58", ""),
    ]
    check(messages.tag_values, expected, log_lines=lines)


def test_decode_header(check):
    raw_header = (
        "135=x|035=y|35=D|35=8|49=|9=007|34=1.0|43=Y|52=20250309-02:30:00.000001"
    )
    lines = with_soh(raw_header, "43=y|52=20250229-00:00:00|34=-1|8= F |56=B", "")
    expected = [
        (1, None, 7, "D", "", None, None, True, datetime(2025, 3, 9, 2, 30, 0, 1)),
        (2, " F ", None, None, None, "B", -1, None, None),
        (3, *[None] * 8),
    ]
    check(messages.decode_header, expected, log_lines=lines)


def test_frame_check(check):
    malformed = [
        "8=FIX.4.4|9=05|35=é|10=15|",
        "8=FIX.4.4|9=x|35=0|10=1|10=182|",
        MINIMAL_MESSAGE[:-1],
    ]
    expected = [
        (1, 5, 5, "163", "163", True, True),
        (2, 5, 6, "15", "015", False, False),
        (3, None, 10, "182", "182", False, True),
    ]
    check(
        messages.frame_check, expected, log_lines=with_soh(MINIMAL_MESSAGE, *malformed)
    )


def test_delimiter_repair(check):
    lines = build_log_rows(
        MINIMAL_MESSAGE,
        MINIMAL_MESSAGE.replace("|", "\\x01"),
        "a\\x01|",
        f"{SOH}|",
        f"{MINIMAL_MESSAGE} ",
    )
    repaired = MINIMAL_MESSAGE.replace("|", SOH)
    expected = [(1, "pipe", repaired, True), (2, "spelled", repaired, True)]
    expected += [(3, "pipe", f"a\\x01{SOH}", False)]
    check(messages.delimiter_repair, expected, log_lines=lines)


def test_run_request_validation(check):
    requests = [
        (1, EARLY, " a\t", None, None, "d", None, None, "p", None, "t", "q"),
        (2, EARLY, " ", " 4.4", "Dual", "", None, "CSV", "p", None, "t", "q"),
        (3, EARLY, "a", None, "dual", "d", " ", "csv", None, None, None, "\n"),
    ]
    missing_value_errors = [
        "NO_SOURCE_PATH",
        "NO_TARGET_TABLE",
        "NO_QUARANTINE_TABLE",
        "NO_APPLICATION_DICT",
    ]
    invalid_value_errors = [
        "NO_EXCHANGE",
        "NO_TRANSPORT_DICT",
        "BAD_VERSION",
        "BAD_MODE",
        "BAD_FORMAT",
    ]
    expected = [
        (1, "A", [], True),
        (2, None, invalid_value_errors, False),
        (3, "A", [*missing_value_errors, "MODE_MISMATCH"], False),
    ]
    check(onboarding.run_request_validation, expected, run_requests=requests)


def test_config_rows_parses_any_json_object(check):
    commented = (
        ' {"$comment": 1, "exchange": {"name": " a "}, "$comment": {"x": 1, "x": 2}}\n'
    )
    invalid = ["{}}", "{},{}", "[{}]", '"{}"', "{'a': 1}", '{"a": NaN}', '{"a": 1', ""]
    check(
        lambda spark, data_dir: onboarding.config_rows(spark, data_dir)[
            "readable", "config_name"
        ],
        [(True, "A"), (True, None), *[(False, None)] * len(invalid)],
        exchange_configs=[
            (str(n), text) for n, text in enumerate([commented, "{}", *invalid])
        ],
    )


def test_daily_fill_summary(check):
    max_decimal = "999999999999999999.99999999"
    min_positive = "0.00000001"
    rows = stored(
        build_fill("b", "4", "1"),
        build_fill("a", "-2", None, LastShares="3"),
        build_fill("a", "7", "5"),
        build_fill("zero", "9", "0"),
        build_fill("c", "100000000000000001", time="20250304-00:00:00"),
        build_fill("d", "-100000000000000000", time="20250304-23:59:59.999"),
        build_fill("e", max_decimal, max_decimal, symbol="H"),
        build_fill("f", f"-{max_decimal[:-1]}8", max_decimal, symbol="H"),
        build_fill("g", min_positive, min_positive, symbol="T"),
    )
    high = 10**17 + 1
    low = -(10**17)
    max_value = Decimal(max_decimal)
    min_value = Decimal(f"-{max_decimal[:-1]}8")
    expected = [
        ("X", "S", MONDAY, 2, 4, -2, 4, -2, 4, -0.5),
        ("X", "S", TUESDAY, 2, 2, high, high, low, low, 0.5),
        (
            "X",
            "H",
            MONDAY,
            2,
            2 * max_value,
            max_value,
            max_value,
            min_value,
            min_value,
            5e-9,
        ),
        ("X", "T", MONDAY, 1, *[Decimal(min_positive)] * 5, 1e-8),
    ]
    check(trading.daily_fill_summary, expected, stored_messages=rows)


def test_account_positions(check):
    rows = stored(
        *[build_fill("a", "1", "5", Side="1")] * 2,
        build_fill("b", "1", "2", Side="5"),
        build_fill("c", "1", "4", "20250304-00:00:00", Side="2"),
        build_fill("d", "1", "9", Side="0"),
        build_fill("d", "1", "9", Side="1"),
        build_fill("e", "1", "1", Side="2", Account="K"),
    )
    expected = [
        ("X", None, "S", MONDAY, 5, 2, 3),
        ("X", None, "S", TUESDAY, 0, 4, -1),
        ("X", "K", "S", MONDAY, 0, 1, -1),
    ]
    check(trading.account_positions, expected, stored_messages=rows)


def test_fills_against_quotes(check):
    def build_snapshot(*entries):
        md_entries = [
            {"MDEntryType": entry_type, "MDEntryPx": price}
            for entry_type, price in entries
        ]
        return {
            "MsgType": "W",
            "Symbol": "S",
            "SendingTime": TEN_AM_TIMESTAMP,
            "NoMDEntries": md_entries,
        }

    matched_quote = (datetime(2025, 3, 3, 10), 10, None)
    no_quote = (None, None, None)
    quote_by_fill_time = {
        "09:59:59.999": no_quote,
        "10:00:00": matched_quote,
        "10:01:00": matched_quote,
    }
    quote_by_fill_time["10:01:00.000001"] = no_quote
    quotes = build_snapshot(("0", "1"), ("1", "2")), build_snapshot(
        ("0", "9"), ("0", "10"), ("1", "x")
    )
    rows = stored(
        *quotes,
        *(
            build_fill(time, "1", time=f"20250303-{time}")
            for time in quote_by_fill_time
        ),
    )
    expected = [
        ("X", time, "S", datetime.fromisoformat(f"2025-03-03 {time}"), 1, *quote)
        for time, quote in quote_by_fill_time.items()
    ]
    check(trading.fills_against_quotes, expected, stored_messages=rows)


def test_order_amend_chains(check):
    links = [
        ("A", "a", None),
        ("A", "b", "z"),
        ("A", "b", "a"),
        ("A", "b", None),
        ("A", "c", "b"),
    ]
    links += [("B", "c", "b"), ("B", "self", "self"), ("B", "tail", "self")]
    field_names = "SenderCompID", "ClOrdID", "OrigClOrdID"
    rows = stored(*({"MsgType": "G", **dict(zip(field_names, link))} for link in links))
    expected = [
        ("X", "A", cl_ord_id, "a", depth, "COMPLETE")
        for depth, cl_ord_id in enumerate("abc")
    ]
    expected += [("X", "B", "c", "c", 0, "BROKEN")]
    expected += [
        ("X", "B", cl_ord_id, None, None, "LOOP") for cl_ord_id in ("self", "tail")
    ]
    check(trading.order_amend_chains, expected, stored_messages=rows)
