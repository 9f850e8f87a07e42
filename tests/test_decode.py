"""Tests for decoding, using synthetic messages with hand-computed expected results."""

import json

import pytest

from fixlake.operators.decode import decode, decode_to_json
from fixlake.runtime import bounds
from fixlake.runtime.bounds import create_local_df
from fixlake.runtime.session import adjusted
from fixlake.sql_functions import parser_name, register_field_splitter, register_parsers
from tests.comparing import assert_same_rows
from tests.made_up.lake import protocol
from tests.made_up.messages import MessageGenerator
from tests.plain.wire import SOH, build_message


def message(body, msg_type="D", version="FIX.4.4"):
    text = f"35={msg_type}|49=A|56=B|34=1|52=20250303-10:00:00|{body}".rstrip("|")
    return build_message(version, [field.split("=", 1) for field in text.split("|")])


def order(extra_fields=""):
    return message(f"11=C1|55=ZN|54=1|{extra_fields}")


VALIDATION_CASES = [
    (order(), None, None),
    (order("58=café=x|78=0"), None, None),
    (order("78=02|79=X|58=first|79=X|80=1|58=second|1=AC|58=outside"), None, None),
    (None, "BLANK", "no message"),
    (f" {SOH}\t", "BLANK", "no message"),
    (order()[:-1], "MALFORMED_PAIR", "character"),
    (order("58="), "MALFORMED_PAIR", "character"),
    (order("058=x"), "MALFORMED_PAIR", "character"),
    (order().replace(SOH, "|"), "MALFORMED_PAIR", "character 1"),
    (order()[:-7], "MISSING_HEADER", "tag 10"),
    (message("", version="FIX.4.2"), "VERSION_MISMATCH", "FIX.4.4"),
    (order("58=e").replace("58=e", "58=é"), "BAD_BODY_LENGTH", "tag 9 should be 64"),
    (order().replace("ZN", "ZB"), "BAD_CHECKSUM", "tag 10"),
    (message("", "d"), "UNKNOWN_MSGTYPE", "d"),
    (order("36=1|11=again"), "UNKNOWN_TAG", "tag 36"),
    (order("11=again"), "BAD_STRUCTURE", "tag 11 comes twice"),
    (order("80=1"), "BAD_STRUCTURE", "tag 80 stands outside"),
    (order("78=1|80=1|79=X"), "BAD_STRUCTURE", "tag 80 stands outside"),
    (order("78=1|79=X|80=1|80=2"), "BAD_STRUCTURE", "tag 80 comes twice"),
    (order("78=2|79=X"), "BAD_STRUCTURE", "tag 78 is not the number"),
    (
        order("453=2|448=P|802=2|523=s|448=Q|802=1|523=t|523=u"),
        "BAD_STRUCTURE",
        "tag 802",
    ),
    (message("11=C1|54=1|44=abc"), "MISSING_REQUIRED", "tag 55"),
    (order("75=20250229"), "BAD_TYPE", "tag 75"),
]


def decoded(spark, exchanges, messages, exchange_name="VELDRA"):
    rows = [(number, exchange_name, text) for number, text in enumerate(messages)]
    records_df = create_local_df(
        spark, rows, "number int, exchange_name string, fix_message string"
    )
    return decode_to_json(records_df, exchanges.protocols)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decode_reports_fault_code_and_detail(spark, exchanges, ansi):
    with adjusted(spark, {"spark.sql.ansi.enabled": ansi}):
        rows = decoded(
            spark, exchanges, [text for text, *_ in VALIDATION_CASES]
        ).collect()
    assert len(rows) == len(VALIDATION_CASES)
    for row in rows:
        _, expected_fault, expected_detail = VALIDATION_CASES[row.number]
        assert row.fault == expected_fault, row
        assert (
            expected_detail in row.detail if expected_fault else row.detail is None
        ), row
        assert (row.json_data is None) == bool(expected_fault), row


def test_json_nests_repeating_groups_and_preserves_values(spark, exchanges):
    text = order('44=01.50|453=2|448=P|802=1|523="\\\t|448=Q|802=0|78=0')
    document = json.loads(decoded(spark, exchanges, [text]).first().json_data)
    assert document["Price"] == "01.50" and document["NoAllocs"] == []
    assert document["NoPartyIDs"] == [
        {"PartyID": "P", "NoPartySubIDs": [{"PartySubID": '"\\\t'}]},
        {"PartyID": "Q", "NoPartySubIDs": []},
    ]


def test_json_preserves_values_containing_delimiters(spark, exchanges):
    value = "}],\x03[],\x04}],\x04\x02"
    text = order(
        f"58={value}|453=2|448={value}|802=2|523={value}|523=t|448=Q|802=1|523=u"
    )
    document = json.loads(decoded(spark, exchanges, [text]).first().json_data)
    assert document["Text"] == value
    assert document["NoPartyIDs"] == [
        {
            "PartyID": value,
            "NoPartySubIDs": [{"PartySubID": value}, {"PartySubID": "t"}],
        },
        {"PartyID": "Q", "NoPartySubIDs": [{"PartySubID": "u"}]},
    ]


def test_very_long_messages_are_fully_parsed(spark, exchanges):
    entries = "|79=X|80=1" * 20_000
    messages = [
        order(f"78=20000{entries}"),
        order(f"78=20000{entries}|80=2"),
        f"1=x{SOH}" * 50_000,
    ]
    valid, duplicate_tag, missing_header = sorted(
        decoded(spark, exchanges, messages).collect()
    )
    assert len(json.loads(valid.json_data)["NoAllocs"]) == 20_000
    assert (duplicate_tag.fault, missing_header.fault) == (
        "BAD_STRUCTURE",
        "MISSING_HEADER",
    )


@pytest.mark.parametrize("broadcast_limit", [bounds.MAX_BROADCAST_BYTES, 0])
def test_random_messages_match_reference_parser(
    spark, exchanges, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(bounds, "MAX_BROADCAST_BYTES", broadcast_limit)
    reference = protocol("/dict/transport.xml", "/dict/application.xml")
    generator = MessageGenerator(reference, seed=broadcast_limit)
    messages = [generator.any_line() for _ in range(4000)]
    actual_df = decoded(spark, exchanges, messages, "O'Dual").select(
        "number", "fault", "json_data"
    )
    assert_same_rows(
        actual_df,
        [(n, *reference.parse(m)) for n, m in enumerate(messages)],
        ["json_data"],
    )


def test_messages_with_same_layout_are_validated_independently(spark, exchanges):
    reference = protocol("/dict/alpha.xml")
    generator = MessageGenerator(reference, seed=5)
    bodies = [generator.body() for _ in range(150)]
    messages = [
        build_message("FIX.4.4", generator.revalued(body)) for body in bodies * 20
    ]
    messages += [text[:-2] + "x" + SOH for text in messages[:150]]
    messages += [generator.any_line() for _ in range(500)]
    rows = [(number, "VELDRA", "a.log", text) for number, text in enumerate(messages)]
    schema = "number int, exchange_name string, file_path string, fix_message string"
    records_df = create_local_df(spark, rows, schema)
    expected = [
        (number, *reference.parse(text)) for number, text in enumerate(messages)
    ]
    json_df = decode_to_json(records_df, exchanges.protocols)
    assert_same_rows(
        json_df.select("number", "fault", "json_data"), expected, ["json_data"]
    )
    faults_df = decode(records_df, exchanges.protocols).select("number", "fault")
    assert_same_rows(faults_df, [row[:2] for row in expected])


def test_sql_functions_parse_messages_and_split_fields(spark, exchanges):
    register_parsers(spark, exchanges.protocols.only(["VELDRA", "BARE"]))
    register_field_splitter(spark)
    messages_df = create_local_df(
        spark, [(text,) for text, *_ in VALIDATION_CASES], "text string"
    )
    parsed_df = spark.sql(
        f"SELECT text FROM {{t}} WHERE {parser_name('VELDRA')}(text) > ''",
        t=messages_df,
    )
    assert_same_rows(
        parsed_df, [(text,) for text, fault, _ in VALIDATION_CASES if not fault]
    )
    assert messages_df.filter(f"{parser_name('BARE')}(text) IS NOT NULL").isEmpty()
    parsers_match = f"parse_fix('VELDRA', text) <=> {parser_name('VELDRA')}(text)"
    assert messages_df.filter(
        f"NOT {parsers_match} OR parse_fix(text, text) IS NOT NULL"
    ).isEmpty()
    fields_df = spark.sql(
        "SELECT * FROM fix_fields(concat('58=a=b', chr(1), chr(1), 'x'))"
    )
    assert_same_rows(fields_df, [(1, "58", "a=b"), (2, None, "x")])
