"""FIX message parsing queries: fields, headers, framing, validation, JSON and repeating groups."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from fixlake.dictionary.protocols import MEMBER_KEY, TYPE_KEY
from fixlake.functions import wire
from fixlake.functions.renderings import JSON, JSON_COUNTS
from fixlake.functions.sql import is_in, literal, switch
from fixlake.functions.values import BOOLEAN, DATE, DECIMAL, INTEGER, TIMESTAMP
from fixlake.operators.columns import compute_once, read_tags
from fixlake.operators.decode import (
    decode,
    intact,
    decode_valid_records,
    with_checksum,
    with_intact_flag,
)
from fixlake.operators.entries import explode_group_entries
from fixlake.operators.fields import explode_fields
from fixlake.sources.configs import TEXT
from fixlake.sources.lake import Lake
from fixlake.sources.lines import log_records
from fixlake.sql_functions import parser_name, register_parsers

_TYPED_COLUMNS = {
    "int_value": INTEGER,
    "decimal_value": DECIMAL,
    "time_value": TIMESTAMP,
    "date_value": DATE,
    "bool_value": BOOLEAN,
}

# Matches a non-negative RawDataLength (tag 95) followed by the start of RawData (tag 96).
_RAW_DATA_START = r"(?:^|\x01)95=(\d{1,18}|-0{1,18})\x0196="


def tag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all log lines, including malformed ones, into one row per field with its position."""
    return (
        Lake(spark, data_dir)
        .records(TEXT)
        .selectExpr(
            "line_id",
            f"posexplode({wire.fields('fix_message')}) AS (field_index, field)",
        )
        .selectExpr(
            "line_id",
            "field_index + 1 AS position",
            f"{wire.field_tag_or_null('field')} AS tag",
            f"{wire.field_value('field')} AS value",
        )
    )


def decode_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the standard header of each log line into typed columns without a dictionary."""
    return read_tags(
        Lake(spark, data_dir).records(TEXT).select("line_id", "fix_message"),
        begin_string=8,
        body_length=(9, INTEGER),
        msg_type=35,
        sender=49,
        target=56,
        seq_num=(34, INTEGER),
        poss_dup=(43, BOOLEAN),
        sending_time=(52, TIMESTAMP),
    ).drop("fix_message")


def frame_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the declared and computed body length and checksum of each framed message."""
    framed_df = with_checksum(Lake(spark, data_dir).records(TEXT)).dropna(
        subset="actual_checksum"
    )
    return framed_df.selectExpr(
        "line_id",
        f"{wire.declared_length('fix_message')} AS declared_length",
        f"{wire.actual_length('fix_message')} AS actual_length",
        f"{wire.declared_checksum('fix_message')} AS declared_checksum",
        "actual_checksum",
        "declared_length <=> actual_length AS length_ok",
        "declared_checksum <=> actual_checksum AS checksum_ok",
    )


def delimiter_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair lines delimited by pipes or escaped SOH, and flag those that are then intact."""
    repaired_df = (
        Lake(spark, data_dir)
        .table("log_lines")
        .selectExpr(
            "line_id",
            f"{wire.detect_substitute_delimiter('line_text')} AS delimiter",
            f"{wire.restore_delimiters('line_text')} AS fix_message",
        )
        .filter("delimiter IS NOT NULL")
    )
    return with_intact_flag(repaired_df).withColumnRenamed("fix_message", "repaired")


def raw_data_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's first length-prefixed RawData field, whose value may contain SOH."""
    start_pattern = literal(_RAW_DATA_START)
    split_df = compute_once(
        log_records(Lake(spark, data_dir).table("log_lines")).filter(
            f"contains(fix_message, concat({wire.SOH}, '96=')) AND fix_message RLIKE {start_pattern}"
        ),
        declared_length=f"bigint(regexp_extract(fix_message, {start_pattern}))",
        before=f"split(fix_message, {start_pattern}, 2)[0]",
        rest=f"binary(split(fix_message, {start_pattern}, 2)[1])",
    )
    data_length = "int(least(declared_length, length(rest)))"
    other_field_count = (
        f"size({wire.fields('before')}) + size({wire.fields('string(after)')})"
    )
    return split_df.selectExpr(
        "*",
        f"substr(rest, 1, {data_length}) AS data",
        f"substr(rest, {data_length} + 1) AS after",
    ).selectExpr(
        "line_id",
        "declared_length",
        "startswith(after, X'01') AS length_ok",
        "IF(startswith(after, X'01'), string(data), NULL) AS raw_data",
        f"IF(startswith(after, X'01'), {other_field_count} + 2, NULL) AS field_count",
    )


def message_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first validation error, if any, and its detail for each live exchange log line."""
    lake = Lake(spark, data_dir)
    decoded_df = decode(lake.live_records(TEXT), lake.protocols)
    return decoded_df.select("line_id", "exchange_name", "fault", "detail")


def decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid log line to JSON keyed by field name, with nested repeating groups."""
    lake = Lake(spark, data_dir)
    messages_df = decode_valid_records(
        lake.live_records(TEXT), lake.protocols, JSON, JSON_COUNTS
    )
    return messages_df.select("line_id", "json_data", "json_counts.*")


def decode_typed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and typed value of each field in intact messages of a known type."""
    lake = Lake(spark, data_dir)
    message_types_df = lake.protocols.lookup(lake.protocols.message_types())
    messages_df = intact(lake.live_records(TEXT)).join(
        message_types_df, TYPE_KEY, "semi"
    )
    fields_df = explode_fields(messages_df, "line_id", *TYPE_KEY).join(
        lake.protocols.lookup(lake.protocols.member_fields()), MEMBER_KEY, "left"
    )
    has_type = {
        name: is_in("fix_type", fmt.fix_types) for name, fmt in _TYPED_COLUMNS.items()
    }
    typed_df = fields_df.selectExpr(
        *("line_id", "position", "tag", "value", "field_name", "fix_type"),
        *(
            f"IF({has_type[name]}, {fmt.read('value')}, NULL) AS {name}"
            for name, fmt in _TYPED_COLUMNS.items()
        ),
    )
    parse_failed = " OR ".join(
        f"({has_type[name]} AND {name} IS NULL)" for name in _TYPED_COLUMNS
    )
    return typed_df.selectExpr("*", f"coalesce({parse_failed}, FALSE) AS bad_type")


def repeating_group_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid messages into one row per repeating group entry, including nested groups."""
    lake = Lake(spark, data_dir)
    return explode_group_entries(lake.live_records(TEXT), lake.protocols, "line_id")


def sql_parse_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by exchange, type and symbol using each exchange's SQL parser function."""
    lake = Lake(spark, data_dir)
    register_parsers(spark, lake.protocols)
    parser_calls = {
        name: f"{parser_name(name)}(fix_message)"
        for name in lake.protocols.exchange_names
    }
    view_name = f"live_lines_{uuid.uuid4().hex}"
    lake.live_records(TEXT).createTempView(view_name)
    counts_df = spark.sql(f"""
        WITH parsed AS (
            SELECT exchange_name, {switch("exchange_name", parser_calls, "string(NULL)")} AS json_data
            FROM {view_name})
        SELECT exchange_name, msg_type, symbol,
            count(*) AS messages, max({INTEGER.read("seq_num")}) AS max_seq_num
        FROM parsed LATERAL VIEW
            json_tuple(json_data, 'MsgType', 'Symbol', 'MsgSeqNum') AS msg_type, symbol, seq_num
        GROUP BY exchange_name, msg_type, symbol""")
    spark.catalog.dropTempView(view_name)
    return counts_df
