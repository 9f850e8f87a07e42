"""Decode archived logs stored as whole-file binary blobs in each exchange's encoding."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fixlake.functions.sql import literal, switch
from fixlake.functions.text import file_name, strip_byte_order_mark
from fixlake.operators.decode import with_intact_flag
from fixlake.sources.configs import ExchangeConfig


def decode_archived_records(
    blobs: DataFrame, configs: Sequence[ExchangeConfig]
) -> DataFrame:
    """Split ``file_bytes`` into numbered records, decoding each with its exchange's ``encoding``.

    A record is ``lossy`` if any bytes were replaced with U+FFFD; ``as_sent`` keeps the raw bytes.
    Archives have no landing time, so ``landed_at`` is null. Latin-1 maps bytes to characters
    one-to-one, which lets string functions split the content without altering the bytes.
    """
    encodings = {config.exchange_name: literal(config.encoding) for config in configs}
    lines_expr = (
        r"split(regexp_replace(content, r'(?:\r\n|[\r\n])\z', ''), r'\r\n|[\r\n]')"
    )
    return (
        blobs.selectExpr(
            "exchange_name",
            "file_path",
            f"{switch('exchange_name', encodings, literal('UTF-8'))} AS encoding",
            f"decode({strip_byte_order_mark('file_bytes')}, 'ISO-8859-1') AS content",
        )
        .filter("content != ''")
        .selectExpr(
            "* EXCEPT (content)",
            f"posexplode({lines_expr}) AS (line_index, latin_line)",
        )
        .selectExpr("*", "CAST(encode(latin_line, 'ISO-8859-1') AS STRING) AS as_sent")
        .selectExpr(
            "* EXCEPT (line_index, latin_line)",
            f"{file_name('file_path')} AS file_name",
            "CAST(NULL AS TIMESTAMP_NTZ) AS landed_at",
            "line_index + 1L AS row_num",
            "IF(encoding = 'UTF-8', make_valid_utf8(as_sent), latin_line) AS fix_message",
            "encoding = 'UTF-8' AND NOT is_valid_utf8(as_sent) AS lossy",
        )
    )


def decode_archived_lines(
    blobs: DataFrame, configs: Sequence[ExchangeConfig]
) -> DataFrame:
    """Return the decoded lines with an ``intact`` flag computed from the original bytes."""
    renames = {"fix_message": "text", "as_sent": "fix_message"}
    return with_intact_flag(
        decode_archived_records(blobs, configs).withColumnsRenamed(renames)
    ).selectExpr(
        "file_path", "row_num", "encoding", "text AS fix_message", "lossy", "intact"
    )
