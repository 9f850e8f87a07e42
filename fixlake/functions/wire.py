"""SQL expressions for the ``tag=value`` wire format: fields, tags and message framing.

A message is *framed* if it consists only of fields, starts with tags 8, 9 and 35, and ends with
tag 10.
"""

from fixlake.functions.sql import literal
from fixlake.functions.text import is_blank
from fixlake.functions.values import INTEGER

SOH = literal("\x01")
TAG_PATTERN = "[1-9][0-9]{0,8}"
LAST_STANDARD_TAG = 5000

_VALUE = r"[^\x01]+\x01"
FRAMED_PATTERN = (
    rf"^8={_VALUE}9={_VALUE}35={_VALUE}(?:{TAG_PATTERN}={_VALUE})*10={_VALUE}\z"
)
_LEADING_FIELDS = literal(f"^(?:{TAG_PATTERN}={_VALUE})*+")


def fields(text: str) -> str:
    """Split arbitrary text on SOH, dropping empty elements."""
    return f"array_remove(split({text}, {SOH}), '')"


def split_framed_fields(message: str) -> str:
    """Split a framed message into fields. Only its trailing SOH would give an empty element."""
    return f"split(string(substr(binary({message}), 1, octet_length({message}) - 1)), {SOH})"


def field_tag(field: str) -> str:
    """Return the text before a field's first ``=``."""
    return f"substring_index({field}, '=', 1)"


def field_tag_or_null(field: str) -> str:
    """Return the text before a field's first ``=``, or null if it has none."""
    return f"IF(contains({field}, '='), {field_tag(field)}, NULL)"


def field_value(field: str) -> str:
    """Return the text after a field's first ``=``, or the whole field if it has none."""
    return f"substr({field}, instr({field}, '=') + 1)"


def tag_value(text: str, tag: int) -> str:
    """Return the first value of ``tag`` in arbitrary text, or null if the tag is absent."""
    prefix = f"\x01{tag}="
    start = f"nullif(instr(concat({SOH}, {text}), {literal(prefix)}), 0) + {len(prefix) - 1}"
    return f"substring_index(substr({text}, {start}), {SOH}, 1)"


def layout(message: str) -> str:
    """Return a framed message's tags in order, as a comma-separated string."""
    without_checksum = (
        f"string(substr(binary({message}), 1, {checksummed_length(message)}))"
    )
    return rf"concat(regexp_replace({without_checksum}, r'=[^\x01]+\x01', ','), '10')"


def is_custom(tag: str) -> str:
    """Check whether a tag is in the custom, exchange-defined range."""
    return f"coalesce({INTEGER.read(tag)} > {LAST_STANDARD_TAG}, FALSE)"


def begin_string(message: str) -> str:
    """Return a framed message's FIX version, from BeginString (tag 8)."""
    return _leading_value(message, 1)


def declared_length(message: str) -> str:
    """Return a framed message's BodyLength (tag 9), or null if it is not an integer."""
    return INTEGER.read(_leading_value(message, 2))


def msg_type(message: str) -> str:
    """Return a framed message's MsgType (tag 35)."""
    return _leading_value(message, 3)


def declared_checksum(message: str) -> str:
    """Return a framed message's CheckSum (tag 10), its last field."""
    return (
        f"substr(substring_index(substring_index({message}, {SOH}, -2), {SOH}, 1), 4)"
    )


def actual_length(message: str) -> str:
    """Count the bytes from the start of a framed message's third field to the start of its last."""
    body_offset = f"octet_length(substring_index({message}, {SOH}, 2)) + 1"
    return f"bigint({checksummed_length(message)} - ({body_offset}))"


def checksummed_length(message: str) -> str:
    """Count the bytes covered by the checksum: everything before the last field."""
    return (
        f"octet_length({message}) - octet_length(substring_index({message}, {SOH}, -2))"
    )


def is_intact(text: str, actual_checksum: str) -> str:
    """Check that ``text`` is framed and matches its declared length and checksum. Never null.

    ``actual_checksum`` is null for unframed text, both here and in :func:`frame_problem`.
    """
    return f"""coalesce(
        {declared_checksum(text)} = {actual_checksum}
            AND {declared_length(text)} = {actual_length(text)},
        FALSE)"""


def frame_problem(text: str, actual_checksum: str, version: str) -> str:
    """Return the first framing error as ``CODE: explanation``, or null if there is none."""
    valid_length = f"length(regexp_extract({text}, {_LEADING_FIELDS}, 0))"
    return f"""CASE
        WHEN {actual_checksum} IS NULL THEN CASE
            WHEN {is_blank(text)} THEN 'BLANK: there is no message'
            WHEN regexp_replace({text}, {_LEADING_FIELDS}, '') != ''
                THEN concat('MALFORMED_PAIR: no complete field at character ', {valid_length} + 1)
            ELSE 'MISSING_HEADER: tags 8, 9 and 35 must come first and tag 10 last' END
        WHEN {begin_string(text)} != {version}
            THEN concat('VERSION_MISMATCH: tag 8 should be ', {version})
        WHEN NOT {declared_length(text)} <=> {actual_length(text)}
            THEN concat('BAD_BODY_LENGTH: tag 9 should be ', {actual_length(text)})
        WHEN {declared_checksum(text)} != {actual_checksum}
            THEN concat('BAD_CHECKSUM: tag 10 should be ', {actual_checksum}) END"""


def detect_substitute_delimiter(text: str) -> str:
    """Return ``pipe`` or ``spelled`` if text without SOH ends in that substitute, else null."""
    return rf"""CASE
        WHEN contains({text}, {SOH}) THEN NULL
        WHEN endswith({text}, '|') THEN 'pipe'
        WHEN endswith({text}, r'\x01') THEN 'spelled' END"""


def restore_delimiters(text: str) -> str:
    """Replace the substitute delimiter in ``text``, if any, with SOH."""
    return rf"""CASE {detect_substitute_delimiter(text)}
        WHEN 'pipe' THEN replace({text}, '|', {SOH})
        WHEN 'spelled' THEN replace({text}, r'\x01', {SOH})
        ELSE {text} END"""


def _leading_value(message: str, position: int) -> str:
    return field_value(
        f"substring_index(substring_index({message}, {SOH}, {position}), {SOH}, -1)"
    )
