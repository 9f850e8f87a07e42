"""Pure-Python reference helpers for text handling, FIX field and type parsing, and framing."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

SOH = "\x01"
PADDING = "".join(map(chr, range(0x21)))


def trimmed(text):
    return (text or "").strip(PADDING) or None


def file_name(path):
    return re.split(r"[/\\]", path)[-1]


def matches(pattern, text):
    parts = ({"*": "[^/]*", "?": "[^/]"}.get(char, re.escape(char)) for char in pattern)
    return re.fullmatch("".join(parts), text) is not None


def percent(part, total):
    return (
        (Decimal(100 * part) / total).quantize(Decimal("0.1"), ROUND_HALF_UP)
        if total
        else None
    )


def split_csv_line(line):
    cells = []
    cell = ""
    pos = 0
    in_quotes = False
    at_cell_start = True
    while pos < len(line):
        char = line[pos]
        if in_quotes and line[pos : pos + 2] == '\\"':
            cell, pos = cell + '"', pos + 1
        elif char == '"' and (in_quotes or at_cell_start):
            in_quotes = not in_quotes
        elif char == "," and not in_quotes:
            cells, cell = [*cells, cell], ""
        else:
            cell += char
        at_cell_start = char == "," and not in_quotes
        pos += 1
    return [*cells, cell]


def fields(text):
    tokens = [token for token in (text or "").split(SOH) if token]
    return [
        tuple(token.split("=", 1)) if "=" in token else (None, token)
        for token in tokens
    ]


def tag(text, tag_number):
    return next(
        (value for field_tag, value in fields(text) if field_tag == str(tag_number)),
        None,
    )


def integer(text):
    return int(text) if re.fullmatch("-?[0-9]{1,18}", text or "") else None


def decimal(text):
    return (
        Decimal(text)
        if re.fullmatch(r"-?[0-9]{1,18}(\.[0-9]{1,8})?", text or "")
        else None
    )


def boolean(text):
    return {"Y": True, "N": False}.get(text)


def timestamp(text):
    pattern = r"(\d{4})(\d\d)(\d\d)-(\d\d):(\d\d):(\d\d)(?:\.(\d{3}|\d{6}))?"
    if not (match := re.fullmatch(pattern, text or "", re.ASCII)):
        return None
    try:
        return datetime(
            *map(int, match.groups()[:6]), int((match[7] or "").ljust(6, "0"))
        )
    except ValueError:
        return None


def day(text) -> date | None:
    parsed = timestamp(f"{text}-00:00:00")
    return parsed and parsed.date()


TYPE_PARSERS = {
    **dict.fromkeys(["INT", "LENGTH", "SEQNUM", "NUMINGROUP"], integer),
    **dict.fromkeys(["PRICE", "QTY", "AMT", "FLOAT", "PERCENTAGE"], decimal),
    **dict.fromkeys(["UTCDATEONLY", "LOCALMKTDATE"], day),
    "UTCTIMESTAMP": timestamp,
    "BOOLEAN": boolean,
}


def compute_length_and_checksum(text, encoding="utf-8"):
    """Compute the actual body length and checksum of a framed FIX message."""
    tokens = [token + b"\x01" for token in text.encode(encoding).split(b"\x01")[:-2]]
    return sum(map(len, tokens[2:])), f"{sum(map(sum, tokens)) % 256:03}"


def find_structure_error(text):
    if not trimmed(text):
        return "BLANK"
    tokens = text.split(SOH)
    if tokens.pop() or not all(
        re.fullmatch("(?s)[1-9][0-9]{0,8}=.+", token) for token in tokens
    ):
        return "MALFORMED_PAIR"
    tags = [field_tag for field_tag, _ in fields(text)]
    return (
        None if tags[:3] == ["8", "9", "35"] and tags[-1] == "10" else "MISSING_HEADER"
    )


def find_framing_error(text, version=None, encoding="utf-8"):
    if error := find_structure_error(text):
        return error
    if version and tag(text, 8) != version:
        return "VERSION_MISMATCH"
    length, checksum = compute_length_and_checksum(text, encoding)
    if integer(tag(text, 9)) != length:
        return "BAD_BODY_LENGTH"
    return None if fields(text)[-1][1] == checksum else "BAD_CHECKSUM"


def intact(text, encoding="utf-8"):
    return find_framing_error(text, encoding=encoding) is None


def repaired(text):
    for delimiter in ("|", "\\x01"):
        if text and SOH not in text and text.endswith(delimiter):
            return text.replace(delimiter, SOH)
    return text


def build_message(version, body, encoding="utf-8"):
    """Build a message with a valid length and checksum from the (tag, value) pairs in ``body``."""
    body_text = "".join(f"{tag_number}={value}{SOH}" for tag_number, value in body)
    message = f"8={version}{SOH}9={len(body_text.encode(encoding))}{SOH}{body_text}"
    return f"{message}10={sum(message.encode(encoding)) % 256:03}{SOH}"
