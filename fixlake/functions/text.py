"""SQL expressions for trimming, file names, glob patterns and CSV cells."""

import re

from fixlake.functions.sql import literal

_TRIM_CHARS = literal("".join(map(chr, range(0x21))))

# A comma and the next cell, either quoted (up to the closing quote or end of line) or unquoted.
_CSV_CELL = r',((?:"(?:[^"\\]++|\\"?+)*+"?+)?+[^,]*)'
_CSV_QUOTED = r'^"((?:[^"\\]++|\\"?+)*+)"?'


def trim_to_null(text: str) -> str:
    """Trim characters up to U+0020 from both ends of ``text``; null if the result is empty."""
    return f"nullif(btrim({text}, {_TRIM_CHARS}), '')"


def is_blank(text: str) -> str:
    """Check whether ``text`` is null, or empty after trimming."""
    return f"({text} IS NULL OR trim(LEADING {_TRIM_CHARS} FROM {text}) = '')"


def file_name(path: str) -> str:
    """Return the part of ``path`` after the last slash or backslash."""
    return rf"substring_index(substring_index({path}, '/', -1), '\\', -1)"


def matches_pattern(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches a glob pattern.

    ``*`` matches any sequence of characters and ``?`` matches one, but neither matches a slash.
    All other characters match literally. A constant pattern is compiled only once.
    """
    escaped = rf"regexp_replace({pattern}, r'[\p{{Punct}}&&[^*?]]', r'\\$0')"
    regex = rf"regexp_replace(replace({escaped}, '?', '[^/]'), r'\*+', '[^/]*')"
    return rf"({text} RLIKE concat('^', {regex}, r'\z'))"


def name_matches(name: str, pattern: str) -> str:
    """Like :func:`matches_pattern`, for a name without slashes and a plain (non-SQL) pattern.

    Spark optimizes common patterns, such as ``*.log``, into a simple string comparison.
    """
    escaped = re.sub(r"[%_\\]", r"\\\g<0>", pattern)
    return f"({name} LIKE {literal(escaped.replace('*', '%').replace('?', '_'))})"


def csv_column_index(column: str) -> int | None:
    """Return the zero-based index of a column name such as ``_c11``, or None for other names."""
    match = re.fullmatch(r"_c(0|[1-9][0-9]{0,8})", column)
    return int(match[1]) if match else None


def csv_cells(line: str) -> str:
    """Split a CSV line of any width into cells, preserving their quotes."""
    return f"regexp_extract_all(concat(',', {line}), {literal(_CSV_CELL)})"


def csv_cell(line: str, index: int) -> str:
    """Return the cell at ``index`` with its quotes, or an empty string if out of range."""
    pattern = literal(f"^(?:{_CSV_CELL}){{{index}}}+{_CSV_CELL}")
    return f"regexp_extract(concat(',', {line}), {pattern}, 2)"


def unquote_csv_cell(cell: str) -> str:
    """Strip a cell's enclosing quotes and unescape the backslash-escaped quotes inside them."""
    pattern = literal(_CSV_QUOTED)
    unescaped = rf"""replace(regexp_extract({cell}, {pattern}), '\\"', '"')"""
    return rf"""CASE
        WHEN NOT startswith({cell}, '"') THEN {cell}
        WHEN NOT contains({cell}, '\\"') THEN regexp_replace({cell}, {pattern}, '$1')
        ELSE concat({unescaped}, regexp_replace({cell}, {pattern}, '')) END"""


def has_byte_order_mark(content: str) -> str:
    """Check whether binary ``content`` starts with the UTF-8 byte order mark."""
    return f"startswith({content}, X'EFBBBF')"


def strip_byte_order_mark(content: str) -> str:
    """Remove the leading UTF-8 byte order mark from binary ``content``, if present."""
    return f"IF({has_byte_order_mark(content)}, substr({content}, 4), {content})"
