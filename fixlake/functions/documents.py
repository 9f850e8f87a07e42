"""SQL expressions for reading the JSON of parsed messages through Spark's VARIANT type."""

from collections.abc import Iterable

from fixlake.functions.sql import let, literal

TO_ESCAPE = r'["\\\x00\x02-\x1f]'

_JSON_STRING_BODY = r'(?:[^"\\]++|\\.)*+'


def parse_document(json_text: str) -> str:
    """Parse JSON into a VARIANT, or null if it is malformed or has duplicate keys."""
    wrapped, sentinel = _wrap_with_sentinel(json_text)
    return let(
        marked=f"try_parse_json({wrapped})",
        result=f"""IF(
            try_variant_get(marked, '$[1]', 'string') = {sentinel},
            try_variant_get(marked, '$[0]'),
            NULL)""",
    )


def is_object(json_text: str) -> str:
    """Check for exactly one well-formed JSON object, allowing duplicate keys. Never null."""
    wrapped, sentinel = _wrap_with_sentinel(json_text)
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    is_complete = (
        f"get(from_json({wrapped}, 'array<string>', {strict_options}), 1) = {sentinel}"
    )
    return rf"coalesce({json_text} RLIKE r'^\s*\{{' AND {is_complete}, FALSE)"


def get_string(document: str, path: str) -> str:
    """Return the string at a path such as ``NoAllocs[0].AllocAccount``; null for other types."""
    # Any value can be cast to a string, but only a string can be cast to binary.
    return f"string(try_variant_get({document}, '$.{path}', 'binary'))"


def get_array(document: str, path: str) -> str:
    """Return the array at ``path``, or an empty array if there is none."""
    return (
        f"coalesce(try_variant_get({document}, '$.{path}', 'array<variant>'), array())"
    )


def object_keys(document: str) -> str:
    """Return an object's top-level keys in ascending order, or null for a non-object."""
    return f"sort_array(map_keys(try_variant_get({document}, '$', 'map<string, variant>')))"


def may_contain(json_text: str, words: Iterable[str]) -> str:
    """Build a cheap pre-parse filter that is false only if no key or string is in ``words``.

    The words must be alphanumeric, so JSON encodes them either literally or with ``\\u00`` escapes.
    """
    substrings = [*(f'"{word}"' for word in words), "\\u00"]
    return (
        "("
        + " OR ".join(f"contains({json_text}, {literal(s)})" for s in substrings)
        + ")"
    )


def blank_string_values(json_text: str) -> str:
    """Empty all string values in well-formed JSON, so messages of the same structure are equal."""
    key_or_value = rf'("{_JSON_STRING_BODY}"\s*+:)|("){_JSON_STRING_BODY}"'
    return f"regexp_replace({json_text}, {literal(key_or_value)}, '$1$2$2')"


def needs_escaping(text: str) -> str:
    """Check whether ``text`` contains a character other than SOH that JSON must escape."""
    return f"({text} RLIKE {literal(TO_ESCAPE)})"


def escape_json(text: str) -> str:
    """Escape ``text`` as a JSON string, without the enclosing quotes."""
    json_array = f"to_json(array({text}))"
    return f"substr({json_array}, 3, length({json_array}) - 4)"


def _wrap_with_sentinel(json_text: str) -> tuple[str, str]:
    """Wrap the text in a JSON array with a sentinel, which is second only after one full value.

    Spark's parsers stop after the first value and ignore trailing content. The sentinel is a hash
    of the text, so the input cannot spoof it.
    """
    sentinel = f"string(xxhash64({json_text}))"
    return f"""concat('[', {json_text}, ',"', {sentinel}, '"]')""", sentinel
