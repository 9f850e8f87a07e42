"""Shared SQL fragments for the DuckDB reference queries, which run independently of Spark.

The ``*_sql`` modules define one constant per query. Tests compare its result with Spark's output.
"""

PADDING = r"[\x00-\x20]*"
FILE_NAME = r"regexp_extract(file_path, '[^/\\]*$')"

_VALUE = r"[^\x01]+\x01"
_FRAMED = f"8={_VALUE}9={_VALUE}35={_VALUE}([1-9][0-9]{{0,8}}={_VALUE})*10={_VALUE}"


def is_blank(text: str) -> str:
    """Return SQL that checks whether a string is null, empty or only padding."""
    return f"coalesce(regexp_full_match({text}, '{PADDING}'), TRUE)"


def percent(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded half up to one decimal place."""
    return f"((2000 * ({numerator}) + ({denominator})) // (2 * ({denominator})))::INTEGER * 0.1"


def parse_integer(text: str) -> str:
    """Return SQL that parses a string as an integer, yielding null if invalid."""
    return f"if(regexp_full_match({text}, '-?[0-9]{{1,18}}'), try_cast({text} AS BIGINT), NULL)"


def parse_decimal(text: str) -> str:
    """Return SQL that parses a string as a decimal, yielding null if invalid."""
    pattern = r"-?[0-9]{1,18}(\.[0-9]{1,8})?"
    return f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS DECIMAL(38, 8)), NULL)"


def parse_timestamp(text: str) -> str:
    """Return SQL that parses a string as a timestamp, yielding null if invalid."""
    pattern = r"(\d{4})(\d\d)(\d\d)-(([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3}|\.\d{6})?)"
    iso_text = rf"regexp_replace({text}, '^{pattern}$', '\1-\2-\3 \4')"
    is_valid = f"regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%'"
    return f"if({is_valid}, try_cast({iso_text} AS TIMESTAMP), NULL)"


def tag(tag_number: int) -> str:
    """Return SQL that extracts the first value of the given tag from ``line_text``."""
    return rf"regexp_extract_all(line_text, '(?:^|\x01){tag_number}=([^\x01]*)', 1)[1]"


def member(path: str, json_expr: str = "document") -> str:
    """Return SQL that extracts the string at a JSON path, yielding null for other types."""
    return f"if(json_type({json_expr}, '$.{path}') = 'VARCHAR', ({json_expr} ->> '$.{path}'), NULL)"


def csv_cell(index: str) -> str:
    """Return SQL that extracts and unquotes the ``line_text`` CSV cell at a zero-based index."""
    quoted_pattern = r'"((?:\\"|[^"])*)"?'
    cell = f"regexp_extract_all(',' || line_text, ',((?:{quoted_pattern})?[^,]*)', 1)[{index} + 1]"
    unquoted = (
        rf"""replace(regexp_replace({cell}, '^{quoted_pattern}', '\1'), '\"', '"')"""
    )
    return f"""if({cell} LIKE '"%', {unquoted}, {cell})"""


def select_framed_lines(relation: str) -> str:
    """Return a subquery of framed lines with their declared and computed lengths and checksums."""
    return rf"""(
        SELECT *,
            regexp_replace(line_text, '{_VALUE}$', '') AS covered,
            {parse_integer(tag(9))} AS declared_length,
            strlen(regexp_replace(covered, '^{_VALUE}{_VALUE}', '')) AS actual_length,
            regexp_extract(line_text, '\x0110=([^\x01]+)\x01$', 1) AS declared_checksum,
            printf('%03d', list_sum(list_transform(regexp_extract_all(hex(covered), '..'),
                lambda byte: ('0x' || byte)::INTEGER))::BIGINT % 256) AS actual_checksum,
            declared_length IS NOT DISTINCT FROM actual_length AS length_ok,
            declared_checksum = actual_checksum AS checksum_ok
        FROM {relation} WHERE regexp_full_match(line_text, '{_FRAMED}'))"""


def intact(relation: str = "log_lines") -> str:
    """Return a subquery of framed lines with a valid body length and checksum."""
    return f"(FROM {select_framed_lines(relation)} WHERE length_ok AND checksum_ok)"


DOCUMENTS = """(
    SELECT *, if((SELECT count(*) = count(DISTINCT fullkey) FROM json_tree(parsed)), parsed, NULL)
        AS document
    FROM (SELECT *, try_cast(json_data AS JSON) AS parsed FROM stored_messages))"""
