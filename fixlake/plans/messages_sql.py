"""DuckDB reference SQL for the :mod:`fixlake.plans.messages` queries that need no dictionary."""

from fixlake.plans.shared_sql import (
    select_framed_lines,
    intact,
    parse_integer,
    tag,
    parse_timestamp,
)

TAG_VALUES = r"""
    WITH split AS (
        SELECT line_id, regexp_extract_all(line_text, '[^\x01]+') AS pieces FROM log_lines),
    fields AS (
        SELECT line_id, generate_subscripts(pieces, 1)::INTEGER AS position, unnest(pieces) AS piece
        FROM split)
    SELECT line_id, position,
        if(contains(piece, '='), split_part(piece, '=', 1), NULL) AS tag,
        regexp_replace(piece, '^[^=]*=', '') AS value
    FROM fields"""

DECODE_HEADER = f"""
    SELECT line_id,
        {tag(8)} AS begin_string,
        {parse_integer(tag(9))} AS body_length,
        {tag(35)} AS msg_type,
        {tag(49)} AS sender,
        {tag(56)} AS target,
        {parse_integer(tag(34))} AS seq_num,
        CASE {tag(43)} WHEN 'Y' THEN TRUE WHEN 'N' THEN FALSE END AS poss_dup,
        {parse_timestamp(tag(52))} AS sending_time
    FROM log_lines"""

FRAME_CHECK = f"""
    SELECT line_id, declared_length, actual_length, declared_checksum, actual_checksum, length_ok,
        checksum_ok
    FROM {select_framed_lines("log_lines")}"""

DELIMITER_REPAIR = rf"""
    WITH mended AS (
        SELECT line_id,
            if(ends_with(line_text, '|'), 'pipe', 'spelled') AS delimiter,
            replace(line_text, if(delimiter = 'pipe', '|', '\x01'), chr(1)) AS line_text
        FROM log_lines WHERE regexp_full_match(log_lines.line_text, '[^\x01]*(\||\\x01)'))
    SELECT line_id, delimiter, line_text AS repaired,
        line_id IN (SELECT line_id FROM {intact("mended")}) AS intact
    FROM mended"""
