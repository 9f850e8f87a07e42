"""DuckDB SQL for the queries in :mod:`fixlake.plans.audits`."""

from fixlake.plans.shared_sql import (
    csv_cell,
    parse_decimal,
    intact,
    parse_integer,
    percent,
    tag,
    parse_timestamp,
)

_BOTH_TABLES = """(
    SELECT exchange_name, file_name, row_num, parsed_at, TRUE AS parsed FROM stored_messages
    UNION ALL
    SELECT exchange_name, file_name, row_num, NULL, FALSE FROM stored_quarantine)"""

POST_WRITE_VALIDATION = f"""
    SELECT exchange_name,
        count(*) FILTER (parsed) AS parsed_rows,
        count(*) FILTER (NOT parsed) AS quarantine_rows,
        count(DISTINCT parsed_at) AS loads,
        max(parsed_at) AS last_parsed_at,
        count(*) FILTER (parsed_at = latest) AS last_load_rows,
        ({percent("parsed_rows", "count(*)")})::DECIMAL(4, 1) AS success_rate
    FROM (SELECT *, max(parsed_at) OVER (PARTITION BY exchange_name) AS latest FROM {_BOTH_TABLES})
    GROUP BY exchange_name"""

LOAD_RECONCILIATION = f"""
    WITH numbers AS (
        SELECT exchange_name, file_name, row_num, bool_and(parsed) AS all_parsed,
            bool_or(parsed) AS any_parsed, count(*) - count(DISTINCT parsed) AS extra
        FROM {_BOTH_TABLES} WHERE row_num >= 1 GROUP BY ALL)
    SELECT exchange_name, file_name,
        max(row_num) AS last_row,
        count(*) FILTER (all_parsed) AS parsed_only,
        count(*) FILTER (NOT any_parsed) AS quarantined_only,
        count(*) FILTER (any_parsed AND NOT all_parsed) AS in_both,
        max(row_num) - count(*) AS missing,
        sum(extra)::BIGINT AS surplus,
        in_both = 0 AND missing = 0 AND surplus = 0 AS balanced
    FROM numbers GROUP BY exchange_name, file_name"""

NEWEST_PARSED_SAMPLE = """
    SELECT exchange_name,
        row_number() OVER (PARTITION BY exchange_name
            ORDER BY parsed_at DESC, file_name, row_num, json_data)::INTEGER AS place,
        file_name, row_num, json_data, parsed_at
    FROM stored_messages QUALIFY place <= 5"""

QUARANTINE_SAMPLE = """
    SELECT exchange_name, file_name, row_num, fix_message, quarantined_at FROM stored_quarantine
    QUALIFY row_number() OVER (PARTITION BY exchange_name
        ORDER BY quarantined_at DESC, file_name, row_num, fix_message NULLS FIRST) <= 20"""

SEQUENCE_GAPS = f"""
    WITH numbers AS (
        SELECT exchange_name, {tag(49)} AS sender, {tag(56)} AS target,
            {parse_timestamp(tag(52))}::DATE AS session_date, {parse_integer(tag(34))} AS number,
            max(if({tag(35)} = '4', {parse_integer(tag(36))}, NULL)) AS reset_to
        FROM {intact()} GROUP BY ALL)
    SELECT exchange_name, sender, target, session_date,
        number + 1 AS gap_start,
        lead(number) OVER (PARTITION BY exchange_name, sender, target, session_date
            ORDER BY number) - 1 AS gap_end,
        gap_end - number AS missing,
        coalesce(reset_to > gap_end, FALSE) AS announced
    FROM numbers WHERE COLUMNS(['sender', 'target', 'session_date', 'number']) IS NOT NULL
    QUALIFY missing > 0"""

MISSING_SESSION_DAYS = f"""
    WITH days AS (
        SELECT exchange_name, {tag(49)} AS sender, {tag(56)} AS target,
            {parse_timestamp(tag(52))}::DATE AS sent, count(*) AS messages
        FROM {intact()} GROUP BY ALL),
    spans AS (
        SELECT *, lead(sent) OVER (PARTITION BY exchange_name, sender, target ORDER BY sent) AS next
        FROM days WHERE sender IS NOT NULL AND target IS NOT NULL AND isodow(sent) < 6),
    gaps AS (
        SELECT *,
            [day FOR day IN range(sent + 1, next, INTERVAL 1 DAY) IF isodow(day) < 6] AS silent
        FROM spans)
    SELECT exchange_name, sender, target, silent[1]::DATE AS first_day,
        silent[-1]::DATE AS last_day, len(silent) AS weekdays, messages AS messages_the_day_before
    FROM gaps WHERE weekdays > 0"""

DROP_COPY_RECONCILIATION = f"""
    WITH setting AS (
        SELECT coalesce(max(try_cast(regexp_extract(
            try_cast(config_json AS JSON) ->> '$.source.csv_fix_column', '_c([0-9]+)', 1)
            AS INTEGER)), 11) AS position
        FROM exchange_configs WHERE exchange_name = 'VELDRA_DC'),
    sides AS (
        SELECT line_id, line_text, TRUE AS logged FROM log_lines WHERE exchange_name = 'VELDRA'
        UNION ALL
        SELECT line_id, {csv_cell("(FROM setting)")}, FALSE
        FROM csv_lines WHERE exchange_name = 'VELDRA_DC'),
    executions AS (
        SELECT line_id, logged, {tag(17)} AS exec_id, {parse_decimal(tag(32))} AS qty,
            {parse_decimal(tag(31))} AS px
        FROM {intact("sides")} WHERE {tag(35)} = '8' AND exec_id IS NOT NULL AND qty > 0)
    SELECT exec_id,
        first(qty ORDER BY line_id) FILTER (logged) AS log_qty,
        first(qty ORDER BY line_id) FILTER (NOT logged) AS copy_qty,
        first(px ORDER BY line_id) FILTER (logged) AS log_px,
        first(px ORDER BY line_id) FILTER (NOT logged) AS copy_px,
        count(*) FILTER (logged) AS log_records,
        count(*) FILTER (NOT logged) AS copy_records,
        CASE WHEN copy_records = 0 THEN 'LOG_ONLY' WHEN log_records = 0 THEN 'COPY_ONLY'
            WHEN log_qty = copy_qty AND log_px IS NOT DISTINCT FROM copy_px THEN 'MATCHED'
            ELSE 'DIFFERENT' END AS status
    FROM executions GROUP BY exec_id"""
