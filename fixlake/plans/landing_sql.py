"""DuckDB SQL for the queries in :mod:`fixlake.plans.landing` that need no config."""

from fixlake.plans.shared_sql import FILE_NAME, is_blank

FILE_PROFILE = f"""
    SELECT exchange_name, {FILE_NAME} AS file_name,
        count(*) AS record_count,
        count(DISTINCT file_path) AS deliveries,
        min(landed_at) AS first_landed_at,
        max(landed_at) AS last_landed_at
    FROM (FROM log_lines UNION ALL FROM csv_lines WHERE NOT {is_blank("line_text")})
    GROUP BY ALL ORDER BY exchange_name, file_name"""

REDELIVERED_FILE_DIFF = f"""
    WITH files AS (
        SELECT exchange_name, file_path, landed_at, list(line_text ORDER BY line_id) AS newer
        FROM log_lines GROUP BY ALL),
    pairs AS (
        SELECT *, lag(file_path) OVER name AS previous_path, lag(newer) OVER name AS older
        FROM files
        WINDOW name AS (PARTITION BY exchange_name, {FILE_NAME} ORDER BY landed_at, file_path))
    SELECT file_path, previous_path,
        len(list_filter(list_zip(newer, older), lambda pair: pair[1] = pair[2])) AS same,
        least(len(newer), len(older)) - same AS changed,
        len(newer) - same - changed AS added,
        len(older) - same - changed AS removed,
        CASE WHEN changed > 0 THEN 'CHANGED' WHEN added > 0 THEN 'EXTENDED'
            WHEN removed > 0 THEN 'SHORTENED' ELSE 'IDENTICAL' END AS verdict
    FROM pairs WHERE previous_path IS NOT NULL"""
