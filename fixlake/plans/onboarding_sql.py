"""DuckDB reference SQL for the :mod:`fixlake.plans.onboarding` queries that need no dictionary."""

from fixlake.plans.shared_sql import PADDING, is_blank

# Replace sharp s first: DuckDB uppercases it to capital sharp s (U+1E9E), not the standard SS.
RUN_REQUEST_VALIDATION = f"""
    WITH requests AS (
        SELECT *, coalesce(fix_version, '4.4') AS version,
            coalesce(dictionary_mode, 'single') AS mode,
            nullif(regexp_replace(exchange_name, '^{PADDING}|{PADDING}$', '', 'g'), '') AS name
        FROM run_requests)
    SELECT request_id,
        upper(replace(name, 'ß', 'ss')) AS exchange_name,
        list_filter([
            if(name IS NULL, 'NO_EXCHANGE', NULL),
            if({is_blank("transport_dict_path")}, 'NO_TRANSPORT_DICT', NULL),
            if({is_blank("source_path")}, 'NO_SOURCE_PATH', NULL),
            if({is_blank("target_table")}, 'NO_TARGET_TABLE', NULL),
            if({is_blank("quarantine_table")}, 'NO_QUARANTINE_TABLE', NULL),
            if(mode = 'dual' AND {is_blank("application_dict_path")}, 'NO_APPLICATION_DICT', NULL),
            if(version NOT IN ('4.0', '4.2', '4.4', '5.0SP2'), 'BAD_VERSION', NULL),
            if(mode NOT IN ('single', 'dual'), 'BAD_MODE', NULL),
            if(source_format NOT IN ('text', 'csv'), 'BAD_FORMAT', NULL),
            if(version = '5.0SP2' AND mode = 'single'
                OR version IN ('4.0', '4.2', '4.4') AND mode = 'dual', 'MODE_MISMATCH', NULL)
        ], lambda error: error IS NOT NULL) AS errors,
        len(errors) = 0 AS accepted
    FROM requests"""
