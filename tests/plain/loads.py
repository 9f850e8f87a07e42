"""Expected table contents after each write job scenario. Each scenario takes a ReferenceLake."""

from datetime import UTC, datetime, time, timedelta
from zoneinfo import ZoneInfo

from tests.plain import wire
from tests.plain.lake import document, group_by
from tests.plain.protocol import Protocol


def ingest_shared_tables(lake):
    def get_group_key(record):
        return record.exchange_name, record.outcome, record.document and record.msg_type

    for key, rows in group_by(lake.selected, get_group_key):
        total_bytes = sum(len((row.message or "").encode()) for row in rows)
        yield *key, len(rows), len({row.file_name for row in rows}), total_bytes


def ingest_merge_upsert(lake):
    for key, rows in group_by(lake.selected, record_key):
        latest = max(rows, key=_delivery_key)
        yield *key, latest.landed_at, latest.message, latest.outcome


def ingest_restart_after_stop(lake):
    for key, rows in group_by(
        selected_text_records(lake), lambda r: (r.file_path, r.exchange_name)
    ):
        yield *key, *count_outcomes(rows), len(rows), len(rows)


def ingest_daily_schedule(lake):
    def get_run_date(record):
        landed_at = record.landed_at.replace(tzinfo=UTC)
        days = (landed_at.date() + timedelta(days=n) for n in range(-1, 3))
        zone = ZoneInfo("America/Chicago")
        return next(
            day for day in days if datetime.combine(day, time(6), zone) >= landed_at
        )

    for exchange, records in group_by(
        lake.selected, lambda record: record.exchange_name
    ):
        cumulative_parsed = 0
        for day, rows in sorted(group_by(records, get_run_date)):
            parsed, quarantined = count_outcomes(rows)
            cumulative_parsed += parsed
            file_count = len({row.file_path for row in rows})
            parse_rate = wire.percent(parsed, len(rows))
            yield day, exchange, file_count, parsed, quarantined, parse_rate, cumulative_parsed


def ingest_write_modes(lake):
    for exchange, rows in group_by(
        selected_text_records(lake), lambda record: record.exchange_name
    ):
        is_overwrite = lake.configs[exchange].get("target", "write_mode") == "overwrite"
        mode, retained_runs = ("overwrite", 1) if is_overwrite else ("append", 2)
        yield exchange, mode, *count_outcomes(rows), *count_outcomes(
            rows * retained_runs
        )


def append_schema_evolution(lake):
    for row in lake.rows("stored_quarantine"):
        yield *record_key(row), row.fix_message, row.review_cause, None, None
    for record in selected_text_records(lake):
        if record.fault:
            yield *record_key(
                record
            ), record.message, None, record.fault, record.file_path


def reload_file_partitions(lake):
    for (exchange, file_name), rows in group_by(
        selected_text_records(lake), lambda row: record_key(row)[:2]
    ):
        latest = max(map(_delivery_key, rows))
        row_nums = [
            row.row_num
            for row in rows
            if _delivery_key(row) == latest and not row.fault
        ]
        if row_nums and "fileName" in (lake.configs[exchange].partition_columns or []):
            yield exchange, file_name, latest[0], len(row_nums), min(row_nums), max(
                row_nums
            )


def quarantine_replay(lake):
    def get_sort_key(row):
        return row.quarantined_at, row.fix_message is not None, row.fix_message or ""

    parsed_keys = set(map(record_key, lake.rows("stored_messages")))
    for key, rows in group_by(lake.rows("stored_quarantine"), record_key):
        message = wire.repaired(max(rows, key=get_sort_key).fix_message)
        if key in parsed_keys:
            yield *key, message, "ALREADY_PARSED", None
        elif key[0] not in lake.revised:
            yield *key, message, "NOT_LIVE", None
        else:
            fault = lake.revised[key[0]].parse(message).fault
            yield *key, message, "KEPT" if fault else "RECOVERED", fault


def ingest_delimited_logs(lake):
    delimiters = {"VELDRA": "|", "OSTREL": "|", "KIRMEX": "|", "TUNDEL": "\\x01"}
    for r in selected_text_records(lake):
        delimiter = (
            wire.SOH
            if wire.SOH in r.message
            else delimiters.get(r.exchange_name, wire.SOH)
        )
        fault, parsed = r.protocol.parse(r.message.replace(delimiter, wire.SOH))
        parse_result = _outcome(fault), fault, *_type_and_text(parsed)
        yield r.file_path, r.row_num, r.exchange_name, r.message, *parse_result


def ingest_into_existing_tables(lake):
    def get_msg_type(parsed):
        msg_type = parsed.get("MsgType") if isinstance(parsed, dict) else None
        return msg_type if isinstance(msg_type, str) else None

    rows = [
        (r, "parsed", 1, document(r.json_data)) for r in lake.rows("stored_messages")
    ]
    rows += [(r, "quarantined", 1, None) for r in lake.rows("stored_quarantine")]
    rows += [(r, r.outcome, 0, r.document) for r in lake.selected]
    for key, group in group_by(rows, lambda row: (*record_key(row[0])[:2], row[1])):
        records, _, existed, documents = zip(*group)
        msg_types = set(map(get_msg_type, documents)) - {None}
        yield *key, sum(existed), len(existed) - sum(existed), max(
            r.row_num for r in records
        ), len(msg_types)


def onboard_from_requests(lake):
    mode_by_version = {
        "4.0": "single",
        "4.2": "single",
        "4.4": "single",
        "5.0SP2": "dual",
    }
    latest_requests = {}
    for r in sorted(
        lake.rows("run_requests"), key=lambda r: (r.requested_at, r.request_id)
    ):
        options = zip(
            (r.fix_version, r.dictionary_mode, r.source_format),
            ("4.4", "single", "text"),
        )
        version, mode, source_format = (
            default if value is None else value for value, default in options
        )
        paths = [r.transport_dict_path, r.application_dict_path][: 1 + (mode == "dual")]
        exchange, pattern, *paths = map(
            wire.trimmed, [r.exchange_name, r.source_path, *paths]
        )
        tables = r.target_table, r.quarantine_table
        target, quarantine = (
            (wire.trimmed(table) or "").split(".") for table in tables
        )
        tables_valid = (
            len(target) == len(quarantine) == 3
            and target[:2] == quarantine[:2]
            and all(target + quarantine)
        )
        if (
            tables_valid
            and mode_by_version.get(version) == mode
            and source_format in ("text", "csv")
        ):
            if all([exchange, pattern, *paths]):
                latest_requests[exchange.upper()] = (
                    r.request_id,
                    source_format,
                    pattern,
                    paths,
                )
    for exchange, (
        request_id,
        source_format,
        pattern,
        paths,
    ) in latest_requests.items():
        status, error_flags = "BAD_DICTIONARY", []
        if all(path in lake.dictionaries for path in paths):
            protocol = Protocol(paths, [lake.dictionaries[path] for path in paths])
            error_flags = [
                bool(protocol.parse(r.message).fault)
                for r in lake.records
                if (r.exchange_name, r.format) == (exchange, source_format)
                if wire.matches(pattern, r.file_path)
                if source_format == "csv" or r.file_name.endswith(".log")
            ]
            status = "LOADED" if error_flags else "NO_FILES"
        config_path = f"configs/{exchange.lower()}-config.json"
        yield exchange, request_id, config_path, status, error_flags.count(
            False
        ), error_flags.count(True)


def archive_backfill(lake):
    for blob in lake.rows("log_blobs"):
        protocol = lake.protocols.get(blob.exchange_name)
        is_latin1 = (
            lake.config(blob.exchange_name).get("source", "encoding") == "ISO-8859-1"
        )
        encoding = "latin-1" if is_latin1 else "utf-8"
        lines = (
            blob.file_bytes.removeprefix(b"\xef\xbb\xbf").splitlines()
            if protocol
            else []
        )
        for row_num, line in enumerate(lines, start=1):
            text = line.decode(encoding, "replace")
            is_lossy = text.encode(encoding) != line
            fault, parsed = (
                ("UNDECODABLE", None) if is_lossy else protocol.parse(text, encoding)
            )
            parse_result = fault, _outcome(fault), *_type_and_text(parsed)
            yield blob.file_path, row_num, blob.exchange_name, text, *parse_result


def dictionary_rollout(lake):
    for r in selected_text_records(lake):
        fault, parsed = lake.revised[r.exchange_name].parse(r.message)
        if bool(fault) == bool(r.fault):
            change = "UNCHANGED" if parsed == r.document else "REWRITTEN"
        else:
            change = "REJECTED" if fault else "RECOVERED"
        field_names = parsed and sorted(parsed)
        yield r.file_path, r.row_num, r.exchange_name, _outcome(
            fault
        ), parsed, field_names, change


def record_key(row):
    return row.exchange_name, row.file_name, row.row_num


def selected_text_records(lake):
    return [record for record in lake.selected if record.format == "text"]


def count_outcomes(records):
    quarantined = sum(record.fault is not None for record in records)
    return len(records) - quarantined, quarantined


def _delivery_key(record):
    return record.landed_at, record.file_path


def _outcome(fault):
    return "quarantined" if fault else "parsed"


def _type_and_text(parsed):
    return map((parsed or {}).get, ("MsgType", "Text"))
