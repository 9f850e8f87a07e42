"""Expected rows for reports that depend on configs or dictionaries. Each takes a PlainLake."""

import re
from collections import Counter

from tests.plain import wire
from tests.plain.lake import document, group_by


def config_rows(lake):
    for name, config in lake.configs.items():
        fix_keys = "version dictionary_mode transport_dictionary_path application_dictionary_path"
        source_keys = "format path csv_fix_column file_glob_pattern encoding"
        tables = [
            [config.get("target", part) for part in ("catalog", "schema", table)]
            for table in ("table", "quarantine_table")
        ]
        yield (
            name,
            config.readable,
            (config.get("exchange", "name") or "").upper() or None,
            *(config.get("fix_protocol", key) for key in fix_keys.split()),
            *(config.get("source", key) for key in source_keys.split()),
            *(".".join(parts) if all(parts) else None for parts in tables),
            config.get("target", "write_mode"),
            config.partition_columns,
        )


def run_request_preflight(lake):
    def get_load_status(path):
        path = wire.trimmed(path)
        return lake.load_status.get(path, "NOT_FOUND") if path else "UNSET"

    line_counts = Counter(line.file_path for line in lake.lines)
    for request in lake.rows("run_requests"):
        pattern = wire.trimmed(request.source_path)
        matched = [
            n
            for path, n in line_counts.items()
            if pattern and wire.matches(pattern, path)
        ]
        transport = get_load_status(request.transport_dict_path)
        is_dual = request.dictionary_mode == "dual"
        application = (
            get_load_status(request.application_dict_path) if is_dual else None
        )
        is_ready = bool(matched) and transport == "OK" and application in ("OK", None)
        yield request.request_id, len(matched), sum(
            matched
        ), transport, application, is_ready


def csv_column_detection(lake):
    records = [record for record in lake.records if record.format == "csv"]
    for name, rows in group_by(records, lambda record: record.exchange_name):
        cells = (
            cell
            for row in rows
            for cell in enumerate(wire.split_csv_line(row.line_text))
        )
        match_counts = Counter(
            index for index, cell in cells if cell.startswith("8=FIX")
        )
        for index, count in match_counts.items():
            is_best = index == min(match_counts, key=lambda i: (-match_counts[i], i))
            column = f"_c{index}"
            yield name, column, count, len(rows), is_best, column == lake.config(
                name
            ).column


def onboarding_trial_run(lake):
    sample = [record for record in lake.selected if record.row_num <= 20]
    for key, rows in group_by(sample, lambda r: (r.exchange_name, r.fault or "VALID")):
        yield *key, len(rows), *min((r.file_path, r.row_num) for r in rows)
    for name in set(lake.configs) - {record.exchange_name for record in sample}:
        yield name, lake.obstacle(name), 0, None, None


def onboarding_checklist(lake):
    next_steps = {
        "BAD_CONFIG": "COMPLETE_CONFIG",
        "BAD_DICTIONARY": "REPAIR_DICTIONARY",
    }
    for name in lake.configs:
        counts = Counter(
            record.fault for record in lake.selected if record.exchange_name == name
        )
        total = counts.total()
        rate = wire.percent(counts[None], counts.total())
        top_error = min(
            filter(None, counts), key=lambda code: (-counts[code], code), default=None
        )
        if total:
            yield name, total, rate, top_error, (
                "SCHEDULE" if rate >= 90 else "REVIEW_QUARANTINE"
            )
        else:
            yield name, 0, None, None, next_steps.get(
                lake.obstacle(name), "DELIVER_FILES"
            )


def dictionary_validation(lake):
    for row in lake.rows("dictionary_files"):
        loaded = lake.dictionaries.get(row.dict_path)
        has_bom = row.file_bytes[:3] == b"\xef\xbb\xbf"
        yield row.dict_path, lake.load_status[
            row.dict_path
        ], has_bom, loaded and loaded.version


def dictionary_fields(lake):
    for path, dictionary in lake.dictionaries.items():
        for tag, name, fix_type, codes in dictionary.fields.values():
            is_custom = (wire.integer(tag) or 0) > 5000
            yield path, tag, dictionary.version, name, fix_type, is_custom, len(codes)


def dictionary_message_types(lake):
    for name, protocol in lake.protocols.items():
        for msg_type, description in protocol.types.items():
            yield name, msg_type, *description, protocol.version


def dictionary_members(lake):
    for name, protocol in lake.protocols.items():
        for msg_type, members in protocol.members.items():
            for member in members:
                paths = "/".join(member.components), "/".join(
                    g.name for g in member.groups
                )
                yield name, msg_type, member.scope, *member.field[
                    :3
                ], *paths, member.required


def dictionary_revision_diff(lake):
    def flatten(dictionary, shared_types):
        entries = {("version", "version"): dictionary.version}
        for field in dictionary.fields.values():
            entries["field", field.tag] = f"{field.name}:{field.fix_type or ''}"
        entries |= {
            ("message", key): msg.get("name")
            for key, msg in dictionary.messages.items()
        }
        for msg_type in shared_types:
            members = dictionary.envelope + dictionary.members[msg_type]
            for member in sorted(members, key=lambda m: m.required):
                description = "required" if member.required else "optional"
                entries["member", f"{msg_type}:{member.field.tag}"] = description
        return entries

    for path, dictionary in lake.dictionaries.items():
        if revision := lake.dictionaries.get(f"{path}.next"):
            shared_types = dictionary.messages.keys() & revision.messages.keys()
            old, new = flatten(dictionary, shared_types), flatten(
                revision, shared_types
            )
            for key in {key for key, _ in old.items() ^ new.items()}:
                change = (
                    "ADDED"
                    if key not in old
                    else "CHANGED" if key in new else "REMOVED"
                )
                yield path, *key, change, old.get(key), new.get(key)


def source_file_selection(lake):
    for key, lines in group_by(
        lake.lines, lambda r: (r.format, r.file_path, r.exchange_name)
    ):
        yield *key, len(lines), lines[0].status


def csv_message_extract(lake):
    for r in lake.records:
        if r.format == "csv":
            yield r.file_path, r.row_num, r.exchange_name, r.file_name, r.message


def encoded_file_lines(lake):
    for blob in lake.rows("log_blobs"):
        is_latin1 = (
            lake.config(blob.exchange_name).get("source", "encoding") == "ISO-8859-1"
        )
        encoding = "ISO-8859-1" if is_latin1 else "UTF-8"
        lines = blob.file_bytes.removeprefix(b"\xef\xbb\xbf").splitlines()
        for row_num, line in enumerate(lines, start=1):
            text = line.decode(encoding, "replace")
            is_valid = wire.intact(line.decode("latin-1"), "latin-1")
            yield blob.file_path, row_num, encoding, text, text.encode(
                encoding
            ) != line, is_valid


def raw_data_fields(lake):
    for record in lake.logs:
        content = record.message.encode()
        matches = re.finditer(rb"(?:^|\x01)95=([^\x01]*)(?=\x0196=)", content)
        lengths = ((match, wire.integer(match[1].decode())) for match in matches)
        for match, length in lengths:
            if length is not None and length >= 0:
                start = match.end() + 4
                data = content[start : start + length]
                remainder = content[start + length :]
                if remainder[:1] == b"\x01":
                    field_count = len(
                        wire.fields((content[:start] + remainder).decode())
                    )
                    yield record.line_id, length, True, data.decode(), field_count
                else:
                    yield record.line_id, length, False, None, None
                break


def message_validation_errors(lake):
    return [(r.line_id, r.exchange_name, r.fault) for r in lake.logs if r.protocol]


def decode_json(lake):
    for record in lake.logs:
        if record.document:
            objects = [
                record.document,
                *(entry for *_, entry in _iter_group_entries(record.document)),
            ]
            n_leaves = sum(
                isinstance(value, str) for obj in objects for value in obj.values()
            )
            yield record.line_id, record.document, len(record.document), len(
                objects
            ) - 1, n_leaves


def decode_typed_fields(lake):
    parsers = wire.integer, wire.decimal, wire.timestamp, wire.day, wire.boolean
    for record in _get_known_type_records(lake):
        fields_by_tag = record.protocol.fields(record.msg_type)
        for position, (tag, value) in enumerate(record.fields, start=1):
            name, fix_type = (
                fields_by_tag[tag][1:3] if tag in fields_by_tag else (None, None)
            )
            field_parser = wire.TYPE_PARSERS.get(fix_type)
            typed_values = [
                parser(value) if parser is field_parser else None for parser in parsers
            ]
            is_invalid = field_parser is not None and field_parser(value) is None
            yield record.line_id, position, tag, value, name, fix_type, *typed_values, is_invalid


def repeating_group_entries(lake):
    for record in lake.logs:
        for path, name, depth, entry in _iter_group_entries(record.document or {}):
            scalars = [
                f"{key}={value}"
                for key, value in entry.items()
                if isinstance(value, str)
            ]
            yield record.line_id, path, name, depth, scalars


def sql_parse_function(lake):
    def get_field(record, name):
        return (record.document or {}).get(name)

    live_records = [record for record in lake.logs if record.protocol]
    groups = group_by(
        live_records,
        lambda r: (r.exchange_name, get_field(r, "MsgType"), get_field(r, "Symbol")),
    )
    for key, rows in groups:
        seq_nums = {wire.integer(get_field(row, "MsgSeqNum")) for row in rows} - {None}
        yield *key, len(rows), max(seq_nums, default=None)


def parse_summary_rollup(lake):
    def summarize(rows):
        parsed = sum(row.fault is None for row in rows)
        return len(rows), parsed, len(rows) - parsed, wire.percent(parsed, len(rows))

    for key, rows in group_by(lake.selected, lambda r: (r.exchange_name, r.file_name)):
        yield "file", *key, *summarize(rows)
    for name, rows in group_by(lake.selected, lambda r: r.exchange_name):
        yield "exchange", name, None, *summarize(rows)
    yield "all", None, None, *summarize(lake.selected)


def enum_value_counts(lake):
    valid = [record for record in lake.logs if record.document]
    counts = Counter(
        (r.exchange_name, r.msg_type, *field) for r in valid for field in r.fields
    )
    for (name, msg_type, tag, value), count in counts.items():
        if (field := lake.protocols[name].fields(msg_type)[tag]).codes:
            labels = [
                code.get("description")
                for code in field.codes
                if code.get("enum") == value
            ]
            yield name, msg_type, tag, value, field.name, [*labels, None][0], count


def message_type_counts(lake):
    for (name, msg_type), rows in group_by(
        _get_well_formed_live_records(lake), _message_type_key
    ):
        description = lake.protocols[name].types.get(msg_type, [None] * 3)[:3]
        senders = {wire.tag(row.message, 49) for row in rows} - {None}
        yield name, msg_type, *description, len(rows), len(senders)


def unknown_tag_report(lake):
    for (name, msg_type), rows in group_by(
        _get_known_type_records(lake), _message_type_key
    ):
        protocol = lake.protocols[name]
        for tag in {tag for row in rows for tag, _ in row.fields} - set(
            protocol.fields(msg_type)
        ):
            matches = [row for row in rows if tag in dict(row.fields)]
            stats = (
                len(matches),
                len({row.file_path for row in matches}),
                matches[0].line_id,
            )
            yield name, msg_type, tag, tag in protocol.defined, int(tag) > 5000, *stats


def missing_required_report(lake):
    for (name, msg_type), rows in group_by(
        _get_known_type_records(lake), _message_type_key
    ):
        protocol = lake.protocols[name]
        for tag in protocol.required(msg_type):
            if invalid_ids := [
                row.line_id for row in rows if tag not in dict(row.fields)
            ]:
                field_name = protocol.fields(msg_type)[tag].name
                yield name, msg_type, tag, field_name, len(invalid_ids), len(rows), min(
                    invalid_ids
                )


def version_mismatch_report(lake):
    file_totals = Counter(
        record.file_path for record in _get_well_formed_live_records(lake)
    )
    groups = group_by(
        _get_well_formed_live_records(lake),
        lambda r: (r.exchange_name, wire.tag(r.message, 8)),
    )
    for (name, version), rows in groups:
        expected, files = lake.protocols[name].version, Counter(
            row.file_path for row in rows
        )
        uniform_files = sum(file_totals[path] == count for path, count in files.items())
        yield name, version, expected, version != expected, len(rows), len(
            files
        ), uniform_files


def best_dictionary_match(lake):
    for (path, name), rows in group_by(
        lake.logs, lambda r: (r.file_path, r.exchange_name)
    ):
        scores = {
            candidate: sum(protocol.parse(row.message).fault is None for row in rows)
            for candidate, protocol in lake.protocols.items()
        }
        max_score = max(scores.values(), default=0)
        best_match = (
            min(scores, key=lambda c: (-scores[c], c != name, c)) if max_score else None
        )
        yield path, name, len(rows), scores.get(name), best_match, max_score


def dictionary_upgrade_impact(lake):
    def get_transition(record):
        new_error = lake.revised[record.exchange_name].parse(record.message).fault
        return record.exchange_name, record.fault or "VALID", new_error or "VALID"

    def has_revision(record):
        return (
            record.protocol.dictionaries
            != lake.revised[record.exchange_name].dictionaries
        )

    for key, rows in group_by(
        [r for r in lake.logs if r.protocol and has_revision(r)], get_transition
    ):
        yield *key, len(rows), rows[0].line_id


def custom_field_proposals(lake):
    occurrences = [
        (record.exchange_name, tag, record.msg_type, value)
        for record in _get_well_formed_live_records(lake)
        for tag, value in record.fields
        if int(tag) > 5000 and tag not in record.protocol.defined
    ]
    for key, rows in group_by(occurrences, lambda occurrence: occurrence[:2]):
        *_, msg_types, values = zip(*rows)
        compatible_types = [
            fix_type
            for fix_type in ("BOOLEAN", "INT", "FLOAT", "UTCTIMESTAMP", "STRING")
            if None not in map(wire.TYPE_PARSERS.get(fix_type, str), values)
        ]
        yield *key, compatible_types[0], sorted(set(msg_types)), len(rows), max(
            map(len, values)
        )


def dictionary_field_coverage(lake):
    valid = dict(
        group_by(
            [record for record in lake.records if record.document], _message_type_key
        )
    )
    for name, protocol in lake.protocols.items():
        for msg_type in protocol.types:
            rows = [dict(row.fields) for row in valid.get((name, msg_type), [])]
            for tag, field in protocol.fields(msg_type).items():
                present_count = sum(tag in row for row in rows)
                coverage = wire.percent(present_count, len(rows))
                yield name, msg_type, tag, field.name, len(
                    rows
                ), present_count, coverage


def quarantine_patterns(lake):
    def get_reason(row):
        protocol = lake.protocols.get(row.exchange_name)
        return (
            (protocol.parse(row.fix_message).fault or "VALID")
            if protocol
            else "NOT_LIVE"
        )

    stored = lake.rows("stored_quarantine")
    for key, daily_rows in group_by(
        stored, lambda r: (r.exchange_name, r.quarantined_at.date())
    ):
        for reason, rows in group_by(daily_rows, get_reason):
            row_ids = {(r.file_name, r.row_num) for r in rows}
            files = {r.file_name for r in rows}
            share = wire.percent(len(rows), len(daily_rows))
            yield *key, reason, len(rows), len(row_ids), len(files), share


def variant_schema_profile(lake):
    def get_paths(value, path):
        if isinstance(value, dict):
            return [
                p
                for key, child in value.items()
                for p in get_paths(child, f"{path}.{key}")
            ]
        if isinstance(value, list):
            return [p for child in value for p in get_paths(child, f"{path}[]")]
        return [path[1:]]

    occurrences = [
        (row.exchange_name, value["MsgType"], path, leaf_count, row.parsed_at)
        for row in lake.rows("stored_messages")
        if isinstance(value := document(row.json_data), dict)
        and isinstance(value.get("MsgType"), str)
        for path, leaf_count in Counter(get_paths(value, "")).items()
    ]
    for key, rows in group_by(occurrences, lambda occurrence: occurrence[:3]):
        *_, leaf_counts, timestamps = zip(*rows)
        yield *key, len(rows), sum(leaf_counts), min(timestamps), max(timestamps)


def _message_type_key(record):
    return record.exchange_name, record.msg_type


def _get_well_formed_live_records(lake):
    return [record for record in lake.records if record.protocol and record.intact]


def _get_known_type_records(lake):
    return [
        r
        for r in lake.logs
        if r.protocol and r.intact and r.msg_type in r.protocol.types
    ]


def _iter_group_entries(parent, prefix="", depth=1):
    for name, value in parent.items():
        for index, entry in enumerate(
            value if isinstance(value, list) else [], start=1
        ):
            path = f"{prefix}{name}[{index}]"
            yield path, name, depth, entry
            yield from _iter_group_entries(entry, f"{path}.", depth + 1)
