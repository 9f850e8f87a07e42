"""In-memory reference model of a lake, with row numbering, file selection and message parsing."""

import json
from collections import Counter, defaultdict
from functools import cache
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.plain import wire
from tests.plain.protocol import ValidationError, Dictionary, Protocol


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups.items()


def document(text):
    """Parse JSON text, returning None if it is malformed or contains duplicate keys."""

    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError
        return dict(pairs)

    try:
        return json.loads(text, object_pairs_hook=reject_duplicate_keys)
    except ValueError:
        return None


class Config:
    def __init__(self, text):
        parsed = document(text)
        self.readable = isinstance(parsed, dict)
        self.sections = parsed if self.readable else {}
        self.paths = [self.get("fix_protocol", "transport_dictionary_path")]
        if self.get("fix_protocol", "dictionary_mode") == "dual":
            self.paths.append(self.get("fix_protocol", "application_dictionary_path"))
        tables = self.get("target", "table"), self.get("target", "quarantine_table")
        self.complete = all([*self.paths, self.get("source", "path"), *tables])
        self.format = "csv" if self.get("source", "format") == "csv" else "text"
        self.column = self.get("source", "csv_fix_column") or "_c11"
        self.partition_columns = self.sections.get("target", {}).get(
            "partition_columns"
        )

    def get(self, section, key):
        return wire.trimmed(self.sections.get(section, {}).get(key))


@cache
class ReferenceLake:
    def __init__(self, data_dir):
        self.data_dir = data_dir
        config_rows = self.rows("exchange_configs")
        self.configs = {
            row.exchange_name: Config(row.config_json) for row in config_rows
        }
        self.dictionaries, self.load_status = {}, {}
        for row in self.rows("dictionary_files"):
            try:
                self.dictionaries[row.dict_path] = Dictionary(row.file_bytes)
                self.load_status[row.dict_path] = "OK"
            except ValidationError as error:
                self.load_status[row.dict_path] = str(error)
        active_paths = {
            exchange: config.paths
            for exchange, config in self.configs.items()
            if config.complete
            and all(path in self.dictionaries for path in config.paths)
        }
        self.protocols = {
            exchange: self._protocol(paths, "")
            for exchange, paths in active_paths.items()
        }
        self.revised = {
            exchange: self._protocol(paths, ".next")
            for exchange, paths in active_paths.items()
        }
        self.lines = self._lines("log_lines", "text") + self._lines("csv_lines", "csv")
        self.records = [line for line in self.lines if line.row_num]
        self.logs = [record for record in self.records if record.format == "text"]
        self.selected = [
            record for record in self.records if record.status == "SELECTED"
        ]

    def rows(self, table_name):
        table = pq.read_table(f"{self.data_dir}/{table_name}.parquet")
        return [SimpleNamespace(**row) for row in table.to_pylist()]

    def config(self, exchange):
        return self.configs.get(exchange) or Config("")

    def obstacle(self, exchange):
        if not self.configs[exchange].complete:
            return "BAD_CONFIG"
        return "NO_FILES" if exchange in self.protocols else "BAD_DICTIONARY"

    def _protocol(self, paths, suffix):
        loaded = self.dictionaries
        return Protocol(
            paths, [loaded.get(path + suffix, loaded[path]) for path in paths]
        )

    def _lines(self, table_name, source_format):
        lines = sorted(self.rows(table_name), key=lambda line: line.line_id)
        row_counts = Counter()
        for line in lines:
            line.format, line.file_name = source_format, wire.file_name(line.file_path)
            line.status, line.row_num, line.message = (
                self._status(line),
                None,
                line.line_text,
            )
            if source_format == "csv":
                if not wire.trimmed(line.line_text):
                    continue
                cells_by_column = {
                    f"_c{n}": cell
                    for n, cell in enumerate(wire.split_csv_line(line.line_text))
                }
                line.message = (
                    cells_by_column.get(self.config(line.exchange_name).column) or None
                )
            row_counts[line.file_path] += 1
            line.row_num, line.intact = row_counts[line.file_path], wire.intact(
                line.message
            )
            line.msg_type, line.fields = wire.tag(line.message, 35), wire.fields(
                line.message
            )
            line.protocol = self.protocols.get(line.exchange_name)
            parse_result = (
                line.protocol.parse(line.message)
                if line.protocol
                else ("NOT_LIVE", None)
            )
            line.fault, line.document = parse_result
            line.outcome = "quarantined" if line.fault else "parsed"
        return lines

    def _status(self, line):
        if not (config := self.configs.get(line.exchange_name)):
            return "NO_CONFIG"
        if line.exchange_name not in self.protocols:
            return "NOT_LIVE"
        if config.format != line.format:
            return "WRONG_FORMAT"
        if not wire.matches(config.get("source", "path"), line.file_path):
            return "PATH_MISMATCH"
        pattern = config.get("source", "file_glob_pattern") or "*"
        return "SELECTED" if wire.matches(pattern, line.file_name) else "NAME_MISMATCH"
