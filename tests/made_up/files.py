"""Synthetic FIX heartbeats, as numbered records and as files in a landing zone."""

from datetime import datetime

from fixlake.runtime.bounds import create_local_df
from tests.made_up.dictionaries import config_json, dictionary_files
from tests.plain.wire import build_message


def make_heartbeat(text, sending_time="20250303-10:00:00", encoding="utf-8"):
    body = [(35, "0"), (49, "A"), (56, "B"), (34, 1), (52, sending_time), (58, text)]
    return build_message("FIX.4.4", body, encoding)


def make_file_records(spark, day, file_name, messages):
    """Build a DataFrame of records for one file that landed on the given day of March 2025."""
    file_metadata = (
        "VELDRA",
        f"/landing/{day}/{file_name}",
        file_name,
        datetime(2025, 3, day),
    )
    schema = """exchange_name string, file_path string, file_name string, landed_at timestamp_ntz,
        row_num bigint, fix_message string"""
    return create_local_df(
        spark, [(*file_metadata, *row) for row in enumerate(messages, start=1)], schema
    )


class LandingZone:
    """A test directory containing one FIX dictionary, JSON configs and landed files."""

    def __init__(self, folder, schema):
        self.folder = folder
        self.schema = schema
        self.configs = str(folder / "*.json")
        self.dictionary = folder / "dictionary [1].xml"
        self.dictionary.write_bytes(dictionary_files()["/dict/alpha.xml"])

    def configure(self, exchange, target=None, **source):
        source = {"path": f"{self.folder}/{exchange}/*.log*"} | source
        target = {"schema": self.schema} | (target or {})
        config_text = config_json(
            exchange, str(self.dictionary), None, target, **source
        )
        (self.folder / f"{exchange}.json").write_text(config_text)

    def land(self, path, lines, encoding="utf-8"):
        file_path = self.folder / path
        file_path.parent.mkdir(exist_ok=True)
        file_path.write_text("".join(f"{line}\n" for line in lines), encoding)
