"""Generation of configs for scheduled loads from the parameters of manual runs."""

import json
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lower

from fixlake.operators.latest import greatest_per_key
from fixlake.runtime.storage import Location
from fixlake.sources.requests import with_config_json, validate_requests


def get_latest_configs(requests_df: DataFrame, condition: str = "TRUE") -> DataFrame:
    """Return the config of each exchange's latest valid request that satisfies ``condition``.

    The ``requests`` column counts the exchange's qualifying requests.
    """
    valid_df = (
        validate_requests(requests_df).filter("size(errors) = 0").filter(condition)
    )
    latest_df = greatest_per_key(
        valid_df,
        ["exchange_name"],
        ["requested_at", "request_id"],
        count("*").alias("requests"),
    )
    return with_config_json(latest_df).select(
        "exchange_name", "request_id", "requests", "config_json"
    )


def write_config_files(configs_df: DataFrame, output_dir: str) -> list[str]:
    """Write each config as ``<exchange>-config.json``, and return the paths of the new files.

    A file that exists is left as it is, since someone may have edited it.
    """
    written_paths = []
    for exchange, config_json in configs_df.select(
        lower("exchange_name"), "config_json"
    ).toLocalIterator():
        file = Location(
            configs_df.sparkSession,
            f"{output_dir}/{_encode_file_name(exchange)}-config.json",
        )
        if not file.is_file():
            file.write_text(
                json.dumps(json.loads(config_json), indent=2, ensure_ascii=False) + "\n"
            )
            written_paths.append(str(file))
    return written_paths


def _encode_file_name(name: str) -> str:
    """Percent-encode unsafe characters, and a leading ``.`` or ``_`` that would hide the file."""
    encoded = quote(name, safe="")
    return f"%{ord(encoded[0]):02X}{encoded[1:]}" if encoded[0] in "._" else encoded
