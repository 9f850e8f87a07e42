"""Batch and streaming readers for an exchange's landed text or CSV files."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader

from fixlake.functions.sql import literal
from fixlake.functions.times import from_epoch_micros
from fixlake.operators.columns import union_all
from fixlake.operators.numbering import with_positions
from fixlake.runtime.bounds import create_local_df
from fixlake.runtime.storage import Location, as_glob, as_literal_glob
from fixlake.sources.configs import CSV, LATIN1, UTF8, ExchangeConfig, Mirror
from fixlake.sources.lines import parse_csv_records, log_records, pattern_status

_RECORD_SCHEMA = """
    file_path string, landed_at timestamp_ntz, split_start bigint, exchange_name string,
    encoding string, file_name string, fix_message string, position bigint"""

# Hadoop's default local file system looks up a checksum file for each data file, which fails if
# the file name contains a colon.
_LISTING_OPTIONS = {
    "recursiveFileLookup": "true",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Spark's CSV parser trims and unescapes cells, which would alter bytes covered by the FIX checksum.
# With a single-byte encoding and line terminators as its special characters, it passes each record
# through unchanged, so cells can be extracted with the same logic as for the line tables.
_CSV_OPTIONS = {
    "header": "false",
    "sep": "\r",
    "quote": "\n",
    "escape": "\n",
    "comment": "\r",
}


class HiddenFiles(OSError):
    """Raised when selected files would be silently skipped by Spark's readers."""


class _Source(NamedTuple):
    """A directory glob and the SQL expression that derives ``file_path`` from ``path``."""

    folders: str
    file_path: str


def has_landing_folder(spark: SparkSession, config: ExchangeConfig) -> bool:
    """Return whether any existing directory matches the config's source path."""
    return Location(spark, _resolve_source(spark, config).folders).matches_anything()


def check_no_hidden_files(
    spark: SparkSession, configs: Sequence[ExchangeConfig]
) -> None:
    """Raise :class:`HiddenFiles` if a config selects a non-empty file that Spark would skip.

    Spark skips files whose names start with ``_`` or ``.``, as well as incomplete copies.
    """
    for config in configs:
        is_selected = f"{pattern_status(config)} = 'SELECTED'"
        _raise_on_hidden_files(
            spark, _resolve_source(spark, config), is_selected, bool(config.mirror)
        )


def read_files(spark: SparkSession, configs: Sequence[ExchangeConfig]) -> DataFrame:
    """Read records from all files selected by the configs, ready to be numbered by split."""
    check_no_hidden_files(spark, configs)
    return read_visible_files(spark, configs)


def read_visible_files(
    spark: SparkSession, configs: Sequence[ExchangeConfig]
) -> DataFrame:
    """Like :func:`read_files`, but skip hidden files instead of raising an error."""
    available_configs = [
        config for config in configs if has_landing_folder(spark, config)
    ]
    if not available_configs:
        return create_local_df(spark, [], _RECORD_SCHEMA)
    return with_positions(
        union_all(_records(spark, spark.read, config) for config in available_configs)
    )


def stream_files(
    spark: SparkSession,
    configs: Sequence[ExchangeConfig],
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream each new file once, in a single micro-batch. Positions can only be added per batch."""
    check_no_hidden_files(spark, configs)
    # By default, Spark ignores files that are more than a week older than the newest file.
    options = {"maxFileAge": "36500d"}
    if max_bytes_per_batch:
        options["maxBytesPerTrigger"] = str(max_bytes_per_batch)
    sorted_configs = sorted(configs, key=lambda config: config.exchange_name)
    return union_all(
        _records(spark, spark.readStream.options(**options), c) for c in sorted_configs
    )


def read_log_tree(spark: SparkSession, mirror: Mirror) -> DataFrame:
    """Recursively read the lines of all text files under a directory."""
    source = _resolve_mirror_source(spark, mirror)
    _raise_on_hidden_files(spark, source, "TRUE", any_depth=True)
    lines = spark.read.options(**_LISTING_OPTIONS).text(source.folders)
    return with_positions(
        log_records(_with_lineage(lines, "make_valid_utf8(value)", source))
    )


def _records(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    config: ExchangeConfig,
) -> DataFrame:
    reader = reader.options(**_LISTING_OPTIONS)
    source = _resolve_source(spark, config)
    if config.source_format == CSV:
        raw_df = reader.csv(
            source.folders, "value string", encoding=LATIN1, **_CSV_OPTIONS
        )
        bytes_expr = f"encode(value, '{LATIN1}')"
    else:
        raw_df = reader.text(source.folders)
        bytes_expr = "binary(value)"
    line_expr = f"make_valid_utf8(string({bytes_expr}))"
    if config.encoding != UTF8:
        line_expr = f"decode({bytes_expr}, {literal(config.encoding)})"
    # The patterns only reference file metadata, so Spark pushes the filter down to the file
    # listing and never opens excluded files.
    lines = (
        _with_lineage(raw_df, line_expr, source)
        .filter(f"{pattern_status(config)} = 'SELECTED'")
        .withColumn("exchange_name", lit(config.exchange_name))
        .withColumn("encoding", lit(config.encoding))
    )
    return (
        parse_csv_records(lines, [config])
        if config.source_format == CSV
        else log_records(lines)
    )


def _with_lineage(df: DataFrame, line_expr: str, source: _Source) -> DataFrame:
    """Add source file metadata to each row, decoding the percent-encoded URI that Spark reports.

    The path is evaluated for every row, and again in each pattern, so common URIs use a fast path.
    """
    uri = "_metadata.file_path"
    return df.selectExpr(
        f"IF(contains({uri}, '%'), url_decode(replace({uri}, '+', '%2B')), {uri}) AS path",
        f"{from_epoch_micros('unix_micros(_metadata.file_modification_time)')} AS landed_at",
        "_metadata.file_block_start AS split_start",
        f"{line_expr} AS line_text",
    ).selectExpr(f"{source.file_path} AS file_path", "* EXCEPT (path)")


def _raise_on_hidden_files(
    spark: SparkSession, source: _Source, is_selected: str, any_depth: bool
) -> None:
    if hidden_paths := Location(spark, source.folders).hidden_content(any_depth):
        paths_df = create_local_df(
            spark, [(path,) for path in hidden_paths], "path string"
        )
        resolved_df = paths_df.selectExpr("path", f"{source.file_path} AS file_path")
        if selected_paths := [
            row.path for row in resolved_df.filter(is_selected).collect()
        ]:
            raise HiddenFiles(
                f"Spark cannot read these names; rename them: {', '.join(selected_paths)}"
            )


def _resolve_source(spark: SparkSession, config: ExchangeConfig) -> _Source:
    """Resolve the source path's directories. Listing them is far cheaper than globbing files."""
    if config.mirror:
        return _resolve_mirror_source(spark, config.mirror)
    dir_pattern = config.source_path[: config.source_path.rfind("/") + 1] or "."
    base_dir = re.match(r"([^*?]*/)?", config.source_path)[0]
    relative_path = _relative_path_expr(Location(spark, base_dir or "."))
    return _Source(
        _force_glob(as_glob(dir_pattern)),
        f"concat({literal(base_dir)}, {relative_path})",
    )


def _resolve_mirror_source(spark: SparkSession, mirror: Mirror) -> _Source:
    relative_path = _relative_path_expr(Location(spark, mirror.folder))
    return _Source(
        _force_glob(as_literal_glob(mirror.folder)),
        mirror.landed_path.format(relative_path),
    )


def _relative_path_expr(base_dir: Location) -> str:
    without_scheme = "regexp_replace(path, '^[^/]*(//[^/]*)?', '')"
    fallback = (
        f"substr({without_scheme}, {len(base_dir.without_scheme().rstrip('/')) + 2})"
    )
    prefix = f"{str(base_dir).rstrip('/')}/"
    without_prefix = f"string(substr(binary(path), {len(prefix.encode()) + 1}))"
    return f"IF(startswith(path, {literal(prefix)}), {without_prefix}, {fallback})"


def _force_glob(dir_pattern: str) -> str:
    """Append an empty alternation to force a glob, so a stream waits if nothing matches yet."""
    return dir_pattern.rstrip("/") + "{}/"
