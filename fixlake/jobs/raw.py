"""Ingest raw text logs before any exchange has been configured for them."""

from pyspark.sql import SparkSession

from fixlake.operators.numbering import number_by_split
from fixlake.runtime.scratch import Scratch
from fixlake.sinks.tables import Table
from fixlake.sources.configs import Mirror
from fixlake.sources.files import read_log_tree


def land_text_logs(spark: SparkSession, log_tree: Mirror, table: Table) -> None:
    """Append every line of every file in a folder with its path, name and row number."""
    with Scratch(spark) as scratch:
        lines = number_by_split(read_log_tree(spark, log_tree), scratch).rows
        table.append(lines.select("file_path", "row_num", "file_name", "fix_message"))
