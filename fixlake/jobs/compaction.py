"""Compaction of a parsed table: deduplicate rows from reruns and write well-sized files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from fixlake.jobs.load import CountMismatchError
from fixlake.operators.columns import with_documents
from fixlake.operators.latest import greatest_per_key
from fixlake.runtime.session import UNSORTED_WRITE, adjusted
from fixlake.sinks.tables import Table
from fixlake.sources.lake import RECORD_KEY

# Spark sizes write tasks by shuffle bytes. Files add the VARIANT column but compress better, ending
# up at about 0.7 of that size, so this targets the middle of the 128 to 256 MB range.
_FILE_SIZING = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m"}

# Far more partitions than exchanges, so two exchanges rarely share a write task.
_SHUFFLE_PARTITIONS = 1024


def compact_messages(messages_df: DataFrame, target: Table) -> None:
    """Write the latest row for each record key to the new table ``target``.

    Adds ``copies``, the key's row count before deduplication, and ``document``, the JSON as a
    VARIANT. Small partitions are coalesced and large ones split.
    """
    if target.exists():
        raise ValueError(f"{target.name} exists already")
    latest_df = greatest_per_key(
        messages_df.drop("copies", "document"),
        RECORD_KEY,
        ["parsed_at", "json_data"],
        count("*").alias("copies"),
    )
    rebalanced_df = latest_df.hint(
        "rebalance", _SHUFFLE_PARTITIONS, *target.partition_columns
    )
    with adjusted(messages_df.sparkSession, _FILE_SIZING | UNSORTED_WRITE):
        target.append(with_documents(rebalanced_df))
    if (
        missing_key := messages_df.select(RECORD_KEY)
        .join(target.read(), RECORD_KEY, "anti")
        .first()
    ):
        raise CountMismatchError(f"{target.name} lacks the record {tuple(missing_key)}")
