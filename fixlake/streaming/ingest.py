"""Streaming ingestion of landed files with exactly-once semantics."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from fixlake.dictionary.protocols import Protocols
from fixlake.operators.decode import decode_to_json
from fixlake.operators.numbering import number_by_split, with_positions
from fixlake.runtime.scratch import Scratch
from fixlake.runtime.session import use_small_partitions
from fixlake.runtime.storage import Location
from fixlake.sinks.outcomes import RECORD_KEY, OutcomeTables
from fixlake.sources.configs import ExchangeConfig
from fixlake.sources.files import check_no_hidden_files, stream_files
from fixlake.streaming.runner import StreamOptions, start_foreach_batch


def start_ingest(
    spark: SparkSession,
    configs: Sequence[ExchangeConfig],
    protocols: Protocols,
    tables: OutcomeTables,
    options: StreamOptions,
    max_bytes_per_batch: int | None = None,
) -> StreamingQuery:
    """Ingest new text and CSV files from the given live exchanges into one pair of output tables.

    A checkpoint is tied to a fixed set of exchanges; start a separate stream to add another. Each
    batch has a run ID that is stable across retries, so a replayed batch can skip the rows it has
    already written.
    """
    if rejected_exchanges := [
        c.exchange_name for c in configs if c.exchange_name not in protocols.files
    ]:
        raise ValueError(
            f"the config or dictionaries of {', '.join(rejected_exchanges)} were refused"
        )
    tables.prepare()
    # A marker file records the last batch started, so only a replay has to scan the tables.
    batch_marker = Location(spark, f"{options.checkpoint}/last-begun-batch")
    stream_id = hashlib.sha256(str(batch_marker).encode()).hexdigest()[:16]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_id = f"stream-{stream_id}-{batch_id}"
        if options.interval:
            check_no_hidden_files(spark, configs)
        with Scratch(spark) as scratch:
            unnumbered_df = decode_to_json(with_positions(batch_df), protocols)
            decoded_df = number_by_split(unnumbered_df, scratch).rows
            if batch_marker.is_file() and batch_marker.read_text() == run_id:
                written_keys = (
                    tables.read().filter(col("run_id") == run_id).select(RECORD_KEY)
                )
                decoded_df = decoded_df.join(
                    scratch.stage(written_keys).rows, RECORD_KEY, "anti"
                )
            else:
                batch_marker.write_text(run_id)
            tables.append(decoded_df, run_id)

    return start_foreach_batch(
        stream_files(spark, configs, max_bytes_per_batch), write_batch, options
    )


def run_ingest(spark: SparkSession, *args, **kwargs) -> None:
    """Run :func:`start_ingest` until the stream terminates, splitting large files across tasks.

    Each batch is split using the current session config, so the settings stay applied throughout.
    """
    with use_small_partitions(spark):
        start_ingest(spark, *args, **kwargs).awaitTermination()
