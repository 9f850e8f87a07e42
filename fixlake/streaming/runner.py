"""Start streaming queries that update tables through ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fixlake.runtime.session import adjusted

# State is never evicted, so keep it on disk in RocksDB. Session settings take precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint, trigger and state settings for a streaming query.

    Without an ``interval``, it processes all available data and stops, which suits scheduled runs.
    ``state_partitions`` is fixed when the checkpoint is created; it defaults to the session's
    number of shuffle partitions. Monitors that append to a changelog compact it every
    ``compact_every`` batches.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None
    compact_every: int = 100


def start_foreach_batch(
    df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. Batches may be replayed, so the handler must be idempotent."""
    spark = df.sparkSession
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(handle_batch)
        .trigger(**trigger)
    )
    settings = {
        name: spark.conf.get(name, value)
        for name, value in _STATE_STORE_DEFAULTS.items()
    }
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    with adjusted(spark, settings):
        return writer.start(checkpointLocation=options.checkpoint)
