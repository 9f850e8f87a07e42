"""Spark session creation and temporary per-job configuration overrides."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from threading import RLock

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

TASK_BYTES = 16 * 1024 * 1024

# Let each task write its few output partitions concurrently. Otherwise it would buffer all its
# rows, uncompressed and including the VARIANT column, just to sort them by partition.
UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

_TASK_SIZES = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_setting_locks = {}


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. ``master`` defaults to the ``spark-submit`` setting."""
    builder = SparkSession.builder.appName("fixlake").config(
        map=_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def adjusted(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override SQL settings within a ``with`` block and restore the previous values on exit.

    A per-setting lock serializes overrides so that no thread restores another thread's value.
    """
    with ExitStack() as stack:
        for name, value in sorted(settings.items()):
            stack.enter_context(_setting_locks.setdefault(name, RLock()))
            if (previous_value := spark.conf.get(name, None)) is None:
                stack.callback(spark.conf.unset, name)
            else:
                stack.callback(spark.conf.set, name, previous_value)
            spark.conf.set(name, value)
        yield


def use_small_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Use small input and shuffle partitions in a ``with`` block, unless sizes are already set.

    With Spark's default sizes, each task decodes 500,000 messages or more, leaving most cores idle
    while the last few tasks of a stage finish.
    """
    return adjusted(
        spark, {name: spark.conf.get(name, str(TASK_BYTES)) for name in _TASK_SIZES}
    )
