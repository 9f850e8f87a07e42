"""Python workers are reused across tasks, so they must release each task's memory."""

import atexit
import os

import numpy as np
import pyarrow as pa
import pytest

from fixlake.llm.batches import map_texts, select_texts
from tests.llm.made_up import documents

BLOCKS, BLOCK_VALUES = 4096, 8192


@pytest.mark.parametrize(
    "allocate",
    [lambda: np.ones(BLOCK_VALUES), lambda: pa.repeat(1.0, BLOCK_VALUES)],
    ids=["numpy", "arrow"],
)
def test_worker_releases_freed_memory_to_os(spark, allocate):
    def get_rss_bytes(pid):
        with open(f"/proc/{pid}/statm") as statm:
            return int(statm.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    def allocate_and_measure(texts):
        blocks = [allocate() for _ in range(BLOCKS)]
        # Retain a few blocks, as a library cache would, so the heap cannot shrink by itself.
        atexit.register(len, blocks[::-256])
        return [[os.getpid()], [get_rss_bytes(os.getpid())]]

    df = documents(spark, [(1, "one")])
    (worker,) = map_texts(
        df, lambda: allocate_and_measure, "pid bigint, busy bigint"
    ).collect()
    assert worker.busy - get_rss_bytes(worker.pid) > 0.8 * BLOCKS * BLOCK_VALUES * 8


def test_select_texts_uses_small_read_buffers_unless_overridden(spark):
    batch_size_key = "spark.sql.parquet.columnarReaderBatchSize"
    vectored_io_key = "parquet.hadoop.vectored.io.enabled"
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(batch_size_key, "1000")
    tuned_session.conf.set(f"spark.hadoop.{vectored_io_key}", "true")
    for session, expected in (
        (default_session, ["256", "false"]),
        (tuned_session, ["1000", "true"]),
    ):
        select_texts(documents(session, []))
        assert [
            session.conf.get(key) for key in (batch_size_key, vectored_io_key)
        ] == expected
