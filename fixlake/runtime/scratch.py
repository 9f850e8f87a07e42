"""Materialize intermediate results to shared storage so they survive executor loss."""

import math
import tempfile
import uuid
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr

from fixlake.runtime.bounds import broadcast_within_limit
from fixlake.runtime.session import TASK_BYTES
from fixlake.runtime.storage import PARQUET_OPTIONS, Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_BYTES = "coalesce(sum(octet_length(to_json(struct(*)))), 0) AS bytes"
_materialized_by_key = {}
_materialize_lock = Lock()


def shared_root(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    if root := spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir():
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _create_local_root()


def create_scratch_dir(spark: SparkSession, purpose: str) -> Location:
    """Create a unique, empty directory under the shared root that is deleted when Spark exits."""
    scratch_dir = Location(spark, f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}")
    scratch_dir.make_folder()
    scratch_dir.file_system.deleteOnExit(scratch_dir.path)
    return scratch_dir


@dataclass(frozen=True)
class StagedResult:
    """A DataFrame read back from scratch space, with the metrics observed while writing it."""

    rows: DataFrame
    facts: dict[str, Any]

    @property
    def size(self) -> int:
        """The number of rows."""
        return self.facts["size"]


class Scratch:
    """A per-job staging directory for truncating lineage, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._folder = create_scratch_dir(spark, "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._folder.file_system.delete(self._folder.path, True)
        self._folder.file_system.cancelDeleteOnExit(self._folder.path)

    def stage(
        self, rows: DataFrame, *metrics: str, partitioned_by: Sequence[str] = ()
    ) -> StagedResult:
        """Materialize ``rows`` so they no longer depend on their source tables.

        ``metrics`` are aliased aggregates, such as ``min(landed_at) AS since``. They are observed
        during the write, so they need no extra Spark job.
        """
        observation = Observation()
        observed_df = rows.observe(
            observation, *map(expr, ("count(*) AS size", *metrics))
        )
        staged_df = _write_and_read_back(
            observed_df, f"{self._folder}/{uuid.uuid4().hex}", *partitioned_by
        )
        return StagedResult(staged_df, observation.get)

    def stage_lookup(self, rows: DataFrame, *metrics: str) -> StagedResult:
        """Stage a lookup table, measuring its size on write, and broadcast it if it fits."""
        staged = self.stage(rows, _BYTES, *metrics)
        return StagedResult(
            broadcast_within_limit(staged.rows, staged.facts["bytes"]), staged.facts
        )


def keep(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` to a new shared directory that stays readable until Spark exits."""
    return _write_and_read_back(
        rows, f"{create_scratch_dir(rows.sparkSession, purpose)}/rows"
    )


def materialize_once(
    spark: SparkSession, key: Hashable, make: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize like :func:`keep`, reusing the session's result for ``key`` while it exists."""
    with _materialize_lock:
        output_dir, rows = _materialized_by_key.get((spark, purpose, key), (None, None))
        if output_dir is None or not output_dir.is_folder():
            output_dir = Location(spark, f"{create_scratch_dir(spark, purpose)}/rows")
            rows = _write_and_read_back(make(), str(output_dir))
            _materialized_by_key[spark, purpose, key] = output_dir, rows
        return rows


def materialize_lookup(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a lookup table with :func:`keep` and broadcast it if it fits."""
    observation = Observation()
    materialized_df = keep(rows.observe(observation, expr(_BYTES)), purpose)
    return broadcast_within_limit(materialized_df, observation.get["bytes"])


def prepare_hash_join_lookup(lookup_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Prepare a materialized lookup with a unique ``key`` for a hash join, sorting neither side.

    Each task holds at most about ``TASK_BYTES`` of the lookup. It is broadcast if it fits that
    limit, and otherwise repartitioned by ``key`` for a shuffle hash join.
    """
    num_partitions = math.ceil(lookup_df.selectExpr(_BYTES).first().bytes / TASK_BYTES)
    return (
        broadcast(lookup_df)
        if num_partitions <= 1
        else lookup_df.repartition(num_partitions, *key).hint("shuffle_hash")
    )


@cache
def _create_local_root() -> str:
    return Path(tempfile.mkdtemp(prefix="fixlake-")).as_uri()


def _write_and_read_back(
    rows: DataFrame, path: str, *partition_columns: str
) -> DataFrame:
    rows.write.options(**PARQUET_OPTIONS).partitionBy(*partition_columns).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
