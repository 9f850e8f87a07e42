"""Tests for shared scratch space, size limits and session configuration."""

import shutil
import time
from pathlib import Path
from urllib.parse import urlparse

import pytest

from fixlake.runtime.bounds import LimitExceededError, collect_at_most
from fixlake.runtime.parallel import run_concurrently
from fixlake.runtime.scratch import (
    CHECKPOINT_SETTING,
    Scratch,
    keep,
    materialize_once,
    shared_root,
)
from fixlake.runtime.session import adjusted
from fixlake.sources.lake import Lake


def get_input_files(df):
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_scratch_uses_shared_directory_and_deletes_only_its_own_files(spark):
    retained_files = get_input_files(keep(spark.range(3), "test"))
    with Scratch(spark) as scratch:
        staged = scratch.stage(spark.range(5), "max(id) AS last")
        assert staged.facts == {"size": 5, "last": 4}
        staged_files = get_input_files(staged.rows)
    assert all(
        file.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
        for file in retained_files + staged_files
    )
    assert all(file.exists() for file in retained_files) and not any(
        file.exists() for file in staged_files
    )


def test_reloading_same_dictionaries_reuses_materialized_data(
    spark, odd_dir, exchanges
):
    exchanges.protocols.rules()
    dirs_before = set(Path(shared_root(spark)).iterdir())
    assert Lake(spark, odd_dir).protocols.rules().count() > 0
    assert set(Path(shared_root(spark)).iterdir()) == dirs_before


def test_materialize_once_recomputes_expired_data(spark):
    def materialize():
        return materialize_once(spark, "key", lambda: spark.range(3), "test")

    shutil.rmtree(get_input_files(materialize())[0].parent)
    assert materialize().count() == 3


def test_cluster_requires_configured_checkpoint_directory(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_root(spark)


def test_concurrent_overrides_restore_session_config(spark):
    conf_key = "spark.sql.shuffle.partitions"

    def read_overridden_conf(value):
        with adjusted(spark, {conf_key: value}):
            time.sleep(0.05)
            return spark.conf.get(conf_key)

    original_value = spark.conf.get(conf_key)
    assert run_concurrently(spark, read_overridden_conf, ["11", "12", "13"]) == [
        "11",
        "12",
        "13",
    ]
    assert spark.conf.get(conf_key) == original_value


def test_collect_raises_when_row_limit_is_exceeded(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(LimitExceededError):
        collect_at_most(spark.range(4), 3, "rows")
