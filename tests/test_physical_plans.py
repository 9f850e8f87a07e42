"""Tests for the physical plan properties that the library relies on to scale."""

import pytest

from fixlake.operators.decode import decode_to_json, decode_valid_records
from fixlake.operators.numbering import number_by_line_id, number_by_split
from fixlake.plans import audits, landing
from fixlake.runtime import bounds
from fixlake.runtime.scratch import Scratch
from fixlake.sources.configs import TEXT, ExchangeConfig
from fixlake.sources.files import read_files
from fixlake.sources.lake import Lake


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_decode_avoids_shuffle_and_runs_once_when_filtered(
    spark, odd_dir, exchanges, plan_of
):
    records_df = Lake(spark, odd_dir).records(TEXT)
    plan = plan_of(
        decode_to_json(records_df, exchanges.protocols).filter("json_data IS NOT NULL")
    )
    assert "hashpartitioning" not in plan and plan.count("BroadcastHashJoin") == 1
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan
    assert plan.count("find_in_set") == 1


def test_oversized_dictionaries_are_not_broadcast(
    spark, odd_dir, exchanges, plan_of, monkeypatch
):
    monkeypatch.setattr(bounds, "MAX_BROADCAST_BYTES", exchanges.protocols.size - 1)
    plan = plan_of(
        decode_valid_records(Lake(spark, odd_dir).records(TEXT), exchanges.protocols)
    )
    assert "Broadcast" not in plan and "SortMergeJoin" in plan


def test_numbering_by_split_avoids_shuffle_and_skips_unmatched_files(
    spark, tmp_path, plan_of
):
    (tmp_path / "a.log").write_text("one\ntwo\n")
    (tmp_path / "b.gz").write_text(
        "made up, and an error to any reader of compressed files"
    )
    records_df = read_files(
        spark, [ExchangeConfig("A", source_path=f"{tmp_path}/*.log")]
    )
    with Scratch(spark) as scratch:
        numbered_df = number_by_split(records_df, scratch).rows
        assert (
            "hashpartitioning" not in plan_of(numbered_df) and numbered_df.count() == 2
        )


def test_numbering_by_line_id_scans_and_shuffles_the_text_once(spark, odd_dir, plan_of):
    plan = plan_of(number_by_line_id(Lake(spark, odd_dir).table("log_lines")))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert ["line_text" in scan for scan in scans] == [True, False]
    assert plan.split("FileScan")[0].count("Exchange") == 1


def test_sample_limit_is_applied_before_shuffle(spark, odd_dir, plan_of):
    before_shuffle = plan_of(audits.newest_parsed_sample(spark, odd_dir)).split(
        "Exchange"
    )[-1]
    assert "WindowGroupLimit" in before_shuffle


@pytest.mark.parametrize(
    "query",
    [
        audits.load_reconciliation,
        audits.post_write_validation,
        landing.source_file_selection,
    ],
)
def test_count_queries_prune_message_text_columns(spark, odd_dir, plan_of, query):
    plan = plan_of(query(spark, odd_dir))
    assert not any(
        column in plan for column in ("json_data", "fix_message", "line_text")
    )
