"""Tests comparing each deterministic query with its reference implementation or DuckDB SQL."""

import re
from functools import cache
from pathlib import Path

import pytest

from fixlake.plans import (
    audits_sql,
    documents_sql,
    find_queries,
    landing_sql,
    loads_sql,
    messages_sql,
    onboarding_sql,
    trading_sql,
)
from fixlake.sources.configs import collect_configs
from fixlake.sources.lake import Lake
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.plain import loads, reports, wire
from tests.plain.lake import ReferenceLake

QUERIES = find_queries()
SQL_MODULES = [
    audits_sql,
    documents_sql,
    landing_sql,
    loads_sql,
    messages_sql,
    onboarding_sql,
    trading_sql,
]
SQL = {
    name: getattr(module, name.upper())
    for module in SQL_MODULES
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module", autouse=True)
def shared_lakes():
    """Cache one Lake per directory to avoid reloading its dictionaries for every query."""
    get_cached_lake = cache(Lake)
    with pytest.MonkeyPatch.context() as patch:
        for query in QUERIES.values():
            patch.setattr(f"{query.__module__}.Lake", get_cached_lake)
        yield


@pytest.mark.parametrize("name", [name for name in QUERIES if hasattr(reports, name)])
def test_report_matches_reference(spark, data_dir, name):
    expected = getattr(reports, name)(ReferenceLake(data_dir))
    assert_same_rows(
        QUERIES[name](spark, data_dir).drop("detail"), expected, ["json_data"]
    )


@pytest.mark.parametrize("name", SQL)
def test_report_matches_duckdb_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL[name], data_dir)


@pytest.mark.parametrize("name", [name for name in QUERIES if hasattr(loads, name)])
def test_load_dry_run_matches_reference(spark, odd_dir, name):
    expected = getattr(loads, name)(ReferenceLake(odd_dir))
    assert_same_rows(QUERIES[name](spark, odd_dir), expected, ["json_data"])


def test_every_query_has_a_reference_or_dedicated_test():
    test_source = "".join(
        file.read_text() for file in Path(__file__).parent.glob("test_*.py")
    )
    for name, query in QUERIES.items():
        module = query.__module__.rpartition(".")[2]
        usage_match = re.search(
            rf'\b{module}\.{name}\b|QUERIES\["{name}"\]', test_source
        )
        assert usage_match or hasattr(reports, name) or hasattr(loads, name), name


def test_summary_of_an_empty_lake_is_one_row_of_zeros(spark, empty_dir):
    summary_df = QUERIES["parse_summary_rollup"](spark, empty_dir)
    assert_same_rows(summary_df, [("all", None, None, 0, 0, 0, None)])


def test_file_profile_is_sorted(spark, odd_dir):
    keys = [row[:2] for row in QUERIES["file_profile"](spark, odd_dir).collect()]
    assert keys == sorted(keys)


def test_generated_configs_match_latest_accepted_requests(spark, data_dir):
    accepted_df = QUERIES["run_request_validation"](spark, data_dir).filter("accepted")
    exchange_names = dict(accepted_df.select("request_id", "exchange_name").collect())
    requests = ReferenceLake(data_dir).rows("run_requests")
    sorted_requests = sorted(
        requests, key=lambda request: (request.requested_at, request.request_id)
    )
    latest_requests = {
        exchange_names[r.request_id]: r
        for r in sorted_requests
        if r.request_id in exchange_names
    }
    configs = collect_configs(QUERIES["config_generation"](spark, data_dir))
    assert latest_requests and [config.exchange_name for config in configs] == sorted(
        latest_requests
    )
    for config in configs:
        request = latest_requests[config.exchange_name]
        assert config.complete and config.dual == (request.dictionary_mode == "dual")
        for field in (
            "transport_dict_path",
            "source_path",
            "target_table",
            "quarantine_table",
        ):
            assert getattr(config, field) == wire.trimmed(getattr(request, field))
