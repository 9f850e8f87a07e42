"""Assertions that compare a DataFrame with expected rows, ignoring row order."""

import json
from collections import Counter

import duckdb

from fixlake.sources.lake import SCHEMAS


def assert_same_rows(actual, expected, json_columns=()):
    """Assert that rows match in any order, ignoring key order and spacing in ``json_columns``."""
    rows = [
        [
            json.loads(v) if name in json_columns and v else v
            for name, v in zip(actual.columns, row)
        ]
        for row in actual.collect()
    ]
    actual_counts = Counter(map(_normalize_value, rows))
    expected_counts = Counter(map(_normalize_value, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=repr)[:3]}; "
        f"{len(missing)} of {len(expected_counts)} rows lacking, such as {sorted(missing, key=repr)[:3]}"
    )


def assert_matches_sql(actual, sql, data_dir):
    """Run ``sql`` in DuckDB over the lake's tables and compare column names and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = conn.sql(sql)
        assert actual.columns == result.columns
        assert_same_rows(actual, result.fetchall())


def _normalize_value(value):
    if isinstance(value, dict):
        return json.dumps(value, sort_keys=True)
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value
