"""Tests comparing the generic operators with brute-force implementations on skewed keys."""

import gzip
from random import Random

import pytest

from fixlake.functions.text import name_matches
from fixlake.operators.asof import asof_join
from fixlake.operators.chains import trace_roots
from fixlake.operators.gaps import find_gaps
from fixlake.operators.numbering import number_by_line_id, number_by_split
from fixlake.operators.patterns import join_patterns
from fixlake.operators.sampling import sample_per_exchange
from fixlake.runtime.bounds import create_local_df
from fixlake.runtime.scratch import Scratch
from fixlake.runtime.session import adjusted
from fixlake.sources.configs import Mirror
from fixlake.sources.files import read_log_tree
from fixlake.sources.lake import Lake
from tests.comparing import assert_same_rows
from tests.plain import wire
from tests.plain.lake import ReferenceLake, group_by


def generate_skewed_keys(rng, size):
    return rng.choices(["hot", "warm", "cold"], [30, 5, 1], k=size)


@pytest.mark.parametrize("sizes", [(0, 10), (9, 2), (40, 0)])
def test_row_numbers_are_independent_of_bucket_sizes(spark, odd_dir, sizes):
    numbered_df = number_by_line_id(Lake(spark, odd_dir).table("log_lines"), *sizes)
    expected = [
        (record.line_id, record.row_num) for record in ReferenceLake(odd_dir).logs
    ]
    assert_same_rows(numbered_df.select("line_id", "row_num"), expected)


@pytest.mark.parametrize("split_bytes", ["1500", "128m"])
def test_row_numbers_are_independent_of_file_splits(spark, tmp_path, split_bytes):
    lines = [f"é{n}" * (n % 7) for n in range(1500)] + ["x" * 9000, "last"]
    (tmp_path / "a b+%41.log").write_text("\r\n".join(lines), newline="")
    (tmp_path / "packed.log.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    split_conf = {"spark.sql.files.maxPartitionBytes": split_bytes}
    with adjusted(spark, split_conf), Scratch(spark) as scratch:
        numbered = number_by_split(read_log_tree(spark, Mirror(str(tmp_path))), scratch)
        expected = [
            (path.name, *row)
            for path in tmp_path.iterdir()
            for row in enumerate(lines, 1)
        ]
        assert numbered.facts["files"] == 2
        assert_same_rows(
            numbered.rows.select("file_name", "row_num", "fix_message"), expected
        )


def test_asof_join_returns_latest_match_within_tolerance(spark):
    rng, tolerance = Random(1), 7
    rows = [
        (
            key,
            rng.randrange(-300, 300),
            rng.choice([None, None, None, rng.randrange(9)]),
        )
        for key in generate_skewed_keys(rng, 900)
    ]

    def find_latest_match(key, at):
        candidates = [
            (t, m)
            for k, t, m in rows
            if k == key and m is not None and 0 <= at - t <= tolerance
        ]
        return max(candidates)[1] if candidates else None

    events_df = create_local_df(spark, rows, "key string, at bigint, match int")
    expected = {
        (key, at, find_latest_match(key, at))
        for key, at, event in rows
        if event is None
    }
    assert_same_rows(asof_join(events_df, ["key"], tolerance), expected)


@pytest.mark.parametrize("range_bits", [(), (2, 5), (16, 40)])
def test_find_gaps(spark, range_bits):
    rng = Random(2)
    numbers = {
        (key, rng.randrange(-200, 200)) for key in generate_skewed_keys(rng, 700)
    }
    numbers |= {("cold", -(10**18) + 1), ("cold", 10**18 - 1), ("alone", 5)}
    expected = [
        (key, previous + 1, current - 1, previous)
        for key, rows in group_by(sorted(numbers), lambda row: row[0])
        for (_, previous), (_, current) in zip(rows, rows[1:])
        if current > previous + 1
    ]
    df = create_local_df(spark, [*numbers], "key string, number bigint")
    assert_same_rows(
        find_gaps(df.selectExpr("*", "number note"), ["key"], range_bits), expected
    )


def test_trace_roots_follows_long_chains_and_detects_cycles(spark):
    rng = Random(3)
    parents = {n: rng.choice([None, -1, 0, 0] * 50 + [*range(300)]) for n in range(300)}
    parents |= {n: n - 1 for n in range(301, 900)} | {
        900: 901,
        901: 902,
        902: 900,
        903: 900,
    }

    def find_root(node):
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return node, depth, "COMPLETE" if parents[node] is None else "BROKEN"
            node = parents[node]
        return None, None, "LOOP"

    edges_df = create_local_df(spark, [*parents.items()], "node int, parent int")
    assert_same_rows(
        trace_roots(edges_df, []), [(node, *find_root(node)) for node in parents]
    )


def test_join_patterns(spark):
    rng = Random(4)

    def generate_strings(alphabet):
        return {"".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(300)}

    paths = generate_strings("ab/.[é\\")
    patterns = generate_strings("ab/.[é\\***??")
    joined_df = join_patterns(
        create_local_df(spark, [(path,) for path in paths], "file_path string"),
        create_local_df(
            spark, [(pattern,) for pattern in [None, *patterns]], "pattern string"
        ),
    )
    expected = [
        (glob, path) for glob in patterns for path in paths if wire.matches(glob, path)
    ]
    assert_same_rows(joined_df, expected)


def test_name_patterns_support_only_star_and_question_mark_wildcards(spark):
    names = ["a.log", "a_log", "5%.log", "é.log", "a\\b", ""]
    patterns = ["*", "*.log", "a_log", "?.l*", "*%*", "%", "a\\?"]
    predicates = [name_matches("name", pattern) for pattern in patterns]
    actual_df = create_local_df(
        spark, [(name,) for name in names], "name string"
    ).selectExpr(*predicates)
    assert_same_rows(
        actual_df, [[wire.matches(glob, name) for glob in patterns] for name in names]
    )


def test_samples_are_exact_size_uniform_and_independent_of_partitioning(spark):
    def draw_sample(num_partitions):
        records_df = spark.range(0, 50_000, 1, num_partitions).selectExpr(
            "id AS line_id", "IF(id < 30, 'small', 'large') AS exchange_name"
        )
        return sorted(sample_per_exchange(records_df, 500).collect())

    sample = draw_sample(1)
    large_stratum_ids = [row.line_id for row in sample if row.population == 49_970]
    assert (
        sample == draw_sample(7)
        and len(sample) == 530
        and len(large_stratum_ids) == 500
    )
    assert 200 < sum(line_id < 25_000 for line_id in large_stratum_ids) < 300
