"""Tests for source mixing against an iterative reference budget allocation."""

from collections import Counter
from random import Random

import pytest

from fixlake.llm.mixing import cyclic_weights, mix_sources, plan_mix
from fixlake.runtime.bounds import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.made_up import documents, make_edge_case_rows


def make_skewed_rows():
    rng = Random(1)
    sources = rng.choices(
        ["hot", "a", "B", "é", None, "z"], [60, 1, 20, 3, 10, 6], k=6000
    )
    rows = [
        (n, "w " * rng.randrange(30), None, source)
        for n, source in enumerate(sources, 100)
    ]
    return [
        *rows,
        *make_edge_case_rows(),
        (98, "w\n" * 30_000, None, "long"),
        (99, None, None, "wordless"),
    ]


def reference_budget_allocation(sizes, weights, budget, max_repeats):
    capped = set()
    while True:
        remaining_budget = budget * sum(sizes.values()) - max_repeats * sum(
            sizes[source] for source in capped
        )
        remaining_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            source: remaining_budget * weights[source] / remaining_weight
            for source in sizes.keys() - capped
        }
        targets |= {source: max_repeats * sizes[source] for source in capped}
        if not (
            over_cap := {
                source
                for source in sizes
                if targets[source] > max_repeats * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


@pytest.mark.parametrize("budget", [0.3, 1.5, 2.5])
def test_sampled_sizes_match_targets_within_half_a_document(spark, budget):
    rows = make_skewed_rows()
    docs_df = documents(spark, rows)
    sizes = Counter()
    sampled_sizes = Counter()
    plan = plan_mix(docs_df, cyclic_weights(docs_df, (3, 1, 2)), budget, 2).collect()
    for row in plan:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    sorted_sources = ["B", "a", "hot", "long", "wordless", "z", "é", None]
    targets = reference_budget_allocation(
        sizes, dict(zip(sorted_sources, [3, 1, 2] * 3)), budget, 2
    )
    expected_doc_sizes = Counter(
        (row[0], len((row[1] or "").encode().split())) for row in rows
    )
    assert Counter((row.doc_id, row.size) for row in plan) == expected_doc_sizes
    assert all(
        0 <= row.copies <= 2 and row.source_size == sizes[row.source] for row in plan
    )
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    for source, target in targets.items():
        max_doc_size = max(row.size for row in plan if row.source == source)
        assert abs(sampled_sizes[source] - target) <= max_doc_size / 2 + 1e-6


def test_mixes_are_nested_and_independent_of_partitioning(spark):
    docs_df = documents(spark, make_skewed_rows()).filter("doc_id >= 100")
    weight_rows = [("hot", 1.0), ("B", 1.0), ("z", 0.0)]
    weights_df = create_local_df(spark, weight_rows, "source string, weight double")
    plan = plan_mix(docs_df, weights_df, 0.5, 3).collect()
    mixed_df = mix_sources(docs_df.repartition(7), weights_df, 0.5, 3)
    smaller_mix_df = mix_sources(docs_df, weights_df, 0.2, 3).select("doc_id")
    assert mixed_df.columns == docs_df.columns
    assert {row.source for row in plan if row.copies} == {"hot", "B"}
    assert_same_rows(
        mixed_df.select("doc_id"), [row[:1] for row in plan for _ in range(row.copies)]
    )
    assert (
        smaller_mix_df.count() > 1000
        and smaller_mix_df.exceptAll(mixed_df.select("doc_id")).isEmpty()
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_samples_nothing_from_corpus_without_words(spark, rows):
    docs_df = documents(spark, rows)
    plan_df = plan_mix(docs_df, cyclic_weights(docs_df, (1,)), 1.5, 2)
    assert_same_rows(plan_df, [(doc_id, None, 0, 0, 0.0, 0) for doc_id, _ in rows])
