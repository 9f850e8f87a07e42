"""Test embedding search and deduplication against brute-force pairwise comparison."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from fixlake.llm.cap_filters import CapFilters, CodeConfig
from fixlake.llm.components import connected_components
from fixlake.llm.embedding_dedup import find_near_duplicate_vectors
from fixlake.llm.neighbours import PrefixForest, find_nearest_neighbours
from fixlake.llm.vectors import normalize_rows
from fixlake.runtime.bounds import create_local_df
from fixlake.runtime.scratch import Scratch
from fixlake.runtime.session import adjusted
from tests.comparing import assert_same_rows
from tests.llm.made_up import embeddings, find_connected_components

BROKEN = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, np.nan],
    [np.inf, 1.0],
    [1.0, -np.inf],
]


def make_vectors_at_cosine(rng, unit_vectors, cosine):
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (unit_vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def round_to_float32(matrix):
    return matrix.astype(np.float32).astype(float)


def test_recall_with_varying_norms_across_shards(spark):
    rng = np.random.default_rng(1)
    vectors = round_to_float32(
        rng.normal(size=(4000, 32)) * rng.uniform(0.5, 2, (4000, 1))
    )
    df = embeddings(spark, enumerate(vectors.tolist()))
    queries_df = df.filter("vec_id % 20 = 0")
    neighbours = find_nearest_neighbours(
        queries_df, df, 20, shard_rows=1500, block_rows=80
    ).collect()
    scores = vectors[::20] @ vectors.T
    scores[range(200), range(0, 4000, 20)] = -np.inf
    exact_scores = [scores[row.query_id // 20, row.vec_id] for row in neighbours]
    top_k_cutoffs = np.sort(scores)[[row.query_id // 20 for row in neighbours], -20]
    assert Counter(row.rank for row in neighbours) == dict.fromkeys(range(1, 21), 200)
    assert [row.score for row in neighbours] == pytest.approx(exact_scores, rel=1e-12)
    assert sorted(neighbours) == sorted(
        neighbours, key=lambda row: (row.query_id, -row.score)
    )
    assert np.mean(exact_scores >= top_k_cutoffs) >= 0.95


def test_search_breaks_ties_by_smallest_id_and_ignores_invalid_rows(spark):
    rows = [(n, [1.0, 0.0]) for n in range(50, 0, -1)] + [
        (60, [2.0, 1.0]),
        (60, [2.0, 1.0]),
    ]
    rows += [
        *enumerate(BROKEN, 70),
        (None, [9.0, 9.0]),
        (80, [1.0]),
        (81, [-3.0]),
        (90, [1.0] * 3),
    ]
    df = embeddings(spark, rows)
    neighbours_df = find_nearest_neighbours(
        df.filter("vec_id = 2 OR vec_id >= 70"), df, 3, shard_rows=20
    )
    tied = [(2, 1, 60, 2.0), (2, 2, 1, 1.0), (2, 3, 3, 1.0)]
    assert_same_rows(neighbours_df, [*tied, (80, 1, 81, -3.0), (81, 1, 80, -3.0)])


def test_search_on_clustered_data_scores_few_candidates(monkeypatch):
    rng = np.random.default_rng(2)
    scored_counts = []
    einsum = np.einsum
    vectors = make_vectors_at_cosine(
        rng, normalize_rows(rng.normal(size=(100, 48))).repeat(30, axis=0), 0.95
    )
    forest = PrefixForest(vectors, trees=32, seed=0)
    monkeypatch.setattr(
        np, "einsum", lambda *args: scored_counts.append(len(args[1])) or einsum(*args)
    )
    (query_hashes,) = forest.strings_of(vectors[:1])
    rows, _ = forest.search(vectors[0], query_hashes, np.arange(3000) == 0, 10, 0.95)
    assert (
        len(rows) == 10 and set(rows) < set(range(1, 30)) and sum(scored_counts) < 100
    )


@pytest.mark.parametrize("blocks", [2, 3])
def test_list_decoding_finds_exactly_the_filters_that_a_vector_passes(blocks):
    filters = CapFilters(
        CodeConfig(codes=1, blocks=blocks, words=12, filters_passed=5), 20
    )
    unit_vectors = normalize_rows(np.random.default_rng(3).normal(size=(300, 20)))
    word_indices = np.ndindex((12,) * blocks)
    directions = np.array(
        [filters.words[0, range(blocks), :, index].ravel() for index in word_indices]
    )
    expected = np.argwhere(
        unit_vectors @ filters.rotations[0] @ directions.T >= filters.height
    )
    assert sorted(zip(*filters.passed_by(unit_vectors))) == [*map(tuple, expected)]
    assert 3.5 < len(expected) / 300 < 6.5


@pytest.mark.parametrize("dimension", [5, 64, 129])
def test_pairs_at_the_threshold_share_a_filter(dimension):
    rng = np.random.default_rng(4)
    filters = CapFilters(CodeConfig(), dimension)
    vectors = normalize_rows(rng.normal(size=(500, dimension)))
    left, right = (
        set(zip(*filters.passed_by(m)))
        for m in (vectors, make_vectors_at_cosine(rng, vectors, 0.93))
    )
    assert len({row for row, _ in left & right}) >= 0.985 * 500


@pytest.mark.parametrize("tile_rows", [1024, 30])
def test_near_duplicate_counts_and_groups_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(5)
    bases = normalize_rows(rng.normal(size=(100, 64)))
    chain = [bases[:1]]
    for _ in range(25):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.955))
    tight_cluster, loose_cluster = (
        make_vectors_at_cosine(rng, bases[[1] * 70], cosine) for cosine in (0.99, 0.98)
    )
    nearby_cluster = make_vectors_at_cosine(
        rng, make_vectors_at_cosine(rng, bases[1:2], 0.96)[[0] * 50], 0.999
    )
    clusters = np.vstack(
        [tight_cluster, tight_cluster[:5], loose_cluster, nearby_cluster]
    )
    parts = [
        bases,
        make_vectors_at_cosine(rng, bases, 0.92),
        bases[:30],
        3 * bases[:9],
        clusters,
        *chain,
    ]
    vectors = round_to_float32(rng.permutation(np.vstack(parts)))
    labels = rng.choice([0, 1], len(vectors), p=[0.9, 0.1])
    unit_vectors = normalize_rows(vectors)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    root_by_node = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    df = embeddings(spark, zip(root_by_node, vectors.tolist(), labels.tolist()))
    expected = [
        (n, adjacency[n].sum() - 1, root, n == root) for n, root in root_by_node.items()
    ]
    with adjusted(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert_same_rows(find_near_duplicate_vectors(df, tile_rows=tile_rows), expected)


def test_invalid_or_incompatible_rows_have_no_near_duplicates(spark):
    isolated = [*enumerate(BROKEN * 2), (20, [1.0, 1.0], None), (21, [1.0, 1.0], None)]
    isolated += [(None, [1.0, 1.0]), (22, [1.0, 1.0, 0.0]), (23, [1.0, 1.0], 7)]
    duplicates = [
        (31, [1.0, 1.0]),
        (31, [1.0, 1.0]),
        (30, [3e38, 2.9e38]),
        (32, [1e-40, 1e-40]),
    ]
    expected = [(n, 0, n, True) for n, *_ in isolated] + [
        (n, 2, 30, n == 30) for n, _ in duplicates
    ]
    assert_same_rows(
        find_near_duplicate_vectors(embeddings(spark, [*isolated, *duplicates])),
        expected,
    )


def test_empty_input_has_no_neighbours_or_groups(spark):
    empty_df = embeddings(spark, [])
    assert not find_nearest_neighbours(empty_df, empty_df, 5).collect()
    assert not find_near_duplicate_vectors(empty_df).collect()


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(6)
    path = rng.sample(range(-200, 200), 400)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(300, 700)), (5000, 5000)]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    root_by_node = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with Scratch(spark) as scratch:
        components_df = connected_components(
            create_local_df(spark, edges, "a long, b long"), scratch
        )
        assert_same_rows(
            components_df, [(n, root) for n, root in root_by_node.items() if n != root]
        )
