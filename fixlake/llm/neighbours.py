"""Approximate nearest neighbour search by inner product, using a sharded LSH forest.

The index is the LSH forest of Bawa, Condie and Ganesan (2005), with each tree stored as a sorted
array of hash codes. The bottom-up search uses the stopping rule of Aumüller et al. (2019), which
guarantees recall on any data and does less work when neighbours are well separated from the rest.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_size, col, count, desc, lit, row_number

from fixlake.llm import arrays
from fixlake.llm.tiles import Side, Tile, map_tiles
from fixlake.llm.vectors import as_matrix, normalize_rows, select_valid_vectors
from fixlake.runtime.scratch import materialize_lookup

HASH_BITS = 48

_ROW_BATCH_SIZE = 512


def find_nearest_neighbours(
    queries: DataFrame,
    embeddings: DataFrame,
    k: int,
    recall: float = 0.95,
    trees: int = 128,
    shard_rows: int = 32_768,
    block_rows: int = 2_048,
    seed: int = 0,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    The score is the inner product in double precision; ties go to the smaller id. Each true
    neighbour is found with a probability of at least ``recall``. Self-matches are excluded, and
    all candidates are returned if there are fewer than ``k``.

    Every row is indexed, in shards of about ``shard_rows``, and queries run against each shard in
    blocks of about ``block_rows``. Only vectors of the same dimension are compared. On both sides,
    :func:`~fixlake.llm.vectors.select_valid_vectors` filters null, malformed and duplicate rows.
    """

    def count_by_dimension(vectors: DataFrame, count_column: str) -> DataFrame:
        by_dimension = vectors.groupBy(array_size("embedding").alias("dimension"))
        return by_dimension.agg(count("*").alias(count_column))

    counts = count_by_dimension(queries, "n_queries").join(
        count_by_dimension(embeddings, "n_indexed"), "dimension"
    )
    query_vectors = select_valid_vectors(queries).withColumn("asks", lit(True))
    indexed_vectors = select_valid_vectors(embeddings).withColumn("asks", lit(False))
    candidates = map_tiles(
        query_vectors.union(indexed_vectors).join(
            materialize_lookup(counts, "vector-counts"), "dimension"
        ),
        ["dimension"],
        (
            Side(col("asks"), col("n_queries") / block_rows),
            Side(~col("asks"), col("n_indexed") / shard_rows),
        ),
        ["vec_id", "embedding"],
        partial(_search_shard, k, recall, trees, seed),
        "query_id bigint, vec_id bigint, score double",
    )
    nearest_first = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", row_number().over(nearest_first))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


class PrefixForest:
    """An LSH forest of random hyperplane hashes, with all trees concatenated in one sorted array.

    A hash code is the tree index followed by the hash bits, so each subtree is a contiguous range
    of the array. An extra dimension gives all vectors the same norm, which reduces maximum inner
    product search to finding the smallest angle (Neyshabur and Srebro, 2015).
    """

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        rng = np.random.default_rng(seed)
        self._planes = rng.standard_normal(
            (vectors.shape[1] + 1, trees * HASH_BITS), np.float32
        )
        self._vectors, self._trees = vectors, trees
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        self._longest = norms.max()
        extra_component = np.sqrt(1 - (norms / self._longest) ** 2)
        codes = self._hash(np.column_stack([vectors / self._longest, extra_component]))
        self._rows = np.concatenate(
            [tree_codes.argsort().astype(np.int32) for tree_codes in codes]
        )
        codes.sort(axis=1)
        # Append a sentinel code that belongs to no tree, to bound the search at both ends of the array.
        self._strings = np.append(codes, trees << HASH_BITS)

    def strings_of(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's hash code in every tree."""
        return self._hash(np.pad(normalize_rows(queries), [(0, 0), (0, 1)])).T

    def search(
        self,
        query: np.ndarray,
        query_codes: np.ndarray,
        exclude_mask: np.ndarray,
        k: int,
        recall: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` rows found, skipping those in ``exclude_mask``.

        A binary search finds the query's insertion point in each tree, which is adjacent to its
        longest prefix match. All trees are then traversed bottom-up in lockstep. Each step moves
        to a depth at which enough trees yield another row, and at least halfway to the depth at
        which the current results would satisfy the stopping rule.
        """
        seen = exclude_mask.copy()
        top_rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        low = high = self._strings.searchsorted(query_codes)
        depth = HASH_BITS
        while True:
            depth = min(
                depth, self._next_match(query_codes, low, high, k - len(top_rows))
            )
            width = 1 << HASH_BITS - depth
            prefixes = query_codes & -width
            start, end = self._strings.searchsorted(
                np.column_stack([prefixes, prefixes + width])
            ).T
            new_positions = arrays.ranges(
                np.append(start, high), np.append(low - start, end - high)
            )
            low = start
            high = end
            candidate_rows = self._rows[new_positions]

            new_rows = np.sort(candidate_rows[~seen[candidate_rows]])
            new_rows = new_rows[arrays.runs(new_rows)[0]]
            seen[new_rows] = True
            new_scores = self._products(query, new_rows)
            qualifies = new_scores >= (scores[-1] if len(top_rows) == k else -np.inf)
            top_rows = np.append(top_rows, new_rows[qualifies])
            scores = np.append(scores, new_scores[qualifies])
            order = np.lexsort((top_rows, -scores))[:k]
            top_rows, scores = top_rows[order], scores[order]

            stop_depth = (
                self._safe_depth(query, scores[-1], recall)
                if len(top_rows) == k
                else None
            )
            if depth <= (stop_depth or 0):
                return top_rows, scores
            depth = depth - 1 if stop_depth is None else (depth + stop_depth) // 2

    def _next_match(
        self, query_codes: np.ndarray, low: np.ndarray, high: np.ndarray, n: int
    ) -> int:
        """Return the longest prefix length at which more than ``n`` trees match an additional row."""
        xor_distances = np.minimum(
            self._strings[low - 1] ^ query_codes, self._strings[high] ^ query_codes
        )
        return max(HASH_BITS - int(np.sort(xor_distances)[: n + 1][-1]).bit_length(), 0)

    def _products(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute inner products so that equal vectors score equally, which matmul does not guarantee."""
        batches = (
            rows[start : start + _ROW_BATCH_SIZE]
            for start in range(0, len(rows) + 1, _ROW_BATCH_SIZE)
        )
        return np.concatenate(
            [
                np.einsum("ij,j", self._vectors.take(batch, 0), query)
                for batch in batches
            ]
        )

    def _safe_depth(self, query: np.ndarray, score: float, recall: float) -> int:
        """Return the longest prefix length that meets the ``recall`` target for a vector with this score."""
        cosine = score / self._longest / math.hypot(*query)
        bit_collision_prob = 1 - math.acos(min(max(cosine, -1), 1)) / math.pi
        miss_probs = (
            1 - bit_collision_prob ** np.arange(1, HASH_BITS + 1)
        ) ** self._trees
        return int((miss_probs <= 1 - recall).sum())

    def _hash(self, points: np.ndarray) -> np.ndarray:
        codes = np.zeros((self._trees, len(points), 8), np.uint8)
        for start in range(0, len(points), _ROW_BATCH_SIZE):
            batch = slice(start, start + _ROW_BATCH_SIZE)
            bits = np.packbits(
                points[batch].astype(np.float32) @ self._planes > 0, axis=1
            )
            by_tree = bits.reshape(-1, self._trees, HASH_BITS // 8).swapaxes(0, 1)
            codes[:, batch, : HASH_BITS // 8] = by_tree
        codes = codes.view("<i8")[:, :, 0]
        codes |= np.arange(self._trees)[:, None] << HASH_BITS
        return codes


def _search_shard(
    k: int, recall: float, trees: int, seed: int, tile: Tile
) -> Iterator[tuple]:
    ids = np.asarray(tile.rows["vec_id"])
    vectors = as_matrix(tile.rows["embedding"])
    forest = PrefixForest(vectors[tile.right], trees, seed)
    indexed_ids = ids[tile.right]
    queries = vectors[tile.left]
    for query_id, query, query_codes in zip(
        ids[tile.left], queries, forest.strings_of(queries)
    ):
        rows, scores = forest.search(
            query, query_codes, indexed_ids == query_id, k, recall
        )
        yield np.full(len(rows), query_id), indexed_ids[rows], scores
