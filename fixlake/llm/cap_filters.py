"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

Each filter is a direction. A unit vector passes it if their inner product exceeds the cap height.
A code's directions are all concatenations of one short codeword per block of a rotated space. There
are millions of filters, but the few a vector passes can be list-decoded from its per-block scores.
"""

from dataclasses import dataclass

import numpy as np

from fixlake.llm import arrays

_MIN_DIMENSION = 64
_ROW_BATCH_SIZE = 256


@dataclass(frozen=True)
class CodeConfig:
    """Number and size of the product codes, and the expected filters passed per vector and code.

    With the defaults, two vectors with cosine similarity 0.93 share a filter over 99% of the time.
    Increase ``codes`` for lower similarities, and ``words`` or ``blocks`` for smaller buckets.
    """

    codes: int = 24
    blocks: int = 2
    words: int = 1024
    filters_passed: float = 1.5
    seed: int = 0


class CapFilters:
    """Spherical-cap filters built from a :class:`CodeConfig` for vectors of a fixed dimension."""

    def __init__(self, codes: CodeConfig, dimension: int):
        # Embed low-dimensional vectors in a larger space, where caps of this area are still wide.
        block_dim = -(-max(dimension, _MIN_DIMENSION) // codes.blocks)
        padded_dim = block_dim * codes.blocks
        rng = np.random.default_rng(codes.seed)
        self.rotations = [
            np.linalg.qr(rng.standard_normal((padded_dim, dimension), np.float32)).Q.T
            for _ in range(codes.codes)
        ]
        words = rng.standard_normal(
            (codes.codes, codes.blocks, block_dim, codes.words), np.float32
        )
        self.words = (
            words / np.linalg.norm(words, axis=2, keepdims=True) / codes.blocks**0.5
        )
        self.height = cap_height(
            codes.filters_passed / codes.words**codes.blocks, padded_dim
        )

    def passed_by(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter id of every filter match. The input must be non-empty."""
        matches = []
        for start in range(0, len(unit_vectors), _ROW_BATCH_SIZE):
            batch = unit_vectors[start : start + _ROW_BATCH_SIZE].astype(np.float32)
            for code in range(len(self.words)):
                rows, filters = self._list_decode(batch, code)
                matches.append((rows + start, filters))
        rows, filters = map(np.concatenate, zip(*matches))
        return rows, filters

    def _list_decode(
        self, unit_vectors: np.ndarray, code: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Enumerate codewords block by block, pruning prefixes that cannot reach the cap height."""
        n_blocks, block_dim, n_words = self.words[code].shape
        rotated = (unit_vectors @ self.rotations[code]).reshape(-1, n_blocks, block_dim)
        scores = rotated.swapaxes(0, 1) @ self.words[code]
        max_scores = scores.max(axis=2)
        margin = max_scores.sum(axis=0) - self.height
        rows = np.flatnonzero(margin >= 0)
        filters = np.full(len(rows), code)
        slack = margin[rows]
        for block in range(n_blocks):
            within_margin = scores[block] >= (max_scores[block] - margin)[:, None]
            row_idx, word_idx = np.divmod(np.flatnonzero(within_margin), n_words)
            costs = max_scores[block, row_idx] - scores[block, row_idx, word_idx]
            n_candidates = np.bincount(row_idx, minlength=len(unit_vectors))
            prefix_idx = arrays.owners(n_candidates[rows])
            candidate_idx = arrays.ranges(
                arrays.offsets(n_candidates)[rows], n_candidates[rows]
            )
            rows = rows[prefix_idx]
            slack = slack[prefix_idx] - costs[candidate_idx]
            filters = filters[prefix_idx] * n_words + word_idx[candidate_idx]
            rows = rows[slack >= 0]
            filters = filters[slack >= 0]
            slack = slack[slack >= 0]
        return rows, filters


def cap_height(fraction: float, dimension: int) -> float:
    """Return the inner product with a fixed direction that ``fraction`` of unit vectors exceed."""
    angles = np.linspace(0, np.pi, 20_001)
    areas = np.cumsum(np.sin(angles) ** (dimension - 2))
    return float(np.cos(np.interp(fraction, areas / areas[-1], angles)))
