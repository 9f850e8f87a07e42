"""Partition n-grams into shards and compute each shard's weights from its counts.

N-grams are stored as columns of word codes, last word first. They are partitioned by their
penultimate word, which co-locates them with their contexts and suffixes. When that word is *skewed*
(very frequent), the last word is added to the partition key to spread the n-grams across shards, so
only their context totals span shards.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd

from fixlake.llm import alphabet, arrays, kneser_ney

UNITS_PER_NAT = 1e6
START_CODE = 0

_AT_ONCE = 2**16

Columns = Sequence[np.ndarray]


@dataclass(frozen=True)
class ShardLayout:
    """Word encoding and partitioning scheme for an n-gram model.

    ``frequent`` holds the hash of the start token, followed by the hashes of frequent words. The
    first ``n_spread`` entries are treated as skewed.
    """

    order: int
    shards: int
    frequent: np.ndarray
    n_spread: int

    def codes(self, spellings: list[bytes]) -> np.ndarray:
        """Encode frequent words by rank, which compresses well, and others by 64-bit hash."""
        hashes = alphabet.hash_words(spellings)
        ranks = pd.Index(self.frequent).get_indexer(hashes)
        return np.where(ranks < 0, hashes, ranks)

    def spreads(self, codes: np.ndarray) -> np.ndarray:
        """Return a mask of the skewed words, whose continuations are spread across shards."""
        return (codes >= 0) & (codes < self.n_spread)

    def homes(self, words: Columns) -> np.ndarray:
        """Return each n-gram's shard. Unigrams are co-located with their continuations."""
        keys = words[0]
        if len(words) > 1:
            keys = np.where(
                self.spreads(words[1]), arrays.composite_key(words[:2]), words[1]
            )
        return (arrays.splitmix64(keys) >> 32) * self.shards >> 32

    def grams(self, codes: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
        """Return the n-gram ending at each word of the concatenated texts."""
        positions = arrays.ranges(0, lengths)
        return [
            np.where(positions < n, START_CODE, np.roll(codes, n))
            for n in range(self.order)
        ]


class Level:
    """A shard's n-grams of a single order (2 or higher), with their suffixes in ``endings``."""

    def __init__(self, words: Columns, counts: np.ndarray):
        self.order = len(words)
        self.words = words
        self.counts = counts
        self.endings, self.ending = distinct(words[:-1])

    def contexts(self) -> Iterator[tuple[slice, Columns, np.ndarray, np.ndarray]]:
        """Yield each block's slice, distinct contexts, context index per n-gram and context totals.

        The counts must be sorted by :func:`sort_for_storage` so that no context spans two blocks.
        """
        penultimate = self.words[1].astype(np.int32)
        starts = np.unique(np.searchsorted(penultimate, penultimate[::_AT_ONCE]))
        for block in (
            slice(*bounds) for bounds in pairwise([*starts, len(penultimate)])
        ):
            contexts, context_indices = distinct(
                [column[block] for column in self.words[1:]]
            )
            yield block, contexts, context_indices, kneser_ney.context_totals(
                context_indices, self.counts[block]
            )

    @classmethod
    def all_of(cls, ngram_counts: Columns) -> list["Level"]:
        """Build one level per order from the output of :func:`count`, lowest order first."""
        penultimate, last, *earlier, counts = ngram_counts
        levels = [cls([last, penultimate, *earlier], counts)]
        while levels[0].order > 2:
            levels.insert(0, cls(levels[0].endings, np.bincount(levels[0].ending)))
        return levels


@dataclass(frozen=True)
class Smoothing:
    """Per-order ``discounts``, plus the unigram ``total`` and backoff weight (``passed_down``)."""

    discounts: dict[int, np.ndarray]
    total: int
    passed_down: float

    def single_words(self, counts: np.ndarray, spelling_costs: np.ndarray) -> Columns:
        """Apply :func:`_interpolate` to unigrams, which back off to their spelling costs."""
        discounted_probs = kneser_ney.discounted_probabilities(
            counts, self.total, self.discounts[1]
        )
        return _interpolate(
            discounted_probs, to_fixed_point(-np.log(self.passed_down)) + spelling_costs
        )

    def back_offs(self, totals: np.ndarray, order: int) -> np.ndarray:
        """Return each context's cost of backing off from ``order``."""
        return to_fixed_point(
            -np.log(kneser_ney.passed_down(totals, self.discounts[order]))
        )


class ShardWeights:
    """Lookup tables that a shard uses to score n-grams.

    ``words`` and ``contexts`` hold the word and skewed-context totals stored on this shard, by key.
    The global totals needed for its own counts come from their owning shards, ordered to match
    this shard's levels.
    """

    def __init__(
        self,
        layout: ShardLayout,
        smoothing: Smoothing,
        ngram_counts: Columns,
        words: Columns,
        received_words: Columns,
        contexts: Columns,
        received_contexts: Columns,
    ):
        self._layout = layout
        self._smoothing = smoothing
        self._orders = {}
        self._words = _Lookup(words[0], smoothing.single_words(*words[1:])[1])
        surprisals, _ = smoothing.single_words(*received_words[1:])
        levels = Level.all_of(ngram_counts)
        while levels:
            surprisals = self._add(
                levels.pop(0), surprisals, contexts, received_contexts
            )

    def costs(self, words: Columns, has_next: np.ndarray) -> np.ndarray:
        """Return each n-gram's contribution to the surprisal of its text.

        The text must be padded with the start code at both ends. Each n-gram includes the unigram
        correction for its penultimate word. A skewed context's backoff cost is assigned to the
        n-gram ending in that context, provided another word follows (``has_next``).
        """
        costs = self._words[words[1:2]]
        use_local_backoff = ~self._layout.spreads(words[1]) & (words[0] != START_CODE)
        skewed_indices = np.flatnonzero(self._layout.spreads(words[0]) & has_next)
        for order, (corrections, backoffs, skewed_backoffs) in self._orders.items():
            costs += (
                corrections[words[:order]]
                + use_local_backoff * backoffs[words[1:order]]
            )
            costs[skewed_indices] += skewed_backoffs[
                [column[skewed_indices] for column in words[: order - 1]]
            ]
        return costs

    def _add(
        self,
        level: Level,
        lower_surprisals: np.ndarray,
        owned: Columns,
        received: Columns,
    ) -> np.ndarray:
        """Store one order's weights and return its surprisals, given those of the order below."""
        smoothing, order = self._smoothing, level.order
        global_totals = np.array(
            [column[received[0] >> 32 == order] for column in received[1:]]
        )
        keys, surprisals, corrections = (
            np.empty(len(level.counts), np.int64) for _ in range(3)
        )
        local_backoffs = [np.zeros((2, 0), np.int64)]
        for block, contexts, context_indices, totals in level.contexts():
            is_skewed = self._layout.spreads(contexts[0])
            totals[:, is_skewed], global_totals = np.hsplit(
                global_totals, [is_skewed.sum()]
            )
            backoffs = smoothing.back_offs(totals, order)
            local_backoffs.append(
                (arrays.composite_key(contexts)[~is_skewed], backoffs[~is_skewed])
            )
            counts = level.counts[block]
            discounts = smoothing.discounts[order]
            discounted_probs = kneser_ney.discounted_probabilities(
                counts, totals[0, context_indices], discounts
            )
            backoff_surprisals = (
                backoffs[context_indices] + lower_surprisals[level.ending[block]]
            )
            surprisals[block], corrections[block] = _interpolate(
                discounted_probs, backoff_surprisals
            )
            keys[block] = arrays.composite_key(
                [column[block] for column in level.words]
            )
        self._orders[order] = (
            _Lookup(keys, corrections),
            _Lookup(*map(np.concatenate, zip(*local_backoffs))),
            _Lookup(owned[0], smoothing.back_offs(np.array(owned[1:]), order)),
        )
        return surprisals


def count(words: Columns) -> list[np.ndarray]:
    """Count distinct n-grams, with the penultimate word as the first column and sort key."""
    (last, penultimate, *earlier), inverse = distinct(words)
    sort_indices = np.argsort(penultimate)
    return [
        column[sort_indices]
        for column in (penultimate, last, *earlier, np.bincount(inverse))
    ]


def sort_for_storage(ngram_counts: Columns) -> Iterator[np.ndarray]:
    """Sort the output of :func:`count` by the low 32 bits of its first column, then its second."""
    sort_indices = np.argsort(ngram_counts[0] << 32 | ngram_counts[1] & 0xFFFFFFFF)
    return (column[sort_indices] for column in ngram_counts)


def distinct(words: Columns) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the distinct n-grams in order of appearance, and each input's index among them."""
    inverse, keys = pd.factorize(arrays.composite_key(words))
    unique_indices = np.empty(len(keys), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return [column[unique_indices] for column in words], inverse.astype(np.int32)


def to_fixed_point(nats: np.ndarray) -> np.ndarray:
    """Convert nats to fixed-point integers so that sums are order-independent."""
    return np.rint(nats * UNITS_PER_NAT).astype(np.int64)


def _interpolate(
    discounted_probs: np.ndarray, backoff_surprisals: np.ndarray
) -> Columns:
    """Return each n-gram's interpolated surprisal and its difference from the backoff surprisal."""
    surprisals = np.empty_like(backoff_surprisals)
    for block in (slice(n, n + _AT_ONCE) for n in range(0, len(surprisals), _AT_ONCE)):
        terms = (
            to_fixed_point(-np.log(discounted_probs[block])),
            backoff_surprisals[block],
        )
        surprisals[block] = to_fixed_point(
            -np.logaddexp(*(-term / UNITS_PER_NAT for term in terms))
        )
    return surprisals, surprisals - backoff_surprisals


class _Lookup:
    """Lookup table keyed by n-gram that returns 0 for unknown keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._keys = pd.Index(keys, copy=False)
        self._values = values

    def __getitem__(self, words: Columns) -> np.ndarray:
        indices = self._keys.get_indexer(arrays.composite_key(words))
        return pd.api.extensions.take(
            self._values, indices, allow_fill=True, fill_value=0
        )
