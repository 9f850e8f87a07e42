"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006) for sets of hashed shingles.

Sets are assigned to *bands* by size, so that two similar sets share the smaller set's band. Each
band partitions the hash range into *groups*, and each group into a few *parts*. Each combination of
parts omitted from a group yields a signature: the hash of the set's elements in the remaining parts.

Similar sets differ in few elements, and each differing element changes only the signatures that
cover its part, so all other signatures match. Only a subset of the signatures is needed: selecting
those with the most elements first, up to the maximum number of mismatches plus ``spare`` plus one,
guarantees that two similar sets share more than ``spare`` signatures. This avoids empty signatures,
which would collide across all sets.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations
from math import comb

import numpy as np

from fixlake.llm import arrays


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for finding sets with a Jaccard similarity of at least ``threshold``."""

    threshold: Fraction
    parts: int = 3
    left_out: int = 1
    elements_per_spare: int = 7

    def smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum size of a similar set for each input size."""
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of a similar set, which also allows the most differences."""
        return sizes * self.threshold.denominator // self.threshold.numerator

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's first and last band.

        These are the bit lengths of the smallest similar set's size and of the set's own size.
        """
        return np.frexp(self.smallest_partner(sizes))[1], np.frexp(sizes)[1]

    def spare(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many signatures a set can drop per band without missing a similar set."""
        return self.smallest_partner(sizes) // self.elements_per_spare

    def signatures(
        self, elements: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the set index, band and 64-bit hash of each signature.

        ``elements`` holds the concatenated sets, each sorted in ascending order.
        """
        first_band, last_band = self.bands(sizes)
        n_bands = np.where(sizes > 0, last_band - first_band + 1, 0)
        set_ids = arrays.owners(n_bands)
        bands = arrays.ranges(first_band, n_bands)
        subsets = np.array(
            list(combinations(range(self.parts), self.parts - self.left_out))
        )
        n_groups = -(
            -self._needed(self.largest_partner((1 << bands) - 1)) // len(subsets)
        )

        members = elements[
            arrays.ranges(arrays.offsets(sizes)[set_ids], sizes[set_ids])
        ]
        part_ids = (members >> 33).astype(np.int64) * np.repeat(
            n_groups * self.parts, sizes[set_ids]
        )
        part_ids = (part_ids >> 31) + np.repeat(
            arrays.offsets(n_groups)[:-1] * self.parts, sizes[set_ids]
        )
        part_sizes = np.bincount(part_ids, minlength=n_groups.sum() * self.parts)
        part_hashes = arrays.row_sums(members, part_sizes)

        def sum_by_subset(part_values: np.ndarray) -> np.ndarray:
            return sum(
                part_values.reshape(-1, self.parts)[:, parts] for parts in subsets.T
            ).ravel()

        n_candidates = n_groups * len(subsets)
        n_selected = self._needed(sizes[set_ids])
        selected = _top_k_indices(sum_by_subset(part_sizes), n_candidates, n_selected)
        positions = selected - np.repeat(arrays.offsets(n_candidates)[:-1], n_selected)
        bands = np.repeat(bands, n_selected)
        hashes = sum_by_subset(part_hashes)[selected] + arrays.splitmix64(
            positions << 8 | bands
        )
        return np.repeat(set_ids, n_selected), bands, hashes

    def _needed(self, sizes: np.ndarray) -> np.ndarray:
        max_mismatches = (self.largest_partner(sizes) - sizes) * comb(
            self.parts - 1, self.left_out
        )
        return max_mismatches + sizes // self.elements_per_spare + 1


def _top_k_indices(
    counts: np.ndarray, lengths: np.ndarray, k: np.ndarray
) -> np.ndarray:
    """Return the indices of the ``k`` highest counts per row, breaking ties by lowest index."""
    sort_keys = arrays.owners(lengths) << 40 | (255 - np.minimum(counts, 255)) << 32
    sort_keys |= np.arange(len(counts))
    sort_keys.sort()
    return sort_keys[arrays.ranges(arrays.offsets(lengths)[:-1], k)] & 0xFFFFFFFF
