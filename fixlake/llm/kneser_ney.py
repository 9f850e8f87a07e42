"""Interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998) over a shard of counts.

The highest order uses raw counts. Lower orders use continuation counts: the number of distinct
words that precede an n-gram. An n-gram's probability is its discounted probability plus its
context's backoff weight times the probability from the next lower order.
"""

import numpy as np

FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def counts_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return the number of n-grams with a count of exactly 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def estimate_discounts(having: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from :func:`counts_of_counts`.

    Falls back to fixed discounts when sparse data makes the estimates undefined or non-positive.
    """
    if having.all():
        counts = np.arange(1, 4)
        scale = having[0] / (having[0] + 2 * having[1])
        estimates = counts - (counts + 1) * scale * having[1:] / having[:-1]
        if (estimates > 0).all():
            return np.array([0, *estimates])
    return np.array([0, *FALLBACK_DISCOUNTS])


def context_totals(context_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return each context's total count and its number of n-grams with a count of 1, 2 and 3+.

    The result has four rows and one column per zero-based context id. Partial totals for a
    context can be summed to get its overall totals.
    """
    totals = np.empty((4, context_ids.max(initial=-1) + 1), np.int64)
    for row, weights in zip(totals, (counts, counts == 1, counts == 2, counts > 2)):
        row[:] = np.bincount(context_ids, weights)
    return totals


def discounted_probabilities(
    counts: np.ndarray, totals: np.ndarray | int, discounts: np.ndarray
) -> np.ndarray:
    """Return each n-gram's discounted count divided by its context total."""
    return (counts - discounts[np.minimum(counts, 3)]) / totals


def passed_down(totals: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    """Compute each context's backoff weight from its :func:`context_totals`."""
    return sum(discounts[count] * totals[count] for count in (1, 2, 3)) / totals[0]


def backoff_weight_from_counts(
    having: np.ndarray, ngram_count: int, total: int
) -> float:
    """Compute a context's backoff weight from :func:`counts_of_counts`, n-gram count and total."""
    discount_mass = estimate_discounts(having)[1:] @ [
        *having[:2],
        ngram_count - having[:2].sum(),
    ]
    return discount_mass / total if total else 1.0
