"""Choose how many documents of each length to select to meet a word budget."""

import numpy as np

# Words of the budget reserved for the knapsack solver. Its DP table has about twice as many entries.
RESERVE = 2**16


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return per-length quotas, capped at `counts`, whose total word count is closest to `budget`.

    `lengths` must be positive and ascending. A DP table over all sums would be as large as the budget, so all
    but `RESERVE` words are first allocated proportionally, which also preserves the length distribution.
    """
    quotas = _allocate_evenly(lengths, counts, max(budget - RESERVE, 0))
    return quotas + solve_bounded_knapsack(
        lengths, counts - quotas, budget - int(lengths @ quotas), seed
    )


def solve_bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the quotas whose total word count is closest to `budget`, preferring the lower total on a tie."""
    items = _binary_split_counts(lengths, counts, 2 * budget)
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    last_item = np.zeros(len(reachable), np.int32)
    # The search stops at the first exact solution, so use a seeded random order to avoid length bias.
    for item_index in np.random.default_rng(abs(seed)).permutation(len(items)):
        if reachable[budget]:
            break
        n_words = items[item_index][2]
        new_sums = np.flatnonzero(reachable[:-n_words] & ~reachable[n_words:]) + n_words
        reachable[new_sums], last_item[new_sums] = True, item_index

    sums = np.flatnonzero(reachable)
    quotas = np.zeros(len(lengths), np.int64)
    total = sums[np.abs(sums - budget).argmin()]
    while total:
        length_index, n_docs, n_words = items[last_item[total]]
        quotas[length_index] += n_docs
        total -= n_words
    return quotas


def _allocate_evenly(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Allocate `budget` proportionally, longest first, carrying each remainder over to the next length."""
    total_words = int(lengths @ counts)
    cumulative_words = 0
    allocated_words = 0
    quotas = []
    for length, count in zip(lengths[::-1].tolist(), counts[::-1].tolist()):
        cumulative_words += length * count
        quotas.append(
            min(
                count,
                (cumulative_words * budget // total_words - allocated_words) // length,
            )
        )
        allocated_words += length * quotas[-1]
    return np.array(quotas[::-1], np.int64)


def _binary_split_counts(
    lengths: np.ndarray, counts: np.ndarray, max_words: int
) -> list[tuple[int, int, int]]:
    """Split each count into knapsack items of 1, 2, 4, ... documents, which can be combined into any quota.

    Each item is a (length index, document count, word count) tuple.
    """
    items = []
    for length_index, (length, count) in enumerate(
        zip(lengths.tolist(), counts.tolist())
    ):
        remaining = min(count, max_words // length)
        n_docs = 1
        while remaining:
            n_docs = min(n_docs, remaining)
            items.append((length_index, n_docs, n_docs * length))
            remaining, n_docs = remaining - n_docs, 2 * n_docs
    return items
