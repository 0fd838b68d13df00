"""Suffix and longest common prefix (LCP) arrays of integer sequences, built by prefix doubling."""

from __future__ import annotations

import numpy as np


def suffix_and_lcp_arrays(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length of each suffix with its predecessor.

    The last symbol must be a unique sentinel. Each pass sorts only the suffixes that are still
    tied, so typical text needs two or three full passes even if it contains one very long repeat.
    """
    n_symbols = len(symbols)
    suffix_array = np.arange(n_symbols)
    rank = np.zeros(n_symbols, np.int32)
    # Two suffixes have the same rank in `ranks[k]` if their first 2**k symbols match.
    ranks: list[np.ndarray] = []
    tied, keys = np.arange(n_symbols), symbols
    while len(tied):
        sort_order = np.argsort(keys, kind="stable")
        suffixes = suffix_array[tied][sort_order]
        keys = keys[sort_order]
        suffix_array[tied] = suffixes
        is_group_start = np.r_[True, keys[1:] != keys[:-1]]
        rank = rank.copy()
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.r_[is_group_start[1:], True])]
        suffixes = suffix_array[tied]
        keys = (
            rank[suffixes].astype(np.int64) * n_symbols
            + rank[suffixes + (1 << len(ranks))]
        )
        ranks.append(rank)
    return suffix_array, _compute_lcp_lengths(suffix_array, ranks)


def _compute_lcp_lengths(
    suffix_array: np.ndarray, ranks: list[np.ndarray]
) -> np.ndarray:
    """Compute LCP lengths by binary lifting, testing bit k only for pairs sharing 2**k symbols."""
    pairs_by_level = []
    pairs = np.arange(1, len(suffix_array))
    for rank in ranks:
        pairs = pairs[rank[suffix_array[pairs]] == rank[suffix_array[pairs - 1]]]
        pairs_by_level.append(pairs)
    lcp = np.zeros(len(suffix_array), np.int64)
    for level in reversed(range(len(ranks))):
        rank, pairs = ranks[level], pairs_by_level[level]
        n_matched = lcp[pairs]
        can_extend = (
            rank[suffix_array[pairs] + n_matched]
            == rank[suffix_array[pairs - 1] + n_matched]
        )
        lcp[pairs[can_extend]] += 1 << level
    return lcp
