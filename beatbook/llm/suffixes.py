"""Build a suffix array over page tokens and use it to find substrings shared between pages."""

from __future__ import annotations

import numpy as np

from beatbook.llm.arrays import argsort_hashes, is_run_start


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, using prefix doubling (Larsson and Sadakane, 2007).

    Each pass doubles the prefix length and re-sorts only the suffixes that are still tied.
    """
    suffixes = argsort_hashes(tokens)
    # The extra trailing element is the rank of the empty suffix.
    ranks = np.zeros(len(tokens) + 1, np.int64)
    tied = np.arange(len(tokens))
    keys = tokens[suffixes]
    depth = 1
    while len(tied):
        is_group_start = is_run_start(keys)
        ranks[suffixes[tied]] = np.maximum.accumulate((tied + 1) * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        starts = suffixes[tied]
        keys = ranks[starts] * len(ranks) + ranks.take(starts + depth, mode="clip")
        order = np.argsort(keys)
        suffixes[tied], keys, depth = starts[order], keys[order], 2 * depth
    return suffixes


def substring_intervals(
    tokens: np.ndarray, page_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of all ``length``-token substrings in sorted order, and their interval ids.

    Interval ids are ascending, and equal substrings share an id. ``page_ids`` gives the page of each token, in
    ascending order. Substrings never cross a page boundary.
    """
    suffixes = build_suffix_array(tokens)
    suffixes = suffixes[fits_page(page_ids, length)[suffixes]]
    # Suffixes with a long common prefix are adjacent, so each shared substring is one interval of the array.
    same_as_previous = np.arange(1, len(suffixes))
    for step in reversed(range(length)):
        same_as_previous = same_as_previous[
            tokens[suffixes[same_as_previous] + step]
            == tokens[suffixes[same_as_previous - 1] + step]
        ]
    is_interval_start = np.ones(len(suffixes), bool)
    is_interval_start[same_as_previous] = False
    return suffixes, np.cumsum(is_interval_start) - 1


def fits_page(page_ids: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions where a ``length``-token substring starts and ends on the same page."""
    return np.append(page_ids, np.full(length - 1, -1))[length - 1 :] == page_ids


def count_distinct_pages(
    group_ids: np.ndarray, page_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Count the distinct pages in each of ``num_groups`` groups, given the group id and page id of every member."""
    group_page_keys = np.sort(group_ids << 32 | page_ids)
    return np.bincount(
        group_page_keys[is_run_start(group_page_keys)] >> 32, minlength=num_groups
    )


def max_covering_count(counts_by_start: np.ndarray, length: int) -> np.ndarray:
    """For each token, return the maximum count over the ``length``-token substrings that cover it."""
    max_counts = counts_by_start.copy()
    for step in range(1, length):
        np.maximum(max_counts[step:], counts_by_start[:-step], out=max_counts[step:])
    return max_counts


def max_shared_page_count(
    tokens: np.ndarray, page_ids: np.ndarray, length: int
) -> np.ndarray:
    """For each token, return the maximum number of pages sharing a covering substring of at least ``length`` tokens."""
    starts, intervals = substring_intervals(tokens, page_ids, length)
    counts_by_start = np.zeros(len(tokens), np.int64)
    counts_by_start[starts] = count_distinct_pages(
        intervals, page_ids[starts], len(starts)
    )[intervals]
    return max_covering_count(counts_by_start, length)
