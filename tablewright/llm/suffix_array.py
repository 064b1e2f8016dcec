"""Suffix array construction by Lyndon grouping (Baier, 2016), and duplicate window counting."""

from __future__ import annotations

from itertools import chain, pairwise
from operator import itemgetter

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order, in linear time without recursion."""
    group, previous_smaller = _group_by_lyndon_prefix(symbols)
    # Within a group, suffixes are ordered by the remainder after their Lyndon prefix. The remainder
    # is a smaller suffix, and all suffixes sharing it lie on one chain of previous-smaller pointers.
    order = [0] * len(symbols)
    next_slot = list(range(len(symbols)))
    for sorted_suffix in chain([len(symbols)], order):
        suffix = sorted_suffix - 1
        while (start := group[suffix]) >= 0:
            order[next_slot[start]] = suffix
            next_slot[start] += 1
            group[suffix] = -1
            suffix = previous_smaller[suffix]
    return np.array(order, np.int64)


def count_windows(blocks: np.ndarray, weights: np.ndarray, length: int) -> np.ndarray:
    """Return the total weight of identical ``length``-byte windows for each window start.

    ``blocks`` is the text reshaped into rows of at most ``length`` bytes. ``weights`` is positive
    at window starts and 0 elsewhere. Windows are compared only with those that start in the same
    column, so each block can be treated as one symbol of the suffix array.

    Two windows that start ``head`` bytes before a block boundary are identical if the suffixes at
    those boundaries lie in one suffix array interval with a common prefix of ``length - head``
    bytes, and the preceding blocks end with the same ``head`` bytes.
    """
    width = blocks.shape[1]
    counts = np.zeros(len(weights), np.int64)
    symbols = np.unique(_as_strings(blocks), return_inverse=True)[1]
    order = suffix_array(symbols)
    lcp = _common_prefix_lengths(blocks, symbols, order, length)

    prev_reversed = blocks[order - 1, ::-1]
    prev_order = np.argsort(_as_strings(prev_reversed))
    prev_lcp = _count_matching_prefix_bytes(
        prev_reversed[prev_order[:-1]], prev_reversed[prev_order[1:]]
    )
    prev_ranks = np.argsort(prev_order)

    for head in range(width):
        starts = order * width - head
        ranks = np.flatnonzero((starts >= 0) & (weights[starts] > 0))
        interval_ids = np.cumsum(np.append(False, lcp < length - head))[ranks]
        head_ids = np.cumsum(np.append(False, prev_lcp < head))[prev_ranks[ranks]]
        window_ids = np.unique(
            interval_ids * len(order) + head_ids, return_inverse=True
        )[1]
        counts[starts[ranks]] = np.bincount(window_ids, weights[starts[ranks]])[
            window_ids
        ]
    return counts


def _group_by_lyndon_prefix(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group start in the suffix array, and its previous smaller suffix.

    Suffixes are initially grouped by first symbol, and groups are finalized in descending order.
    Finalizing a group appends its Lyndon prefix to those of its members' previous smaller suffixes.
    These move to a new group directly above their old one, with more extensions ranking higher.
    """
    symbol_order = np.argsort(symbols, kind="stable")
    starts = np.searchsorted(symbols[symbol_order], symbols)
    # The last entry is a sentinel for index -1, which ends the search for a smaller suffix.
    group = [*starts.tolist(), -1]
    previous_smaller = [-1] * len(symbols)
    bounds, symbol_order = [
        *np.unique(starts).tolist(),
        len(symbols),
    ], symbol_order.tolist()
    group_end = dict(pairwise([-1, *bounds]))
    group_start = {end: start for start, end in group_end.items()}
    members = {start: symbol_order[start:end] for start, end in pairwise(bounds)}

    start = len(symbols)
    while (start := group_start[start]) >= 0:
        extension_counts = {}
        for suffix in members.pop(start):
            if group[suffix] == start:
                prev = suffix - 1
                while (prev_group := group[prev]) >= start:
                    prev = previous_smaller[prev]
                previous_smaller[suffix] = prev
                if group_end[prev_group] - prev_group > 1:
                    extension_counts[prev] = extension_counts.get(prev, 0) + 1
        if not extension_counts:
            continue
        subgroups = {}
        for suffix, count in extension_counts.items():
            subgroups.setdefault((count, group[suffix]), []).append(suffix)
        for count, old in sorted(subgroups, key=itemgetter(0), reverse=True):
            subgroup, end = subgroups[count, old], group_end[old]
            if (new := end - len(subgroup)) > old:
                group_end[old], group_start[new], group_end[new], group_start[end] = (
                    new,
                    old,
                    end,
                    new,
                )
                members[new] = subgroup
                for suffix in subgroup:
                    group[suffix] = new
    return group, previous_smaller


def _common_prefix_lengths(
    blocks: np.ndarray, symbols: np.ndarray, order: np.ndarray, limit: int
) -> np.ndarray:
    """Return the longest common prefix (LCP), in bytes, of adjacent suffixes in ``order``.

    Lengths above ``limit`` may be truncated, but never to less than ``limit``.
    """
    width = blocks.shape[1]
    terminated = np.append(symbols, -1)
    matched_blocks = np.zeros(len(order) - 1, np.int64)
    pairs = np.arange(len(order) - 1)
    for step in range(limit // width):
        pairs = pairs[
            terminated[order[pairs] + step] == terminated[order[pairs + 1] + step]
        ]
        matched_blocks[pairs] += 1
    left = order[:-1] + matched_blocks
    right = order[1:] + matched_blocks
    extra_bytes = _count_matching_prefix_bytes(
        blocks.take(left, 0, mode="clip"), blocks.take(right, 0, mode="clip")
    )
    return matched_blocks * width + np.where(left < len(blocks), extra_bytes, 0)


def _count_matching_prefix_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the matching leading bytes in each pair of rows."""
    mismatches = left != right
    return np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), left.shape[1])


def _as_strings(blocks: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(blocks).view(f"S{blocks.shape[1]}").ravel()
