"""Non-recursive suffix array construction using Lyndon groups (Baier, "Linear-time suffix sorting", 2016)."""

from array import array

import numpy as np

from hearthcast.llm.arrays import find_run_starts


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of ``symbols`` in lexicographic order (prefixes sort first)."""
    ranks = np.unique(symbols, return_inverse=True)[1] + 1
    order, group_start, prev_smaller = _build_lyndon_groups(np.append(ranks, 0))
    return np.array(_sort_within_groups(order, group_start, prev_smaller)[1:], np.int64)


def _to_compact_array(values: np.ndarray) -> array:
    """Convert to a C int array for element-wise access in loops. A list would use ten times the memory."""
    return array("i", values.astype(np.intc).tobytes())


def _build_lyndon_groups(text: np.ndarray) -> tuple[array, array, array]:
    """Group the suffixes of ``text`` by longest Lyndon prefix. ``text`` must end in a unique smallest symbol.

    Each group is a slice of ``order``, identified by its start index. There is initially one group per
    symbol, and groups are processed in descending order. A member's parent is its previous smaller suffix.
    The parent's Lyndon prefix is extended by the group's, so it moves to a new group just above its old one.
    """
    by_symbol = np.argsort(text, kind="stable")
    run_starts = find_run_starts(text[by_symbol])
    initial_sizes = np.zeros(len(text), np.int64)
    initial_sizes[run_starts] = np.diff(run_starts, append=len(text))
    order = _to_compact_array(by_symbol)
    position = _to_compact_array(np.argsort(by_symbol))
    group_start = _to_compact_array(run_starts[text])
    group_size = _to_compact_array(initial_sizes)
    prev_smaller = _to_compact_array(np.full(len(text), -1))
    group_end = len(text)
    while group_end > 1:
        group = group_start[order[group_end - 1]]
        child_counts: dict[int, int] = {}
        for suffix in sorted(order[group:group_end]):
            parent = suffix - 1
            while parent >= 0 and group_start[parent] >= group:
                parent = prev_smaller[parent]
            prev_smaller[suffix] = parent
            if parent >= 0:
                child_counts[parent] = child_counts.get(parent, 0) + 1
        by_count: dict[int, list[int]] = {}
        for parent, count in child_counts.items():
            by_count.setdefault(count, []).append(parent)
        # Parents with more children in this group are larger suffixes, so they get the highest positions.
        for count in sorted(by_count, reverse=True):
            for parent in by_count[count]:
                old_group = group_start[parent]
                group_size[old_group] -= 1
                last_pos = old_group + group_size[old_group]
                parent_pos = position[parent]
                order[parent_pos] = swapped = order[last_pos]
                order[last_pos], position[swapped], position[parent] = (
                    parent,
                    parent_pos,
                    last_pos,
                )
            for parent, new_group in [
                (p, group_start[p] + group_size[group_start[p]])
                for p in by_count[count]
            ]:
                group_start[parent] = new_group
                group_size[new_group] += 1
        group_end = group
    return order, group_start, prev_smaller


def _sort_within_groups(order: array, group_start: array, prev_smaller: array) -> array:
    """Sort each group's members by the suffix after their Lyndon prefix, which is smaller and already sorted."""
    next_free = _to_compact_array(np.arange(len(order)))
    is_placed = bytearray(len(order))
    for sorted_suffix in order:
        suffix = sorted_suffix - 1
        while suffix >= 0 and not is_placed[suffix]:
            group = group_start[suffix]
            order[next_free[group]] = suffix
            next_free[group] += 1
            is_placed[suffix] = 1
            suffix = prev_smaller[suffix]
    return order


def common_prefix_lengths(
    symbols: np.ndarray, order: np.ndarray, limit: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in ``order`` and its predecessor, up to ``limit``."""
    lcp = np.zeros(len(order), np.int64)
    active_pairs = np.arange(1, len(order))
    for offset in range(limit):
        left = order[active_pairs - 1] + offset
        right = order[active_pairs] + offset
        in_bounds = np.maximum(left, right) < len(symbols)
        active_pairs = active_pairs[in_bounds][
            symbols[left[in_bounds]] == symbols[right[in_bounds]]
        ]
        lcp[active_pairs] += 1
    return lcp
