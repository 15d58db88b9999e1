"""Non-recursive suffix array construction by grouping.

Implements Baier, *Linear-time Suffix Sorting* (2016). The first phase groups suffixes by their
longest Lyndon prefix; the second sorts the suffixes within each group. A group's id is the first
suffix array slot it will occupy.
"""

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. Symbols are small non-negative integers."""
    terminated = np.append(symbols + 1, 0)
    return np.array(_order_groups(*_lyndon_groups(terminated))[1:], np.int64)


def _lyndon_groups(text: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group and the start of its previous smaller suffix, or -1 if none.

    Suffixes are initially grouped by first symbol, and groups are finalized in descending order. A
    finalized group's prefix extends the prefix of each previous smaller suffix, which then moves to
    a new group at the upper end of its old one.
    """
    counts = np.bincount(text)
    slots = np.cumsum(counts) - counts
    by_symbol = np.argsort(text, kind="stable").tolist()
    members = [None] * len(text)
    sizes = [0] * len(text)
    for slot, count in zip(slots.tolist(), counts.tolist()):
        members[slot], sizes[slot] = by_symbol[slot : slot + count], count
    # The trailing sentinel makes position -1 compare lower than every group.
    groups = [*slots[text].tolist(), -1]
    prev_smaller = [-1] * len(text)

    for current_group in reversed(range(len(text))):
        if not sizes[current_group]:
            continue
        extension_counts = {}
        for start in members[current_group]:
            if groups[start] == current_group:
                prev = start - 1
                while groups[prev] >= current_group:
                    prev = prev_smaller[prev]
                prev_smaller[start] = prev
                extension_counts[prev] = extension_counts.get(prev, 0) + 1
        extension_counts.pop(-1, None)

        # Suffixes extended by more copies of the current prefix move to higher groups.
        by_count = []
        for start, num_copies in extension_counts.items():
            while len(by_count) < num_copies:
                by_count.append({})
            by_count[num_copies - 1].setdefault(groups[start], []).append(start)
        for by_group in reversed(by_count):
            for old_group, moved in by_group.items():
                sizes[old_group] -= len(moved)
                new_group = old_group + sizes[old_group]
                members[new_group], sizes[new_group] = moved, len(moved)
                for start in moved:
                    groups[start] = new_group
    return groups[:-1], prev_smaller


def _order_groups(groups: list[int], prev_smaller: list[int]) -> list[int]:
    """Scan suffixes in ascending order, inserting those whose Lyndon prefix ends just before each."""
    order = [len(groups) - 1] * len(groups)
    next_slot = list(range(len(groups)))
    is_pending = [True] * len(groups) + [False]
    for slot in range(len(order)):
        start = order[slot] - 1
        while is_pending[start]:
            is_pending[start] = False
            order[next_slot[groups[start]]] = start
            next_slot[groups[start]] += 1
            start = prev_smaller[start]
    return order
