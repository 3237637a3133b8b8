"""Non-recursive suffix array construction by grouping (Baier, "Linear-time Suffix Sorting", 2016).

The first phase refines groups until all suffixes in a group share the same longest Lyndon prefix.
The second phase induces the order within each group from the suffixes already placed.
"""

from collections import Counter

import numpy as np

from quayside.llm.arrays import run_offsets


def _lyndon_groups(text: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group (identified by its first slot) and the previous suffix in a smaller group (or -1).

    Groups are processed in descending order. A group's prefix extends that of each member's previous
    smaller suffix, so those suffixes move to a new group immediately above their current one.
    """
    by_symbol = np.argsort(text, kind="stable")
    bounds = run_offsets(text[by_symbol])
    slot, group, size = np.zeros((3, len(text)), np.int64)
    slot[by_symbol], group[by_symbol] = np.arange(len(text)), np.repeat(
        bounds[:-1], np.diff(bounds)
    )
    size[bounds[:-1]] = np.diff(bounds)
    order, slot, size, prev_smaller = (
        by_symbol.tolist(),
        slot.tolist(),
        size.tolist(),
        [-1] * len(text),
    )
    # Append a sentinel group for suffix -1 that sorts below all others.
    group = [*group.tolist(), -1]

    def move_to_new_groups(suffixes: list[int]) -> None:
        for suffix in suffixes:
            old_group = group[suffix]
            size[old_group] -= 1
            last_slot = old_group + size[old_group]
            order[slot[suffix]] = displaced = order[last_slot]
            slot[displaced] = slot[suffix]
            order[last_slot], slot[suffix] = suffix, last_slot
        for suffix, new_group in [
            (suffix, group[suffix] + size[group[suffix]]) for suffix in suffixes
        ]:
            group[suffix] = new_group
            size[new_group] += 1

    end = len(text)
    while end:
        start = group[order[end - 1]]
        parents = []
        for suffix in sorted(order[start:end]):
            parent = suffix - 1
            while group[parent] >= start:
                parent = prev_smaller[parent]
            prev_smaller[suffix] = parent
            if parent >= 0:
                parents.append(parent)
        for suffixes in _bucket_by_child_count(parents):
            move_to_new_groups(suffixes)
        end = start
    return group[:-1], prev_smaller


def _bucket_by_child_count(parents: list[int]) -> list[list[int]]:
    """Bucket parent suffixes by descending child count, since more extensions give a greater prefix."""
    if len(parents) < 2 or len(set(parents)) == len(parents):
        return [parents]
    buckets = {}
    for parent, child_count in Counter(parents).items():
        buckets.setdefault(child_count, []).append(parent)
    return [buckets[child_count] for child_count in sorted(buckets, reverse=True)]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of an integer sequence, in lexicographic order."""
    group, prev_smaller = _lyndon_groups(text)
    order = [0] * len(text)
    next_slot = list(range(len(text)))
    placed = [False] * len(text) + [True]
    # Place each suffix when the scan reaches the suffix after its Lyndon prefix, starting from the empty suffix.
    for position in range(-1, len(text) - 1):
        suffix = (order[position] if position >= 0 else len(text)) - 1
        while not placed[suffix]:
            group_start = group[suffix]
            order[next_slot[group_start]] = suffix
            next_slot[group_start] += 1
            placed[suffix] = True
            suffix = prev_smaller[suffix]
    return np.array(order, np.int64)
