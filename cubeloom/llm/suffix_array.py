"""Linear-time, non-recursive suffix array construction using GSACA (Baier, 2016).

Phase one groups suffixes by their longest Lyndon prefix. It processes groups in descending
order, appending each group's prefix to that of its members' previous smaller suffixes, which
moves those suffixes into new groups. Phase two scans suffixes in ascending order and uses each
one to induce the ranks of the suffixes whose Lyndon prefix ends immediately before it.

Construction is vectorised across independent texts: each NumPy step handles one group per text.
"""

import numpy as np

from cubeloom.llm.arrays import (
    parent_indices,
    concat_ranges,
    find_runs,
    runs_from_start_mask,
)


def suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of all texts, as positions in ``data``.

    The longest text determines the number of steps, so batch texts of similar length together.
    """
    n_texts = len(offsets) - 1
    # Prepend a sentinel to each text. It sorts below every suffix and ends the previous text.
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[:-1], 0)
    boundaries = offsets + np.arange(n_texts + 1)
    group, previous_smaller, prefix_end = _lyndon_groups(symbols, boundaries)
    order = _sort_groups(group, previous_smaller, prefix_end, boundaries)
    return np.delete(order, boundaries[:-1]) - parent_indices(np.diff(offsets)) - 1


def _lyndon_groups(
    symbols: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each suffix's group, previous smaller suffix and Lyndon prefix end position.

    A group is identified by its first rank. Its members are stored in ``pool`` in text order.
    Stale entries for members that moved to another group are skipped when it is processed.
    """
    n = len(symbols)
    pool, group, previous_smaller = (
        np.empty(2 * n, int),
        np.empty(n, int),
        np.zeros(n, int),
    )
    group_end, pool_offsets, pool_counts, group_by_end = np.empty((4, n + 1), int)
    # Unprocessed suffixes form a linked list, and their prefixes cover the text without overlap.
    predecessor, prefix_end = np.arange(-1, n), np.arange(1, n + 1)
    pool_size = 0

    def create_groups(
        members: np.ndarray,
        run_starts: np.ndarray,
        sizes: np.ndarray,
        ranks: np.ndarray,
    ):
        nonlocal pool_size
        pool[pool_size : pool_size + len(members)], group[members] = (
            members,
            ranks.repeat(sizes),
        )
        pool_offsets[ranks], pool_counts[ranks], pool_size = (
            pool_size + run_starts,
            sizes,
            pool_size + len(members),
        )
        group_end[ranks] = ends = ranks + sizes
        group_by_end[ends] = ranks

    by_symbol = np.sort(
        (parent_indices(np.diff(boundaries)) << 9 | symbols) << 32 | np.arange(n)
    )
    run_starts, sizes = find_runs(by_symbol >> 32)
    create_groups(by_symbol & 0xFFFFFFFF, run_starts, sizes, run_starts)

    min_ranks, current = boundaries[:-1], group_by_end[boundaries[1:]]
    while (is_active := current > min_ranks).any():
        min_ranks, current = min_ranks[is_active], current[is_active]
        sizes = pool_counts[current]
        members = pool[concat_ranges(pool_offsets[current], sizes)]
        members = members[group[members] == current.repeat(sizes)]

        # Members with adjacent prefixes have the same previous smaller suffix.
        ends = prefix_end[members]
        run_starts, run_lengths = runs_from_start_mask(
            np.concatenate(([True], ends[:-1] != members[1:]))
        )
        parents, ends = (
            predecessor[members[run_starts]],
            ends[run_starts + run_lengths - 1],
        )
        previous_smaller[members] = parents.repeat(run_lengths)
        prefix_end[parents], predecessor[ends] = ends, parents

        # Move parents to the top of their group, ranking those with more appended prefixes higher.
        keys = group[parents] << 32 | run_lengths
        order = keys.argsort(kind="stable")
        run_starts, sizes = find_runs(keys := keys[order])
        old_groups = keys[run_starts] >> 32
        offsets_from_end = keys.searchsorted((old_groups + 1) << 32) - run_starts
        ranks = group_end[old_groups] - offsets_from_end
        splits = find_runs(old_groups)[0]
        splits = splits[ranks[splits] > old_groups[splits]]
        group_end[old_groups[splits]], group_by_end[ranks[splits]] = (
            ranks[splits],
            old_groups[splits],
        )
        create_groups(parents[order], run_starts, sizes, ranks)
        current = group_by_end[current]
    return group, previous_smaller, prefix_end


def _sort_groups(
    group: np.ndarray,
    previous_smaller: np.ndarray,
    prefix_end: np.ndarray,
    boundaries: np.ndarray,
) -> np.ndarray:
    """Sort each group's members by the suffix that follows their common prefix."""
    order = np.empty(len(group), int)
    next_free = np.arange(len(group))
    ranks, ends = boundaries[:-1], boundaries[1:]
    order[ranks], prefix_end[ranks] = ends, -1
    while len(ranks):
        successors = order[ranks]
        suffixes = successors - 1
        while len(matches := (prefix_end[suffixes] == successors).nonzero()[0]):
            suffixes = suffixes[matches]
            successors = successors[matches]
            groups = group[suffixes]
            slots = next_free[groups]
            order[slots], next_free[groups] = suffixes, slots + 1
            suffixes = previous_smaller[suffixes]
        is_active = ranks + 1 < ends
        ranks = ranks[is_active] + 1
        ends = ends[is_active]
    return order
