"""Find the runs (maximal repetitions) in an integer sequence using Lyndon arrays.

A Lyndon word is lexicographically smaller than all its other rotations. Every run contains a rotation of
its period that is the longest Lyndon word at its position, under either the alphabet order or its reverse
(Bannai et al., "The 'Runs' Theorem", 2017). Each position therefore has only two candidate periods.
"""

from collections import defaultdict

import numpy as np

_UNIQUE_LABEL = -1


def lyndon_array(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest Lyndon word at each position, using phase one of Baier's suffix sort.

    Suffixes are initially grouped by their first symbol, which is their *context*. Groups are processed
    in descending order. Processing a suffix appends its context to that of its *parent*, the nearest
    preceding unprocessed suffix, and moves the parents into new groups just above their old ones. Once a suffix
    is processed, its context is its longest Lyndon word (Baier, "Linear-time Suffix Sorting", 2016).

    A group's id is its lowest index in the suffix array. Position 0 is a sentinel before the sequence.
    """
    n = len(symbols)
    sort_order = np.argsort(symbols, kind="stable")
    group_starts = np.flatnonzero(
        np.diff(symbols[sort_order], prepend=symbols[sort_order[:1]] - 1)
    )
    initial_sizes = np.zeros(n + 1, np.int64)
    initial_groups = np.zeros(n + 1, np.int64)
    initial_sizes[group_starts + 1] = np.diff(group_starts, append=n)
    initial_groups[sort_order + 1] = np.repeat(
        group_starts + 1, initial_sizes[group_starts + 1]
    )

    sizes = initial_sizes.tolist()
    group_ids = initial_groups.tolist()
    # Per group: its only member, or a list of all current and former members in sequence order.
    members = [0, *(sort_order + 1).tolist()]
    for group_id in np.flatnonzero(initial_sizes > 1).tolist():
        members[group_id] = members[group_id : group_id + sizes[group_id]]
    positions = list(range(-1, n + 2))
    prev_unprocessed = positions[:-1]
    context_end = positions[2:]

    for group_id in range(n, 0, -1):
        if not sizes[group_id]:
            continue
        suffix = members[group_id]
        if type(suffix) is list:
            current_members = [
                member for member in suffix if group_ids[member] == group_id
            ]
            if len(current_members) > 1:
                _regroup_parents(
                    current_members,
                    prev_unprocessed,
                    context_end,
                    group_ids,
                    sizes,
                    members,
                )
                continue
            suffix = current_members[0]
        parent = prev_unprocessed[suffix]
        end = context_end[parent] = context_end[suffix]
        prev_unprocessed[end] = parent
        old_group = group_ids[parent]
        if sizes[old_group] > 1:
            sizes[old_group] -= 1
            new_group = group_ids[parent] = old_group + sizes[old_group]
            sizes[new_group], members[new_group] = 1, parent
    return np.fromiter(context_end, np.int64, n + 1)[1:] - np.arange(1, n + 1)


def _regroup_parents(
    suffixes: list[int],
    prev_unprocessed: list[int],
    context_end: list[int],
    group_ids: list[int],
    sizes: list[int],
    members: list,
) -> None:
    """Process ``suffixes`` and regroup their parents by old group and append count. Higher counts rank higher."""
    append_counts = {}
    for suffix in suffixes:
        parent = prev_unprocessed[suffix]
        end = context_end[parent] = context_end[suffix]
        prev_unprocessed[end] = parent
        if sizes[group_ids[parent]] > 1:
            append_counts[parent] = append_counts.get(parent, 0) + 1
    if not append_counts:
        return
    subgroups = defaultdict(list)
    for parent, count in append_counts.items():
        subgroups[-count, group_ids[parent]].append(parent)
    for (_, old_group), parents in sorted(subgroups.items()):
        sizes[old_group] -= len(parents)
        new_group = old_group + sizes[old_group]
        sizes[new_group], members[new_group] = len(parents), (
            parents if len(parents) > 1 else parents[0]
        )
        for parent in parents:
            group_ids[parent] = new_group


class LongestCommonExtensionIndex:
    """Answers exact longest common extension (LCE) queries for batches of position pairs.

    Uses prefix doubling: equal substrings of length 1, 2, 4... get equal labels. A unique substring needs no
    label of its own, nor does any substring containing it, so there are few levels unless the sequence is repetitive.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels: list[np.ndarray] = []
        starts = np.arange(1, len(symbols) + 1)
        keys = symbols
        while len(starts):
            _, key_ids, counts = np.unique(
                keys, return_inverse=True, return_counts=True
            )
            labels = np.full(len(symbols) + 2, _UNIQUE_LABEL, np.int32)
            labels[starts] = np.where(counts[key_ids] > 1, key_ids, _UNIQUE_LABEL)
            halves = labels[starts], labels[starts + (1 << len(self._levels))]
            may_repeat = np.minimum(*halves) != _UNIQUE_LABEL
            starts = starts[may_repeat]
            keys = (halves[0].astype(np.int64) << 32 | halves[1])[may_repeat]
            self._levels.append(labels)

    def forwards(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the length of the longest common prefix starting at each pair of positions."""
        return self._extend(first, second, backwards=False)

    def backwards(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the length of the longest common suffix ending just before each pair of positions."""
        return self._extend(first, second, backwards=True)

    def _extend(
        self, first: np.ndarray, second: np.ndarray, backwards: bool
    ) -> np.ndarray:
        def labels_match(
            level: int, pairs: np.ndarray | slice, matched_length: np.ndarray | int
        ) -> np.ndarray:
            offset = (
                1 - matched_length - (1 << level) if backwards else 1 + matched_length
            )
            left, right = (
                self._levels[level].take(positions[pairs] + offset, mode="clip")
                for positions in (first, second)
            )
            return (left == right) & (left != _UNIQUE_LABEL)

        lengths = np.zeros(len(first), np.int64)
        if self._levels:
            pairs = np.flatnonzero(labels_match(0, slice(None), 0))
            for level in reversed(range(len(self._levels))):
                lengths[pairs] += labels_match(level, pairs, lengths[pairs]) * (
                    1 << level
                )
        return lengths


def runs(
    symbols: np.ndarray, min_length: int = 2, min_repeats: float = 2
) -> np.ndarray:
    """Return sorted (start, period, length) rows for the runs that meet ``min_length`` and ``min_repeats``."""
    lce_index = LongestCommonExtensionIndex(symbols)
    roots = np.arange(len(symbols))
    run_arrays = []
    for periods in (lyndon_array(symbols), lyndon_array(-symbols)):
        backward_lce = lce_index.backwards(roots, roots + periods)
        lengths = backward_lce + periods + lce_index.forwards(roots, roots + periods)
        is_run = lengths >= np.maximum(min_length, min_repeats * periods)
        run_arrays.append(
            np.column_stack(
                [column[is_run] for column in (roots - backward_lce, periods, lengths)]
            )
        )
    all_runs = np.concatenate(run_arrays)
    _, unique_indices = np.unique(
        all_runs[:, 0] << 32 | all_runs[:, 1], return_index=True
    )
    return all_runs[unique_indices]
