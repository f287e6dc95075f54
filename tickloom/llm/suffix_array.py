"""Non-recursive suffix array construction by greedy grouping (Baier, "Linear-time suffix sorting", 2016).

Phase one sorts suffixes into groups of equal Lyndon prefix. It starts from groups of equal first symbol
and visits them in descending order; each suffix's prefix is appended to that of its previous smaller
suffix, which thereby moves into a new group just above its old one. Phase two visits the groups in
ascending order and sorts each by the suffix following the prefix, whose rank is already known.

Groups must be visited sequentially, which is slow in Python, so the algorithm is vectorized across many
short texts: each step processes the current group of every text with a few array operations.
"""

from typing import NamedTuple

import numpy as np

from tickloom.llm.arrays import offsets_to_segment_ids, ranges, run_offsets


class Step(NamedTuple):
    """One finalized group per text.

    Each suffix in ``members`` repeats its group's prefix ``repeats`` more times, then continues with the
    smaller suffix in ``followers``. ``groups`` holds each member's group id, and ``slots`` holds the
    suffix array positions that the members fill.
    """

    members: np.ndarray
    groups: np.ndarray
    repeats: np.ndarray
    followers: np.ndarray
    slots: np.ndarray


def suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the suffix array of each text ``data[offsets[i]:offsets[i + 1]]``, as positions in ``data``."""
    # Each text is placed between two sentinels that rank below all of its suffixes and are never visited.
    sentinels = offsets + np.arange(len(offsets))
    ranks = np.zeros(sentinels[-1] + 1, np.int64)
    for step in reversed(_LyndonGroups(data, offsets).visit_descending()):
        order = np.argsort(
            (step.groups + step.repeats) * len(ranks) + ranks[step.followers]
        )
        ranks[step.members[order]] = step.slots + 1
    suffixes = np.empty(len(data), np.int64)
    suffixes[np.delete(ranks, sentinels) - 1] = np.arange(len(data))
    return suffixes


class _LyndonGroups:
    """State for phase one. Each group occupies a range of suffix array slots and is identified by its first slot.

    Members are stored in position order in an append-only pool. Those that have since moved to another
    group are skipped on read.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        size = len(data)
        text_ids = offsets_to_segment_ids(offsets)
        positions = np.arange(size + len(offsets))
        self.offsets = offsets
        self.previous_smaller = positions - 1
        self.prefix_end = positions + 1
        self.group_of = np.full(len(positions), -1)
        self.size, self.listed_at, self.listed, self.ending_at = np.zeros(
            (4, size + 1), np.int64
        )
        self.pool = np.empty(2 * size, np.int64)
        self.pooled = 0
        order = np.argsort(
            symbols := text_ids << 8 * data.itemsize | data, kind="stable"
        )
        bounds = run_offsets(symbols[order])
        self._open(bounds[:-1], order + text_ids + 1, bounds)

    def visit_descending(self) -> list[Step]:
        steps = []
        text_starts = self.offsets[:-1]
        cursors = self.offsets[1:]
        while (is_active := cursors > text_starts).any():
            text_starts = text_starts[is_active]
            cursors = self.ending_at[cursors[is_active]]
            steps.append(self._visit(cursors))
        return steps

    def _visit(self, current_groups: np.ndarray) -> Step:
        entry_counts = self.listed[current_groups]
        members = self.pool[ranges(self.listed_at[current_groups], entry_counts)]
        groups = current_groups.repeat(entry_counts)
        in_group = self.group_of[members] == groups
        members = members[in_group]
        groups = groups[in_group]
        # Members with adjacent prefixes form a chain and share the previous smaller suffix of its first member.
        ends = self.prefix_end[members]
        is_boundary = np.ones(len(members) + 1, bool)
        is_boundary[1:-1] = ends[:-1] != members[1:]
        chain_bounds = is_boundary.nonzero()[0]
        last_indices = chain_bounds[1:] - 1
        chain_lengths = chain_bounds[1:] - chain_bounds[:-1]
        parents = self.previous_smaller[members[chain_bounds[:-1]]]
        followers = ends[last_indices]
        self.prefix_end[parents], self.previous_smaller[followers] = followers, parents
        self._promote(parents, chain_lengths)
        repeats = last_indices.repeat(chain_lengths) - np.arange(len(members))
        return Step(
            members,
            groups,
            repeats,
            followers.repeat(chain_lengths),
            ranges(current_groups, self.size[current_groups]),
        )

    def _promote(self, parents: np.ndarray, chain_lengths: np.ndarray) -> None:
        """Move parents into new groups at the top of their old ones; a longer chain ranks higher."""
        old_groups = self.group_of[parents]
        keys = old_groups * len(self.group_of) + chain_lengths
        order = keys.argsort(kind="stable")[np.count_nonzero(old_groups < 0) :]
        parents = parents[order]
        old_groups = old_groups[order]
        new_bounds = run_offsets(keys[order])
        old_bounds = run_offsets(old_groups)
        source_groups = old_groups[old_bounds[:-1]]
        moved_counts = old_bounds[1:] - old_bounds[:-1]
        self.size[source_groups] = remaining = self.size[source_groups] - moved_counts
        nonempty_groups = source_groups[remaining > 0]
        self.ending_at[nonempty_groups + self.size[nonempty_groups]] = nonempty_groups
        self._open(
            ranges(source_groups + remaining, moved_counts)[new_bounds[:-1]],
            parents,
            new_bounds,
        )

    def _open(
        self, groups: np.ndarray, members: np.ndarray, bounds: np.ndarray
    ) -> None:
        sizes = bounds[1:] - bounds[:-1]
        self.size[groups] = self.listed[groups] = sizes
        self.listed_at[groups], self.ending_at[groups + sizes] = (
            self.pooled + bounds[:-1],
            groups,
        )
        self.group_of[members] = groups.repeat(sizes)
        self.pool[self.pooled : self.pooled + len(members)] = members
        self.pooled += len(members)
