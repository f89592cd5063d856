"""Non-recursive suffix array construction by Lyndon grouping (Baier, "Linear-time suffix sorting", CPM 2016).

Phase one groups the suffixes by their longest Lyndon prefix. It starts from groups of equal first
bytes and finalizes the groups in descending order: the members of the highest unprocessed group
append their prefix to that of their previous smaller suffix, which moves up into a new group.
Phase two visits the groups in ascending order. The members of a group share a prefix, so they are
ordered by the suffix that follows it, which belongs to a lower group that is already sorted.

Groups within a text depend on each other, but texts are independent. Each step therefore finalizes
one group of every text at once, which vectorizes well in numpy when there are many short texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from pairsift.llm.arrays import (
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
    find_runs_from_mask,
)
from pairsift.llm.words import TextBatch


def build_suffix_arrays(texts: TextBatch) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts: each text's suffix positions in ascending suffix order."""
    size = len(texts.data)
    # The empty suffix at the end of a text sorts first. It uses the extra slot and has rank 0.
    rank = np.zeros(size + 1, np.int32)
    suffixes = np.empty(size, np.int32)
    steps = _SuffixGrouper(texts).finish_all()
    while steps:
        step = steps.pop()
        members = step.members[
            (step.tier.astype(np.int64) << 32 | rank[step.following]).argsort()
        ]
        slots = concat_ranges(step.groups, step.sizes)
        suffixes[slots], rank[members] = members, slots + 1
    return suffixes


class _GroupingStep(NamedTuple):
    """The groups finalized in one step, one per text.

    Each member consists of one or more repetitions of its group's prefix, then the suffix at `following`.
    `tier` is the group's first slot plus the number of additional repetitions. Members are sorted by
    `tier` first and by the rank of `following` second.
    """

    groups: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    tier: np.ndarray
    following: np.ndarray


class _SuffixGrouper:
    """Phase one of the sort. A group is a range of suffix array slots, identified by its first slot.

    The prefixes of the unprocessed positions partition their text, so these positions are kept in a linked
    list, in which a position's previous smaller suffix is its nearest predecessor outside its group.
    A group's members are stored in `pool` in text order; those that have moved up are skipped on read.
    """

    def __init__(self, texts: TextBatch) -> None:
        self.outside = size = len(texts.data)
        is_nonempty = texts.lengths > 0
        self.text_starts = texts.offsets[:-1][is_nonempty]
        self.text_ends = texts.offsets[1:][is_nonempty]
        self.before = np.arange(-1, size, dtype=np.int32)
        self.after = np.arange(1, size + 2, dtype=np.int32)
        self.before[self.text_starts] = self.after[self.text_ends - 1] = self.outside

        self.pool = np.empty(2 * size, np.int32)
        self.pooled = 0
        self.group_of, self.group_ending_at, self.size, self.listed_at, self.listed = (
            np.empty((5, size + 1), np.int32)
        )
        sort_keys = (lengths_to_segment_ids(texts.lengths) << 8 | texts.data) << 31
        sort_keys |= np.arange(size)
        sort_keys.sort()
        groups, sizes = find_runs(sort_keys >> 31)
        self._open_groups(groups, sizes, groups, sort_keys & 2**31 - 1)

    def finish_all(self) -> list[_GroupingStep]:
        """Finalize the groups of every text in descending order."""
        steps = []
        upper_bounds = self.text_ends
        lower_bounds = self.text_starts
        while len(upper_bounds):
            groups = self.group_ending_at[upper_bounds].astype(np.int64)
            steps.append(self._finish(groups, upper_bounds - groups))
            has_more = groups > lower_bounds
            upper_bounds = groups[has_more]
            lower_bounds = lower_bounds[has_more]
        return steps

    def _finish(self, groups: np.ndarray, sizes: np.ndarray) -> _GroupingStep:
        pool_counts = self.listed[groups]
        members = self.pool[concat_ranges(self.listed_at[groups], pool_counts)]
        members = members[self.group_of.take(members) == groups.repeat(pool_counts)]

        predecessors = self.before.take(members)
        is_run_start = np.empty(len(members), bool)
        is_run_start[0] = True
        np.not_equal(predecessors[1:], members[:-1], out=is_run_start[1:])
        run_starts, run_lengths = find_runs_from_mask(is_run_start)
        run_last_idx = run_starts + run_lengths - 1
        prev_smaller = predecessors[run_starts]
        following = self.after.take(members[run_last_idx])
        self.after.put(prev_smaller, following)
        self.before.put(following, prev_smaller)
        has_prev_smaller = prev_smaller != self.outside
        self._move_up(prev_smaller[has_prev_smaller], run_lengths[has_prev_smaller])

        tier = (
            groups.repeat(sizes)
            + run_last_idx.repeat(run_lengths)
            - np.arange(len(members))
        )
        return _GroupingStep(
            groups, sizes, members, tier.astype(np.int32), following.repeat(run_lengths)
        )

    def _move_up(self, positions: np.ndarray, append_counts: np.ndarray) -> None:
        """Split positions into new groups at the top of their current ones, ordered by ascending append count."""
        keys = self.group_of.take(positions).astype(np.int64) << 32 | append_counts
        order = keys.argsort(kind="stable")
        keys = keys[order]
        run_starts, sizes = find_runs(keys)
        old_groups = keys[run_starts] >> 32
        offsets_from_end = keys.searchsorted(old_groups + 1 << 32) - run_starts
        new_groups = old_groups + self.size[old_groups] - offsets_from_end
        first_split_idx, _ = find_runs(old_groups)
        old_groups = old_groups[first_split_idx]
        old_ends = new_groups[first_split_idx]
        self.size[old_groups] = old_ends - old_groups
        is_nonempty = old_ends > old_groups
        self.group_ending_at[old_ends[is_nonempty]] = old_groups[is_nonempty]
        self._open_groups(new_groups, sizes, run_starts, positions[order])

    def _open_groups(
        self,
        groups: np.ndarray,
        sizes: np.ndarray,
        member_offsets: np.ndarray,
        members: np.ndarray,
    ) -> None:
        self.size[groups] = self.listed[groups] = sizes
        self.listed_at[groups] = member_offsets + self.pooled
        self.group_ending_at[groups + sizes] = groups
        self.group_of.put(members, groups.repeat(sizes))
        self.pool[self.pooled : self.pooled + len(members)] = members
        self.pooled += len(members)
