"""Non-recursive suffix array construction by grouping on Lyndon prefixes (Baier, 2016).

Phase one sorts suffixes into groups that share their longest Lyndon prefix. It groups by first byte, then
processes the groups in descending order. By the time a group is processed its prefix is complete; each member
points to its previous smaller suffix, which extends its own prefix by the member's and therefore moves up
into a new group. Phase two processes the groups in ascending order and sorts each one by the ranks of the
suffixes that follow the shared prefix, which are already known.

Each suffix is processed once and causes at most one move. To vectorize this in NumPy, many texts are sorted
together, one group per text per step, and the integer keys within a step are ordered by NumPy's sort.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillbook.llm.arrays import concat_ranges, find_runs, stable_argsort


class _GroupBatch(NamedTuple):
    """One finalized group per text, each occupying consecutive ranks from its `start`.

    A member consists of its Lyndon prefix, any repeats of that prefix, and the smaller suffix `rest`. Its `tier`
    is its group's start plus the number of repeats, since suffixes with fewer repeats sort first.
    """

    start: np.ndarray
    size: np.ndarray
    members: np.ndarray
    tier: np.ndarray
    rest: np.ndarray


class _SuffixGroups:
    """Suffixes partitioned into ordered groups, each identified by the first rank it occupies."""

    def __init__(self, keys: np.ndarray):
        n = len(keys)
        self.of, self._size, self._first, self._listed = np.empty((4, n), np.intp)
        self.ending_at = np.empty(n + 1, np.intp)
        # Member lists in text order, with lazy deletion: a suffix that changes group is skipped on read.
        self._lists = np.empty(2 * n, np.intp)
        self._used = 0
        order = stable_argsort(keys)
        starts, sizes = find_runs(keys[order])
        self._create(starts, order, starts, sizes)

    def members(self, groups: np.ndarray) -> np.ndarray:
        list_sizes = self._listed[groups]
        members = self._lists[concat_ranges(self._first[groups], list_sizes)]
        return members[self.of[members] == groups.repeat(list_sizes)]

    def promote(self, parents: np.ndarray, child_counts: np.ndarray) -> None:
        """Move `parents` to new groups at the top of their current groups, in ascending order of `child_counts`."""
        old_groups = self.of[parents]
        sort_key = old_groups * len(self.of) + child_counts
        order = sort_key.argsort(kind="stable")
        starts, sizes = find_runs(sort_key[order])
        old_groups = old_groups[order]
        source_groups = old_groups[starts]
        new_groups = (
            source_groups
            + self._size[source_groups]
            - (old_groups.searchsorted(source_groups, "right") - starts)
        )
        np.subtract.at(self._size, source_groups, sizes)
        nonempty_groups = source_groups[self._size[source_groups] > 0]
        self.ending_at[nonempty_groups + self._size[nonempty_groups]] = nonempty_groups
        self._create(new_groups, parents[order], starts, sizes)

    def _create(
        self,
        groups: np.ndarray,
        members: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self.of[members] = groups.repeat(sizes)
        self._size[groups] = self._listed[groups] = sizes
        self.ending_at[groups + sizes] = groups
        self._first[groups] = self._used + starts
        self._lists[self._used : self._used + len(members)] = members
        self._used += len(members)


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build the suffix arrays of the texts concatenated in the byte array `data`, using the same layout.

    Between two consecutive offsets, the result lists that text's positions in `data` in ascending suffix order.
    """
    # The sentinel before each text is its fallback previous smaller suffix and terminates the preceding text.
    sentinels = offsets + np.arange(len(offsets))
    text_ids = np.arange(len(offsets) - 1).repeat(np.diff(offsets))
    positions = np.arange(len(data)) + text_ids + 1
    keys = np.empty(sentinels[-1] + 1, np.intp)
    keys[sentinels] = 257 * np.arange(len(offsets))
    keys[positions] = 257 * text_ids + data + 1

    rank = np.zeros(len(keys), np.intp)
    for batch in reversed(list(_iter_lyndon_groups(keys, sentinels))):
        order = (batch.tier * len(keys) + rank[batch.rest]).argsort()
        rank[batch.members[order]] = concat_ranges(batch.start, batch.size)
    result = np.empty(len(data), np.intp)
    result[rank[positions] - text_ids - 1] = np.arange(len(data))
    return result


def _iter_lyndon_groups(
    keys: np.ndarray, sentinels: np.ndarray
) -> Iterator[_GroupBatch]:
    """Yield the Lyndon groups of all texts in descending order (phase one)."""
    groups = _SuffixGroups(keys)
    # Doubly linked list of unprocessed suffixes. Their current prefixes cover the text without overlap.
    prev_suffix = np.arange(len(keys)) - 1
    next_suffix = np.arange(len(keys)) + 1
    end, min_rank = sentinels[1:], sentinels[:-1] + 1
    while (unfinished := end > min_rank).any():
        end = end[unfinished]
        min_rank = min_rank[unfinished]
        start = groups.ending_at[end]
        members = groups.members(start)
        # A run of adjacent members repeats one prefix and shares its first member's previous smaller suffix.
        predecessors = prev_suffix[members]
        run_bounds = np.concatenate(
            ([True], predecessors[1:] != members[:-1], [True])
        ).nonzero()[0]
        last = run_bounds[1:] - 1
        child_counts = run_bounds[1:] - run_bounds[:-1]
        parents = predecessors[run_bounds[:-1]]
        rest = next_suffix[members[last]]
        next_suffix[parents], prev_suffix[rest] = rest, parents
        tier = (groups.of[members[last]] + last).repeat(child_counts) - np.arange(
            len(members)
        )
        yield _GroupBatch(start, end - start, members, tier, rest.repeat(child_counts))
        groups.promote(parents, child_counts)
        end = start
