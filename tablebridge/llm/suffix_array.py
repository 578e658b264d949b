"""Linear-time suffix sorting by grouping, without recursion or renaming.

Suffixes are kept in groups, first by their first symbol.  From the largest group down, every suffix of a
group finds the nearest earlier suffix of a smaller group (its *previous smaller* pointer).  That suffix's
Lyndon prefix grows by the group's word, once for each suffix pointing at it, so it moves to a new
group right above its old one.  When all groups are done, each holds the suffixes with one Lyndon prefix.
A final sweep emits the suffix array: the suffix before each sorted one, and those its pointers lead to,
take the next places of their groups.
"""

from __future__ import annotations

import numpy as np


class _Group:
    """Suffixes with the same prefix, linked to the next smaller and the next larger group."""

    __slots__ = ("members", "below", "above", "done", "next")

    def __init__(self, members: list[int], below: _Group | None) -> None:
        self.members, self.below, self.above, self.done, self.next = members, below, None, False, 0
        if below is not None:
            self.above, below.above = below.above, self
        if self.above is not None:
            self.above.below = self


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of an integer sequence, in ascending order."""
    n = len(text) + 1  # one more symbol, smaller than all others, ends the text
    order = np.argsort(text, kind="stable")
    group = _Group([n - 1], None)
    of = [group] * n
    for members in np.split(order, np.flatnonzero(np.diff(text[order])) + 1) if n > 1 else []:
        group = _Group(members.tolist(), group)
        for i in group.members:
            of[i] = group
    previous, ranked = [-1] * n, []
    while group is not None:
        group.done = True
        group.members = members = sorted(i for i in group.members if of[i] is group)
        times: dict[int, int] = {}
        for i in members:
            j = i - 1
            while j >= 0 and of[j].done:
                j = previous[j]
            previous[i] = j
            if j >= 0:
                times[j] = times.get(j, 0) + 1
        moves: dict[tuple[int, _Group], list[int]] = {}
        for j, t in times.items():
            moves.setdefault((t, of[j]), []).append(j)
        # The more often the larger word follows, the higher the suffix: the lowest comes right above its old group.
        for t, old in sorted(moves, key=lambda k: -k[0]):
            new = _Group(moves[t, old], old)
            for j in new.members:
                of[j] = new
        ranked.append(group)
        group = group.below
    start = 0
    for group in reversed(ranked):
        group.next, start = start, start + len(group.members)
    out, placed = [n - 1] * n, bytearray(n)
    of[n - 1].next, placed[n - 1] = 1, 1
    for i in range(n):
        s = out[i] - 1
        while s >= 0 and not placed[s]:
            group, placed[s] = of[s], 1
            out[group.next] = s
            group.next += 1
            s = previous[s]
    return np.array(out[1:], np.int64)


def repeated_symbols(text: np.ndarray) -> list[np.ndarray]:
    """Positions of each symbol that occurs more than once, read off the suffix array.

    Neighbours in the suffix array with a common prefix start with the same symbol.
    """
    order = suffix_array(text)
    return [g for g in np.split(order, np.flatnonzero(np.diff(text[order])) + 1) if len(g) > 1] if len(order) else []
