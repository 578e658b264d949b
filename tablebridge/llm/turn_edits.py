"""The cheapest edits that bring a conversation's turns into order.

In order means: an optional system turn, then pairs of a user and an assistant turn; or no turns at all.
Every turn is kept (K), given the role that fits (R), or deleted (D), and empty turns may be inserted (I).
Of equally cheap repairs the one whose letters come first in ASCII order counts.

:func:`cheapest` is an iterative-deepening A* search.  It tries the edits depth-first in ASCII order under a
cost bound that rises until a path is found, so the first path is the answer.  A table of failed states,
with the largest budget each has failed with, keeps it from searching a state again in vain.  Turns are
searched in runs of limited length, from every state that a run may begin in to every state that it may
end in; :func:`joined` picks the cheapest chain of runs.  Long conversations so take linear time, and their
runs can be searched in different tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import zip_longest

#: States by the last turn: none yet, system, user, assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {(NONE, "s"): SYSTEM, (NONE, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: The state after a turn whose role may be chosen.
CHOSEN = {NONE: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
DONE = (NONE, ASSISTANT)
DELETE, INSERT, RENAME, CUT_OFF = 2, 5, 1, 5

Found = tuple[int, int, int, str]


def _least(turn: str) -> int:
    """A turn's cost if roles around it were no matter."""
    return 0 if turn in "sua" else RENAME if turn == "-" else DELETE


@lru_cache(1 << 17)
def cheapest(turns: str, begin: int, end: int) -> tuple[int, str] | None:
    """Cost and letters of the best edits of ``turns`` that lead from state ``begin`` to state ``end``.

    A turn is written as its role's initial (``s``, ``u``, ``a``, else ``-``), in upper case (``_`` for ``-``) if its text
    breaks off, or as ``x`` if it must be deleted.
    """
    n = len(turns)
    ahead = [0] * (n + 1)
    for i in reversed(range(n)):
        ahead[i] = ahead[i + 1] + _least(turns[i])
    failed: dict[tuple[int, int], int] = {}

    def search(i: int, state: int, left: int) -> str | None:
        # The states before a user turn are never reached again.
        if left < ahead[i] or end < USER and state > end or failed.get((i, state), -1) >= left:
            return None
        if i == n and state == end:
            return ""
        turn = turns[i] if i < n else ""
        price = CUT_OFF * (turn.isupper() or turn == "_")
        if turn and (rest := search(i + 1, state, left - DELETE)) is not None:
            return "D" + rest
        if (rest := search(i, CHOSEN[state], left - INSERT)) is not None:
            return "I" + rest
        if turn and turn != "x":
            kept = KEPT.get((state, turn.lower()))
            if kept is not None and (rest := search(i + 1, kept, left - price)) is not None:
                return "K" + rest
            if (rest := search(i + 1, CHOSEN[state], left - RENAME - price)) is not None:
                return "R" + rest
        failed[i, state] = left
        return None

    # Deleting all turns and inserting two reaches every state that can be reached, but for one kept system turn.
    for bound in range(ahead[0], DELETE * n + 2 * INSERT + 1):
        if (path := search(0, begin, bound)) is not None:
            return bound, path
    return None


def runs(turns: str, first: bool) -> list[Found]:
    """``(begin, end, cost, letters)`` for all states that a run of turns can lead from and to."""
    begins = [NONE] if first else range(4)
    # Only a kept system turn leads to its state; the states before a user turn are never reached again.
    ends = {b: [e for e in range(4) if e >= USER or e == b or b < e and "s" in turns.lower()] for b in begins}
    return [(b, e, *found) for b in begins for e in ends[b] if (found := cheapest(turns, b, e))]


def _letters(chain: tuple) -> Iterator[str]:
    while chain:
        yield from chain[0]
        chain = chain[1]


def _before(a: tuple, b: tuple) -> bool:
    """Whether the letters of chain ``a`` come before those of ``b``."""
    return next((x < y for x, y in zip_longest(_letters(a), _letters(b), fillvalue="") if x != y), False)


def joined(parts: list[list[Found]]) -> tuple[int, str]:
    """Cost and letters of the best chain through the :func:`runs` of a whole conversation."""
    best: dict[int, tuple[int, tuple]] = {state: (0, ()) for state in DONE}
    for part in reversed(parts):
        ahead, best = best, {}
        for begin, end, cost, letters in part:
            if end in ahead:
                cost, chain = cost + ahead[end][0], (letters, ahead[end][1])
                if begin not in best or cost < best[begin][0] or cost == best[begin][0] and _before(chain, best[begin][1]):
                    best[begin] = cost, chain
    return best[NONE][0], "".join(_letters(best[NONE][1]))


def applied(turns: str, letters: str) -> Iterator[tuple[int | None, str | None]]:
    """The repaired turns: each one's number in ``turns`` (None if inserted) and its new role (None if kept)."""
    i, state = 0, NONE
    for letter in letters:
        if letter == "K":
            state = KEPT[state, turns[i].lower()]
        elif letter != "D":
            state = CHOSEN[state]
        if letter != "D":
            yield None if letter == "I" else i, None if letter == "K" else ROLES[state]
        i += letter != "I"
