"""Counting quotient filters over word n-grams: exact counters in sorted, compact form.

An n-gram is three word numbers below ``2**bits`` (0 stands for no third word).  :func:`scramble` permutes
these triples invertibly, so that equal n-grams meet and different ones spread evenly.  The leading
bits of the result are the quotient, which names the filter that counts the n-gram; all remaining bits
are the remainder, which the filter stores in full.  Nothing is lost: :func:`unscramble` gives the words
back, and no two n-grams share a counter.  Filters of one quotient are merged by :func:`merge`.
"""

from __future__ import annotations

import numpy as np

MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)


def quotient_bits(bits: int, entries: int, size: int) -> int:
    """Bits for the quotient: filters hold about ``size`` of ``entries`` counters, with remainders of 64 bits at most."""
    return min(bits, max(3 * bits - 64, (entries // size).bit_length()))


def _mixed(a: np.ndarray, b: np.ndarray, turn: int, bits: int) -> np.ndarray:
    """Depends on every bit of ``a`` and ``b``; below ``2**bits``."""
    h = (a + np.uint64(turn)) * np.uint64(MULTIPLIERS[turn % 4]) ^ b * np.uint64(MULTIPLIERS[(turn + 1) % 4])
    h = (h ^ (h >> np.uint64(29))) * np.uint64(MULTIPLIERS[(turn + 2) % 4])
    return (h ^ (h >> np.uint64(32))) & np.uint64(2 ** bits - 1)


def scramble(words: list[np.ndarray], bits: int) -> list[np.ndarray]:
    """Change each of the three numbers by what the other two say, twice; each step can be undone."""
    w = list(words)
    for turn in range(6):
        w[turn % 3] = w[turn % 3] ^ _mixed(w[(turn + 1) % 3], w[(turn + 2) % 3], turn, bits)
    return w


def unscramble(words: list[np.ndarray], bits: int) -> list[np.ndarray]:
    w = list(words)
    for turn in reversed(range(6)):
        w[turn % 3] = w[turn % 3] ^ _mixed(w[(turn + 1) % 3], w[(turn + 2) % 3], turn, bits)
    return w


def split(words: list[np.ndarray], bits: int, quotient: int) -> tuple[np.ndarray, np.ndarray]:
    """Quotient and remainder of n-grams."""
    a, b, c = scramble(words, bits)
    low = np.uint64(bits - quotient)
    # With no quotient the whole of ``a`` remains; the shifts stay below 64 as 3 * bits - quotient <= 64.
    rest = ((a & np.uint64((1 << (bits - quotient)) - 1)) << np.uint64(2 * bits)) if bits > quotient else np.zeros_like(a)
    return a >> low, rest | b << np.uint64(bits) | c


def join(quotients: np.ndarray, remainders: np.ndarray, bits: int, quotient: int) -> list[np.ndarray]:
    """The word numbers of n-grams, from quotient and remainder."""
    mask = np.uint64(2 ** bits - 1)
    rest = remainders >> np.uint64(2 * bits) if bits > quotient else np.zeros_like(remainders)
    return unscramble([quotients << np.uint64(bits - quotient) | rest, remainders >> np.uint64(bits) & mask, remainders & mask], bits)


def narrow(remainders: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of each remainder; the others are zero."""
    return remainders.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def widen(remainders: bytes, width: int) -> np.ndarray:
    whole = np.zeros((len(remainders) // width, 8), np.uint8)
    whole[:, :width] = np.frombuffer(remainders, np.uint8).reshape(-1, width)
    return whole.view("<u8").ravel()


def merge(remainders: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One sorted filter from the entries of several: equal remainders add up their counts."""
    if not len(remainders):
        return remainders, counts
    order = np.argsort(remainders, kind="stable")
    remainders, counts = remainders[order], counts[order]
    first = np.flatnonzero(np.append(True, remainders[1:] != remainders[:-1]))
    return remainders[first], np.add.reduceat(counts, first)
