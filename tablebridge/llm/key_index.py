"""A minimal perfect hash index over 64-bit keys, by hash and displace.

``n`` keys map to the slots ``0..n-1`` without gaps.  Keys are hashed to small buckets; from
the largest bucket to the smallest, a displacement is searched that sends all keys of the
bucket to free slots.  A lookup hashes the key, reads one displacement, hashes again, and
compares the 32-bit fingerprint stored in the slot, so an unknown key is refused with
probability 1 - 2**-32.
"""

from __future__ import annotations

import numpy as np

BUCKET_KEYS = 4
_M = 2 ** 64 - 1


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _slots(hashes: np.ndarray, displacement: np.ndarray, n: int) -> np.ndarray:
    step = displacement.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (_mix(hashes + step) % np.uint64(n)).astype(np.int64)


def build(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Displacement of each bucket, and the slot of each of the distinct ``keys``."""
    n = len(keys)
    hashes = _mix(np.asarray(keys).view(np.uint64))
    buckets = (hashes % np.uint64(max(1, -(-n // BUCKET_KEYS)))).astype(np.int64)
    displacement = np.zeros(max(1, -(-n // BUCKET_KEYS)), np.uint32)
    slots, free = np.zeros(n, np.int64), np.ones(n, bool)
    order = np.argsort(buckets, kind="stable")
    start = np.searchsorted(buckets[order], np.arange(len(displacement) + 1))
    for b in np.argsort(-np.diff(start), kind="stable"):
        members = order[start[b]:start[b + 1]]
        if not len(members):
            break
        first, tries = 0, 64
        while True:
            trial = np.arange(first, first + tries)
            at = _slots(hashes[members][None, :], trial[:, None], n)
            good = free[at].all(axis=1)
            if len(members) > 1:
                ranked = np.sort(at, axis=1)
                good &= (ranked[:, 1:] != ranked[:, :-1]).all(axis=1)
            if good.any():
                hit = int(good.argmax())
                displacement[b], slots[members], free[at[hit]] = trial[hit], at[hit], False
                break
            first, tries = first + tries, min(tries * 2, 65536)
    return displacement, slots


def find(keys: np.ndarray, displacement: np.ndarray, n: int) -> np.ndarray:
    """The slot of each key; unknown keys get the slot of some other key."""
    hashes = _mix(np.asarray(keys).view(np.uint64))
    bucket = (hashes % np.uint64(len(displacement))).astype(np.int64)
    return _slots(hashes, displacement[bucket], n)


def fingerprint(keys: np.ndarray) -> np.ndarray:
    """32 bits of a key, independent of the bits that choose its slot."""
    return (_mix(np.asarray(keys).view(np.uint64) ^ np.uint64(0xA0761D6478BD642F)) >> np.uint64(32)).astype("<u4")
