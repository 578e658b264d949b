"""Golomb-Rice coding of sorted 64-bit values.

Gaps between neighbours are split at ``k`` bits: the low bits are packed as they are,
the high part is written in unary.  With ``k`` near the logarithm of the mean gap this
takes about two bits more than the information in a random set.

Layout: ``count`` (u64), first value (u64), ``k`` (u8), length of the unary part in bytes
(u64), unary bits, low bits.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<QQBQ")


def encode_sorted(values: np.ndarray) -> bytes:
    """Code strictly or weakly increasing ``uint64`` values."""
    n = len(values)
    if n == 0:
        return _HEAD.pack(0, 0, 0, 0)
    gaps = np.diff(values)
    mean = int(values[-1] - values[0]) // max(1, n - 1)
    k = min(63, max(0, mean.bit_length() - 1))
    high = (gaps >> np.uint64(k)).astype(np.int64)
    unary = np.zeros(int(high.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(high + 1) - 1] = 1
    unary = np.packbits(unary).tobytes()
    low = np.unpackbits(gaps.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)[:, 64 - k:]
    return _HEAD.pack(n, int(values[0]), k, len(unary)) + unary + np.packbits(low).tobytes()


def decode_sorted(data: bytes) -> np.ndarray:
    """The values that :func:`encode_sorted` coded."""
    n, first, k, size = _HEAD.unpack_from(data)
    if n == 0:
        return np.zeros(0, np.uint64)
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, _HEAD.size))
    ends = np.flatnonzero(bits)[:n - 1]
    high = (np.diff(ends, prepend=-1) - 1).astype(np.uint64)
    low = np.zeros((n - 1, 64), np.uint8)
    packed = np.frombuffer(data, np.uint8, offset=_HEAD.size + size)
    low[:, 64 - k:] = np.unpackbits(packed, count=(n - 1) * k).reshape(n - 1, k)
    low = np.packbits(low, axis=1).view(">u8").ravel().astype(np.uint64)
    gaps = (high << np.uint64(k)) | low
    return np.cumsum(np.concatenate([np.array([first], np.uint64), gaps]), dtype=np.uint64)
