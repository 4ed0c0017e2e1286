"""Counting the set bits of groups of hashes, position by position."""

from __future__ import annotations

import numpy as np

#: Hashes whose bits add up in a byte without overflow.
MOST = 255


def bit_sums(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For groups of ``sizes`` (one or more) 8-byte hashes in a row, how many have each of the 64 bits set.

    Eight positions are added at a time, as the bytes of one number, in parts of
    at most MOST hashes.
    """
    ends = np.cumsum(sizes)
    parts = -(-sizes // MOST)
    first = np.cumsum(parts) - parts
    within = np.arange(parts.sum()) - np.repeat(first, parts)
    starts = np.repeat(ends - sizes, parts) + MOST * within
    lanes = np.unpackbits(hashes.reshape(-1, 8), axis=1).view(np.uint64)
    sums = np.add.reduceat(lanes, starts, axis=0).view(np.uint8)
    return np.add.reduceat(sums.astype(np.int32), first, axis=0)
