"""The binary Golay code of length 23 as a fuzzy hash.

Every 23-bit word lies within 3 bits of exactly one of the 4096 codewords.  The
codewords nearest to a word and to its 23 neighbours are its keys, one to six of
them.  Two words that differ in at most 2 bits share a key: that of a word
between them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

LENGTH, CHECK = 23, 11
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1


def _remainder(word: int) -> int:
    for bit in range(LENGTH - 1, CHECK - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK)
    return word


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of words by their upper 12 bits, and the error that each remainder stands for."""
    upper = np.array([_remainder(m << CHECK) for m in range(1 << (LENGTH - CHECK))], np.uint32)
    errors = np.zeros(1 << CHECK, np.uint32)
    for weight in (1, 2, 3):
        for bits in combinations(range(LENGTH), weight):
            error = sum(1 << b for b in bits)
            errors[upper[error >> CHECK] ^ (error & ((1 << CHECK) - 1))] = error
    return upper, errors


UPPER, ERRORS = _tables()


def nearest(words: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the codeword nearest to each 23-bit word."""
    words = words.astype(np.uint32)
    remainder = UPPER[words >> CHECK] ^ (words & np.uint32((1 << CHECK) - 1))
    return (words ^ ERRORS[remainder]) >> CHECK


def keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``words`` and keys, one entry for each key of a word."""
    around = np.concatenate([[0], 1 << np.arange(LENGTH)]).astype(np.uint32)
    near = np.sort(nearest(words.astype(np.uint32)[:, None] ^ around), axis=1)
    new = np.ones(near.shape, bool)
    new[:, 1:] = near[:, 1:] != near[:, :-1]
    return np.nonzero(new)[0], near[new]
