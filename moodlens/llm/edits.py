"""Edit distances of many pairs of strings at once.

The table of a pair's distances is filled a column at a time, 64 rows as the bits of
one number, and each step is taken for all pairs together.  A pair is left as soon as
its distance must exceed its limit.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

#: Pairs that are compared together, and the numbers at most that say where each character is in their first strings.
PAIRS, CELLS = 2000, 3_000_000
#: Columns between two looks at which pairs are done.
STRIDE = 16

ONE, ALL = np.uint64(1), np.uint64(0xFFFFFFFFFFFFFFFF)


def within(a: Sequence[str], b: Sequence[str], most: np.ndarray) -> np.ndarray:
    """For each pair of strings that are not empty, whether ``most`` insertions, deletions and replacements or fewer turn one into the other."""
    found = np.zeros(len(a), bool)
    if not len(a):
        return found
    blocks = np.array([(len(x) + 63) // 64 for x in a])
    order = np.lexsort(([len(x) for x in b], blocks))
    letters = len(set().union(*a, *b))
    at = 0
    while at < len(order):
        some = order[at : at + max(1, min(PAIRS, CELLS // (letters * int(blocks[order[at]]))))]
        some = some[blocks[some] == blocks[some[0]]]
        found[some] = _columns([a[k] for k in some], [b[k] for k in some], most[some], int(blocks[some[0]]))
        at += len(some)
    return found


def _codes(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)


def _columns(a: list[str], b: list[str], most: np.ndarray, blocks: int) -> np.ndarray:
    """:func:`within` for pairs whose first strings take ``blocks`` numbers each."""
    rows, columns, pairs = np.array([*map(len, a)]), np.array([*map(len, b)]), np.arange(len(a))
    chars = np.concatenate([_codes(a), _codes(b)])
    known = np.bincount(chars) > 0
    chars, letters = (np.cumsum(known) - 1)[chars], int(known.sum())
    chars, others = chars[: rows.sum()], chars[rows.sum() :]
    place = np.arange(len(chars)) - np.repeat(np.cumsum(rows) - rows, rows)
    places = np.zeros((blocks, len(a) * letters), np.uint64)
    cell = np.repeat(pairs, rows) * letters + chars
    np.add.at(places.reshape(-1), place // 64 * places.shape[1] + cell, ONE << (place % 64).astype(np.uint64))
    text = np.zeros((columns.max(), len(a)), np.int64)
    text[np.arange(len(others)) - np.repeat(np.cumsum(columns) - columns, columns), np.repeat(pairs, columns)] = others
    text += pairs * letters

    found, distance, last = np.zeros(len(a), bool), rows.copy(), ((rows - 1) % 64).astype(np.uint64)
    up, down = np.full((blocks, len(a)), ALL), np.zeros((blocks, len(a)), np.uint64)
    for column in range(len(text)):
        if column % STRIDE == 0:
            left = columns - column
            found[pairs[left <= 0]] = (distance <= most)[left <= 0]
            going = (left > 0) & (distance - left <= most)  # each further column takes one off at best
            if not going.all():
                pairs, columns, distance, last, most = (x[going] for x in (pairs, columns, distance, last, most))
                up, down, text = up[:, going], down[:, going], text[:, going]
            if not len(pairs):
                return found
        more, less = ONE, np.uint64(0)  # whether the row above this block grows or falls by one in this column
        for block in range(blocks):
            here, rising, falling = places[block][text[column]], up[block], down[block]
            level = here | falling
            here |= less
            same = (((here & rising) + rising) ^ rising) | here
            right, left = falling | ~(same | rising), rising & same
            if block == blocks - 1:
                distance += ((right >> last & ONE).astype(np.int64) - (left >> last & ONE).astype(np.int64)) * (columns > column)
            right, more = right << ONE | more, right >> np.uint64(63)
            left, less = left << ONE | less, left >> np.uint64(63)
            up[block], down[block] = left | ~(level | right), right & level
    found[pairs] = distance <= most
    return found
