"""A fixed-size set of hashes that tasks can carry.

It tells which rows may matter to a join before they are shuffled.  Hashes that
were put in are always found; others are found the more often the fuller it is,
so it saves work and never decides.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 24


def bitmap_of(rows: DataFrame, key: Column) -> np.ndarray:
    """The upper bits of the hashes ``key`` (longs): 2 MB, however many there are."""
    bit = F.shiftrightunsigned(key, 64 - BITS)
    words = (
        rows.select(bit.alias("bit"))
        .groupBy(F.shiftright("bit", 5).alias("at"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 32 as int))")).alias("bits"))
        .toPandas()
    )
    packed = np.zeros(1 << (BITS - 5), np.uint32)
    packed[words["at"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)
    return packed


def may_have(packed: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each hash may have been put in."""
    bit = (keys.astype(np.int64).view(np.uint64) >> np.uint64(64 - BITS)).astype(np.int64)
    return (packed[bit >> 5] >> (bit & 31).astype(np.uint32) & 1).astype(bool)
