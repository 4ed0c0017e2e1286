"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a narrow lookup table (a few ids and short strings) may hold and still
# be shipped whole to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    The count stops at ``max_rows + 1`` rows, so the check stays cheap for
    large inputs.  Call it on stored or cached tables: the check runs the
    plan once.  Beyond the bound the frame is returned unmarked and the join
    falls back to a shuffle, where adaptive execution handles skew.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
