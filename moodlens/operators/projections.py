"""Projections shared by several jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a value in every one of ``cols``."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def select_available(df: DataFrame, wanted: Sequence[str], required: Sequence[str] = ()) -> DataFrame:
    """The ``wanted`` columns that exist, in the wanted order.

    A missing ``required`` column is an error naming it; other missing
    columns are skipped, so one reader serves tables of several shapes.
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df.select(*[c for c in wanted if c in df.columns])


def tag_source(df: DataFrame, name: str) -> DataFrame:
    """Add a constant ``source`` column naming where the rows come from."""
    return df.withColumn("source", F.lit(name))


def distinct_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The distinct non-NULL combinations of ``cols`` (partially de-duplicated per task)."""
    return drop_incomplete(df.select(*cols), cols).distinct()
