"""Histograms with round bin widths, at most ``max_bins`` bins per group.

The step is the least of 1, 2 or 5 times a power of ten whose bins
``[j*step, (j+1)*step)`` cover the values in at most ``max_bins`` bins; a
maximum lying on an edge joins the bin below; a single distinct value gives
one bin with both edges at that value; empty bins are left out.

Rows are first counted per (group, value), so any input size shrinks to at
most one row per distinct value before the per-group minimum and maximum are
taken; values are integers, so edges are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Candidate steps: 1, 2 and 5 times 10**e for e = 0..17 (all fit in a long).
_STEPS = [m * 10**e for e in range(18) for m in (1, 2, 5)]


def _floor_div(a: Column, s: Column) -> Column:
    return ((a - F.pmod(a, s)) / s).cast("long")


def _ceil_div(a: Column, s: Column) -> Column:
    return -_floor_div(-a, s)


def histogram(
    df: DataFrame, value: Column, group_cols: Sequence[str] = (), max_bins: int = 20
) -> DataFrame:
    """Counts per bin of an integer ``value``: group columns, bin_lo, bin_hi, titles."""
    counts = df.groupBy(*group_cols, value.cast("long").alias("v")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.where(F.col("v").isNotNull())
    w = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    lo, hi = F.min("v").over(w), F.max("v").over(w)
    ranged = counts.withColumn("lo", lo).withColumn("hi", hi)
    steps = F.array(*[F.lit(s).cast("long") for s in _STEPS])
    fits = F.filter(steps, lambda s: _ceil_div(F.col("hi"), s) - _floor_div(F.col("lo"), s) <= max_bins)
    ranged = ranged.withColumn("step", F.get(fits, 0))
    s = F.col("step")
    on_top_edge = (F.col("v") == F.col("hi")) & (F.pmod(F.col("hi"), s) == 0) & (F.col("hi") > F.col("lo"))
    j = _floor_div(F.col("v"), s) - F.when(on_top_edge, F.lit(1)).otherwise(F.lit(0))
    single = F.col("lo") == F.col("hi")
    bin_lo = F.when(single, F.col("v")).otherwise(j * s)
    bin_hi = F.when(single, F.col("v")).otherwise((j + 1) * s)
    return ranged.groupBy(*group_cols, bin_lo.alias("bin_lo"), bin_hi.alias("bin_hi")).agg(
        F.sum("n").alias("titles")
    )


def score_histogram(df: DataFrame, group_cols: Sequence[str] = (), max_bins: int = 20) -> DataFrame:
    """Histogram of ``compound`` in units of 1e-4, edges reported as scores."""
    v = F.round(F.col("compound") * 10000).cast("long")
    h = histogram(df, v, group_cols, max_bins)
    return h.select(
        *group_cols,
        (F.col("bin_lo") / 10000.0).alias("bin_lo"),
        (F.col("bin_hi") / 10000.0).alias("bin_hi"),
        "titles",
    )


def year_histogram(df: DataFrame, group_cols: Sequence[str] = (), max_bins: int = 20) -> DataFrame:
    """Histogram of positive ``release_year`` values, integer edges."""
    h = histogram(df.where(F.col("release_year") > 0), F.col("release_year"), group_cols, max_bins)
    return h.select(
        *group_cols, F.col("bin_lo").cast("int").alias("bin_lo"), F.col("bin_hi").cast("int").alias("bin_hi"), "titles"
    )
