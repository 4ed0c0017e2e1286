"""Score, mood, time and feature expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodlens.functions.parsing import _col

# Mood bounds on the compound score: <= first is Dark, < second Neutral,
# < third Positive, anything higher Inspirational.
MOOD_CUTS = (-0.35, 0.15, 0.45)
MOODS = ("Dark", "Neutral", "Positive", "Inspirational")

# Epoch seconds representable as a timestamp (0001-01-01 .. 9999-12-31 23:59:59).
_MIN_EPOCH_S = -62135596800
_MAX_EPOCH_S = 253402300799


def mood_bucket(compound: Column | str, cuts: Sequence[float] = MOOD_CUTS) -> Column:
    """Bucket a score into one of four moods; NULL stays NULL."""
    c = _col(compound)
    lo, mid, hi = cuts
    return (
        F.when(c <= lo, F.lit(MOODS[0]))
        .when(c < mid, F.lit(MOODS[1]))
        .when(c < hi, F.lit(MOODS[2]))
        .when(c.isNotNull(), F.lit(MOODS[3]))
    )


def epoch_to_ts(epoch_s: Column | str) -> Column:
    """Epoch seconds as a UTC wall-clock ``TIMESTAMP_NTZ``.

    Independent of the session time zone.  Seconds outside the timestamp range
    give NULL instead of an overflow error.
    """
    s = _col(epoch_s)
    origin = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.when(s.between(_MIN_EPOCH_S, _MAX_EPOCH_S), F.timestamp_add("SECOND", s, origin))


def date_to_ts(day: Column | str) -> Column:
    """Midnight starting the day, as ``TIMESTAMP_NTZ``."""
    return _col(day).cast("timestamp_ntz")


def cyclic_year(year: Column | str, origin: int = 2000, scale: float = 10.0) -> tuple[Column, Column]:
    """Sine and cosine of ``(year - origin) / scale``."""
    d = (_col(year) - F.lit(origin)).cast("double") / F.lit(float(scale))
    return F.sin(d), F.cos(d)


def intensity(compound: Column | str) -> Column:
    """Absolute score; NULL counts as 0."""
    return F.coalesce(F.abs(_col(compound)), F.lit(0.0))
