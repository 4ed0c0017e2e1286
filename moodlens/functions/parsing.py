"""Typing raw text fields without ever failing a row.

All inputs arrive as text.  Every parser here returns NULL for text it cannot
read, so a malformed value never aborts a job and never drops its row, whether
or not the session runs with ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed around numbers and dates: space, tab, newline, vertical
# tab, form feed and carriage return.
_WS_CHARS = " \t\n\x0b\f\r"

_DIGITS = "0123456789"


def _only(t: Column, allowed: str) -> Column:
    """True when every character of ``t`` is one of ``allowed`` (a character map, no regex)."""
    return F.translate(t, allowed, "") == ""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove outer white space (space, tab, CR, LF, VT, FF)."""
    return F.btrim(_col(c), F.lit(_WS_CHARS))


def parse_int(c: Column | str) -> Column:
    """Trimmed text made of an optional sign and digits, as a 32-bit int.

    Anything else, including overflow, decimals like ``'4.0'`` and NULL,
    gives NULL.
    """
    t = strip_ws(c)
    return F.when(_only(t, _DIGITS + "+-"), t.try_cast("int"))


def parse_bigint(c: Column | str) -> Column:
    """As :func:`parse_int`, for 64-bit values."""
    t = strip_ws(c)
    return F.when(_only(t, _DIGITS + "+-"), t.try_cast("bigint"))


def parse_double(c: Column | str) -> Column:
    """Trimmed plain decimal number (optional exponent) as a double, else NULL.

    Only digits, signs, a point and an exponent mark may appear, so spellings
    a bare cast would accept (``'4.5d'``, hex floats, ``'Infinity'``) are
    rejected; the cast itself rejects malformed arrangements such as ``'1e'``.
    """
    t = strip_ws(c)
    return F.when(_only(t, _DIGITS + "+-.eE"), t.try_cast("double"))


def parse_digits_int(c: Column | str) -> Column:
    """Text made only of ASCII digits (no sign, no blanks) as an int, else NULL."""
    c = _col(c)
    return F.when((F.length(c) > 0) & _only(c, _DIGITS), c.try_cast("int"))


def parse_iso_day(c: Column | str) -> Column:
    """Trimmed ``yyyy-MM-dd`` text as a date; impossible days give NULL."""
    t = strip_ws(c)
    shape = (
        (F.length(t) == 10)
        & (F.substring(t, 5, 1) == "-")
        & (F.substring(t, 8, 1) == "-")
        & _only(t, _DIGITS + "-")
    )
    return F.when(shape, F.try_to_date(t, "yyyy-MM-dd"))


def repair_epoch(c: Column | str) -> Column:
    """Keep only the ASCII digits of a damaged epoch text and read them.

    Signs and decimal points are deleted with everything else, so ``'-1.5'``
    reads as 15.  No digits, NULL, or more digits than a 64-bit value holds
    give NULL.
    """
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def is_clean_epoch(c: Column | str) -> Column:
    """True when the text is non-empty and made only of ASCII digits."""
    c = _col(c)
    return F.coalesce((F.length(c) > 0) & _only(c, _DIGITS), F.lit(False))
