"""Title normalisation used to link the two corpora."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodlens.functions.parsing import _col

# A final "(dddd)" with any white space around it at the very end.
_TRAILING_YEAR_GROUP = r"\s*\(\d{4}\)\s*\z"
# One leading article, optionally after white space, when white space follows.
_LEADING_ARTICLE = r"^\s*(the|a|an)\s"
_NOT_KEY_CHAR = r"[^a-z0-9]"


def drop_year_and_article(title: Column | str) -> Column:
    """The title in lower case, without a trailing year and one leading article."""
    t = F.lower(F.regexp_replace(_col(title), _TRAILING_YEAR_GROUP, ""))
    return F.regexp_replace(t, _LEADING_ARTICLE, "")


def title_key(title: Column | str) -> Column:
    """Linkage key: drop a trailing year, lower-case, drop one leading article,
    then delete every character outside ``a-z0-9``.

    Accented and non-Latin letters vanish, so a wholly non-Latin title has the
    empty key, which callers must never treat as a match.
    """
    return F.regexp_replace(drop_year_and_article(title), _NOT_KEY_CHAR, "")


def last_year(title: Column | str) -> Column:
    """The four digits of the last ``(dddd)`` anywhere in the title, else NULL."""
    y = F.regexp_extract(_col(title), r"(?s).*\((\d{4})\)", 1)
    return F.nullif(y, F.lit("")).try_cast("int")


def trailing_year(title: Column | str) -> Column:
    """The four digits of a ``(dddd)`` followed only by white space, else NULL."""
    y = F.regexp_extract(_col(title), r"\((\d{4})\)\s*\z", 1)
    return F.nullif(y, F.lit("")).try_cast("int")


def trim_spaces(c: Column | str) -> Column:
    """Strip outer space characters only; tabs and other blanks stay."""
    return F.trim(_col(c))
