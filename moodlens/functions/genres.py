"""Genre and category expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodlens.functions.parsing import _col

# Main-genre rules, tried in this order: the first rule with any of its words
# occurring in the lower-cased first category selects that genre; no hit
# selects "General".
MAIN_GENRE_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("drama",), "Drama"),
    (("comedy",), "Comedy"),
    (("romance",), "Romance"),
    (("action",), "Action"),
    (("thriller", "crime"), "Thriller"),
    (("document",), "Documentary"),
    (("animation", "anime"), "Animation"),
    (("family", "children"), "Family"),
    (("horror",), "Horror"),
    (("scifi", "sci-fi", "science", "fantasy"), "SciFiFantasy"),
)
FALLBACK_GENRE = "General"
NO_GENRES = "(no genres listed)"


def split_genres(genres: Column | str) -> Column:
    """Pipe-separated genres as an array; empty pieces and case are kept."""
    return F.split(_col(genres), r"\|")


def default_category(genres: Column | str) -> Column:
    """NULL or ``(no genres listed)`` become ``General``; other text is kept."""
    g = _col(genres)
    return F.when(g.isNull() | (g == NO_GENRES), F.lit(FALLBACK_GENRE)).otherwise(g)


def main_genre(
    categories: Column | str,
    rules: Sequence[tuple[Sequence[str], str]] = MAIN_GENRE_RULES,
    fallback: str = FALLBACK_GENRE,
) -> Column:
    """Map free-form category text to one main genre.

    Only the text before the first comma counts, so a pipe-separated list is
    matched as a whole and rule order, not list order, decides.
    """
    c = _col(categories)
    first = F.trim(F.substring_index(F.lower(c), ",", 1))
    out = None
    for words, genre in rules:
        hit = None
        for w in words:
            cond = first.contains(w)
            hit = cond if hit is None else (hit | cond)
        out = F.when(hit, F.lit(genre)) if out is None else out.when(hit, F.lit(genre))
    chain = out.otherwise(F.lit(fallback)) if out is not None else F.lit(fallback)
    return F.when(c.isNull() | (c == ""), F.lit(fallback)).otherwise(chain)


def synth_description(categories: Column | str, title: Column | str) -> Column:
    """``A movie tagged as <categories> titled <title>``; NULL parts are skipped."""
    return F.concat_ws(" ", F.lit("A movie tagged as"), _col(categories), F.lit("titled"), _col(title))
