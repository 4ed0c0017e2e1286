"""The explorer's queries over a predictions table.

Input rows carry show_id, title, genre, release_year and compound (a
``cluster`` column may be present and is ignored).  Every query stays a lazy
Spark plan; nothing is collected except the two-number year range that sets
the default selection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlens.functions import intensity
from moodlens.operators.projections import drop_incomplete, select_available
from moodlens.operators.ranking import global_positions

EXPLORER_COLUMNS = ["show_id", "title", "genre", "release_year", "compound"]
NO_YEAR_RANGE = (0, 3000)


def id_column(df: DataFrame) -> str:
    """The title id: the catalogue's ``show_id``, or ``movie_id`` for corpus A titles."""
    return "show_id" if "show_id" in df.columns else "movie_id"


def _columns(df: DataFrame) -> list[str]:
    return [id_column(df), *EXPLORER_COLUMNS[1:]]


def fill_defaults(predictions: DataFrame) -> DataFrame:
    """Drop untitled rows; a missing year becomes 0 and a missing genre ``Unknown``.

    Any table with a title and a genre will do; an absent year or score
    column counts as missing values.
    """
    key = id_column(predictions)
    loaded = select_available(predictions, [key, *EXPLORER_COLUMNS[1:]], required=(key, "title", "genre"))
    for c, t in (("release_year", "int"), ("compound", "double")):
        if c not in loaded.columns:
            loaded = loaded.withColumn(c, F.lit(None).cast(t))
    return drop_incomplete(loaded, ["title"]).select(
        key,
        "title",
        F.coalesce(F.col("genre"), F.lit("Unknown")).alias("genre"),
        F.coalesce(F.col("release_year"), F.lit(0)).cast("int").alias("release_year"),
        F.col("compound").cast("double").alias("compound"),
    )


def search_titles(df: DataFrame, pattern: str | None) -> DataFrame:
    """Keep titles matching a Java regular expression anywhere, ignoring case.

    The pattern is stripped first; a blank pattern keeps every row; a NULL
    title never matches; an invalid pattern raises an error.
    """
    p = (pattern or "").strip()
    if not p:
        return df
    return df.where(F.col("title").rlike("(?iu)" + p))


def filter_genre_years(df: DataFrame, genre: str, lo: int, hi: int) -> DataFrame:
    """Rows of exactly this genre with ``lo <= release_year <= hi``."""
    return df.where((F.col("genre") == genre) & F.col("release_year").between(lo, hi))


def _intensity_order(id_col: str = "show_id"):
    return (
        F.col("intensity").desc_nulls_last(),
        F.col("release_year").desc_nulls_last(),
        F.col("compound").asc_nulls_last(),
        F.col(id_col).asc_nulls_last(),
    )


def top_by_intensity(df: DataFrame, n: int = 50, group_col: str | None = None) -> DataFrame:
    """The ``n`` strongest scores (absolute value), then newest, then lowest score, then id.

    Adds ``intensity`` and a 1-based ``rank`` (within ``group_col`` if given).
    Every task keeps only its own top ``n`` before rows meet in the final
    ranking, whatever ``n`` is.
    """
    scored = df.withColumn("intensity", intensity("compound"))
    order = _intensity_order(id_column(df))
    if group_col is None:
        return scored.orderBy(*order).limit(n).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    w = Window.partitionBy(group_col).orderBy(*order)
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def explore(df: DataFrame, genre: str, years: tuple[int, int], pattern: str = "", n: int = 50) -> DataFrame:
    """The explorer's list for one selection: rank, show_id, title, genre, release_year, compound."""
    lo, hi = years
    chosen = search_titles(filter_genre_years(df, genre, lo, hi), pattern)
    return top_by_intensity(chosen, n).select("rank", *_columns(df)[:3], "release_year", "compound")


@dataclass(frozen=True)
class Selection:
    """What a user picks in the explorer; without a genre or years, the defaults hold."""

    genre: str | None = None
    years: tuple[int, int] | None = None
    pattern: str = ""
    n: int = 50


def explore_selections(df: DataFrame, selections: Sequence[Selection]) -> DataFrame:
    """The lists of one or more selections, told apart by ``selection``, their number from 1."""
    first_genre, all_years = df.agg(F.min("genre")).first()[0], default_years(df)
    lists = [
        explore(df, s.genre or first_genre, s.years or all_years, s.pattern, s.n).select(F.lit(k).alias("selection"), "*")
        for k, s in enumerate(selections, 1)
    ]
    return reduce(DataFrame.unionByName, lists)


def genre_list(df: DataFrame) -> DataFrame:
    """Distinct genres in code-point order with a 1-based position; the first is the default."""
    genres = df.where(F.col("genre").isNotNull()).select("genre").distinct()
    pos = F.row_number().over(Window.orderBy("genre"))
    return genres.withColumn("position", pos.cast("int")).withColumn("is_default", F.col("position") == 1)


def genre_count(df: DataFrame, genre: str) -> DataFrame:
    """One row: the genre and its titles before year and title filters."""
    return df.agg(F.count_if(F.col("genre") == genre).alias("titles")).select(
        F.lit(genre).alias("genre"), "titles"
    )


def year_bounds(df: DataFrame) -> DataFrame:
    """One row: least positive year and greatest year, or (0, 3000) without a positive year."""
    agg = df.agg(
        F.min(F.when(F.col("release_year") > 0, F.col("release_year"))).alias("lo"),
        F.max("release_year").alias("hi"),
    )
    none = F.col("lo").isNull()
    return agg.select(
        F.when(none, F.lit(NO_YEAR_RANGE[0])).otherwise(F.col("lo")).cast("int").alias("lo"),
        F.when(none, F.lit(NO_YEAR_RANGE[1])).otherwise(F.col("hi")).cast("int").alias("hi"),
    )


def default_years(df: DataFrame) -> tuple[int, int]:
    """The default year range as two numbers (one aggregated row)."""
    row = year_bounds(df).first()
    return int(row["lo"]), int(row["hi"])


def selection_kpis(top: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """One row, or one per group: rows shown, mean score (NULL if none) and newest positive year."""
    return top.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows_shown"),
        F.avg("compound").alias("mean_compound"),
        F.max(F.when(F.col("release_year") > 0, F.col("release_year"))).cast("int").alias("newest_year"),
    )


def sort_catalog(df: DataFrame) -> DataFrame:
    """All rows in the explorer's base order (genre, year, score, id; NULLs last) with ``position``."""
    cols = _columns(df)
    order = [F.col(c).asc_nulls_last() for c in ("genre", "release_year", "compound", cols[0])]
    return global_positions(df.select(*cols), order).select("position", *cols)


def explore_all_genres(df: DataFrame, n: int = 50) -> DataFrame:
    """Every genre's default list at once: default years, no pattern, top ``n`` each."""
    lo, hi = default_years(df)
    chosen = df.where(F.col("genre").isNotNull() & F.col("release_year").between(lo, hi))
    top = top_by_intensity(chosen, n, group_col="genre")
    return top.select("genre", "rank", id_column(df), "title", "release_year", "compound")
