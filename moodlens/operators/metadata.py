"""Title metadata for scoring: from the descriptive catalogue, or synthesised."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.functions import default_category, last_year, main_genre, parse_int, synth_description


def catalog_metadata(raw: DataFrame, kind: str = "movie") -> DataFrame:
    """Catalogue rows of one type (compared lower-cased, exactly) with a title.

    Columns: show_id, title, description, categories, release_year.
    Repeated titles under different ids stay separate rows.
    """
    return raw.where((F.lower("type") == kind) & F.col("title").isNotNull()).select(
        "show_id",
        "title",
        "description",
        F.col("listed_in").alias("categories"),
        parse_int("release_year").alias("release_year"),
    )


def fallback_metadata(movies: DataFrame) -> DataFrame:
    """The same columns derived from typed corpus A movies, NULL titles kept.

    Categories default to ``General``; the year is the last ``(dddd)`` in the
    title; the description is a sentence built from categories and title.
    """
    categories = default_category("genres")
    return movies.select(
        "movie_id",
        "title",
        synth_description(categories, F.col("title")).alias("description"),
        categories.alias("categories"),
        last_year("title").alias("release_year"),
    )


def with_main_genre(df: DataFrame, categories: str = "categories") -> DataFrame:
    """Add ``genre``, one of eleven main genres."""
    return df.withColumn("genre", main_genre(categories))
