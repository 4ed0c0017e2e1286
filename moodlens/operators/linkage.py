"""Two-pass record linkage of corpus B titles to corpus A movies.

Pass one pairs titles with equal key and equal known year.  Pass two pairs the
titles pass one left alone on the key only, so a title without a year links to
every namesake.  The crosswalk is many-to-many.  The empty key (a title made
only of accents, symbols or non-Latin letters) never links: it would join all
such titles with each other and is also the one hot key of these joins.

Both catalogues are fixed-size tables, so these joins are planned by size:
broadcast when small, sort-merge otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions import title_key, trailing_year

PAIR_COLUMNS = ["b_id", "b_title", "b_year", "movie_id", "title", "a_year", "title_key"]


def keyed_b(titles_b: DataFrame) -> DataFrame:
    """Corpus B titles with their linkage key."""
    return titles_b.select("b_id", "b_title", "b_year", title_key("b_title").alias("title_key"))


def keyed_a(movies: DataFrame) -> DataFrame:
    """Corpus A movies with their linkage key and trailing year."""
    return movies.select(
        "movie_id", "title", trailing_year("title").alias("a_year"), title_key("title").alias("title_key")
    )


def _linkable(df: DataFrame) -> DataFrame:
    return df.where(F.col("title_key").isNotNull() & (F.col("title_key") != ""))


def match_strict(b: DataFrame, a: DataFrame) -> DataFrame:
    """Pairs with equal non-empty key and equal non-NULL years."""
    a_side = _linkable(a).where(F.col("a_year").isNotNull())
    b_side = _linkable(b).where(F.col("b_year").isNotNull())
    joined = b_side.join(
        a_side,
        (b_side["title_key"] == a_side["title_key"]) & (b_side["b_year"] == a_side["a_year"]),
        "inner",
    )
    return joined.select(
        b_side["b_id"], "b_title", "b_year", "movie_id", "title", "a_year", b_side["title_key"]
    )


def unmatched_titles(b: DataFrame, strict: DataFrame) -> DataFrame:
    """Corpus B titles whose id has no strict pair."""
    return b.join(strict.select("b_id"), "b_id", "left_anti").select("b_id", "b_title", "b_year", "title_key")


def match_fallback(unmatched: DataFrame, a: DataFrame) -> DataFrame:
    """Pairs of strictly unmatched titles with every movie of the same key."""
    return _linkable(unmatched).join(_linkable(a), "title_key", "inner").select(*PAIR_COLUMNS)


def link_passes(titles_b: DataFrame, movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(strict, fallback)`` pair tables for typed B titles and typed A movies."""
    b = keyed_b(titles_b)
    a = keyed_a(movies)
    strict = match_strict(b, a)
    fallback = match_fallback(unmatched_titles(b, strict), a)
    return strict, fallback


def union_matches(strict: DataFrame, fallback: DataFrame) -> DataFrame:
    """Bag union of the two passes' pairs."""
    return strict.unionByName(fallback)


def best_per_pair(matches: DataFrame) -> DataFrame:
    """One row per (b_id, movie_id): the row whose years agree, then the smallest field values.

    The passes share no b_id, so this only matters if an id repeats in a raw
    catalogue.  A partial aggregate, not a window: no sort of the pairs.
    """
    agree = F.coalesce(F.col("b_year") == F.col("a_year"), F.lit(False))
    best = F.min(
        F.struct(
            (~agree).alias("rank"),
            F.col("b_title"),
            F.col("b_year"),
            F.col("title"),
            F.col("a_year"),
            F.col("title_key"),
        )
    )
    return matches.groupBy("b_id", "movie_id").agg(best.alias("p")).select(
        "b_id", "p.b_title", "p.b_year", "movie_id", "p.title", "p.a_year", "p.title_key"
    )


def bridge(strict: DataFrame, fallback: DataFrame) -> DataFrame:
    """The crosswalk: both passes, one row per (b_id, movie_id)."""
    return best_per_pair(union_matches(strict, fallback))


def bridge_counts(titles_b: DataFrame, movies: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """One row: B titles, A titles and crosswalk pairs, counted in one pass."""
    tagged = (
        titles_b.select(F.lit("b").alias("side"))
        .unionByName(movies.select(F.lit("a").alias("side")))
        .unionByName(crosswalk.select(F.lit("p").alias("side")))
    )
    return tagged.agg(
        F.count_if(F.col("side") == "b").alias("b_titles"),
        F.count_if(F.col("side") == "a").alias("a_titles"),
        F.count_if(F.col("side") == "p").alias("pairs"),
    )


def link_pass_counts(spark: SparkSession, strict: DataFrame, fallback: DataFrame) -> DataFrame:
    """Titles, movies and pairs per pass; a pass without pairs reports zeros."""
    seeds = spark.createDataFrame([("strict",), ("fallback",)], "pass string").select(
        "pass", F.lit(None).cast("int").alias("b_id"), F.lit(None).cast("int").alias("movie_id"),
        F.lit(False).alias("pair"),
    )
    rows = strict.select(F.lit("strict").alias("pass"), "b_id", "movie_id", F.lit(True).alias("pair")).unionByName(
        fallback.select(F.lit("fallback").alias("pass"), "b_id", "movie_id", F.lit(True).alias("pair"))
    )
    return (
        rows.unionByName(seeds)
        .groupBy("pass")
        .agg(
            F.countDistinct("b_id").alias("titles"),
            F.countDistinct("movie_id").alias("movies"),
            F.count_if("pair").alias("pairs"),
        )
    )


def ambiguous_links(crosswalk: DataFrame) -> DataFrame:
    """B titles with two or more crosswalk rows, and their movie ids.

    The id list of a title is bounded by the number of namesakes in the fixed
    corpus A catalogue.
    """
    ids = F.transform(
        F.array_sort(F.collect_list(F.struct(F.col("movie_id").isNull().alias("n"), F.col("movie_id").alias("m")))),
        lambda s: s["m"],
    )
    return (
        crosswalk.groupBy("b_id")
        .agg(F.min("b_title").alias("b_title"), F.count(F.lit(1)).alias("links"), ids.alias("movie_ids"))
        .where(F.col("links") >= 2)
    )


def unlinked_titles(b: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """B titles absent from the crosswalk, with why: 'empty_key' or 'no_namesake'."""
    empty = F.col("title_key").isNull() | (F.col("title_key") == "")
    return b.join(crosswalk.select("b_id"), "b_id", "left_anti").select(
        "b_id",
        "b_title",
        "b_year",
        "title_key",
        F.when(empty, F.lit("empty_key")).otherwise(F.lit("no_namesake")).alias("reason"),
    )


def fallback_year_gaps(fallback: DataFrame) -> DataFrame:
    """Pairs and titles per year gap (b_year - a_year; NULL is its own gap)."""
    return (
        fallback.withColumn("gap", F.col("b_year") - F.col("a_year"))
        .groupBy("gap")
        .agg(F.count(F.lit(1)).alias("pairs"), F.countDistinct("b_id").alias("titles"))
    )


def title_key_collisions(keys: DataFrame) -> DataFrame:
    """Non-empty keys held by two or more movies, with their distinct trailing years."""
    return (
        _linkable(keys)
        .groupBy("title_key")
        .agg(F.count(F.lit(1)).alias("movies"), F.countDistinct("trailing_year").alias("years"))
        .where(F.col("movies") >= 2)
    )
