"""Typing and validating the corpus A exports (ratings, movies, tags)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlens.functions import (
    is_clean_epoch,
    strip_ws,
    parse_bigint,
    parse_double,
    parse_int,
    repair_epoch,
    split_genres,
)
from moodlens.operators.ranking import global_positions

#: Arrivals that are put in order at a time, as a power of two.
ARRIVALS_BITS = 16


def _rating_fields() -> list[Column]:
    return [
        parse_int("userId").alias("user_id"),
        parse_int("movieId").alias("movie_id"),
        parse_double("rating").alias("rating"),
        parse_bigint("timestamp").alias("epoch_s"),
    ]


def typed_ratings(raw: DataFrame) -> DataFrame:
    """One typed row per raw rating row; unreadable values become NULL.

    Nothing is dropped or de-duplicated and no range is checked.
    """
    return raw.select(*_rating_fields())


def typed_arrivals(raw: DataFrame) -> DataFrame:
    """:func:`typed_ratings` with each row's place in the order of arrival, ``arrival_no``."""
    return raw.select("arrival_no", *_rating_fields())


def arrival_ranges(arrivals: DataFrame) -> DataFrame:
    """Number arrivals without gaps (``place``), since their own numbers may lie far apart, and cut them into full ranges (``range``)."""
    return global_positions(arrivals, [F.col("arrival_no")], "place").withColumn("range", F.shiftright(F.col("place") - 1, ARRIVALS_BITS))


def late_ratings(arrivals: DataFrame, allowed_s: int = 86_400) -> DataFrame:
    """Typed arrivals whose time is more than ``allowed_s`` seconds behind the newest one before them.

    Adds ``newest_before`` and ``late_s``.  Rows without a time are never late.
    Each task orders ranges of arrivals; what came before a range is carried over
    from a table with one row per range.
    """
    ranged = arrival_ranges(arrivals)
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy("range").agg(F.max("epoch_s").alias("newest")).select(
        "range", F.max("newest").over(before).alias("carried")
    )
    within = Window.partitionBy("range").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("newest", F.max("epoch_s").over(within))
        .join(carried, "range")
        .withColumn("newest_before", F.greatest("newest", "carried"))
        .withColumn("late_s", F.col("newest_before") - F.col("epoch_s"))
        .where(F.col("late_s") > allowed_s)
        .select("arrival_no", "user_id", "movie_id", "rating", "epoch_s", "newest_before", "late_s")
    )


def typed_movies(raw: DataFrame) -> DataFrame:
    """Typed movie id, title and genres as written, and the genre array."""
    return raw.select(
        parse_int("movieId").alias("movie_id"),
        F.col("title"),
        F.col("genres"),
        split_genres("genres").alias("genre_list"),
    )


def typed_tags(raw: DataFrame) -> DataFrame:
    """Typed ids, the tag as written, and the repaired epoch."""
    return raw.select(
        parse_int("userId").alias("user_id"),
        parse_int("movieId").alias("movie_id"),
        F.col("tag"),
        repair_epoch("timestamp").alias("epoch_s"),
    )


def rating_rejects(raw: DataFrame) -> DataFrame:
    """Raw rating rows with at least one field that does not type.

    ``reason`` names the first failing field in column order.
    """
    checks = [
        ("user_id", parse_int("userId")),
        ("movie_id", parse_int("movieId")),
        ("rating", parse_double("rating")),
        ("epoch_s", parse_bigint("timestamp")),
    ]
    reason = None
    for name, typed in checks:
        reason = F.when(typed.isNull(), F.lit(name)) if reason is None else reason.when(typed.isNull(), F.lit(name))
    return raw.select("userId", "movieId", "rating", "timestamp", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Typed rating rows occurring two or more times (NULLs compare equal)."""
    keys = ["user_id", "movie_id", "rating", "epoch_s"]
    return ratings.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie id that ratings use but the catalogue lacks: ratings and users.

    The catalogue is a fixed-size table, so the anti join is planned as a
    broadcast when its stored size is under the broadcast threshold and as a
    sort-merge join otherwise.
    """
    known = movies.select("movie_id").where(F.col("movie_id").isNotNull())
    return (
        ratings.where(F.col("movie_id").isNotNull())
        .join(known, "movie_id", "left_anti")
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("ratings"), F.countDistinct("user_id").alias("users"))
    )


def tag_timestamp_repairs(raw_tags: DataFrame) -> DataFrame:
    """Each distinct non-clean timestamp text, what the repair makes of it, and how often."""
    return (
        raw_tags.where(~is_clean_epoch("timestamp"))
        .groupBy(F.col("timestamp").alias("raw_timestamp"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw_timestamp", repair_epoch("raw_timestamp").alias("repaired"), "rows")
    )


def tag_summary(tags: DataFrame) -> DataFrame:
    """Per movie: tag rows, distinct taggers and the most used tag.

    Tags are compared trimmed and lower-cased; empty or NULL tags and rows
    without a movie id are left out.  The most used tag breaks ties by text.
    Both aggregations are partial before their shuffle, so a movie holding a
    large share of all tags costs one pre-aggregated row per task.
    """
    norm = F.lower(strip_ws("tag"))
    rows = tags.select("movie_id", "user_id", norm.alias("t")).where(
        F.col("movie_id").isNotNull() & F.col("t").isNotNull() & (F.col("t") != "")
    )
    per_tag = rows.groupBy("movie_id", "t").agg(F.count(F.lit(1)).alias("n"))
    top = per_tag.groupBy("movie_id").agg(
        F.sum("n").alias("tags"), F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("t").alias("t"))).alias("best")
    )
    taggers = rows.groupBy("movie_id").agg(F.countDistinct("user_id").alias("taggers"))
    return top.join(taggers, "movie_id").select(
        "movie_id", "tags", "taggers", F.col("best.t").alias("top_tag"), (-F.col("best.neg_n")).alias("top_tag_rows")
    )
