"""Corpus A curation: typed ratings, movies and tags, and their validation reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions import last_year, title_key, trailing_year
from moodlens.operators import curate
from moodlens.plans.common import raw, stage, store
from moodlens.sources import load_table, scan_csv_header, write_table, write_tables
from moodlens.sources.schemas import MOVIE_LIST_A, RATING_LOG_A, TAG_LOG_A

log = logging.getLogger(__name__)


def typed_ratings_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed corpus A ratings as a lazy plan (input of the rating jobs)."""
    return curate.typed_ratings(raw(spark, data_dir, "rating_log_a"))


def typed_movies_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed corpus A movies as a lazy plan (input of linkage and fallback metadata)."""
    return curate.typed_movies(raw(spark, data_dir, "movie_list_a"))


def curate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed corpus A ratings, one per raw row, stored as the curated ratings table."""
    return store(spark, data_dir, "curated/ratings", typed_ratings_of(spark, data_dir))


def curate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed corpus A movies with their genre arrays, stored as the curated movies table."""
    return store(spark, data_dir, "curated/movies", typed_movies_of(spark, data_dir))


def curate_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed corpus A tags with repaired epochs, stored as the curated tags table."""
    return store(spark, data_dir, "curated/tags", curate.typed_tags(raw(spark, data_dir, "tag_log_a")))


def tag_timestamp_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-clean tag timestamps, their repaired value and row count."""
    return curate.tag_timestamp_repairs(raw(spark, data_dir, "tag_log_a"))


def rating_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rating rows that do not type cleanly, stored beside the curated ratings."""
    return store(spark, data_dir, "curated/rating_rejects", curate.rating_rejects(raw(spark, data_dir, "rating_log_a")))


def duplicate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rating rows that occur more than once, with their number of copies."""
    return curate.duplicate_ratings(typed_ratings_of(spark, data_dir))


def late_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings that arrived more than a day behind the log, stored.

    How many there are, their share of the dated ratings and the greatest delay
    are logged and stored beside them.
    """
    arrivals = curate.typed_arrivals(raw(spark, data_dir, "rating_arrivals_a"))
    late = store(spark, data_dir, "curated/late_ratings", curate.late_ratings(arrivals))
    figures = late.agg(F.count(F.lit(1)).alias("late"), F.max("late_s").alias("most_s")).crossJoin(
        arrivals.agg(F.count("epoch_s").alias("dated"))
    )
    summary = figures.select("late", F.try_divide("late", "dated").alias("share"), "most_s")
    row = store(spark, data_dir, "curated/late_rating_summary", summary).first()
    log.info("late ratings: %d, share %s, at most %s s late", row.late, row.share, row.most_s)
    return late


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movie ids missing from the catalogue, with ratings and distinct users."""
    return curate.orphan_ratings(typed_ratings_of(spark, data_dir), typed_movies_of(spark, data_dir))


def title_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus A movie: linkage key, last year and trailing year of its title."""
    return typed_movies_of(spark, data_dir).select(
        "movie_id",
        "title",
        title_key("title").alias("title_key"),
        last_year("title").alias("last_year"),
        trailing_year("title").alias("trailing_year"),
    )


def tag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus A movie: tag rows, distinct taggers and the most used tag."""
    return curate.tag_summary(curate.typed_tags(raw(spark, data_dir, "tag_log_a")))


def curate_corpus(spark: SparkSession, data_dir: str, dst: str) -> DataFrame:
    """Type the three corpus A exports and write them as ``dst``/ratings, movies, tags.

    Each table replaces an earlier one, so a rerun after a failure gives the
    same tables.  Returns one row per table with its stored row count.
    """
    dst = dst.rstrip("/")
    return write_tables(
        spark,
        {
            "ratings": (curate.typed_ratings(load_table(spark, data_dir, "rating_log_a")), f"{dst}/ratings"),
            "movies": (curate.typed_movies(load_table(spark, data_dir, "movie_list_a")), f"{dst}/movies"),
            "tags": (curate.typed_tags(load_table(spark, data_dir, "tag_log_a")), f"{dst}/tags"),
        },
    )


def curate_corpus_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole corpus A curation job into the default stage folder."""
    return curate_corpus(spark, data_dir, stage(spark, data_dir, "curated_corpus_a"))


def curate_from_csv(spark: SparkSession, ratings_csv: str, movies_csv: str, tags_csv: str, dst: str) -> None:
    """Type the three raw corpus A CSV exports and write them as ``dst``/ratings, movies, tags."""
    write_table(curate.typed_ratings(scan_csv_header(spark, ratings_csv, RATING_LOG_A)), f"{dst}/ratings")
    write_table(curate.typed_movies(scan_csv_header(spark, movies_csv, MOVIE_LIST_A)), f"{dst}/movies")
    write_table(curate.typed_tags(scan_csv_header(spark, tags_csv, TAG_LOG_A)), f"{dst}/tags")
