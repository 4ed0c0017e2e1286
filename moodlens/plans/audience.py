"""Reports on who watches what, when, and how much they like it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions import epoch_to_ts
from moodlens.operators import audience, metadata, unify
from moodlens.operators.joins import broadcast_if_bounded
from moodlens.plans.common import materialize, stage, store
from moodlens.plans.corpus_a import typed_ratings_of
from moodlens.plans.corpus_b import typed_ratings_b_of
from moodlens.plans.linkage import crosswalk_of, one_to_one_links
from moodlens.plans.moods import score_fallback_moods
from moodlens.plans.ratings import separate_logs_of


def audience_cube(spark: SparkSession, data_dir: str, unified: DataFrame | None = None) -> DataFrame:
    """Audience figures by source, year, genre and mood with every subtotal, for a dashboard.

    ``unified`` is a stored unified log, if there is one.
    """
    movies = metadata.with_main_genre(score_fallback_moods(spark, data_dir)).groupBy("movie_id").agg(
        F.min("genre").alias("genre"), F.min("mood").alias("mood")
    )
    if unified is not None:
        return audience.audience_cube(unified, broadcast_if_bounded(materialize(movies)))
    kinds = unify.links_by_key(crosswalk_of(spark, data_dir).join(movies, "movie_id", "left"), "genre", "mood")
    return audience.cube_of(separate_logs_of(spark, data_dir).join(broadcast_if_bounded(materialize(kinds)), ["source", "key"]))


def store_monthly_stars(spark: SparkSession, data_dir: str, unified: DataFrame | None = None) -> DataFrame:
    """Summaries of the unified log (``unified`` if stored) by movie, source and month, stored."""
    if unified is not None:
        stars = audience.monthly_stars(unified)
    else:
        groups = materialize(unify.namesake_groups(crosswalk_of(spark, data_dir)))
        links = broadcast_if_bounded(materialize(unify.links_to_groups(groups)))
        stars = audience.monthly_stars_by_group(separate_logs_of(spark, data_dir), links, broadcast_if_bounded(groups))
    return store(spark, data_dir, "curated/monthly_stars", stars)


def quartiles_of(spark: SparkSession, data_dir: str, periods: Sequence[tuple[str, str]]) -> DataFrame:
    """Quartiles for further periods from the stored summaries; ratings are not read again."""
    return audience.quartiles_by_period(spark.read.parquet(stage(spark, data_dir, "curated/monthly_stars")), periods)


def rating_quartiles_by_period(
    spark: SparkSession, data_dir: str, periods: Sequence[tuple[str, str]] = audience.PERIODS
) -> DataFrame:
    """How divided the audience was about each movie in each period; the summaries behind it are stored."""
    store_monthly_stars(spark, data_dir)
    return quartiles_of(spark, data_dir, periods)


def ratings_b_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus B ratings with the one movie that their title is linked to."""
    links = broadcast_if_bounded(one_to_one_links(spark, data_dir).select("b_id", "movie_id"))
    return typed_ratings_b_of(spark, data_dir).join(links, "b_id")


def interest_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a movie drew far more ratings than usual, to spot sudden interest or vote campaigns."""
    a = typed_ratings_of(spark, data_dir).select(F.lit("a").alias("source"), "movie_id", epoch_to_ts("epoch_s").cast("date").alias("day"))
    b = ratings_b_by_movie(spark, data_dir).select(F.lit("b").alias("source"), "movie_id", F.col("rated_on").alias("day"))
    return audience.interest_bursts(a.unionByName(b))


def mood_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each mood the 100 movies that both audiences like best, stored; for viewers of whom nothing is known."""
    stars = typed_ratings_of(spark, data_dir).select("movie_id", F.col("rating").cast("double")).unionByName(
        ratings_b_by_movie(spark, data_dir).select("movie_id", F.col("rating").cast("double"))
    )
    return store(spark, data_dir, "recommendations/charts", audience.mood_charts(stars, score_fallback_moods(spark, data_dir)))
