"""The unified rating log and the reports over it.

Reports of the unified log take a stored copy as ``unified``, such as the result of
``unify_ratings``; without one they parse and link the raw logs themselves.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.operators import unify
from moodlens.operators.joins import broadcast_if_bounded
from moodlens.plans.common import materialize, stage, store
from moodlens.plans.corpus_a import typed_ratings_of
from moodlens.plans.corpus_b import typed_ratings_b_of
from moodlens.plans.linkage import crosswalk_of
from moodlens.plans.moods import score_fallback_moods
from moodlens.sources import write_table, write_tables

log = logging.getLogger(__name__)


def linked_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored crosswalk, marked for broadcast when its row count allows."""
    return broadcast_if_bounded(crosswalk_of(spark, data_dir))


def unified_of(spark: SparkSession, data_dir: str, unified: DataFrame | None = None) -> DataFrame:
    """The unified log: the stored copy ``unified`` if there is one, else a lazy plan over the raw logs."""
    if unified is not None:
        return unified
    return unify.unify_ratings(
        typed_ratings_of(spark, data_dir), typed_ratings_b_of(spark, data_dir), linked_crosswalk(spark, data_dir)
    )


def separate_logs_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw logs side by side, not linked yet, as a lazy plan."""
    return unify.separate_logs(typed_ratings_of(spark, data_dir), typed_ratings_b_of(spark, data_dir))


def unify_into(spark: SparkSession, data_dir: str, dst: str) -> DataFrame:
    """Write the unified log to ``dst`` (replacing it) and return it read back."""
    write_table(unified_of(spark, data_dir), dst)
    return spark.read.parquet(dst)


def unify_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both rating corpora in one log carrying both movie ids, stored.

    Rows per source and in total are logged and stored beside it.
    """
    return _store_unified(spark, data_dir, unified_of(spark, data_dir))


def _store_unified(spark: SparkSession, data_dir: str, unified: DataFrame) -> DataFrame:
    unified = store(spark, data_dir, "curated/unified_ratings", unified)
    path = stage(spark, data_dir, "curated/unified_counts")
    write_table(unify.source_counts(unified), path)
    row = spark.read.parquet(path).first()
    log.info("unified log: %d from a, %d from b, %d in total", row.a_rows, row.b_rows, row.total)
    return unified


def source_counts(spark: SparkSession, data_dir: str, unified: DataFrame | None = None) -> DataFrame:
    """Unified rows per source and in total."""
    return unify.source_counts(unified_of(spark, data_dir, unified))


def unbridged_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings each source loses for want of a crosswalk row."""
    return unify.unbridged_ratings(
        typed_ratings_of(spark, data_dir), typed_ratings_b_of(spark, data_dir), linked_crosswalk(spark, data_dir)
    )


def rating_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per linked corpus B title: links, ratings and resulting unified rows."""
    return unify.rating_fanout(typed_ratings_b_of(spark, data_dir), crosswalk_of(spark, data_dir))


def movie_rating_stats(spark: SparkSession, data_dir: str, unified: DataFrame | None = None) -> DataFrame:
    """Per movie and source: counts, mean stars and time span."""
    return unify.movie_rating_stats(unified_of(spark, data_dir, unified))


def source_agreement(spark: SparkSession, data_dir: str, unified: DataFrame | None = None) -> DataFrame:
    """Per movie rated in both corpora: each corpus's rows and mean stars, and the gap."""
    return unify.source_agreement(unified_of(spark, data_dir, unified))


def user_activity(spark: SparkSession, data_dir: str, unified: DataFrame | None = None) -> DataFrame:
    """Per user of a source: ratings, distinct movies and time span."""
    if unified is not None:
        return unify.user_activity(unified)
    return _user_activity_of(separate_logs_of(spark, data_dir), crosswalk_of(spark, data_dir))


def _user_activity_of(logs: DataFrame, crosswalk: DataFrame) -> DataFrame:
    links = materialize(unify.links_to_groups(unify.namesake_groups(crosswalk)))
    return unify.user_activity_by_group(logs, broadcast_if_bounded(links))


def daily_rating_counts(spark: SparkSession, data_dir: str, unified: DataFrame | None = None) -> DataFrame:
    """Unified ratings per UTC day and source, with the day's mean."""
    return unify.daily_rating_counts(unified_of(spark, data_dir, unified))


def mood_audience_by_year(spark: SparkSession, data_dir: str, unified: DataFrame | None = None) -> DataFrame:
    """How much both corpora's audiences watched and liked each mood, year by year."""
    if unified is not None:
        known = unified.join(broadcast_if_bounded(materialize(_moods_of(spark, data_dir))), "movie_id", "left")
        return unify.mood_audience_by_year(known.withColumn("copies", F.lit(1)))
    return _mood_audience_of(separate_logs_of(spark, data_dir), crosswalk_of(spark, data_dir), _moods_of(spark, data_dir))


def _moods_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_fallback_moods(spark, data_dir).groupBy("movie_id").agg(F.min("mood").alias("mood"))


def _mood_audience_of(logs: DataFrame, crosswalk: DataFrame, moods: DataFrame) -> DataFrame:
    kinds = materialize(unify.links_by_key(crosswalk.join(moods, "movie_id", "left"), "mood"))
    return unify.mood_audience_by_year(logs.join(broadcast_if_bounded(kinds), ["source", "key"]))


def rating_distribution(spark: SparkSession, data_dir: str, unified: DataFrame | None = None) -> DataFrame:
    """Star values per source and their share."""
    return unify.rating_distribution(unified_of(spark, data_dir, unified))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users and exact rows per source over all raw ratings."""
    return unify.approx_distinct_raters(typed_ratings_of(spark, data_dir), typed_ratings_b_of(spark, data_dir))


def approx_raters_per_movie(spark: SparkSession, data_dir: str, unified: DataFrame | None = None) -> DataFrame:
    """Estimated distinct raters and exact rows per movie of the unified log."""
    raters = unified_of(spark, data_dir, unified).select("movie_id", "source", "user_id")
    return unify.approx_raters_per_movie(materialize(raters) if unified is None else raters)


def rating_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the unified log and every report of it in one run; ``table, path, rows`` of each report.

    The raw logs are parsed once.  Reports that count distinct users or movies read them
    with the links summed up, since the unified log has a row for each rating and linked
    movie; the others read the stored unified log.
    """
    logs, crosswalk = materialize(separate_logs_of(spark, data_dir)), crosswalk_of(spark, data_dir)
    unified = _store_unified(spark, data_dir, unify.link_logs(logs, broadcast_if_bounded(crosswalk)))
    reports = (source_counts, movie_rating_stats, source_agreement, daily_rating_counts, rating_distribution, approx_raters_per_movie)
    tables = {report.__name__: report(spark, data_dir, unified) for report in reports}
    tables["user_activity"] = _user_activity_of(logs, crosswalk)
    tables["mood_audience_by_year"] = _mood_audience_of(logs, crosswalk, _moods_of(spark, data_dir))
    return write_tables(spark, {name: (table, stage(spark, data_dir, f"reports/{name}")) for name, table in tables.items()})
