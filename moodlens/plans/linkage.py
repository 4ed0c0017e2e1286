"""Linking corpus B titles to corpus A movies, and linkage reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from moodlens.operators import linkage, near_titles
from moodlens.plans.common import materialize, stage, store
from moodlens.plans.corpus_a import title_keys, typed_movies_of
from moodlens.plans.corpus_b import typed_titles_of
from moodlens.sources import write_table

log = logging.getLogger(__name__)


def _passes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return linkage.link_passes(typed_titles_of(spark, data_dir), typed_movies_of(spark, data_dir))


def strict_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of equal key and equal known year."""
    return _passes(spark, data_dir)[0]


def unmatched_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus B titles without a strict pair."""
    b = linkage.keyed_b(typed_titles_of(spark, data_dir))
    return linkage.unmatched_titles(b, _passes(spark, data_dir)[0])


def fallback_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-only pairs of the strictly unmatched titles."""
    return _passes(spark, data_dir)[1]


def crosswalk_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crosswalk, computed once and materialised for the joins that use it."""
    strict, fallback = _passes(spark, data_dir)
    return materialize(linkage.bridge(strict, fallback))


def bridge_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The many-to-many crosswalk of corpus B titles and corpus A movies, stored.

    Titles per side and pairs are logged and stored beside it.
    """
    crosswalk = store(spark, data_dir, "curated/bridge", linkage.bridge(*_passes(spark, data_dir)))
    counts = linkage.bridge_counts(typed_titles_of(spark, data_dir), typed_movies_of(spark, data_dir), crosswalk)
    path = stage(spark, data_dir, "curated/bridge_counts")
    write_table(counts, path)
    row = spark.read.parquet(path).first()
    log.info("crosswalk: %d B titles, %d A titles, %d pairs", row.b_titles, row.a_titles, row.pairs)
    return crosswalk


def bridge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles on each side and crosswalk pairs."""
    return linkage.bridge_counts(
        typed_titles_of(spark, data_dir), typed_movies_of(spark, data_dir), crosswalk_of(spark, data_dir)
    )


def link_pass_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles, movies and pairs found by each pass."""
    strict, fallback = _passes(spark, data_dir)
    return linkage.link_pass_counts(spark, strict, fallback)


def ambiguous_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus B titles linked to two or more movies."""
    return linkage.ambiguous_links(crosswalk_of(spark, data_dir))


def unlinked_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus B titles neither pass could link, with the reason."""
    b = linkage.keyed_b(typed_titles_of(spark, data_dir))
    return linkage.unlinked_titles(b, crosswalk_of(spark, data_dir))


def fallback_year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year gaps of fallback pairs."""
    return linkage.fallback_year_gaps(_passes(spark, data_dir)[1])


def title_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus A keys shared by several movies."""
    return linkage.title_key_collisions(title_keys(spark, data_dir))


def one_to_one_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crosswalk with each title and each movie at most once, stored beside the many-to-many one."""
    return store(spark, data_dir, "curated/one_to_one", near_titles.one_to_one(crosswalk_of(spark, data_dir)))


def near_title_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies for titles that both passes miss because of a typing error or a trailing article, stored.

    How many titles gain a link is logged and stored beside them.
    """
    links = near_titles.near_title_links(unlinked_titles(spark, data_dir), typed_movies_of(spark, data_dir))
    links = store(spark, data_dir, "curated/near_links", links)
    gained = store(spark, data_dir, "curated/near_link_counts", near_titles.near_link_counts(links)).first()
    log.info("%d more titles linked, in %d pairs", gained.titles, gained.pairs)
    return links
