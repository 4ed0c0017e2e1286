"""Scoring metadata: source choice, sentiment and mood, main genre and features."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlens.operators import features as feat
from moodlens.operators import metadata, sentiment
from moodlens.plans.common import materialize, raw, store
from moodlens.plans.corpus_a import typed_movies_of
from moodlens.sources import scan_first_available

log = logging.getLogger(__name__)

SCORED_COLUMNS = ["show_id", "title", "description", "categories", "release_year", "compound", "mood"]
FEATURE_COLUMNS = [
    "show_id",
    "title",
    "description",
    "categories",
    "release_year",
    "mood",
    "compound",
    "genre",
    "features",
]


def metadata_source(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame, str]:
    """``(source, metadata, id column)``: the catalogue if readable, else corpus A.

    Why the catalogue could not be used is logged.
    """
    label, _ = scan_first_available(
        [
            ("catalogue", lambda: raw(spark, data_dir, "title_catalog")),
            ("corpus_a", lambda: raw(spark, data_dir, "movie_list_a")),
        ]
    )
    if label == "catalogue":
        return label, metadata.catalog_metadata(raw(spark, data_dir, "title_catalog")), "show_id"
    log.warning("no readable catalogue; synthesising descriptions from corpus A")
    return label, metadata.fallback_metadata(typed_movies_of(spark, data_dir)), "movie_id"


def prepare_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, description, categories and year from the chosen source, stored."""
    _, meta, _ = metadata_source(spark, data_dir)
    return store(spark, data_dir, "curated/metadata", meta)


def fallback_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata synthesised from the corpus A catalogue."""
    return metadata.fallback_metadata(typed_movies_of(spark, data_dir))


def scored_of(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """Scored metadata (lazy) and its id column."""
    _, meta, id_col = metadata_source(spark, data_dir)
    scored = sentiment.score_moods(meta, id_col, "description", raw(spark, data_dir, "valence_lexicon"))
    cols = [id_col, *SCORED_COLUMNS[1:]]
    return scored.select(*cols), id_col


def score_moods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment score and mood of every prepared description, stored."""
    scored, _ = scored_of(spark, data_dir)
    return store(spark, data_dir, "features/sentiment", scored)


def score_fallback_moods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and mood through the synthesised corpus A descriptions."""
    meta = metadata.fallback_metadata(typed_movies_of(spark, data_dir))
    return sentiment.score_moods(meta, "movie_id", "description", raw(spark, data_dir, "valence_lexicon")).select(
        "movie_id", "title", "description", "categories", "release_year", "compound", "mood"
    )


def main_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main genre of each prepared title."""
    _, meta, id_col = metadata_source(spark, data_dir)
    return metadata.with_main_genre(meta).select(id_col, "categories", "genre")


def features_of(
    spark: SparkSession, data_dir: str, save: Callable[[DataFrame], DataFrame] = materialize, scored: DataFrame | None = None
):
    """Fit the feature pipeline on the scored titles and ``save`` the feature table.

    Returns ``(features, fitted pipeline model)``.  ``scored`` is a stored result of
    ``score_moods``; without one the titles are scored here.  The prepared inputs are
    persisted for the fit's passes and released once the table is written.
    """
    scored = scored_of(spark, data_dir)[0] if scored is None else scored
    inputs = feat.feature_inputs(scored).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = feat.fit_features(inputs)
        cols = [scored.columns[0], *FEATURE_COLUMNS[1:]]
        table = save(feat.apply_features(model, inputs).select(*cols))
    finally:
        inputs.unpersist()
    return table, model


def build_features(spark: SparkSession, data_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Standardised feature vectors of every scored title with a year, stored; ``scored`` as in ``features_of``."""
    return features_of(spark, data_dir, lambda table: store(spark, data_dir, "features/features", table), scored)[0]


def genre_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each main genre's title count and one-hot slot."""
    scored, _ = scored_of(spark, data_dir)
    return feat.genre_index(feat.feature_inputs(scored)).select("genre", "titles", "slot")


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of every raw feature slot, as fitted."""
    scored, _ = scored_of(spark, data_dir)
    inputs = feat.feature_inputs(scored).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = feat.fit_features(inputs)
    finally:
        inputs.unpersist()
    return feat.feature_moments(spark, model)


def mood_mix_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles, mean score and share of each (main genre, mood)."""
    scored, _ = scored_of(spark, data_dir)
    rows = feat.feature_inputs(scored)
    mix = rows.groupBy("genre", "mood").agg(
        F.count(F.lit(1)).alias("titles"), F.avg("compound").alias("mean_compound")
    )
    return mix.withColumn("share", F.col("titles") / F.sum("titles").over(Window.partitionBy("genre")))
