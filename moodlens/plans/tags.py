"""Reports that put tags beside ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodlens.operators import curate, tags
from moodlens.plans.common import raw
from moodlens.plans.corpus_a import typed_ratings_of


def tags_with_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tag with how its author had rated the movie by then, to tell praise from complaint."""
    return tags.tags_with_rating(curate.typed_tags(raw(spark, data_dir, "tag_log_a")), typed_ratings_of(spark, data_dir))


def tag_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag text, the ratings of its movies in the week before and after each use."""
    return tags.tag_impact(curate.typed_tags(raw(spark, data_dir, "tag_log_a")), typed_ratings_of(spark, data_dir))
