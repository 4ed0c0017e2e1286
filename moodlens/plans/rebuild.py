"""Every stored table and the clustering model in one run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.operators import unify
from moodlens.operators.joins import broadcast_if_bounded
from moodlens.plans import clusters, corpus_a, corpus_b, linkage, moods
from moodlens.plans.common import store


def rebuild_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all stored tables from the raw inputs; ``stage, rows`` of each.

    Later tables are built from the stored earlier ones: the features come from the
    stored scores, both sweeps share one feature table, both playlists come from the
    clusters of the saved model, and the unified log reads the curated ratings.  The
    playlist per cluster is stored but not listed, since its length depends on the fit.
    """
    ratings_a = corpus_a.curate_ratings(spark, data_dir)
    ratings_b = corpus_b.ingest_prize_ratings(spark, data_dir)
    bridge = linkage.bridge_titles(spark, data_dir)
    scored = moods.score_moods(spark, data_dir)
    features = moods.build_features(spark, data_dir, scored)
    clustered = clusters.cluster_moods(spark, data_dir, features)
    clusters.playlist_per_cluster(spark, data_dir, clustered)
    unified = unify.unify_ratings(ratings_a, ratings_b, broadcast_if_bounded(bridge))
    tables = {
        "curate_ratings": ratings_a,
        "curate_movies": corpus_a.curate_movies(spark, data_dir),
        "curate_tags": corpus_a.curate_tags(spark, data_dir),
        "prepare_metadata": moods.prepare_metadata(spark, data_dir),
        "score_moods": scored,
        "build_features": features,
        "cluster_moods": clustered,
        "playlist_per_mood": clusters.playlist_per_mood(spark, data_dir, clustered),
        "tune_clusters": clusters.tune_clusters(spark, data_dir, features),
        "ingest_prize_titles": corpus_b.ingest_prize_titles(spark, data_dir),
        "ingest_prize_ratings": ratings_b,
        "bridge_titles": bridge,
        "unify_ratings": store(spark, data_dir, "curated/unified_ratings", unified),
    }
    counts = [t.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows") for name, t in tables.items()]
    return reduce(DataFrame.unionByName, counts)
