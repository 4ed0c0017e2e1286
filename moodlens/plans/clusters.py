"""Clustering sweeps, their verification reports and the mood playlists."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from moodlens.operators import clustering, ranking
from moodlens.plans.common import materialize, stage, store
from moodlens.plans.moods import features_of
from moodlens.sources import save_model, write_table, write_tables

MAIN_KS = range(3, 9)
TUNING_KS = range(6, 11)
CLUSTERED_COLUMNS = ["title", "mood", "compound", "release_year", "categories", "cluster"]
PREDICTION_COLUMNS = ["title", "genre", "release_year", "compound", "cluster"]


def id_column(df: DataFrame) -> str:
    """The title id: ``show_id`` for the catalogue, ``movie_id`` for corpus A."""
    return "show_id" if "show_id" in df.columns else "movie_id"


def clustering_input(spark: SparkSession, data_dir: str, features: DataFrame | None = None) -> DataFrame:
    """The feature table with its vector column restored; built unless one is given."""
    table = features_of(spark, data_dir)[0] if features is None else features
    return table.withColumn("vec", array_to_vector("features"))


def model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the main sweep saves its chosen model."""
    return stage(spark, data_dir, "models/kmeans_model")


def main_sweep(spark: SparkSession, data_dir: str, features: DataFrame | None = None):
    """Fit k = 3..8, keep the best silhouette.  Returns (model, k, sweep, features)."""
    features = clustering_input(spark, data_dir, features)
    model, k, points = clustering.select_k(features, MAIN_KS)
    return model, k, points, features


def clustered_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main sweep; every title with its cluster.

    The result is materialised, so reports built on it see one assignment.  The
    saved model and stored tables are left alone.
    """
    model, _, _, features = main_sweep(spark, data_dir)
    return materialize(clustering.assign_clusters(features, model).select(id_column(features), *CLUSTERED_COLUMNS))


def cluster_moods(spark: SparkSession, data_dir: str, features: DataFrame | None = None) -> DataFrame:
    """The main sweep: save the chosen model and store every title with its cluster.

    The per-k silhouettes and the chosen k are stored beside the model.
    """
    model, k, points, features = main_sweep(spark, data_dir, features)
    save_model(model, model_path(spark, data_dir))
    write_table(clustering.sweep_frame(spark, points, k), stage(spark, data_dir, "models/kmeans_sweep"))
    clustered = clustering.assign_clusters(features, model).select(id_column(features), *CLUSTERED_COLUMNS)
    return store(spark, data_dir, "curated/clustered_movies", clustered)


def tuned_of(spark: SparkSession, data_dir: str, features: DataFrame | None = None):
    """Run the tuning sweep (k = 6..10).  Returns (predictions, k, sweep); nothing is stored."""
    features = clustering_input(spark, data_dir, features)
    model, k, points = clustering.select_k(features, TUNING_KS)
    return clustering.assign_clusters(features, model).select(id_column(features), *PREDICTION_COLUMNS), k, points


def tune_clusters(spark: SparkSession, data_dir: str, features: DataFrame | None = None) -> DataFrame:
    """The tuning sweep (k = 6..10): store genre-level predictions for the explorer."""
    predictions, k, points = tuned_of(spark, data_dir, features)
    write_table(clustering.sweep_frame(spark, points, k), stage(spark, data_dir, "models/kmeans_tuning_sweep"))
    return store(spark, data_dir, "models/kmeans_predictions", predictions)


def silhouette_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each k of the main sweep: non-empty clusters, silhouette and whether it was chosen."""
    _, k, points, _ = main_sweep(spark, data_dir)
    return clustering.sweep_frame(spark, points, k)


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per cluster of the tuning predictions."""
    return clustering.cluster_sizes(tuned_of(spark, data_dir)[0])


def preview_assignments(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` predictions with the smallest show ids."""
    predictions, _, _ = tuned_of(spark, data_dir)
    key = id_column(predictions)
    return predictions.select(key, "title", "cluster").orderBy(key).limit(n)


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean score, year range and dominant mood of each main-sweep cluster."""
    return clustering.cluster_profiles(clustered_of(spark, data_dir))


def mood_mix_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per (cluster, mood) of the main sweep."""
    return clustering.mood_mix(clustered_of(spark, data_dir), "cluster")


def assign_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every feature row by the model that ``cluster_moods`` saved; that job runs first if there is none."""
    path = model_path(spark, data_dir)
    try:
        spark.read.text(f"{path}/metadata").first()
    except AnalysisException:
        cluster_moods(spark, data_dir)
    model = KMeansModel.load(path)
    features = clustering_input(spark, data_dir)
    return clustering.assign_clusters(features, model).select(id_column(features), "cluster")


def playlist_per_cluster(spark: SparkSession, data_dir: str, clustered: DataFrame | None = None) -> DataFrame:
    """The 50 most positive titles of each cluster, stored."""
    clustered = clustered_of(spark, data_dir) if clustered is None else clustered
    top = ranking.top_per_group(clustered, "cluster", 50, "rank_in_cluster", id_column(clustered))
    return store(spark, data_dir, "recommendations/mood_top50", top)


def playlist_per_mood(spark: SparkSession, data_dir: str, clustered: DataFrame | None = None) -> DataFrame:
    """The 100 highest signed scores of each mood, stored."""
    clustered = clustered_of(spark, data_dir) if clustered is None else clustered
    top = ranking.top_per_group(clustered, "mood", 100, "rank_in_mood", id_column(clustered))
    return store(spark, data_dir, "recommendations/mood_top100", top)


def mood_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both playlist tables from one clustered table; one row per table with its rows."""
    clustered = clustered_of(spark, data_dir)
    key = id_column(clustered)
    return write_tables(
        spark,
        {
            "mood_top50": (
                ranking.top_per_group(clustered, "cluster", 50, "rank_in_cluster", key),
                stage(spark, data_dir, "recommendations/mood_top50"),
            ),
            "mood_top100": (
                ranking.top_per_group(clustered, "mood", 100, "rank_in_mood", key),
                stage(spark, data_dir, "recommendations/mood_top100"),
            ),
        },
    ).select("table", "rows")
