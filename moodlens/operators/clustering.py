"""K-means sweeps chosen by silhouette, and reports on the chosen clusters."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

SEED = 42


@dataclass(frozen=True)
class SweepPoint:
    k: int
    clusters: int
    silhouette: float | None


def fit_kmeans(df: DataFrame, k: int, seed: int = SEED, features_col: str = "vec") -> KMeansModel:
    """Euclidean k-means: k-means|| start in 2 steps, at most 20 iterations, tolerance 1e-4."""
    km = KMeans(
        k=k,
        seed=seed,
        featuresCol=features_col,
        predictionCol="cluster",
        initMode="k-means||",
        initSteps=2,
        maxIter=20,
        tol=1e-4,
        distanceMeasure="euclidean",
    )
    return km.fit(df)


def assign_clusters(df: DataFrame, model: KMeansModel) -> DataFrame:
    """Label each row with its nearest centre (lowest index on ties) as ``cluster``."""
    model = model.copy()
    model.setPredictionCol("cluster")
    return model.transform(df).withColumn("cluster", F.col("cluster").cast("int"))


def silhouette(assigned: DataFrame, features_col: str = "vec", cluster_col: str = "cluster") -> float:
    """Mean silhouette under squared Euclidean distance (a lone member scores 0)."""
    ev = ClusteringEvaluator(
        featuresCol=features_col,
        predictionCol=cluster_col,
        metricName="silhouette",
        distanceMeasure="squaredEuclidean",
    )
    return float(ev.evaluate(assigned))


def _fit_and_score(data: DataFrame, k: int, seed: int, features_col: str) -> tuple[KMeansModel, SweepPoint]:
    model = fit_kmeans(data, k, seed, features_col)
    clusters = sum(1 for size in model.summary.clusterSizes if size > 0)
    score = silhouette(assign_clusters(data, model), features_col) if clusters >= 2 else None
    log.info("k=%d clusters=%d silhouette=%s", k, clusters, score)
    return model, SweepPoint(k, clusters, score)


def select_k(
    df: DataFrame,
    ks: Iterable[int],
    seed: int = SEED,
    features_col: str = "vec",
    parallelism: int = 8,
    rows_per_partition: int = 50_000,
) -> tuple[KMeansModel, int, list[SweepPoint]]:
    """Fit every k and keep the best silhouette; the smallest k wins ties.

    A fit with fewer than two non-empty clusters has no silhouette and is
    skipped; if no k is left the sweep fails.  The input is persisted for the
    sweep and released after it.  Up to ``parallelism`` fits run as
    concurrent Spark jobs (as MLlib's tuning estimators do); each fit is
    independent and seeded, so the outcome does not depend on it.  Each
    k-means iteration is one pass over the persisted vectors, so they are
    kept in about one partition per ``rows_per_partition`` rows: a small
    catalogue is not spread over many near-empty tasks, a large input still
    spreads over the cluster.  Returns the chosen model, its k and one
    :class:`SweepPoint` per k, in k order.
    """
    ks = list(ks)
    vectors = df.select(features_col)
    partitions = max(1, -(-vectors.count() // rows_per_partition))
    data = vectors.coalesce(partitions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        data.count()
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(ks)))) as pool:
            fits = list(pool.map(lambda k: _fit_and_score(data, k, seed, features_col), ks))
    finally:
        data.unpersist()
    points = [p for _, p in fits]
    scored = [(p.silhouette, -p.k, m) for m, p in fits if p.silhouette is not None]
    if not scored:
        raise ValueError("no k gave two or more non-empty clusters")
    best_score, neg_k, best_model = max(scored, key=lambda t: (t[0], t[1]))
    log.info("chosen k=%d silhouette=%.6f", -neg_k, best_score)
    return best_model, -neg_k, points


def sweep_frame(spark: SparkSession, points: list[SweepPoint], chosen_k: int) -> DataFrame:
    """The sweep as a table: k, clusters, silhouette, chosen."""
    rows = [(p.k, p.clusters, p.silhouette, p.k == chosen_k) for p in points]
    return spark.createDataFrame(rows, "k int, clusters int, silhouette double, chosen boolean")


def cluster_sizes(assigned: DataFrame) -> DataFrame:
    """Rows per cluster."""
    return assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("titles"))


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Per cluster: size, mean score, year range and the most common mood.

    Two partial aggregations, (cluster, mood) then cluster; no join.
    """
    per_mood = clustered.groupBy("cluster", "mood").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("compound").alias("s"),
        F.count("compound").alias("c"),
        F.min("release_year").alias("lo"),
        F.max("release_year").alias("hi"),
    )
    top = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("mood").alias("mood")))
    return per_mood.groupBy("cluster").agg(
        F.sum("n").alias("titles"),
        (F.sum("s") / F.sum("c")).alias("mean_compound"),
        F.min("lo").alias("min_year"),
        F.max("hi").alias("max_year"),
        top.getField("mood").alias("top_mood"),
    )


def mood_mix(df: DataFrame, group_col: str) -> DataFrame:
    """Rows per (group, mood)."""
    return df.groupBy(group_col, "mood").agg(F.count(F.lit(1)).alias("titles"))
