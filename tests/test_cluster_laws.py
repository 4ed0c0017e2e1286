"""Clustering outputs: fixed columns equal SQL, and cluster-dependent laws hold."""

from __future__ import annotations

import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import functions as F

from moodlens.plans import clusters, moods


@pytest.fixture(scope="module")
def clustered(spark, sf001):
    return clusters.cluster_moods(spark, sf001).cache()


def test_sweep_report(spark, sf001):
    sweep = clusters.silhouette_sweep(spark, sf001).orderBy("k").collect()
    assert [r.k for r in sweep] == list(range(3, 9))
    assert sum(r.chosen for r in sweep) == 1
    best = max((r.silhouette, -r.k) for r in sweep if r.silhouette is not None)
    assert next(r for r in sweep if r.chosen).k == -best[1]
    assert all(r.silhouette is None or -1 <= r.silhouette <= 1 for r in sweep)


def test_profiles_and_mixes_agree_with_the_clustered_table(spark, sf001, clustered):
    from moodlens.operators import clustering

    mix = clustering.mood_mix(clustered, "cluster")
    per_mood = {r.mood: r.t for r in mix.groupBy("mood").agg(F.sum("titles").alias("t")).collect()}
    want = {r.mood: r["count"] for r in moods.build_features(spark, sf001).groupBy("mood").count().collect()}
    assert per_mood == want
    profiles = {r.cluster: r for r in clustering.cluster_profiles(clustered).collect()}
    for r in clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.min("release_year").alias("lo")).collect():
        assert profiles[r.cluster].titles == r.n and profiles[r.cluster].min_year == r.lo


def test_saved_model_reproduces_the_sweep(spark, sf001):
    clustered = {r.show_id: r.cluster for r in clusters.cluster_moods(spark, sf001).collect()}
    model = KMeansModel.load(clusters.model_path(spark, sf001))
    assert model.getK() >= 3
    assigned = {r.show_id: r.cluster for r in clusters.assign_saved_model(spark, sf001).collect()}
    assert assigned == clustered
