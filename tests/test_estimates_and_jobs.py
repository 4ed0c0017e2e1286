"""Queries without fixed SQL: brute-force silhouettes, exact-vs-sketch counts, job round trips."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from moodlens.operators import clustering
from moodlens.plans import clusters, corpus_a, corpus_b, moods, ratings


def _silhouette(x: np.ndarray, labels: np.ndarray) -> float:
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    out = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        out.append((b - a) / max(a, b))
    return float(np.mean(out))


def test_sweep_silhouettes_equal_brute_force(spark, sf001):
    features = clusters.clustering_input(spark, sf001)
    _, k, points = clustering.select_k(features, range(3, 6))
    for p in points:
        model = clustering.fit_kmeans(features.select("vec"), p.k)
        rows = clustering.assign_clusters(features, model).select("features", "cluster").collect()
        x = np.array([r.features for r in rows])
        labels = np.array([r.cluster for r in rows])
        assert abs(_silhouette(x, labels) - p.silhouette) < 1e-9


def test_distinct_rater_estimates(spark, sf001):
    est = {r.source: (r.users, r.ratings) for r in ratings.approx_distinct_raters(spark, sf001).collect()}
    a = corpus_a.typed_ratings_of(spark, sf001)
    b = corpus_b.typed_ratings_b_of(spark, sf001)
    for source, df in (("a", a), ("b", b)):
        exact = df.agg(F.countDistinct("user_id"), F.count(F.lit(1))).first()
        assert abs(est[source][0] - exact[0]) <= 0.05 * exact[0]
        assert est[source][1] == exact[1]


def test_raters_per_movie_estimates(spark, sf001):
    est = {r.movie_id: (r.users, r.ratings) for r in ratings.approx_raters_per_movie(spark, sf001).collect()}
    exact = {
        r.movie_id: (r.users, r.ratings)
        for r in ratings.unified_of(spark, sf001)
        .groupBy("movie_id")
        .agg(F.count_distinct(F.when(F.col("user_id").isNotNull(), F.struct("source", "user_id"))).alias("users"),
             F.count(F.lit(1)).alias("ratings"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for m, (users, n) in exact.items():
        assert est[m][1] == n
        if users < 100:
            assert est[m][0] == users
        else:
            assert abs(est[m][0] - users) <= 0.05 * users


def test_unified_rows_equal_the_sum_of_links(spark, sf001):
    fan = ratings.rating_fanout(spark, sf001).agg(F.sum("unified_rows")).first()[0]
    counts = ratings.source_counts(spark, sf001).first()
    assert counts.b_rows == fan and counts.total == counts.a_rows + counts.b_rows


def test_mood_playlists_job(spark, sf001):
    out = {r.table: r.rows for r in clusters.mood_playlists(spark, sf001).collect()}
    titles = moods.build_features(spark, sf001).count()
    assert out["mood_top50"] <= titles and 0 < out["mood_top100"] <= titles
