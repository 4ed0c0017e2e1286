"""Playlists, encoding and scaling, clustering on planted groups."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import array_to_vector

from moodlens.operators import clustering, features, ranking
from moodlens.operators.explore import top_by_intensity


def test_ties_resolve_by_id_and_sign_matters(spark):
    df = spark.createDataFrame(
        [("s3", -0.9, 2000, 1, "Dark"), ("s1", 0.5, 2000, 1, "Dark"), ("s2", 0.5, 2000, 1, "Dark"), ("s0", 0.5, 1999, 1, "Dark")],
        "show_id string, compound double, release_year int, cluster int, mood string",
    )
    top = [r.show_id for r in ranking.top_per_cluster(df, 3).orderBy("rank_in_cluster").collect()]
    assert top == ["s1", "s2", "s0"]
    strongest = [r.show_id for r in top_by_intensity(df, 2).orderBy("rank").collect()]
    assert strongest == ["s3", "s1"]


def test_genre_encoding_and_scaling(spark):
    rows = [("a", 0.1, 2000, "b"), ("b", 0.2, 2000, "a"), ("c", 0.3, 2000, "c"), ("d", 0.6, 2000, "c")]
    df = spark.createDataFrame(rows, "show_id string, compound double, release_year int, genre string")
    sin_y, cos_y = (df.release_year * 0.0).alias("year_sin"), (df.release_year * 0.0 + 1.0).alias("year_cos")
    inputs = df.select("*", sin_y, cos_y)
    model = features.fit_features(inputs)
    assert model.stages[0].labels == ["c", "a", "b"]
    out = {r.show_id: r.features for r in features.apply_features(model, inputs).collect()}
    assert len(out["a"]) == 6
    # compound 0.1, 0.2, 0.3, 0.6 -> mean 0.3, sample deviation 0.216025
    assert out["a"][0] == pytest.approx(-0.925820, abs=1e-6)
    assert out["a"][1] == 0.0 and out["a"][2] == 0.0
    unseen = spark.createDataFrame([("z", 0.3, 2000, "zzz", 0.0, 1.0)], inputs.schema)
    z = features.apply_features(model, unseen).first().features
    assert z[3:] == pytest.approx([(0 - 0.5) / 0.57735027, (0 - 0.25) / 0.5, (0 - 0.25) / 0.5], abs=1e-6)


def test_sweep_recovers_planted_groups(spark):
    rows = [(i, [100.0 * (i % 2) + (i % 5) / 10.0, 100.0 * ((i // 2) % 2) + (i % 3) / 10.0]) for i in range(80)]
    df = spark.createDataFrame(rows, "id int, f array<double>").withColumn("vec", array_to_vector("f"))
    model, k, points = clustering.select_k(df, range(2, 7))
    assert k == 4
    assert [p.k for p in points] == [2, 3, 4, 5, 6]
    assert all(p.silhouette is None or -1 <= p.silhouette <= 1 for p in points)
    labels = {r.id: r.cluster for r in clustering.assign_clusters(df, model).collect()}
    groups = {}
    for i, c in labels.items():
        groups.setdefault((i % 2, (i // 2) % 2), set()).add(c)
    assert all(len(v) == 1 for v in groups.values()) and len({next(iter(v)) for v in groups.values()}) == 4


def test_sweep_skips_single_cluster_fits(spark):
    df = spark.createDataFrame([(i, [1.0, 1.0]) for i in range(10)], "id int, f array<double>").withColumn("vec", array_to_vector("f"))
    with pytest.raises(ValueError):
        clustering.select_k(df, [2, 3])


def test_global_positions_match_a_full_sort(spark):
    import random

    from pyspark.sql import functions as F

    rnd = random.Random(3)
    rows = [(f"id{i:04d}", rnd.choice(["a", "b", None]), rnd.randint(1990, 1995)) for i in range(700)]
    df = spark.createDataFrame(rows, "id string, g string, y int").repartition(9)
    order = [F.col("g").asc_nulls_last(), F.col("y").asc_nulls_last(), F.col("id").asc_nulls_last()]
    got = {r.id: r.position for r in ranking.global_positions(df, order, partitions=6).collect()}
    want = sorted(rows, key=lambda r: (r[1] is None, r[1] or "", r[2], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(want)}
