"""Without a readable catalogue the mood jobs run on corpus A's synthesised descriptions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from moodlens.plans import clusters, moods


def test_jobs_fall_back_to_corpus_a(spark, sf001, scratch):
    for name in ("movie_list_a", "valence_lexicon"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    label, meta, id_col = moods.metadata_source(spark, scratch)
    assert (label, id_col) == ("corpus_a", "movie_id")
    prepared = moods.prepare_metadata(spark, scratch)
    assert prepared.count() == spark.read.parquet(os.path.join(sf001, "movie_list_a.parquet")).count()
    assert prepared.where(F.col("description").startswith("A movie tagged as ")).count() == prepared.count()
    clustered = clusters.cluster_moods(spark, scratch)
    assert clustered.columns[0] == "movie_id"
    assert clustered.count() == moods.build_features(spark, scratch).count()
    playlist = clusters.playlist_per_mood(spark, scratch)
    assert playlist.agg(F.max("rank_in_mood")).first()[0] <= 100
    from moodlens.plans import explorer

    top = explorer.top_by_intensity(spark, scratch)
    assert top.columns[:2] == ["rank", "movie_id"] and top.count() <= 50
    assert explorer.sort_catalog(spark, scratch).count() == clustered.count()
