"""Current ratings from a stream, the yearly audience of each mood, and rebuilding every table."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.functions import array_to_vector

from moodlens.operators.clustering import assign_clusters
from moodlens.plans import clusters, moods, ratings, rebuild
from moodlens.plans.common import stage
from moodlens.sources.schemas import RATING_ARRIVALS_A
from moodlens.streaming.current_stream import read_current_ratings, start_current_ratings


def test_current_ratings_survive_late_files_repeats_and_restarts(spark, scratch):
    rnd = random.Random(5)
    rows = [
        (n, rnd.choice(["1", "2", None]), str(rnd.randrange(4)), rnd.choice(["1.0", "4.5", "x"]), rnd.choice(["", "100", "200", "300"]))
        for n in range(200)
    ]
    best = {}
    for n, user, movie, stars, time in rows:
        if user and stars != "x":
            key, value = (int(user), int(movie)), (int(time or -1), n, float(stars))
            best[key] = max(best.get(key, value), value)
    want = sorted((*key, stars, None if time < 0 else time, n) for key, (time, n, stars) in best.items())
    landing, table, checkpoint = (f"{scratch}/{name}" for name in ("landing", "table", "checkpoint"))
    for part in (rows[100:], rows[:120]):
        spark.createDataFrame(part, RATING_ARRIVALS_A).coalesce(1).write.mode("append").parquet(landing)
        start_current_ratings(spark, landing, table, checkpoint).awaitTermination()
    got = [tuple(r) for r in read_current_ratings(spark, table).collect()]
    assert sorted(got, key=lambda r: r[:2]) == want


def test_mood_audience_equals_a_plain_count(spark, sf001):
    mood = {r.movie_id: r.mood for r in moods.score_fallback_moods(spark, sf001).collect()}
    groups, years = defaultdict(list), defaultdict(int)
    for r in ratings.unified_of(spark, sf001).where("event_ts is not null").collect():
        groups[r.source, r.event_ts.year, mood[r.movie_id]].append((r.user_id, r.rating))
        years[r.source, r.event_ts.year] += 1
    got = {(r.source, r.year, r.mood): r for r in ratings.mood_audience_by_year(spark, sf001).collect()}
    assert got.keys() == groups.keys()
    for key, own in groups.items():
        stars = [s for _, s in own if s is not None]
        assert (got[key].ratings, got[key].users) == (len(own), len({u for u, _ in own} - {None}))
        assert abs((got[key].mean_rating or 0) - (sum(stars) / len(stars) if stars else 0)) < 1e-9
        assert abs(got[key].share - len(own) / years[key[:2]]) < 1e-12


def test_stored_rating_reports_equal_those_made_from_the_raw_logs(spark, sf001):
    stored = {r.table: r for r in ratings.rating_reports(spark, sf001).collect()}
    assert len(stored) == 8
    for name, row in stored.items():
        table, alone = spark.read.parquet(row.path), getattr(ratings, name)(spark, sf001)
        assert table.columns == alone.columns
        got, want = (sorted((tuple(r) for r in t.collect()), key=str) for t in (table, alone))
        assert len(got) == row.rows
        assert [[v if not isinstance(v, float) else pytest.approx(v) for v in r] for r in want] == [list(r) for r in got]


def test_reports_of_a_stored_log_read_no_raw_logs(spark, sf001):
    unified = ratings.unify_ratings(spark, sf001)
    for report in (ratings.movie_rating_stats, ratings.approx_raters_per_movie, ratings.mood_audience_by_year):
        files = report(spark, sf001, unified).inputFiles()
        assert files and not any("rating_log_a" in f or "rating_lines_b" in f for f in files)


def test_rebuilt_tables_belong_together(spark, sf001):
    rows = {r.stage: r.rows for r in rebuild.rebuild_all_tables(spark, sf001).collect()}
    assert len(rows) == 13
    assert rows["build_features"] == rows["cluster_moods"] == rows["tune_clusters"] > 0
    features = spark.read.parquet(stage(spark, sf001, "features/features")).withColumn("vec", array_to_vector("features"))
    model = KMeansModel.load(clusters.model_path(spark, sf001))
    saved = {r.show_id: r.cluster for r in assign_clusters(features, model).select("show_id", "cluster").collect()}
    for table in ("curated/clustered_movies", "recommendations/mood_top50", "recommendations/mood_top100"):
        stored = spark.read.parquet(stage(spark, sf001, table)).select("show_id", "cluster").collect()
        assert stored and all(saved[r.show_id] == r.cluster for r in stored)
