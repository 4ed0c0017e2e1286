"""Late ratings against a plain scan in order of arrival, and several explorer selections at once."""

from __future__ import annotations

import random

from moodlens.operators import curate
from moodlens.operators import explore as ex
from moodlens.plans import corpus_a, explorer
from moodlens.plans.common import stage

ARRIVALS = "arrival_no long, user_id int, movie_id int, rating double, epoch_s long"


def late_by_scan(rows, allowed=86_400):
    newest, late = None, []
    for row in sorted(rows):
        time = row[4]
        if time is not None:
            if newest is not None and newest - time > allowed:
                late.append((*row, newest, newest - time))
            newest = time if newest is None else max(newest, time)
    return late


def test_late_ratings_equal_a_scan(spark):
    rnd = random.Random(3)
    numbers = rnd.sample(range(1, 400_000), 800)
    rows = [(n, 1, None, 3.0, rnd.choice([None, 10 * n + rnd.choice([0, 0, -86_400, -86_401, -10**6])])) for n in numbers]
    got = curate.late_ratings(spark.createDataFrame(rows, ARRIVALS)).collect()
    assert sorted(map(tuple, got)) == late_by_scan(rows) != []
    assert curate.late_ratings(spark.createDataFrame([], ARRIVALS)).count() == 0


def test_arrivals_far_apart_share_ranges(spark, monkeypatch):
    monkeypatch.setattr(curate, "ARRIVALS_BITS", 4)
    rows = [(k * 10**9, 1, 1, 3.0, 10**6 * (k % 7)) for k in range(1, 101)]
    arrivals = spark.createDataFrame(rows, ARRIVALS)
    assert sorted(r["count"] for r in curate.arrival_ranges(arrivals).groupBy("range").count().collect()) == [4, *[16] * 6]
    assert sorted(map(tuple, curate.late_ratings(arrivals).collect())) == late_by_scan(rows) != []


def test_exactly_a_day_is_not_late(spark):
    rows = [(1, 1, 1, 1.0, 100_000), (2, 1, 1, 1.0, 13_600), (3, 1, 1, 1.0, 13_599)]
    got = curate.late_ratings(spark.createDataFrame(rows, ARRIVALS)).collect()
    assert [(r.arrival_no, r.newest_before, r.late_s) for r in got] == [(3, 100_000, 86_401)]


def test_late_ratings_job(spark, sf001):
    late = corpus_a.late_ratings(spark, sf001)
    typed = curate.typed_arrivals(spark.read.parquet(f"{sf001}/rating_arrivals_a.parquet"))
    assert sorted(map(tuple, late.select("arrival_no", "newest_before", "late_s").collect())) == [
        (r[0], r[5], r[6]) for r in late_by_scan(list(map(tuple, typed.select("arrival_no", "user_id", "movie_id", "rating", "epoch_s").collect())))
    ]


def test_selections_come_from_stored_predictions(spark, tmp_path):
    data_dir = str(tmp_path)
    rows = [("a", "Harbor", "Drama", 1990, 0.5, 0), ("b", "River", "Drama", 2000, -0.9, 1), ("c", "Baker", "Comedy", 1985, 0.1, 0)]
    predictions = spark.createDataFrame(rows, "show_id string, title string, genre string, release_year int, compound double, cluster int")
    predictions.write.mode("overwrite").parquet(stage(spark, data_dir, "models/kmeans_predictions"))
    chosen = [ex.Selection(), ex.Selection("Drama", n=1), ex.Selection("Drama", (1980, 1995), "HAR"), ex.Selection("Horror")]
    got = explorer.explore_selections(spark, data_dir, chosen)
    assert sorted((r.selection, r.rank, r.show_id) for r in got.collect()) == [(1, 1, "c"), (2, 1, "b"), (3, 1, "a")]
    figures = spark.read.parquet(stage(spark, data_dir, "explorer/selection_kpis")).orderBy("selection").collect()
    assert [(r.selection, r.rows_shown, r.newest_year) for r in figures] == [(1, 1, 1985), (2, 1, 2000), (3, 1, 1990)]


def test_only_scored_queries_read_the_lexicon(spark, sf001):
    def plan(df):
        return df._jdf.queryExecution().optimizedPlan().toString()

    for query in (explorer.search_titles, explorer.genre_list, explorer.genre_count, explorer.year_bounds):
        assert "valence" not in plan(query(spark, sf001))
    assert "valence" in plan(explorer.explore_titles(spark, sf001))


def test_a_stored_table_gives_the_same_list(spark, sf001):
    stored = explorer.loaded_titles(spark, sf001)
    want = explorer.explore_titles(spark, sf001, "Comedy", (1950, 2020), "", 7)
    got = explorer.explore_titles(spark, sf001, "Comedy", (1950, 2020), "", 7, stored)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) != []
