"""Reports that count ratings before they meet their links, against the same reports of the unified log."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from moodlens.operators import audience, unify


@pytest.fixture(scope="module")
def logs(spark):
    """Made-up ratings of both sources, and a crosswalk with namesakes and a movie without an id."""
    rng = random.Random(6)
    a = [(rng.choice([None, *range(9)]), rng.randrange(1, 30), rng.choice([None, 0.5, 4.0]), rng.choice([None, 10**9, 11 * 10**8])) for _ in range(300)]
    b = [(rng.choice([None, *range(9)]), rng.choice([None, *range(1, 9)]), rng.choice([None, 1, 5]), rng.choice([None, "2003-01-31", "2004-02-01"])) for _ in range(300)]
    links = [(t, m) for t in (1, 2, 3) for m in range(1, 21)] + [(3, 21), (4, 21), (4, None), (5, None), (6, 22), (7, 22), (7, 23)]
    return (
        spark.createDataFrame(a, "user_id int, movie_id int, rating double, epoch_s long"),
        spark.createDataFrame(b, "user_id int, b_id int, rating int, day string").withColumn("rated_on", F.to_date("day")),
        spark.createDataFrame(links, "b_id int, movie_id int"),
    )


def _rows(df, like=None):
    return sorted(map(repr, (like and df.select(like.columns) or df).collect()))


def test_namesakes_are_linked_as_one_group(spark, logs):
    links = unify.links_to_groups(unify.namesake_groups(logs[2])).where("source = 'b'")
    assert links.where("key in (1, 2)").count() == 2  # not 40
    assert links.agg(F.sum("links")).first()[0] == logs[2].count()


def test_user_activity_by_group(logs):
    a, b, crosswalk = logs
    want = unify.user_activity(unify.unify_ratings(a, b, crosswalk))
    got = unify.user_activity_by_group(unify.separate_logs(a, b), unify.links_to_groups(unify.namesake_groups(crosswalk)))
    assert _rows(got, want) == _rows(want) != []


def test_logs_are_linked_before_or_after_they_are_put_side_by_side(logs):
    a, b, crosswalk = logs
    want = unify.unify_ratings(a, b, crosswalk)
    assert _rows(unify.link_logs(unify.separate_logs(a, b), crosswalk), want) == _rows(want) != []


def test_mood_audience_from_summed_links(spark, logs):
    a, b, crosswalk = logs
    moods = spark.createDataFrame([(m, ["calm", "wild"][m % 2]) for m in range(1, 22)], "movie_id int, mood string")
    want = unify.mood_audience_by_year(unify.unify_ratings(a, b, crosswalk).join(moods, "movie_id", "left").withColumn("copies", F.lit(1)))
    kinds = unify.links_by_key(crosswalk.join(moods, "movie_id", "left"), "mood")
    known = unify.separate_logs(a, b).join(kinds, ["source", "key"])
    assert known.count() < unify.unify_ratings(a, b, crosswalk).count() / 3  # not a row per linked movie
    assert _rows(unify.mood_audience_by_year(known), want) == _rows(want) != []


def test_monthly_stars_by_group(logs):
    a, b, crosswalk = logs
    groups = unify.namesake_groups(crosswalk)
    want = audience.monthly_stars(unify.unify_ratings(a, b, crosswalk))
    got = audience.monthly_stars_by_group(unify.separate_logs(a, b), unify.links_to_groups(groups), groups)
    assert _rows(got, want) == _rows(want) != []


def test_audience_cube_counts_each_user_once(spark, logs):
    a, b, crosswalk = logs
    movies = spark.createDataFrame([(m, ["Drama", "War", None][m % 3], ["calm", "wild"][m % 2]) for m in range(1, 22)], "movie_id int, genre string, mood string")
    unified = unify.unify_ratings(a, b, crosswalk)
    known = unified.join(movies, "movie_id", "left").withColumn("year", F.year("event_ts")).collect()
    want = []
    for level in range(16):
        cells = {}
        for r in known:
            cell = tuple(None if level & bit else r[side] for side, bit in zip(audience.SIDES, (8, 4, 2, 1)))
            cells.setdefault(cell, []).append(r)
        for cell, own in cells.items():
            stars = [r.rating for r in own if r.rating is not None]
            users = {(r.source, r.user_id) for r in own if r.user_id is not None}
            want.append((level, *cell, len(own), len(users), round(sum(stars) / len(stars), 9) if stars else None))
    links = unify.links_by_key(crosswalk.join(movies, "movie_id", "left"), "genre", "mood")
    for cube in (audience.audience_cube(unified, movies), audience.cube_of(unify.separate_logs(a, b).join(links, ["source", "key"]))):
        got = [(*r[:-1], r[-1] if r[-1] is None else round(r[-1], 9)) for r in cube.collect()]
        assert sorted(map(repr, got)) == sorted(map(repr, want))
