"""Recommendations, neighbours, one-to-one links, bursts and charts, against plain loops on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodlens.operators import audience, near_titles, neighbours, together
from moodlens.plans import  linkage
from moodlens.plans.common import stage
from moodlens.plans.ratings import unified_of


@pytest.mark.parametrize("pivots, block", [(128, 512), (5, 7)])
def test_neighbours_equal_brute_force(spark, monkeypatch, pivots, block):
    monkeypatch.setattr(neighbours, "PIVOTS", pivots)
    monkeypatch.setattr(neighbours, "BLOCK", block)
    rng = np.random.default_rng(3)
    vectors = np.r_[rng.normal(size=(120, 3)).round(1), np.zeros((40, 3)), np.eye(3)]  # equal rows: ties
    rows = [(f"s{k}", v.tolist()) for k, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "show_id string, features array<double>")
    want = []
    for k, (own, a) in enumerate(rows):
        near = sorted((round(float(np.sqrt(((np.array(a) - b) ** 2).sum())), 6), other) for other, b in rows if other != own)
        want += [(own, rank, other, d) for rank, (d, other) in enumerate(near[:10], 1)]
    assert sorted(map(tuple, neighbours.nearest(df).collect())) == sorted(want)
    few = neighbours.nearest(df.where("show_id in ('s1', 's2', 's3')"))
    assert few.groupBy("id").count().collect() and {r["count"] for r in few.groupBy("id").count().collect()} == {2}
    assert neighbours.nearest(df.limit(0)).count() == 0


def test_one_to_one_links_equal_a_greedy_pass(spark, sf001):
    def greedy(rows):
        gap = lambda r: abs(r.b_year - r.a_year) if r.b_year is not None and r.a_year is not None else None
        titles, movies, kept = set(), set(), []
        for r in sorted((r for r in rows if r.movie_id is not None), key=lambda r: (gap(r) is None, gap(r) or 0, r.b_id, r.movie_id)):
            if r.b_id not in titles and r.movie_id not in movies:
                titles.add(r.b_id)
                movies.add(r.movie_id)
                kept.append((r.b_id, r.b_title, r.movie_id, r.title, gap(r)))
        return sorted(kept)

    rng = random.Random(1)
    pairs = {(rng.randrange(40), rng.randrange(40)) for _ in range(200)}
    years = [None, 1990, 1991, 1995]
    rows = [(b, f"b{b}", years[b % 4], m, f"m{m}", years[m % 3]) for b, m in pairs] + [(99, "b", 1990, None, None, None)]
    made = spark.createDataFrame(rows, "b_id int, b_title string, b_year int, movie_id int, title string, a_year int")
    assert sorted(map(tuple, near_titles.one_to_one(made).collect())) == greedy(made.collect())
    assert near_titles.one_to_one(made.limit(0)).count() == 0
    stored = linkage.one_to_one_links(spark, sf001)
    assert sorted(map(tuple, stored.collect())) == greedy(linkage.crosswalk_of(spark, sf001).collect())


def test_bursts_equal_a_plain_loop(spark):
    rng = random.Random(9)
    monday = dt.date(2001, 1, 1)
    days = [(s, m, monday + dt.timedelta(days=int(rng.triangular(0, 400, 200)))) for s in "ab" for m in (1, 2) for _ in range(150)]
    days += [("a", 1, monday + dt.timedelta(days=d)) for d in (70, 300) for _ in range(30)] + [("a", None, monday), ("a", 1, None)]
    counts = defaultdict(lambda: defaultdict(int))
    for source, movie, day in days:
        if movie and day:
            counts[source, movie][(day - monday).days // 7] += 1
    want = []
    for (source, movie), weeks in counts.items():
        series = [weeks.get(w, 0) for w in range(min(weeks), max(weeks) + 1)]
        for k in range(8, len(series)):
            usual = sum(series[k - 8 : k]) / 8
            if series[k] >= 5 and series[k] >= 3 * usual:
                after = series[k + 1] if k + 1 < len(series) else None
                want.append((source, movie, monday + dt.timedelta(weeks=min(weeks) + k), series[k], usual, after))
    got = audience.interest_bursts(spark.createDataFrame(days, "source string, movie_id int, day date"))
    assert want and sorted(map(tuple, got.collect())) == sorted(want)


def test_charts_weigh_few_ratings_down(spark):
    rng = random.Random(3)
    movies = [(m, None if m == 3 else f"m{m}", ["calm", "wild"][m % 2]) for m in range(12)]
    stars = [(rng.randrange(14), rng.choice([1.0, 3.5, 5.0, None])) for _ in range(400)]
    own = defaultdict(list)
    for m, s in stars:
        if s is not None and m < 12:
            own[m].append(s)
    mean = sum(map(sum, own.values())) / sum(map(len, own.values()))
    want = []
    for mood in ("calm", "wild"):
        scored = sorted((-round((sum(own[m]) + 50 * mean) / (len(own[m]) + 50), 6), -len(own[m]), m) for m, _, k in movies if k == mood and own[m])
        want += [(mood, rank, m, -n, -s) for rank, (s, n, m) in enumerate(scored[:4], 1)]
    got = audience.mood_charts(spark.createDataFrame(stars, "movie_id int, rating double"), spark.createDataFrame(movies, "movie_id int, title string, mood string"), k=4)
    assert sorted(map(tuple, got.select("mood", "rank", "movie_id", "ratings", F.col("score")).collect())) == sorted(want)


def test_quartiles_of_further_periods_need_no_ratings(spark):
    from moodlens.operators.audience import quartiles_by_period

    stars = [(1, "a", dt.date(2001, m, 1), s, n) for m, s, n in ((1, 1.0, 1), (1, 2.0, 1), (2, 4.0, 1), (3, 5.0, 1), (5, 0.5, 9))]
    stored = spark.createDataFrame(stars, "movie_id int, source string, month date, rating double, n long")
    got = quartiles_by_period(stored, [("2001-01", "2001-03"), ("2001-04", "2001-12"), ("2002-01", "2002-02")])
    assert sorted(map(tuple, got.collect())) == [(1, 1, "a", 4, 1.0, 2.0, 4.0), (2, 1, "a", 9, 0.5, 0.5, 0.5)]


def _liked_together(ratings, k=10):
    """Plain count of ``source, user_id, movie_id, rating`` rows."""
    fans = defaultdict(set)
    for source, user, movie, stars in ratings:
        if user is not None and movie is not None and stars is not None and stars >= 4:
            fans[movie].add((source, user))
    out = []
    for movie, own in fans.items():
        both = [(len(own & other), len(own | other), m) for m, other in fans.items() if m != movie and own & other]
        ranked = sorted((-n / (either + 10), m, n) for n, either, m in both)[:k]
        out += [(movie, rank, m, n, -s) for rank, (s, m, n) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("cells, users", [(32_000_000, 200_000), (200, 7)])
def test_liked_together_equals_brute_force(spark, monkeypatch, cells, users):
    monkeypatch.setattr(together, "CELLS", cells)  # several strips of movies
    monkeypatch.setattr(together, "USERS", users)  # several shares of users
    rng = random.Random(8)
    rows = [(rng.choice("ab"), rng.randrange(-3, 20), rng.choice([0, 1, 2, 5, 8, *range(100, 130)]), rng.choice([1.0, 4.0, 5.0])) for _ in range(500)]
    rows += [("a", 77, m, 5.0) for m in range(100, 135)] + [("a", 50, 900, 5.0)]  # one likes nearly all, one a movie of their own
    rows += [("a", None, 1, 5.0), ("a", 1, None, 5.0), ("b", 1, 1, None), *rows[:50]]
    made = spark.createDataFrame(rows, "source string, user_id int, movie_id int, rating double")
    assert sorted(map(tuple, together.liked_together(made).collect())) == _liked_together(rows)
    assert together.liked_together(made.limit(0)).count() == 0


def test_liked_lists_go_to_few_strips_of_a_wide_catalogue(spark, monkeypatch):
    lists = spark.range(300).select(F.expr("transform(sequence(1, 100), k -> cast((id * 7919 + k * 6007) % 600000 as int))").alias("liked"))
    cores = spark.sparkContext.defaultParallelism
    assert together._strips(lists) == cores  # not one per movie of a list
    monkeypatch.setattr(together, "CELLS", 1_000)
    assert together._strips(lists) > cores
