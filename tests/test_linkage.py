"""Linkage and unification on a hand-made pair of catalogues."""

from __future__ import annotations

import datetime as dt

from moodlens.operators import linkage, unify


def catalogues(spark):
    movies = spark.createDataFrame(
        [(1, "Echo (1980)"), (2, "Echo (2005)"), (3, "The Pier (1990)"), (4, "東京 (2004)")], "movie_id int, title string"
    )
    titles = spark.createDataFrame(
        [(101, "Echo", 1980), (102, "ECHO!", None), (103, "Pier", 1991), (104, "Absent", 2000), (105, "???", 2004)],
        "b_id int, b_title string, b_year int",
    )
    return titles, movies


def test_two_pass_linkage(spark):
    titles, movies = catalogues(spark)
    strict, fallback = linkage.link_passes(titles, movies)
    bridge = linkage.bridge(strict, fallback)
    pairs = sorted((r.b_id, r.movie_id) for r in bridge.collect())
    assert pairs == [(101, 1), (102, 1), (102, 2), (103, 3)]
    assert {r.b_id for r in strict.collect()}.isdisjoint({r.b_id for r in fallback.collect()})
    unlinked = {r.b_id: r.reason for r in linkage.unlinked_titles(linkage.keyed_b(titles), bridge).collect()}
    assert unlinked == {104: "no_namesake", 105: "empty_key"}
    ambiguous = [(r.b_id, r.links, r.movie_ids) for r in linkage.ambiguous_links(bridge).collect()]
    assert ambiguous == [(102, 2, [1, 2])]
    counts = {r["pass"]: (r.titles, r.movies, r.pairs) for r in linkage.link_pass_counts(spark, strict, fallback).collect()}
    assert counts == {"strict": (1, 1, 1), "fallback": (2, 3, 3)}


def test_pass_counts_report_empty_passes(spark):
    empty = spark.createDataFrame([], "b_id int, movie_id int")
    counts = {r["pass"]: (r.titles, r.movies, r.pairs) for r in linkage.link_pass_counts(spark, empty, empty).collect()}
    assert counts == {"strict": (0, 0, 0), "fallback": (0, 0, 0)}


def test_unified_log_fans_out(spark):
    titles, movies = catalogues(spark)
    bridge = linkage.bridge(*linkage.link_passes(titles, movies))
    ratings_a = spark.createDataFrame([(7, m, 4.5, 1000000000) for m in (1, 2, 3, 4)] + [(8, None, 3.0, None)],
                                      "user_id int, movie_id int, rating double, epoch_s long")
    ratings_b = spark.createDataFrame([(b, 9, 3, dt.date(2005, 1, 2)) for b in (101, 102, 103, 104, 105)] + [(None, 9, 1, None)],
                                      "b_id int, user_id int, rating int, rated_on date")
    unified = unify.unify_ratings(ratings_a, ratings_b, bridge)
    rows = unified.collect()
    assert sum(r.source == "a" for r in rows) == 4 and sum(r.source == "b" for r in rows) == 4
    a_rows = [r for r in rows if r.source == "a"]
    assert all(r.event_ts == dt.datetime(2001, 9, 9, 1, 46, 40) for r in a_rows)
    b_rows = [r for r in rows if r.source == "b"]
    assert all(r.event_ts == dt.datetime(2005, 1, 2) and isinstance(r.rating, float) for r in b_rows)
    counts = unify.source_counts(unified).first()
    assert (counts.a_rows, counts.b_rows, counts.total) == (4, 4, 8)
    lost = {r.source: (r.ratings, r.null_id, r.unbridged, r.kept) for r in unify.unbridged_ratings(ratings_a, ratings_b, bridge).collect()}
    assert lost == {"a": (5, 1, 1, 3), "b": (6, 1, 2, 3)}
    fan = {r.b_id: (r.links, r.ratings, r.unified_rows) for r in unify.rating_fanout(ratings_b, bridge).collect()}
    assert fan == {101: (1, 1, 1), 102: (2, 1, 2), 103: (1, 1, 1)}
    assert sum(v[2] for v in fan.values()) == 4


def test_approx_counts_are_exact_when_small(spark):
    rows = [(u % 37, m, "a") for m in range(3) for u in range(200)] + [(u, 9, "b") for u in range(3000)]
    unified = spark.createDataFrame(rows, "user_id int, movie_id int, source string")
    got = {r.movie_id: (r.users, r.ratings) for r in unify.approx_raters_per_movie(unified).collect()}
    assert got[0] == (37, 200) and got[1] == (37, 200) and got[2] == (37, 200)
    assert abs(got[9][0] - 3000) <= 150 and got[9][1] == 3000


def test_approx_counts_keep_a_missing_movie_id(spark):
    rows = [(u, None, "b") for u in range(7)] + [(1, 5, "a"), (1, 5, "a")]
    unified = spark.createDataFrame(rows, "user_id int, movie_id int, source string")
    got = {r.movie_id: (r.users, r.ratings) for r in unify.approx_raters_per_movie(unified).collect()}
    assert got == {None: (7, 7), 5: (1, 2)}
