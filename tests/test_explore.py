"""Explorer queries and histograms on hand-made prediction rows."""

from __future__ import annotations

import pytest

from moodlens.operators import explore as ex
from moodlens.operators.histogram import score_histogram, year_histogram

SCHEMA = "show_id string, title string, genre string, release_year int, compound double, cluster int"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_fill_defaults_and_bounds(spark):
    df = frame(spark, [("a", "A", None, None, 0.1, 0), ("b", None, "Drama", 1990, 0.2, 1), ("c", "C", "Drama", -5, None, 1)])
    filled = ex.fill_defaults(df)
    assert [tuple(r) for r in filled.orderBy("show_id").collect()] == [("a", "A", "Unknown", 0, 0.1), ("c", "C", "Drama", -5, None)]
    assert tuple(ex.year_bounds(filled).first()) == (0, 3000)
    assert tuple(ex.year_bounds(filled.limit(0)).first()) == (0, 3000)


def test_empty_selection_kpis(spark):
    empty = ex.fill_defaults(frame(spark, []))
    assert tuple(ex.selection_kpis(empty).first()) == (0, None, None)
    assert tuple(ex.genre_count(empty, "Drama").first()) == ("Drama", 0)


def test_search_is_case_insensitive_regex(spark):
    df = ex.fill_defaults(frame(spark, [("a", "Harbor Lights", "Drama", 1995, 0.1, 0), ("b", "ÉCOLE", "Drama", 1995, 0.1, 0),
                                        ("c", "The River", "Drama", 1995, 0.1, 0), ("d", "Riber", "Drama", 1995, 0.1, 0)]))
    assert {r.show_id for r in ex.search_titles(df, " harbor|ri[vb]er ").collect()} == {"a", "c", "d"}
    assert {r.show_id for r in ex.search_titles(df, "école").collect()} == {"b"}
    assert ex.search_titles(df, "   ").count() == 4
    with pytest.raises(Exception):
        ex.search_titles(df, "(").collect()


def test_genre_list_order(spark):
    df = ex.fill_defaults(frame(spark, [("a", "A", "b", 1, 0.0, 0), ("b", "B", "B", 1, 0.0, 0), ("c", "C", "a", 1, 0.0, 0)]))
    assert [(r.genre, r.position, r.is_default) for r in ex.genre_list(df).orderBy("position").collect()] == [
        ("B", 1, True), ("a", 2, False), ("b", 3, False)]


def test_score_histogram_edges(spark):
    df = spark.createDataFrame([(-0.9,), (0.5,), (0.5,)], "compound double")
    assert sorted(tuple(r) for r in score_histogram(df).collect()) == [(-0.9, -0.8, 1), (0.4, 0.5, 2)]
    one = spark.createDataFrame([(0.3,), (0.3,)], "compound double")
    assert [tuple(r) for r in score_histogram(one).collect()] == [(0.3, 0.3, 2)]
    assert score_histogram(one.limit(0)).count() == 0


def test_year_histogram_bins(spark):
    years = [1960, 1961, 1975, 1999, 2000, 0]
    df = spark.createDataFrame([(y,) for y in years], "release_year int")
    got = sorted(tuple(r) for r in year_histogram(df).collect())
    # step 1 would need 40 bins; step 2 needs ceil(2000/2) - floor(1960/2) = 20; 2000 joins [1998, 2000)
    assert sum(t for _, _, t in got) == 5
    assert all(hi - lo == got[0][1] - got[0][0] for lo, hi, _ in got)
    assert got[-1][1] == 2000 and got[0][0] == 1960


def test_histogram_counts_add_up(spark):
    import random

    rnd = random.Random(5)
    rows = [(round(rnd.uniform(-1, 1), 4), f"g{rnd.randint(0, 3)}") for _ in range(500)]
    df = spark.createDataFrame(rows, "compound double, genre string")
    h = score_histogram(df, ["genre"]).collect()
    assert sum(r.titles for r in h) == 500
    per = {}
    for r in h:
        per.setdefault(r.genre, set()).add(round(r.bin_hi - r.bin_lo, 6))
        assert r.bin_lo <= r.bin_hi
    assert all(len(v) == 1 for v in per.values())
    assert all(sum(1 for r in h if r.genre == g) <= 20 for g in per)


def test_explore_all_genres_uses_default_years(spark):
    rows = [(f"s{i}", f"T{i}", "Drama" if i % 2 else "Comedy", 1950 + i, (i % 7 - 3) / 4.0, 0) for i in range(120)]
    df = ex.fill_defaults(frame(spark, rows))
    out = ex.explore_all_genres(df, 50).collect()
    assert {r.genre for r in out} == {"Drama", "Comedy"}
    assert all(1 <= r.rank <= 50 for r in out) and len(out) == 100
