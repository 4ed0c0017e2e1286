"""Column expressions on hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from moodlens.functions import (
    cyclic_year,
    default_category,
    epoch_to_ts,
    last_year,
    main_genre,
    mood_bucket,
    parse_double,
    parse_int,
    parse_iso_day,
    repair_epoch,
    split_genres,
    synth_description,
    title_key,
    trailing_year,
)

TITLES = [
    ("The Quiet Harbor (1999)", "quietharbor", 1999, 1999),
    ("Quiet Harbor, The (1999)", "quietharborthe", 1999, 1999),
    ("Night (1984) Redux", "night1984redux", 1984, None),
    ("Twice (1960) (2002)", "twice1960", 2002, 2002),
    ("A.I. Garden", "aigarden", None, None),
    ("The The End", "theend", None, None),
    ("An Échelle (2001)", "chelle", 2001, 2001),
    ("東京 (2004)", "", 2004, 2004),
    ("  an Apple (1990)  ", "apple", 1990, 1990),
    (None, None, None, None),
]


def test_title_key_and_years(spark):
    df = spark.createDataFrame([(t,) for t, *_ in TITLES], "title string")
    got = df.select("title", title_key("title"), last_year("title"), trailing_year("title")).collect()
    assert [tuple(r) for r in got] == TITLES


def test_repair_epoch(spark):
    rows = [("1000000000", 1000000000), (' 12x34"', 1234), ("-1.5", 15), ("abc", None), ("", None), (None, None), ("9" * 20, None)]
    df = spark.createDataFrame([(r,) for r, _ in rows], "t string")
    assert [r[0] for r in df.select(repair_epoch("t")).collect()] == [v for _, v in rows]


def test_parse_numbers_never_fail(spark):
    rows = [(" 42 ", 42, 42.0), ("+7", 7, 7.0), ("4.0", None, 4.0), ("n/a", None, None), ("", None, None),
            (None, None, None), ("99999999999", None, 99999999999.0), ("4.5d", None, None), ("1e3", None, 1000.0)]
    df = spark.createDataFrame([(r,) for r, *_ in rows], "t string")
    got = df.select(parse_int("t"), parse_double("t")).collect()
    assert [tuple(r) for r in got] == [(i, d) for _, i, d in rows]


def test_parse_iso_day(spark):
    rows = [("2004-05-06", dt.date(2004, 5, 6)), ("2005-02-30", None), ("2004-13-40", None), ("05/06/2004", None),
            (" 2005-01-07\r", dt.date(2005, 1, 7)), ("2004-5-6", None), (None, None)]
    df = spark.createDataFrame([(r,) for r, _ in rows], "t string")
    assert [r[0] for r in df.select(parse_iso_day("t")).collect()] == [v for _, v in rows]


def test_genres_and_description(spark):
    df = spark.createDataFrame([("(no genres listed)", "Dust (1990)"), (None, None), ("Comedy||Drama", "X")], "g string, t string")
    rows = df.select(default_category("g").alias("c"), split_genres("g").alias("l")).collect()
    assert rows[0]["c"] == "General" and rows[0]["l"] == ["(no genres listed)"]
    assert rows[1]["c"] == "General" and rows[1]["l"] is None
    assert rows[2]["l"] == ["Comedy", "", "Drama"]
    d = df.select(synth_description(default_category("g"), F.col("t")).alias("d")).collect()
    assert d[0]["d"] == "A movie tagged as General titled Dust (1990)"
    assert d[1]["d"] == "A movie tagged as General titled"


def test_main_genre_rules(spark):
    rows = [("Comedy|Drama", "Drama"), ("Horror, Dramas", "Horror"), ("Crime|Horror", "Thriller"),
            ("Science Fiction", "SciFiFantasy"), ("Comedies", "General"), ("Romantic Movies", "General"),
            ("", "General"), (None, "General"), ("DOCUMENTARIES", "Documentary"), ("Anime Features", "Animation")]
    df = spark.createDataFrame([(c,) for c, _ in rows], "c string")
    assert [r[0] for r in df.select(main_genre("c")).collect()] == [g for _, g in rows]


def test_mood_bounds(spark):
    rows = [(-0.35, "Dark"), (-0.3499, "Neutral"), (0.1499, "Neutral"), (0.15, "Positive"), (0.4499, "Positive"),
            (0.45, "Inspirational"), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in rows], "c double")
    assert [r[0] for r in df.select(mood_bucket("c")).collect()] == [m for _, m in rows]


def test_cyclic_year(spark):
    df = spark.createDataFrame([(2000,), (2010,)], "y int")
    s, c = cyclic_year("y")
    got = df.select(s, c).collect()
    assert got[0][0] == pytest.approx(0.0) and got[0][1] == pytest.approx(1.0)
    assert got[1][0] == pytest.approx(0.841471, abs=1e-6) and got[1][1] == pytest.approx(0.540302, abs=1e-6)


def test_epoch_to_ts_ignores_session_zone(spark):
    df = spark.createDataFrame([(1000000000,), (None,), (10**15,)], "s long")
    got = [r[0] for r in df.select(epoch_to_ts("s")).collect()]
    assert got == [dt.datetime(2001, 9, 9, 1, 46, 40), None, None]
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
