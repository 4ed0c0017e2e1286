"""Physical plans keep the shapes the jobs are designed for."""

from __future__ import annotations

import contextlib
import io

from moodlens.operators import ranking
from moodlens.plans import corpus_a, corpus_b, explorer, moods, ratings


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_no_python_in_hot_paths(spark, sf001):
    frames = [
        corpus_b.typed_ratings_b_of(spark, sf001),
        ratings.unified_of(spark, sf001),
        moods.scored_of(spark, sf001)[0],
        explorer.explore_titles(spark, sf001),
    ]
    for df in frames:
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_block_fill_never_gathers_one_partition(spark, sf001):
    text = plan(corpus_b.typed_ratings_b_of(spark, sf001))
    assert "SinglePartition" not in text
    assert "SortAggregate" not in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(corpus_a.title_keys(spark, sf001))
    assert "ReadSchema: struct<movieId:string,title:string>" in text


def test_crosswalk_is_broadcast_into_rating_joins(spark, sf001):
    text = plan(ratings.unified_of(spark, sf001))
    assert text.count("BroadcastHashJoin") >= 2


def test_playlists_limit_each_group_before_the_shuffle(spark):
    df = spark.createDataFrame(
        [(f"s{i}", i / 1000.0, 2000, i % 3, "Dark") for i in range(1000)],
        "show_id string, compound double, release_year int, cluster int, mood string",
    )
    text = plan(ranking.top_per_cluster(df, 50))
    assert "WindowGroupLimit" in text


def test_catalogue_positions_are_range_partitioned(spark, sf001):
    from moodlens.plans import explorer

    text = plan(explorer.sort_catalog(spark, sf001))
    assert "rangepartitioning" not in text  # done once, and stored
    assert "Window [row_number()" not in text


def test_long_lists_are_cut_before_they_are_ranked(spark):
    from moodlens.operators import explore

    df = spark.range(100_000).selectExpr(
        "cast(id as string) show_id", "cast(id as double) compound", "cast(id as int) release_year"
    )
    assert "TakeOrderedAndProject" in plan(explore.top_by_intensity(df, 5000))


def test_rating_text_is_parsed_before_the_shuffle(spark, sf001):
    from moodlens.plans import corpus_b

    for exchange in (x for x in plan(corpus_b.ingest_prize_ratings(spark, sf001)).split("\n\n") if "Exchange\n" in x):
        assert "line#" not in exchange
