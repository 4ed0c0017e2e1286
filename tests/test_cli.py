"""The command line runs a named job and writes its result."""

from __future__ import annotations

import os

from moodlens.__main__ import jobs, main


def test_jobs_cover_the_plans():
    names = jobs()
    for n in ("curate_ratings", "unify_ratings", "cluster_moods", "explore_titles", "stream_unify_ratings", "tag_summary"):
        assert n in names
    assert "typed_ratings_of" not in names and "curate_corpus" not in names


def test_cli_writes_a_result(spark, sf001, scratch):
    out = os.path.join(scratch, "keys")
    assert main(["title_keys", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 600
