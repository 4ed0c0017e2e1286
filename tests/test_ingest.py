"""Corpus B title lines and rating blocks on hand-made files."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from moodlens.operators import blocks
from moodlens.operators.blocks import assign_blocks, block_summary, ingest_block_ratings, orphan_rating_lines
from moodlens.operators.prize_titles import parse_title_lines, rejected_title_lines

BLOCK_FILE = ["9,1,2003-01-01", "1:", "10,4,2004-05-06", "11,x,2004-13-40", "2:", "3:", "10,5,2005-01-02"]


def lines_frame(spark, files: dict[str, list[str]]):
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


@pytest.mark.parametrize("chunk", [1, 2, 3, 1 << 16])
def test_rating_blocks(spark, chunk):
    got = ingest_block_ratings(lines_frame(spark, {"f": BLOCK_FILE}), chunk).orderBy("line_no").collect()
    assert [(r.b_id, r.user_id, r.rating, r.rated_on) for r in got] == [
        (None, 9, 1, dt.date(2003, 1, 1)),
        (1, 10, 4, dt.date(2004, 5, 6)),
        (1, 11, None, None),
        (3, 10, 5, dt.date(2005, 1, 2)),
    ]


def test_blocks_never_cross_files_and_summary_keeps_empty_blocks(spark):
    df = lines_frame(spark, {"a": ["7:", "1,2,2001-01-01"], "b": ["5,5,2002-02-02", "8:", "", "99999999999:", "2,3,2003-03-03"]})
    blocked = assign_blocks(df, 2)
    got = {(r.file_name, r.line_no): r.b_id for r in ingest_block_ratings(df, 2).collect()}
    assert got == {("a", 2): 7, ("b", 1): None, ("b", 3): 8, ("b", 5): None}
    assert [(r.file_name, r.line_no) for r in orphan_rating_lines(blocked).collect()] == [("b", 1)]
    summary = {(r.file_name, r.header_line): (r.b_id, r.lines, r.parsed) for r in block_summary(blocked).collect()}
    assert summary == {("a", 1): (7, 1, 1), ("b", 2): (8, 1, 0), ("b", 4): (None, 1, 1)}


def _brute_force(files: dict[str, list[str]]) -> dict:
    out = {}
    for f, lines in files.items():
        current = None
        for i, line in enumerate(lines, start=1):
            if line[:-1].isdigit() and line.endswith(":") and line[:-1].isascii():
                current = int(line[:-1])
            else:
                out[(f, i)] = current
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_fill_matches_brute_force_for_any_chunking(spark, seed):
    rnd = random.Random(seed)
    files = {}
    for f in range(3):
        lines = []
        for _ in range(rnd.randint(0, 120)):
            lines.append(f"{rnd.randint(1, 50)}:" if rnd.random() < 0.15 else f"{rnd.randint(1, 9)},3,2004-01-0{rnd.randint(1, 9)}")
        files[f"file{f}"] = lines
    want = _brute_force(files)
    df = lines_frame(spark, files).repartition(5)
    for chunk in (1, 4, 17, 1 << 16):
        got = {(r.file_name, r.line_no): r.b_id for r in ingest_block_ratings(df, chunk).collect()}
        assert got == want


def test_more_lines_are_filled_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "TASK_LINES", 10)
    df = lines_frame(spark, {"f": ["7:", *["1,2,2001-01-01"] * 999]})
    parts = ingest_block_ratings(df, 5).groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) > 50 and max(n for _, n in parts) < 100


def test_title_lines(spark):
    raw = [b"1,1999,Salt, Sand and Sky", b"2,NULL,Caf\xe9 Nord", b"x,1999,Bad Id", b"3,1999", b"", b" 4 ,1990, Padded \t",
           b"5, 1999,Space Year"]
    df = spark.createDataFrame([(i + 1, bytearray(b)) for i, b in enumerate(raw)], "line_no bigint, line binary")
    got = [tuple(r) for r in parse_title_lines(df).orderBy("b_id").collect()]
    assert got == [
        (1, 1999, "Salt, Sand and Sky", "Salt, Sand and Sky"),
        (2, None, "Café Nord", "Café Nord"),
        (4, 1990, " Padded \t", "Padded \t"),
        (5, None, "Space Year", "Space Year"),
    ]
    rejected = [tuple(r) for r in rejected_title_lines(df).orderBy("line_no").collect()]
    assert rejected == [(3, "x,1999,Bad Id", "id"), (4, "3,1999", "fields"), (5, "", "fields")]
