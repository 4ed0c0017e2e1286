"""Raw file readers, and stream jobs that stop and resume."""

from __future__ import annotations

import glob
import os

import duckdb
from pyspark.sql import functions as F
import pyarrow.parquet as pq

from moodlens.operators.blocks import ingest_block_ratings
from moodlens.operators.curate import typed_ratings
from moodlens.sources import scan_csv_header, scan_text_lines
from moodlens.sources.schemas import RATING_LOG_A
from moodlens.streaming.blocks_stream import read_ingested, start_ingest_ratings
from moodlens.streaming.ratings_stream import start_curate_ratings


def test_csv_doubled_quotes_stay_one_field(spark, scratch):
    path = os.path.join(scratch, "tags.csv")
    with open(path, "w") as f:
        f.write('userId,movieId,tag,timestamp\n7,1,"say ""hi"", ok",1000000000\n8,2,plain,"12"\n')
    rows = scan_csv_header(spark, path, RATING_LOG_A).collect()
    assert tuple(rows[0]) == ("7", "1", 'say "hi", ok', "1000000000")
    assert tuple(rows[1]) == ("8", "2", "plain", "12")


def test_text_lines_numbered_across_splits(spark, scratch):
    files = {"one.txt": [f"line {i}" for i in range(3000)], "two.txt": ["1:", "5,3,2004-01-01", "2:"]}
    for name, lines in files.items():
        with open(os.path.join(scratch, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = scan_text_lines(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.file_name), {})[r.line_no] = r.line
    for name, lines in files.items():
        assert by_file[name] == {i + 1: line for i, line in enumerate(lines)}


def _land(src: str, landing: str, pieces: list[tuple[str, str]]) -> None:
    """Copy whole groups of rows of a landed table as separate files into ``landing``."""
    con = duckdb.connect()
    for name, where in pieces:
        con.execute(f"COPY (SELECT * FROM read_parquet('{src}') WHERE {where}) TO '{landing}/{name}.parquet' (FORMAT parquet)")


def test_curate_stream_resumes_without_loss_or_duplicates(spark, sf001, scratch):
    src = f"{sf001}/rating_log_a.parquet"
    landing, table, ckpt = (os.path.join(scratch, p) for p in ("landing", "table", "ckpt"))
    os.makedirs(landing)
    _land(src, landing, [("part0", "CAST(userId AS INTEGER) % 3 = 0")])
    start_curate_ratings(spark, landing, table, ckpt).awaitTermination()
    first = spark.read.parquet(table).count()
    _land(src, landing, [("part1", "CAST(userId AS INTEGER) % 3 = 1"),
                         ("part2", "CAST(userId AS INTEGER) % 3 = 2 OR TRY_CAST(userId AS INTEGER) IS NULL")])
    start_curate_ratings(spark, landing, table, ckpt, max_files=1).awaitTermination()
    start_curate_ratings(spark, landing, table, ckpt).awaitTermination()
    out = spark.read.parquet(table)
    want = typed_ratings(spark.read.schema(RATING_LOG_A).parquet(src))
    assert 0 < first < out.count()
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0


def test_block_stream_matches_batch_ingest(spark, sf001, scratch):
    src = f"{sf001}/rating_lines_b.parquet"
    names = [r[0] for r in duckdb.sql(f"SELECT DISTINCT file_name FROM read_parquet('{src}') ORDER BY 1").fetchall()]
    landing, table, ckpt = (os.path.join(scratch, p) for p in ("landing", "table", "ckpt"))
    os.makedirs(landing)
    _land(src, landing, [(f"f{i}", f"file_name = '{n}'") for i, n in enumerate(reversed(names[:1]))])
    start_ingest_ratings(spark, landing, table, ckpt, max_files=1).awaitTermination()
    _land(src, landing, [(f"g{i}", f"file_name = '{n}'") for i, n in enumerate(names[1:])])
    start_ingest_ratings(spark, landing, table, ckpt, max_files=1).awaitTermination()
    start_ingest_ratings(spark, landing, table, ckpt, max_files=1).awaitTermination()
    out = read_ingested(spark, table)
    want = ingest_block_ratings(spark.read.parquet(src))
    assert out.count() == want.count() == pq.ParquetFile(src).metadata.num_rows - duckdb.sql(
        f"SELECT count(*) FROM read_parquet('{src}') WHERE regexp_full_match(line, '[0-9]+:')").fetchall()[0][0]
    assert out.exceptAll(want).count() == 0


def test_daily_count_stream_matches_batch_report(spark, sf001, scratch):
    from moodlens.plans import corpus_a, linkage
    from moodlens.streaming.daily_stream import read_daily_counts, start_daily_counts
    from tests.oracle import assert_matches

    src = f"{sf001}/rating_lines_b.parquet"
    names = [r[0] for r in duckdb.sql(f"SELECT DISTINCT file_name FROM read_parquet('{src}') ORDER BY 1").fetchall()]
    landing, table, ckpt = (os.path.join(scratch, p) for p in ("landing", "table", "ckpt"))
    os.makedirs(landing)
    ratings_a = corpus_a.typed_ratings_of(spark, sf001)
    crosswalk = linkage.crosswalk_of(spark, sf001)
    _land(src, landing, [("f0", f"file_name = '{names[-1]}'")])
    start_daily_counts(spark, landing, ratings_a, crosswalk, table, ckpt).awaitTermination()
    _land(src, landing, [(f"g{i}", f"file_name = '{n}'") for i, n in enumerate(names[:-1])])
    start_daily_counts(spark, landing, ratings_a, crosswalk, table, ckpt, max_files=1).awaitTermination()
    assert_matches(read_daily_counts(spark, table), "daily_rating_counts", sf001)


def test_raw_files_give_the_landed_results(spark, sf001, scratch):
    """Render the landed tables back into raw files and ingest those."""
    from moodlens.plans import corpus_a, corpus_b

    con = duckdb.connect()
    blocks_dir = os.path.join(scratch, "blocks")
    os.makedirs(blocks_dir)
    names = [r[0] for r in con.execute(f"SELECT DISTINCT file_name FROM read_parquet('{sf001}/rating_lines_b.parquet')").fetchall()]
    for n in names:
        lines = con.execute(
            f"SELECT line FROM read_parquet('{sf001}/rating_lines_b.parquet') WHERE file_name = '{n}' ORDER BY line_no"
        ).fetchall()
        with open(os.path.join(blocks_dir, n), "w", newline="") as f:
            f.write("\n".join(line for (line,) in lines) + "\n")
    title_lines = con.execute(f"SELECT line FROM read_parquet('{sf001}/title_lines_b.parquet') ORDER BY line_no").fetchall()
    titles_txt = os.path.join(scratch, "titles.txt")
    with open(titles_txt, "wb") as f:
        f.write(b"\n".join(bytes(line) for (line,) in title_lines) + b"\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = corpus_b.ratings_from_files(spark, blocks_dir).withColumn("file_name", F.element_at(F.split("file_name", "/"), -1))
        assert got.exceptAll(corpus_b.typed_ratings_b_of(spark, sf001)).count() == 0
        assert got.count() == corpus_b.typed_ratings_b_of(spark, sf001).count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    titles = corpus_b.titles_from_files(spark, csv_path=os.path.join(scratch, "missing.csv"), text_path=titles_txt)
    assert titles.exceptAll(corpus_b.typed_titles_of(spark, sf001)).count() == 0
    assert titles.count() == corpus_b.typed_titles_of(spark, sf001).count()
    csv_path = os.path.join(scratch, "ratings.csv")
    con.execute(f"COPY (SELECT * FROM read_parquet('{sf001}/rating_log_a.parquet')) TO '{csv_path}' (HEADER)")
    movies_csv = os.path.join(scratch, "movies.csv")
    con.execute(f"COPY (SELECT * FROM read_parquet('{sf001}/movie_list_a.parquet')) TO '{movies_csv}' (HEADER)")
    tags_csv = os.path.join(scratch, "tags.csv")
    con.execute(f"COPY (SELECT * FROM read_parquet('{sf001}/tag_log_a.parquet')) TO '{tags_csv}' (HEADER)")
    corpus_a.curate_from_csv(spark, csv_path, movies_csv, tags_csv, os.path.join(scratch, "curated"))
    for name, want in (("ratings", corpus_a.typed_ratings_of(spark, sf001)), ("tags", corpus_a.curate_tags(spark, sf001))):
        stored = spark.read.parquet(os.path.join(scratch, "curated", name))
        assert stored.count() == want.count() and stored.exceptAll(want).count() == 0


def test_quoted_title_csv(spark, scratch):
    from moodlens.sources import scan_csv_dialect

    path = os.path.join(scratch, "titles.csv")
    with open(path, "wb") as f:
        # made up for the test: quoted titles with commas, a doubled quote and a Latin-1 letter
        f.write(b'1,1999,"Salt, Sand and Sky"\n2,NULL,"Caf\xe9 ""Nord"""\nx,2000,Bad\n3,2001, Padded \n')
    got = [tuple(r) for r in scan_csv_dialect(spark, path).orderBy("b_id").collect()]
    assert got == [(1, 1999, "Salt, Sand and Sky", "Salt, Sand and Sky"), (2, None, 'Café "Nord"', 'Café "Nord"'),
                   (3, 2001, " Padded ", "Padded")]


def test_broadcast_only_within_the_bound(spark):
    import contextlib
    import io

    from moodlens.operators.joins import broadcast_if_bounded

    big = spark.range(0, 5000).withColumnRenamed("id", "k")
    small = spark.range(0, 10).withColumnRenamed("id", "k")

    def plan(df):
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            df.explain()
        return buf.getvalue()

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan(big.join(broadcast_if_bounded(small, 100), "k"))
        assert "BroadcastHashJoin" not in plan(small.join(broadcast_if_bounded(big, 100), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_first_available_source_reports_every_cause(spark, scratch):
    import pytest

    from moodlens.sources import scan_first_available

    missing = os.path.join(scratch, "nothing_here.parquet")
    label, df = scan_first_available(
        [("missing", lambda: spark.read.parquet(missing)), ("present", lambda: spark.range(3))]
    )
    assert label == "present" and df.count() == 3
    with pytest.raises(FileNotFoundError, match="missing"):
        scan_first_available([("missing", lambda: spark.read.parquet(missing))])
