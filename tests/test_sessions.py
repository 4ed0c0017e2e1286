"""Viewing sessions as a stream equal a plain loop over all ratings, however they arrive."""

from __future__ import annotations

import random
from collections import defaultdict

from moodlens.plans.common import raw
from moodlens.operators.curate import typed_arrivals
from moodlens.sources.schemas import RATING_ARRIVALS_A
from moodlens.streaming import versions
from moodlens.streaming.sessions_stream import read_viewing_sessions, start_viewing_sessions, stream_viewing_sessions


def _sessions(rows, gap):
    users = defaultdict(list)
    for user, movie, second in rows:
        if user is not None and second is not None:
            users[user].append((second, movie))
    out = []
    for user, seen in users.items():
        seen.sort(key=lambda r: r[0])
        runs = [[seen[0]]]
        for row in seen[1:]:
            if row[0] - runs[-1][-1][0] > gap:
                runs.append([])
            runs[-1].append(row)
        out += [(user, run[0][0], run[-1][0], len(run), len({m for _, m in run} - {None})) for run in runs]
    return sorted(out)


def test_late_ratings_join_sessions_across_restarts(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / name) for name in ("landing", "table", "checkpoint"))
    (tmp_path / "landing").mkdir()
    rng = random.Random(4)
    rows = [(rng.choice([1, 2, 3, 4]), rng.choice([None, 5, 6, 7]), rng.choice([None, rng.randrange(20_000)])) for _ in range(400)]
    rows += [(9, 1, 0), (9, 1, 200), (9, 2, 100), (9, 2, 301)]  # the third joins the first two, the last is one second too late
    gaps = 100
    for part in range(4):
        files = [r for k, r in enumerate(rows) if k % 4 == part]
        text = [(10 * part + k, *(None if v is None else str(v) for v in (u, m)), "3.0", None if s is None else str(s)) for k, (u, m, s) in enumerate(files)]
        spark.createDataFrame(text, RATING_ARRIVALS_A).coalesce(1).write.mode("append").parquet(landing)
        start_viewing_sessions(spark, landing, table, checkpoint, gap=gaps, max_files=1).awaitTermination()
        known = [r for k, r in enumerate(rows) if k % 4 <= part]
        assert sorted(map(tuple, read_viewing_sessions(spark, table).collect())) == _sessions(known, gaps)
    start_viewing_sessions(spark, landing, table, checkpoint, gap=gaps).awaitTermination()
    assert sorted(map(tuple, read_viewing_sessions(spark, table).collect())) == _sessions(rows, gaps)


def test_a_replayed_batch_counts_once(spark, tmp_path):
    table = str(tmp_path / "table")
    write = versions.merging_writer(table, "n long", lambda batch, before: batch.unionByName(before))
    for batch_id, n in ((0, 1), (1, 2), (1, 2), (2, 3)):
        write(spark.createDataFrame([(n,)], "n long"), batch_id)
    assert sorted(r.n for r in versions.newest_version(spark, table, "n long").collect()) == [1, 2, 3]
    assert versions.newest_version(spark, str(tmp_path / "none"), "n long").count() == 0


def test_all_arrivals_are_in_a_session(spark, sf001):
    arrivals = typed_arrivals(raw(spark, sf001, "rating_arrivals_a")).select("user_id", "movie_id", "epoch_s").collect()
    assert sorted(map(tuple, stream_viewing_sessions(spark, sf001).collect())) == _sessions(map(tuple, arrivals), 2_592_000)
