"""Comparing a Spark result with DuckDB SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from importlib import resources
from pathlib import Path

import duckdb

RAW = ["rating_log_a", "movie_list_a", "tag_log_a", "title_catalog", "title_lines_b", "rating_lines_b", "valence_lexicon"]


def sql_text(name: str) -> str:
    return resources.files("moodlens.plans").joinpath("sql", f"{name}.sql").read_text()


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW:
        p = Path(data_dir) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_matches(df, name: str, data_dir: str, digits: int = 9) -> None:
    """The Spark frame equals the named oracle SQL: columns, rows (as a bag), values."""
    cols, expected = run_sql(sql_text(name), data_dir)
    assert df.columns == cols, (df.columns, cols)
    got = normalise([tuple(r) for r in df.collect()], digits)
    want = normalise(expected, digits)
    assert len(got) == len(want), f"{name}: {len(got)} rows, oracle {len(want)}"
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, f"{name}: first differences {diff[:5]}"
