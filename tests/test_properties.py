"""Property checks: expressions agree with plain-Python statements of the same rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from moodlens.functions import last_year, parse_int, repair_epoch, title_key, trailing_year

WS = " \t\n\x0b\f\r"
ALPHABET = st.sampled_from(list("0123456789+-. \t\n()abcTHEéé東,!") + ["The ", "An ", "a ", " (1999)", "(2004) "])
TEXT = st.lists(ALPHABET, max_size=12).map("".join)


def py_int(s):
    if s is None:
        return None
    t = s.strip(WS)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def py_epoch(s):
    if s is None:
        return None
    d = re.sub(r"[^0-9]", "", s)
    if not d:
        return None
    v = int(d)
    return v if v < 2**63 else None


def py_key(t):
    if t is None:
        return None
    t = re.sub(r"\s*\(\d{4}\)\s*\Z", "", t, flags=re.ASCII)
    t = t.lower()
    t = re.sub(r"\A\s*(the|a|an)\s", "", t, count=1, flags=re.ASCII)
    return re.sub(r"[^a-z0-9]", "", t)


def py_last_year(t):
    m = re.findall(r"\((\d{4})\)", t or "", flags=re.ASCII)
    return int(m[-1]) if m else None


def py_trailing_year(t):
    m = re.search(r"\((\d{4})\)\s*\Z", t or "", flags=re.ASCII)
    return int(m.group(1)) if m else None


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=60))
def test_parsers_and_title_rules_match_plain_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select(
        "i", parse_int("t"), repair_epoch("t"), title_key("t"), last_year("t"), trailing_year("t")
    ).collect()
    for r in rows:
        t = texts[r[0]]
        assert r[1] == py_int(t), t
        assert r[2] == py_epoch(t), t
        assert r[3] == py_key(t), t
        assert r[4] == py_last_year(t), t
        assert r[5] == py_trailing_year(t), t


def py_histogram(values, max_bins=20):
    """Bins of integer values by the round-step rule, as {(lo, hi): count}."""
    if not values:
        return {}
    lo, hi = min(values), max(values)
    if lo == hi:
        return {(lo, lo): len(values)}
    step = next(
        m * 10**e for e in range(18) for m in (1, 2, 5) if -(-hi // (m * 10**e)) - lo // (m * 10**e) <= max_bins
    )
    out = {}
    for v in values:
        j = v // step
        if v == hi and hi % step == 0:
            j -= 1
        out[(j * step, (j + 1) * step)] = out.get((j * step, (j + 1) * step), 0) + 1
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(-10000, 10000)), min_size=1, max_size=80))
def test_histogram_matches_plain_python(spark, rows):
    from pyspark.sql import functions as F

    from moodlens.operators.histogram import histogram

    df = spark.createDataFrame(rows, "g string, v int")
    got = {}
    for r in histogram(df, F.col("v"), ["g"]).collect():
        got.setdefault(r.g, {})[(r.bin_lo, r.bin_hi)] = r.titles
    want = {}
    for g in {g for g, _ in rows}:
        want[g] = py_histogram([v for gg, v in rows if gg == g])
    assert got == want
