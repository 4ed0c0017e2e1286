"""Ranked search, main text of pages and whitening, against plain versions on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodlens.llm import main_text, ranking, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(items, docs, k):
    found = [(i, Counter(t)) for i, text in docs if (t := _terms(text))]
    n = len(found)
    total = sum(c.total() for _, c in found)
    df = Counter(t for _, c in found for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, counts in found:
            m = 25 + 75 * counts.total() * n // total
            gains = (
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1000000000 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in _terms(text) if t in counts
            )
            scores.append((-sum(gains), doc is None, doc or 0))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        out += [(item, r, None if none else doc, -s) for r, (s, none, doc) in enumerate(best, 1)]
    return out


@pytest.mark.parametrize("block, group", [(8192, 256), (40, 8), (7, 3)])
def test_ranks_equal_brute_force(spark, monkeypatch, block, group):
    monkeypatch.setattr(ranking, "BLOCK", block)
    monkeypatch.setattr(ranking, "GROUP", group)
    monkeypatch.setattr(ranking, "QUERIES", 9)  # several passes
    rng = random.Random(4)
    words = [f"{'Wört' if k % 7 else 'Word'}{k}" for k in range(60)]

    def text(n):
        return rng.choice(" ,.-").join(words[min(int(rng.expovariate(0.12)), 59)] for _ in range(n))

    docs = [(k, text(rng.randrange(1, 40))) for k in range(300)]
    docs += [(1000 + k, docs[5][1]) for k in range(60)]  # copies: ties
    docs += [(2000, None), (2001, ""), (2002, "... --"), (2003, "word0 " * 20_000), (None, docs[5][1])]
    items = [(k, text(rng.randrange(1, 12))) for k in range(20)] + [(50, None), (51, "!"), (52, "unknown"), (53, docs[5][1]), (None, words[3])]
    rows = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clash")).repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit("clash"))
    got = ranking.rank_documents(asked, rows, k=10)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(_ranked(items, docs, 10), key=repr)


def test_nothing_to_rank(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "two")], "item_id long, text string")
    assert ranking.rank_documents(items, docs.limit(0)).count() == 0
    assert ranking.rank_documents(items.limit(0), docs).count() == 0
    assert [tuple(r)[:3] for r in ranking.rank_documents(items, docs).collect()] == [(1, 1, 1)]


PARAGRAPHS = ["The harbour was quiet that night, and nobody saw the lights go out one by one.", "Short.",
              "In the morning the boats were gone; what they left behind was a smell of tar &amp; salt."]
BODY = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
TEXT = "\n\n".join(["Night boats", *PARAGRAPHS]).replace("&amp;", "&")

# Pages made up for the test; each holds the same article in another frame.
PAGES = {
    "marked": f"<html><head><title>x</title><style>p{{}}</style><script>var t='</p>';</script></head><body><nav><a href=/>Home</a></nav>"
              f"<div class='ad'>Buy the best boats of the whole coast here, today only!</div><article><h1>Night boats</h1>{BODY}</article>"
              "<footer>&copy; Harbour News</footer></body></html>",
    "by class": f"<body><div id='top-menu'>All our pages on one long line</div><div class='content has-sidebar'><h1>Night boats</h1>{BODY}</div>"
                "<div class='sidebar'>Most read: the boats of the year, as chosen by our readers</div>"
                "<div id='comments'><p>I liked this story a lot, since I know the harbour well.</p></div></body>",
    "by distribution": f"<div><div><a href=/>Home</a> <a href=/n>News</a></div></div><div><div><div><h1><a href=/x>Night boats</a></h1></div>"
                       f"<div>{BODY}</div></div></div><div><div><div>Imprint, contact</div></div></div>",
    "unclosed": f"<article><h1>Night boats</h1><p>{'<p>'.join(PARAGRAPHS)}<form><p>Your mail address, please</form>",
    "notice within": f"<main><h1>Night boats</h1>{BODY.replace('<p>Short', '<div class=cookie-notice><p>We use cookies.</p></div><p>Short')}</main>",
}


@pytest.mark.parametrize("name", PAGES)
def test_article_is_found(name):
    assert main_text.main_text(PAGES[name]) == TEXT


def test_odd_pages(spark):
    pages = {
        None: "", "": "", "<nav><a>Home</a></nav>": "", "<article></article><div class=ad>Buy!</div>": "", "plain text": "plain text",
        "<p>a < b &lt;b&gt; &nbsp; <i title='x>y'>c</i>\n d<br>e <a href=\"cut": "a < b <b> c d e", "<p>one<!-- never closed <p>two": "one",
        "<p>One <svg><text>no</text></svg>two</p>": "One two", "<form><div><p>All of it is in a form.</p></div></form>": "All of it is in a form.",
        "<div>" * 5000 + "deep": "deep", "<p>" + "long " * 200_000: "long " * 199_999 + "long",
    }
    rows = spark.createDataFrame([(k, page) for k, page in enumerate(pages)], "page_id long, html string")
    got = {r["page_id"]: r["text"] for r in rows.select("page_id", main_text.extract(F.col("html")).alias("text")).collect()}
    assert got == dict(enumerate(pages.values()))
    assert rows.limit(0).select(main_text.extract(F.col("html"))).count() == 0


def _fit(spark, rows, k=4):
    table = spark.createDataFrame([(n, r) for n, r in enumerate(rows)], "vec_id long, e array<double>").withColumn("x", F.lit("clash"))
    vectors = whitening.whole_vectors(table.drop("x"), "e", 16.0)
    return vectors, whitening.fit(vectors.select("x"), k)


def test_components_equal_eigenvectors(spark):
    rng = np.random.default_rng(6)
    rows = (rng.normal(size=(400, 12)) * np.linspace(3, 1, 12)).tolist()
    rows += rows[:1] * 300 + [None, [], [1.0] * 3, [float("nan")] * 12, [None] * 12, [float("inf")] * 12]
    vectors, model = _fit(spark, rows)
    x = np.floor(16 * np.array(rows[:400]))
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.n == 400 and model.sums == x.sum(0).tolist() and vectors.count() == 700
    assert model.variances == pytest.approx(values[::-1][:4], rel=1e-10)
    assert model.trace == pytest.approx(values.sum(), rel=1e-12)
    assert np.abs(np.abs(model.components @ axes[:, ::-1][:, :4]) - np.eye(4)).max() < 1e-9
    assert model.identity_error < 1e-9
    got = np.stack([r[0] for r in vectors.orderBy("vec_id").select(model.whiten(F.col("x"))).limit(400).collect()])
    assert np.abs(np.cov(got.T, bias=True) - np.eye(4)).max() < 1e-9


def test_equal_and_missing_variances(spark):
    axes = np.eye(3)
    _, model = _fit(spark, [*axes.tolist(), *(-axes).tolist()])
    assert model.variances == pytest.approx([256 / 3] * 3) and model.identity_error < 1e-9
    _, flat = _fit(spark, [[float(k), 2.0 * k, 5.0] for k in range(6)])
    assert len(flat.variances) == 1 and flat.variances[0] == pytest.approx(flat.trace)
    for rows in ([], [None], [[1.0, 2.0]] * 3):
        vectors, none = _fit(spark, rows)
        assert len(none.variances) == 0
        assert all(len(r[0]) == 0 for r in vectors.select(none.whiten(F.col("x"))).collect())
