"""Quality, mixing, toxicity, URL rules, licences, search and packing on small made-up rows."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodlens.llm import jobs, knn, licenses, mixing, packing, quality, toxicity, url_filter

DOC = "doc_id long, text string"


def _measure(text):
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", text or "") if w]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_quality_measurements_equal_plain_python(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice(["a", "b ", "é\n", " c", "\t", "#", " "]) for _ in range(rng.randrange(120))) for _ in range(80)]
    rows = [*enumerate([*texts, None, "", " \n ", "one", "a b c a b c", "x " * 3000])]
    docs = spark.createDataFrame(rows, DOC).withColumn("words", F.lit("clash"))
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality.ledger(docs).collect()}
    assert got == {k: _measure(t) for k, t in rows}
    lines = {k: [x for x in (t or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")] for k, t in rows}
    for r in quality.judge(quality.ledger(docs)).collect():
        words, chars, symbols, copies, repeated = got[r.doc_id]
        failed = words < 50 or 100 * repeated > 50 * words
        other = chars < 2 * words or chars > 20 * words or 10 * symbols > words or 2 * copies > len(lines[r.doc_id])
        assert (r.base_failed, r.kept) == (failed, not failed and not other)
    assert quality.judge(quality.ledger(docs.limit(0))).count() == 0


def test_ablations_count_what_a_rule_alone_rejects(spark):
    first, second = list(quality.RULES)[:2]
    bits = {r: quality.mask_of([r]) for r in (first, second)}
    rows = [(0,), (bits[first],), (bits[first],), (bits[first] | bits[second],)]
    got = {r.rule: (r.n_failed, r.n_only) for r in quality.ablations(spark.createDataFrame(rows, "failed long")).collect()}
    assert got[first] == (3, 2) and got[second] == (1, 0)


def test_policies_are_compared_without_texts(spark, tmp_path):
    rng = random.Random(4)
    rows = [(k, " ".join(rng.choice(["word", "a", "the"]) + str(rng.randrange(90)) for _ in range(rng.choice([9, 80])))) for k in range(60)]
    spark.createDataFrame(rows, DOC).write.parquet(f"{tmp_path}/documents.parquet")
    kept = jobs.judge_quality(spark, str(tmp_path)).where("kept").count()
    spark.createDataFrame(rows[:1], DOC).write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")  # not read again
    got = {(r.policy, r.rule): (r.n_failed, r.n_only) for r in jobs.compare_policies(spark, str(tmp_path)).collect()}
    assert set(got) == {(p, r) for p, rules in quality.POLICIES.items() for r in rules}
    short = sum(len(t.split()) < 50 for _, t in rows)
    assert got["base", "too_few_words"][0] == got["v1", "too_few_words"][0] == short and 0 < kept <= len(rows) - short


def _targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target, open_, left = {}, set(names), float(sum(sizes.values()))
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > most * sizes[s]}
        if not full:
            return target | share
        target |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return target


def test_mix_meets_its_targets_and_reruns_agree(spark):
    rng = random.Random(2)
    rows = [(k, "w " * rng.randrange(1, 40), rng.choice(["a", "b", "b", "b", "B", None, "é"])) for k in range(3000)]
    rows += [(9000, None, "empty"), (9001, "one two three", "tiny")]
    docs = spark.createDataFrame(rows, f"{DOC}, source string").withColumn("size", F.lit("clash"))
    report = mixing.mix_report(docs)
    got = report.collect()
    assert sorted(got) == sorted(mixing.mix_report(docs.repartition(7)).collect())
    source, sizes, taken, target = {r[0]: r[2] for r in rows}, Counter(), Counter(), {}
    for r in got:
        assert r.taken <= 3 * r["size"]
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert target == pytest.approx(_targets(sizes))
    assert all(abs(taken[s] - target[s]) <= 40 for s in target)
    copies = Counter(r.doc_id for r in mixing.mix_sources(docs).collect())
    assert all(copies[r.doc_id] * r["size"] == r.taken for r in got)
    assert mixing.mix_report(docs.limit(0)).count() == 0


def test_toxic_texts_are_told_from_others(spark):
    rng = random.Random(3)
    plain = ["river", "stone", "cloud", "paper", "window", "garden", "letter", "bridge"]
    rows = [(k, " ".join([*rng.choices(plain, k=40), *(["grumblefoul"] if k % 4 == 0 else [])]), int(k % 4 == 0)) for k in range(400)]
    table = spark.createDataFrame(rows, f"{DOC}, toxic int")
    docs = table.select("doc_id", "text")
    model = toxicity.train(docs, table.where(~toxicity.held_out(F.col("doc_id"))))
    scored = table.select("toxic", model.score(F.col("text")).alias("score"), toxicity.held_out(F.col("doc_id")).alias("held")).collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in scored if r.held)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "a")], DOC).select(model.score(F.col("text")).alias("s")).collect()
    assert all(0 <= r.s < 0.5 for r in odd)
    assert toxicity.train(docs, table.limit(0)).intercept < 0
    assert toxicity.train(docs.limit(0), table).intercept < 0
    clashing = docs.select("*", F.lit(1).alias("toxic"), F.lit("x").alias("grams"))
    assert np.array_equal(toxicity.train(clashing, table.where(~toxicity.held_out(F.col("doc_id")))).weights, model.weights)


def test_toxicity_scores_add_the_weights_of_distinct_character_n_grams(spark):
    rng = np.random.default_rng(4)
    weights = np.where(rng.random(1 << toxicity.BITS) < 0.5, rng.normal(size=1 << toxicity.BITS), 0)
    texts = ["", None, "ab", "abc", "ABCabc", "слово за слово", "言葉は言葉は", "a\U0001f600b\U0001f600b", "na" * 50]

    def plain(text):
        text = (text or "").lower()
        parts = {text[i : i + n] for n in toxicity.ORDERS for i in range(len(text) - n + 1)}
        ids = {int(toxicity.grams(part)[-1]) for part in parts}  # the last n-gram of a short text is the text
        return 1 / (1 + np.exp(-(sum(weights[k] for k in ids) - 0.5)))

    docs = spark.createDataFrame(list(enumerate(texts)), DOC)
    got = docs.select("doc_id", toxicity.Toxicity(weights, -0.5).score(F.col("text")).alias("score")).orderBy("doc_id").collect()
    assert [r.score for r in got] == pytest.approx([plain(t) for t in texts])
    assert len(toxicity.grams("言葉は")) == 1
    no_id = spark.createDataFrame([(None, "a")], DOC).select(toxicity.held_out(F.col("doc_id")).alias("held")).first()
    assert no_id.held is False


RULES = [
    url_filter.Rule("allow", "com/"), url_filter.Rule("block", "example.com/en/"),
    url_filter.Rule("allow", "www.example.com/en/"), url_filter.Rule("block", "net/e"),
]


def test_the_longest_url_rule_wins(spark):
    want = {
        "http://a.com/": ("com/", "allow"), "https://X.Example.COM/en/1?q": ("example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com/en/", "allow"), "http://notexample.com/en/": ("com/", "allow"),
        "http://a.net/es/": ("net/e", "block"), "http://a.net?/es/": (None, "allow"), "a.com/": (None, "allow"),
        None: (None, "allow"), "http://com/x": ("com/", "allow"), "http://a.com": (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in want], "url string, rule string")
    assert {r.url: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, RULES).collect()} == want
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_licences_are_known_by_their_sentences(spark):
    s = licenses.SENTENCES
    mit = f"Copyright (c) someone\n\n{s['mit-grant']}:\n\n{s['mit-notice']}.\n\n{s['mit-warranty'].upper()}."
    texts = {1: mit.replace("software and", "software\nand"), 2: "Some words.\nReleased under the MIT License.\nMore", 3: None,
             4: "The license of a driver.", 5: f"{s['bsd-grant']}: 1. {s['bsd-source']}. 2. {s['bsd-binary']}."}
    got = {r.doc_id: [x.license for x in r.licenses] for r in licenses.scan_licenses(spark.createDataFrame([*texts.items()], DOC)).collect()}
    assert got == {1: ["MIT"], 2: ["MIT"], 3: [], 4: [], 5: ["BSD-2-Clause"]}
    assert texts[2][slice(*(licenses.licenses_of(texts[2])[0][k] for k in ("start", "end")))] == "Released under the MIT License"


def test_licences_are_known_in_their_versions():
    gnu = "This program is free software{} you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation{} version {} of the License"
    later = ", or (at your option) any later version."
    texts = {
        gnu.format(";", "Lesser General Public License", "; either", "2.1") + later: ["LGPL-2.1-or-later"],
        gnu.format(":", "Affero General Public License", ", either", "3") + later: ["AGPL-3.0-or-later"],
        gnu.format(";", "General Public License", "; either", "3") + later: ["GPL-3.0-or-later"],
        gnu.format(";", "General Public License", "; either", "2") + later: ["GPL-2.0-or-later"],
        gnu.format(";", "General Public License", ";", "2") + ".": ["GPL-2.0-only"],
        "Licensed under the GNU General Public License, version 2.": ["GPL-2.0-only"],
        "Released under the BSD 3-Clause License": ["BSD-3-Clause"],
        "Licensed under CC BY-SA 3.0.": ["CC-BY-SA-3.0"], "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
        "Licensed under the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1. If a copy": ["MPL-1.1"],
        "  GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright (C) 2007": ["GPL-3.0-only"],
        "  Apache License\n   Version 2.0, January 2004\n  http://www.apache.org/licenses/\n\n TERMS": ["Apache-2.0"],
        "Mozilla Public License Version 2.0\n=======\n\n1. Definitions": ["MPL-2.0"],
        "{bsd-grant}:\n\n1. {bsd-source}.\n\n2. {bsd-binary}.\n\n3. {bsd-names}.".format(**licenses.SENTENCES).replace(
            "the copyright holder nor", "the University of Somewhere nor"): ["BSD-3-Clause"],
        "# SPDX-License-Identifier: (MIT OR Apache-2.0)\nx": ["MIT", "Apache-2.0"],
        "// SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0": ["GPL-2.0-only"],
    }
    assert {text: [x["license"] for x in licenses.licenses_of(text)] for text in texts} == texts
    assert all(any(h in text.lower() for h in licenses.HINTS) for text in licenses.SENTENCES.values())


@pytest.mark.parametrize("part, block", [(100_000, 1024), (5, 2)])
def test_nearest_vectors_equal_brute_force(spark, monkeypatch, part, block):
    monkeypatch.setattr(knn, "PART", part)  # cells in many parts
    monkeypatch.setattr(knn, "DATA_BLOCK", block)
    rng = np.random.default_rng(4)
    vectors = [v.tolist() for v in rng.normal(size=(600, 8))] + [[0.5] * 8] * 60
    rows = [*enumerate(vectors), (1000, None), (1001, [1.0, None] * 4), (1020, [float("nan")] * 8), (1040, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("id", F.lit("clash")).withColumn("cell", F.lit("clash"))
    got = defaultdict(list)
    for r in knn.top_k(table, F.col("vec_id") % 20 == 0, k=5, scale=64.0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    whole = np.floor(64 * np.array(vectors)).astype(int)
    for q in range(0, len(vectors), 20):
        scores = sorted((-int(whole[q] @ v), k) for k, v in enumerate(whole) if k != q)[:5]
        assert got[q] == [(k, -s) for s, k in scores]
    assert len(got) == len(range(0, len(vectors), 20))
    assert knn.top_k(table.limit(0), F.lit(True)).count() == 0


def test_packed_tokens_are_those_of_the_texts(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(7)
    parts = ["word", " ", "  ", "\n", " \n ", " ", "it's", " 12", "é", "\t", " <|endoftext|>", "don't."]
    texts = ["".join(rng.choices(parts, k=rng.randrange(200))) for _ in range(120)]
    rows = [*enumerate([*texts, None, "", "long text " * 3000])]
    plain = Tokenizer.from_file(path)
    ids = {k: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for k, t in rows}
    limits = packing.Limits(tokens=256, segments=4, loss_tokens=256)
    docs = spark.createDataFrame(rows, DOC).withColumn("offset", F.lit("clash"))
    pieces, sequences = defaultdict(int), defaultdict(list)
    for r in packing.pack_texts(docs, path, limits=limits).orderBy("doc_id", "start").collect():
        assert r.start == pieces[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        pieces[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces == {k: len(v) for k, v in ids.items()}
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and len(own) <= 4
        assert (total := sum(n for _, n in own)) <= 256 and total & (total - 1) == 0


def test_prompts_bear_no_loss_and_all_limits_hold():
    pieces = [packing.Piece(k, 0, b"\0" * 4 * (p + r), b"\0" * p + b"\1" * r, p + r) for k, (p, r) in enumerate([(50, 30), (5, 60), (90, 9)] * 40)]
    limits = packing.Limits(tokens=128, segments=3, loss_tokens=48)
    filled = [*packing.fill(pieces, limits, pool_size=16)]
    for own in filled:
        assert sum(len(p.loss) for p in own) <= 128 and len(own) <= 3 and sum(p.loss.count(1) for p in own) <= 48
    assert sum(len(p.loss) for own in filled for p in own) == sum(len(p.loss) for p in pieces)


def test_long_texts_do_not_pile_up_in_the_pool():
    held, most = 0, 0

    def pieces():
        nonlocal held, most
        for k in range(400):
            n = 5000 if k % 4 == 0 else 300
            held += n
            most = max(most, held)
            yield packing.Piece(k, 0, b"\0" * 4 * n, b"\1" * n, n)

    total = 0
    for own in packing.fill(pieces(), packing.Limits(), pool_size=1024, pool_tokens=20_000):
        size = sum(len(p.loss) for p in own)
        held, total = held - size, total + size
        assert size == 2048 or not held
    assert total == 100 * 5000 + 300 * 300 and most <= 30_000
