"""Removal of repeated passages, lines and documents, against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from moodlens.llm import edits, golay, lines, simhash, substrings
from moodlens.sources import sinks

DOC = "doc_id long, text string"


def _cut(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_passages_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substrings, "BUCKET", 300)  # many buckets, so that boundaries matter
    rng = random.Random(5)
    base = "".join(rng.choice("ab cdé") for _ in range(2000))
    texts = ["".join(base[(s := rng.randrange(1900)) : s + rng.randrange(250)] + "x" for _ in range(rng.randrange(5))) for _ in range(150)]
    rows = [*enumerate(texts), (900, None), (901, ""), (902, "a" * 900), (903, "ab" * 300), (904, base), (905, base)]
    docs = spark.createDataFrame(rows, DOC).withColumn("at", F.lit(1)).withColumn("lead", F.lit("clash"))
    got = {r[0]: tuple(r)[1:5] for r in substrings.remove_repeats(docs).collect()}
    assert got == _cut(rows)
    assert substrings.remove_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bucket", [100_000, 50])
def test_rows_that_share_an_id_are_versions_of_one_document(spark, monkeypatch, bucket):
    monkeypatch.setattr(substrings, "BUCKET", bucket)
    rng = random.Random(6)
    one, two, three = ("".join(rng.choice("abcdef ") for _ in range(400)) for _ in range(3))
    rows = [(1, one), (1, one), (2, two), (2, two[:150] + three), (3, three + one), (3, "short"), (4, two), (4, None)]
    first = {}
    for doc_id, text in rows:
        for i in range(len(text or "") - 99):
            first[text[i : i + 100]] = min(first.get(text[i : i + 100], (doc_id, i)), (doc_id, i))
    gone = {d: {i + k for own, t in rows if own == d for i in range(len(t or "") - 99) if first[t[i : i + 100]] < (d, i) for k in range(100)} for d, _ in rows}
    want = [(d, hashlib.sha256("".join(c for k, c in enumerate(t or "") if k not in gone[d]).encode()).hexdigest()) for d, t in rows]
    assert not gone[1] and gone[3] and gone[4]
    got = substrings.remove_repeats(spark.createDataFrame(rows, DOC)).select("doc_id", "kept_sha256")
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_long_texts_have_anchors_to_their_end():
    import numpy as np

    data = np.random.default_rng(3).integers(0, 256, (1 << 24) + 50_000, dtype=np.uint8)
    data[-30_000:-10_000] = data[:20_000]
    place, least, most, hashes = substrings.anchors(data, np.array([len(data)]))
    assert least.min() >= 0 and most.max() <= substrings.REACH
    assert (most - least + 1).sum() == len(data) - 99
    early, late = (hashes[(place >= at + 100) & (place < at + 19_900)] for at in (0, len(data) - 30_000))
    assert len(early) and early.tolist() == late.tolist()


def test_buckets_hand_on_each_open_string_once():
    import numpy as np
    import pandas as pd

    rng = random.Random(8)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(300))
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(150)) + passage for _ in range(200)]
    places = [substrings.anchors(np.frombuffer(t.encode(), np.uint8), np.array([len(t)]))[0] for t in texts]
    suffixes = pd.concat(substrings._cut_out(iter([pd.DataFrame({"doc_id": range(200), "text": texts, "places": places})])))
    common = suffixes["lead"].value_counts()
    bucket = suffixes[suffixes["lead"].isin(common.index[common >= 150])]
    for lead, same in bucket.groupby("lead"):
        strings = pd.concat(substrings._bucket(edges=True)(iter([same])))["string"].dropna()
        wanted = {
            texts[d][at - back : at - back + 100]
            for d, at, least, most in same[["doc_id", "at", "least", "most"]].to_numpy() for back in range(least, most + 1)
        }
        assert strings.is_unique and len(strings) == len(wanted)


def test_a_passage_that_very_many_documents_share_is_counted_by_few_rows(monkeypatch):
    import pandas as pd

    monkeypatch.setattr(substrings, "CHUNK", 10_000)  # about twenty documents at a time
    rng = random.Random(9)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(300))
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(150)) + passage * (k % 3 > 0) for k in range(600)]
    docs = pd.DataFrame({"doc_id": range(1000, 1600), "text": texts})
    tasks = [pd.concat(substrings._mark(iter([docs[:150], docs[150:300]]))), pd.concat(substrings._mark(iter([docs[300:]])))]
    marked = pd.concat(tasks)
    again = marked["known"] | (marked.groupby("key")["at"].transform("size") > 1)
    grams = [texts[d - 1000].encode()[at : at + substrings.GRAM] for d, at in zip(marked["doc_id"], marked["at"])]
    assert again.tolist() == (pd.Series(grams).map(pd.Series(grams).value_counts()) > 1).tolist()
    counts = pd.Series(grams).map(pd.Series(grams).value_counts())
    common = marked[(counts >= 400).to_numpy()]
    assert len(common) >= 800
    assert common[common["key"] != common["doc_id"]].groupby("key").size().max() <= 4  # two tasks


def test_multikey_order_sorts_like_bytes():
    import numpy as np

    rows = np.random.default_rng(1).integers(97, 99, (500, 21), dtype=np.uint8)
    order = substrings.multikey_order(rows)
    assert [bytes(rows[k]) for k in order] == sorted(map(bytes, rows))


def test_golay_keys_are_shared_within_two_bits():
    import numpy as np

    rng = np.random.default_rng(2)
    words = rng.integers(0, 1 << 23, 300)
    for flips in ((), (3,), (0, 22), (7, 8)):
        others = words ^ sum(1 << b for b in flips)
        at, key = golay.keys(np.concatenate([words, others]))
        own = [set(key[at == k]) for k in range(600)]
        assert all(own[k] & own[k + 300] for k in range(300))
        assert max(map(len, own)) <= 6


def test_fingerprint_follows_its_definition():
    for text in ("One two\tthree  FOUR five", "a b", "", None, "é É x y z " * 400):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)] * bool(words)
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint_of(text) % (1 << 64) == want


def _groups(prints):
    parent = list(range(len(prints)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 2:
                parent[max(root(i), root(j))] = min(root(i), root(j))
    return [root(k) for k in range(len(prints))]


def test_fingerprint_links_connect_all_within_two_bits(spark, monkeypatch):
    from moodlens.llm.components import components

    rng = random.Random(3)
    prints = set()
    for _ in range(6):
        center = rng.getrandbits(62)
        for _ in range(60):
            center ^= 1 << rng.randrange(62) if rng.random() < 0.7 else 0
            prints.add(center ^ (1 << rng.randrange(62)))
    prints = sorted(prints)
    want = _groups(prints)
    for crowded in (2, 1000):
        monkeypatch.setattr(simhash, "CROWDED", crowded)
        links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long"))
        root = {r.node: r.root for r in components(links).collect()}
        assert [root.get(p, p) for p in prints] == [prints[k] for k in want]


def test_one_document_of_each_group_stays(spark):
    text = "one two three four five six seven eight nine ten " * 20
    rows = [(4, text), (2, text), (7, text.upper()), (5, None), (6, " \n"), (1, "quite another text about other things")]
    docs = spark.createDataFrame(rows, DOC).withColumn("component_id", F.lit(0))
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect()) == [1, 2, 5]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_edit_distance_equals_the_table():
    def table(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    rng = random.Random(4)
    for _ in range(1500):
        a, b = ("".join(rng.choice("abc") for _ in range(rng.randrange(11))) for _ in range(2))
        want = table(a, b)
        assert lines.edit_distance(a, b) == want
        assert all((lines.edit_distance(a, b, most) <= most) == (want <= most) for most in range(8))
        assert lines.are_similar(a, b, 0.6) == (want <= 0.4 * max(len(a), len(b)))


def test_repeated_and_similar_lines_stay_once(spark):
    words = [f"word{k}" for k in range(400)]
    long = " ".join(words)
    near = " ".join([*words[:200], "other", *words[201:]])
    rows = [
        (3, f"first line\n\nShared  Line here\n{near}\nlast"), (1, f"shared line HERE\n{long}\nunique"), (2, None), (4, ""),
        (5, "shared line here"), (6, "twice\ntwice\nonce"),
    ]
    docs = spark.createDataFrame(rows, DOC).withColumn("n_lines", F.lit("clash"))
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in lines.drop_repeated_lines(docs).collect()}
    assert got == {
        1: (rows[1][1], 3, 0), 2: (None, 0, 0), 3: ("first line\n\nlast", 5, 2), 4: ("", 1, 0), 5: ("", 1, 1),
        6: ("twice\nonce", 3, 1),
    }
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_similar_lines_are_found_at_every_length(spark):
    rng = random.Random(7)

    def word():
        return "".join(rng.choice("abcdefghijklmnoprstu") for _ in range(rng.randrange(2, 10)))

    pairs = []
    for size in (1, 2, 4, 8, 15, 30, 60, 150):
        for _ in range(60):
            words = [word() for _ in range(size)]
            other, at = list(words), rng.randrange(size)
            other[at] = word() if size > 8 else other[at] + "x"
            pairs.append((size, " ".join(words), " ".join(other)))
    rows = [(2 * k + side, pair[1 + side]) for k, pair in enumerate(pairs) for side in (0, 1)]
    left = {r.doc_id for r in lines.drop_repeated_lines(spark.createDataFrame(rows, DOC)).where("text != ''").collect()}
    for size in (1, 2, 4, 8, 15, 30, 60, 150):
        own = [k for k, (n, a, b) in enumerate(pairs) if n == size and lines.are_similar(a, b, 0.8)]
        missed = sum(2 * k + 1 in left for k in own)
        assert own and missed <= (0.1 if size == 1 else 0.05) * len(own), (size, missed, len(own))


def test_crowded_keys_connect_the_same_lines(spark, monkeypatch):
    rng = random.Random(6)
    families = [[f"w{k}x{n}" for n in range(12)] for k in range(3)]
    forms = [" ".join(["ha"] * n) for n in range(10, 40)]
    for words in families:
        for _ in range(25):
            words[rng.randrange(12)] = rng.choice(["one", "another", "a third word"])
            forms.append(" ".join(words))
    forms = sorted(set(forms))
    parent = list(range(len(forms)))
    for i, a in enumerate(forms):
        for j in range(i):
            if lines.are_similar(a, forms[j], 0.8):
                parent = [parent[j] if p == parent[i] else p for p in parent]
    want = len(set(parent))
    for few, order in ((1000, forms), (2, forms[::-1])):
        monkeypatch.setattr(lines, "FEW", few)
        docs = spark.createDataFrame([*enumerate(order)], DOC)
        assert lines.drop_repeated_lines(docs).where("text != ''").count() == want


def test_lines_under_a_crowded_key_meet_all_others(spark, monkeypatch):
    rng = random.Random(9)

    def word():
        return "".join(rng.choice("abcdefghijklmnoprstu") for _ in range(7))

    common, texts = "the common block of words", []
    for _ in range(40):
        own = [word() for _ in range(8)]
        texts.append((" ".join([*own, common]), " ".join([*own[:3], word(), *own[4:], common])))
    forms = [form for pair in texts for form in pair]
    real = lines.marks
    monkeypatch.setattr(lines, "PART", 9)
    crowd = [lines._line_id(form) for form in forms]
    prints, _ = real(forms)
    rows = [(n, 0, crowd[n], len(form), None, *prints[:, n].tolist(), [1]) for n, form in enumerate(forms)]
    columns = f"doc_id long, line_no int, line long, size int, short string, {', '.join(f'{p} long' for p in lines.PRINTS)}, keys array<long>"
    first, crowded = lines.candidates(spark.createDataFrame(rows, columns), 0.8)
    nobody = spark.createDataFrame([], "node long, root long")
    found = {(r.a, r.b) for r in lines.unconnected(crowded, nobody, 0.8).collect()}
    want = {tuple(sorted(crowd[k : k + 2])) for k in range(0, len(crowd), 2)}
    assert want <= found and not want <= {(r.a, r.b) for r in first.collect()}


def test_long_lines_are_filed_under_all_their_blocks():
    words = [f"w{k}" for k in range(2000)]
    whole, half = lines.marks([" ".join(words), " ".join(words[:1000])])[1]
    assert len(whole) > 300 and len(set(half.tolist()) - set(whole.tolist())) <= 3


def test_distances_of_many_pairs_equal_those_of_each():
    rng = random.Random(5)
    first, second = [], []
    for _ in range(1200):
        letters = rng.choice(["ab", "abcdefgh ", "漢字かな a"])
        a = "".join(rng.choices(letters, k=rng.choice([1, 3, 63, 64, 65, 128, 200])))
        b = list(a)
        for _ in range(rng.randrange(len(a) // 2 + 2)):
            at = rng.randrange(len(b) + 1)
            b[at : at + rng.randrange(2)] = rng.choice(["", rng.choice(letters)])
        first.append(a)
        second.append("".join(b) or "a")
    most = np.array([rng.random() * 0.5 * len(a) for a in first])
    want = [lines.edit_distance(a, b) <= m for a, b, m in zip(first, second, most)]
    assert edits.within(first, second, most).tolist() == want and 100 < sum(want) < 1100
    assert lines.similar_pairs(first, second, 0.8).tolist() == [lines.are_similar(a, b, 0.8) for a, b in zip(first, second)]


def test_only_crowded_keys_are_taken_up_again(spark):
    rng = np.random.default_rng(3)
    keys = rng.integers(-(2**63), 2**63, 3000).tolist()
    rows = spark.createDataFrame([(keys[k : k + 3],) for k in range(0, 3000, 3)] + [([],)], "keys array<long>")
    crowded = spark.createDataFrame([(k,) for k in keys[::100]], "key long")
    left = [k for r in rows.select(lines._among(crowded, F.col("keys")).alias("keys")).collect() for k in r.keys]
    assert set(keys[::100]) <= set(left) and len(left) < 40


def test_removing_lines_leaves_few_work_tables(spark):
    docs = spark.createDataFrame([(k, f"one line of many words that is nearly the same as others {k}") for k in range(40)], DOC)
    before = len(sinks._WORK)
    assert lines.drop_repeated_lines(docs).where("text != ''").count() == 1
    assert len(sinks._WORK) - before == 1
