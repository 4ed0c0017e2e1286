"""Lexicon scoring on hand-made texts."""

from __future__ import annotations

import pytest

from moodlens.operators.sentiment import score_moods, score_sentiment

LEXICON = [("love", 3.0), ("happy", 2.0), ("fine", 1.0), ("dull", -1.0), ("sad", -2.0), ("brutal", -3.0), ("meh", 0.1)]

CASES = [
    ("happy", 0.4588),
    ("very happy", 0.5095),
    ("not happy", -0.3570),
    ("a HAPPY day", 0.5766),
    ("HAPPY", 0.4588),
    ("happy!!", 0.5550),
    ("happy!!!!!!", round(3.168 / (3.168**2 + 15) ** 0.5, 4)),
    ("happy??", round(2.36 / (2.36**2 + 15) ** 0.5, 4)),
    ("happy????", round(2.96 / (2.96**2 + 15) ** 0.5, 4)),
    ("happy but sad", -0.4588),
    ("Happy, happy.", round(4 / (16 + 15) ** 0.5, 4)),
    ("somewhat meh", round(-0.193 / (0.193**2 + 15) ** 0.5, 4)),
    # the nearest word acts first: -2 * -0.74 = 1.48, and 1.48 + 0.27835
    ("very not sad", round(1.75835 / (1.75835**2 + 15) ** 0.5, 4)),
    # (-2 - 0.293) * -0.74
    ("not very sad", round(1.69682 / (1.69682**2 + 15) ** 0.5, 4)),
    # 0.1 - 0.293 turns the sign, so the booster takes: -0.193 - 0.27835
    ("very somewhat meh", round(-0.47135 / (0.47135**2 + 15) ** 0.5, 4)),
    # -3 * -0.74 = 2.22, 2.22 * -0.74 = -1.6428, -1.6428 - 0.2637
    ("so never not brutal", round(-1.9065 / (1.9065**2 + 15) ** 0.5, 4)),
    ("plain words", 0.0),
    ("", 0.0),
    (None, 0.0),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "token string, valence double")


def test_compound_examples(spark, lexicon):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "id int, text string")
    got = {r["id"]: r["compound"] for r in score_sentiment(df, "id", "text", lexicon).collect()}
    for i, (text, want) in enumerate(CASES):
        assert got[i] == pytest.approx(want, abs=1e-9), text


def test_rows_are_kept_and_scores_bounded(spark, lexicon):
    texts = ["love love love love love!!!!", "brutal brutal brutal brutal", None, "  ", "so very extremely love"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    out = score_moods(df, "id", "text", lexicon).collect()
    assert len(out) == len(texts)
    assert all(-1.0 <= r["compound"] <= 1.0 for r in out)
    assert {r["mood"] for r in out} <= {"Dark", "Neutral", "Positive", "Inspirational"}


def test_score_does_not_depend_on_partitioning(spark, lexicon):
    texts = [f"happy sad {'very ' * (i % 4)}love but dull {'!' * (i % 6)}" for i in range(200)]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    a = {r["id"]: r["compound"] for r in score_sentiment(df.repartition(1), "id", "text", lexicon).collect()}
    b = {r["id"]: r["compound"] for r in score_sentiment(df.repartition(7), "id", "text", lexicon).collect()}
    assert a == b


def test_word_lists_are_parameters(spark, lexicon):
    df = spark.createDataFrame([(1, "hardly happy"), (2, "very happy")], "id int, text string")
    got = {r["id"]: r["compound"] for r in score_sentiment(df, "id", "text", lexicon, boosters=(), negators=("hardly",)).collect()}
    assert got == {1: -0.3570, 2: 0.4588}
