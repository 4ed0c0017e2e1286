"""Lexicon sentiment scoring as a Spark job.

Rules (after Hutto and Gilbert's rule-based valence model, ICWSM 2014):

* split the text on white space and strip punctuation from each token's ends;
  a token hits when its lower-case form is a lexicon token with valence v;
* a hit written in capitals, in a text that is not all capitals, gains 0.733
  in magnitude;
* the tokens 1, 2 and 3 places before it then change the running value in
  turn: a booster adds, a dampener takes 0.293, 0.27835 or 0.2637 by distance,
  the other way round while the value is negative; a negator multiplies it by
  -0.74.  In "very not sad" a value of -2 thus becomes 1.48, then 1.75835;
* with a ``but`` in the text, hits before its first occurrence count half and
  hits after it 1.5 times;
* a non-zero sum gains 0.292 of magnitude per ``!`` (at most four) and, for
  ``?``, 0.18 each when there are two or three, or 0.96 when more;
* ``compound = round(s / sqrt(s*s + 15), 4)``; no text or no hit gives 0.0.

Plan: each token gets its three predecessors with ``transform`` before the
explode, so no token-level window is needed; tokens are joined to the
lexicon (a bounded word list, broadcast after a row-count check); hits are
summed per text with partial aggregation; the sums join back to the texts.
Arithmetic is exact decimal, so the order in which partitions add hits can
never move a score across a mood bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.functions import mood_bucket
from moodlens.operators.joins import broadcast_if_bounded

# Degree words: boosters add magnitude, dampeners remove it.
BOOSTERS = ("very", "extremely", "really", "incredibly", "so")
DAMPENERS = ("slightly", "somewhat", "barely")
# Words that flip and shrink a following hit.
NEGATORS = ("not", "never", "no", "without")

# What a degree word adds or takes at distance 1, 2 and 3.
DEGREE_STEPS = ("0.293", "0.27835", "0.2637")
CAPS_STEP = "0.733"
NEGATION = "-0.74"
BUT_BEFORE = "0.5"
BUT_AFTER = "1.5"
BANG_STEP = "0.292"
BANG_MAX = 4
QUESTION_STEP = "0.18"
QUESTION_MANY = "0.96"
NORMALISER = 15

_PUNCT_ENDS = r"^\p{Punct}+|\p{Punct}+\z"
_VALENCE = "decimal(9,6)"
_STEP = "decimal(8,5)"
_FACTOR = "decimal(3,2)"
# Exact for a valence that three negators multiply.
_RUNNING = "decimal(20,12)"


def _dec(value: str, dtype: str = _STEP) -> Column:
    return F.lit(value).cast(dtype)


def _in(c: Column, words: Sequence[str]) -> Column:
    return F.coalesce(c.isin(*words), F.lit(False))


def token_features(
    df: DataFrame,
    id_col: str,
    text_col: str,
    boosters: Sequence[str] = BOOSTERS,
    dampeners: Sequence[str] = DAMPENERS,
    negators: Sequence[str] = NEGATORS,
) -> DataFrame:
    """One row per non-empty token: id, position, lower-case word and its context.

    ``caps`` marks a capitalised token in a text that is not all capitals;
    ``before`` holds what the tokens 1, 2 and 3 places earlier do to a valence,
    as a factor and a change; ``part`` is -1, 0 or 1 for before, at or after the
    first ``but`` (NULL without one).
    """
    text = F.col(text_col)
    tokens = F.filter(F.split(text, r"\s+"), lambda t: t != "")
    words = F.transform(tokens, lambda t: F.regexp_replace(t, _PUNCT_ENDS, ""))
    lower = F.transform(words, lambda w: F.lower(w))
    not_all_caps = text != F.upper(text)

    def per_token(w: Column, i: Column) -> Column:
        before = []
        for d, step in enumerate(DEGREE_STEPS, start=1):
            prev = F.get(F.col("_lower"), i - d)
            change = F.when(_in(prev, boosters), _dec(step)).when(_in(prev, dampeners), -_dec(step))
            factor = F.when(_in(prev, negators), _dec(NEGATION, _FACTOR)).otherwise(_dec("1", _FACTOR))
            before.append(F.struct(factor.alias("factor"), F.coalesce(change, _dec("0")).cast(_STEP).alias("change")))
        caps = (w == F.upper(w)) & (w != F.lower(w)) & F.col("_not_all_caps")
        return F.struct(
            F.get(F.col("_lower"), i).alias("word"),
            caps.alias("caps"),
            F.array(*before).alias("before"),
        )

    prepared = df.select(
        F.col(id_col).alias("_id"),
        words.alias("_words"),
        lower.alias("_lower"),
        not_all_caps.alias("_not_all_caps"),
        F.array_position(lower, "but").alias("_but"),
    )
    per = prepared.select(
        "_id", "_but", F.posexplode(F.transform("_words", per_token)).alias("pos", "t")
    )
    part = F.when(F.col("_but") > 0, F.signum(F.col("pos") + 1 - F.col("_but")).cast("int"))
    return per.select(
        F.col("_id").alias(id_col),
        "pos",
        F.col("t.word").alias("word"),
        F.col("t.caps").alias("caps"),
        F.col("t.before").alias("before"),
        part.alias("part"),
    ).where(F.col("word") != "")


def hit_sums(tokens: DataFrame, lexicon: DataFrame, id_col: str) -> DataFrame:
    """Exact decimal sum of adjusted hit valences per text."""
    lex = broadcast_if_bounded(
        lexicon.select(F.col("token").alias("word"), F.col("valence").cast(_VALENCE).alias("v"))
    )
    hits = tokens.join(lex, "word", "inner")
    v = F.col("v")
    gain = F.when(F.col("caps"), _dec(CAPS_STEP)).otherwise(_dec("0"))
    own = F.when(v >= 0, v + gain).otherwise(v - gain)

    def change(value: Column, word: Column) -> Column:
        step = F.when(value < 0, -word["change"]).otherwise(word["change"])
        return (value * word["factor"] + step).cast(_RUNNING)

    adjusted = F.aggregate("before", own.cast(_RUNNING), change)
    contrast = (
        F.when(F.col("part") == -1, _dec(BUT_BEFORE, "decimal(2,1)"))
        .when(F.col("part") == 1, _dec(BUT_AFTER, "decimal(2,1)"))
        .otherwise(_dec("1", "decimal(2,1)"))
    )
    return hits.groupBy(id_col).agg(F.sum(adjusted * contrast).alias("_s"))


def _count_char(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def score_sentiment(
    df: DataFrame,
    id_col: str,
    text_col: str,
    lexicon: DataFrame,
    boosters: Sequence[str] = BOOSTERS,
    dampeners: Sequence[str] = DAMPENERS,
    negators: Sequence[str] = NEGATORS,
) -> DataFrame:
    """Add ``compound`` in [-1, 1] to every row of ``df``.

    ``id_col`` must identify rows uniquely; texts without any hit (or NULL)
    score 0.0 and keep their row.  ``lexicon`` has ``token`` and ``valence``;
    the degree and negation word lists can be replaced.
    """
    tokens = token_features(df, id_col, text_col, boosters, dampeners, negators)
    sums = hit_sums(tokens, lexicon, id_col)
    text = F.col(text_col)
    s = F.col("_s")
    bangs = F.least(F.coalesce(_count_char(text, "!"), F.lit(0)), F.lit(BANG_MAX))
    questions = F.coalesce(_count_char(text, "?"), F.lit(0))
    amp = _dec(BANG_STEP, "decimal(4,3)") * bangs + F.when(
        questions > 3, _dec(QUESTION_MANY, "decimal(4,3)")
    ).when(questions >= 2, _dec(QUESTION_STEP, "decimal(4,3)") * questions).otherwise(_dec("0", "decimal(4,3)"))
    total = F.when(s > 0, s + amp).when(s < 0, s - amp).otherwise(s).cast("double")
    compound = F.coalesce(F.round(total / F.sqrt(total * total + F.lit(float(NORMALISER))), 4), F.lit(0.0))
    return df.join(sums, id_col, "left").withColumn("compound", compound).drop("_s")


def score_moods(df: DataFrame, id_col: str, text_col: str, lexicon: DataFrame, **word_lists) -> DataFrame:
    """Add ``compound`` and its ``mood`` (word lists as in :func:`score_sentiment`)."""
    return score_sentiment(df, id_col, text_col, lexicon, **word_lists).withColumn("mood", mood_bucket("compound"))
