"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule, so policies (named sets of rules) are applied,
compared and changed later without reading any text again.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.llm.words import BLANKS, split_words

SYMBOLS = "#*$%&|<>"

#: Rules in the order of their bits; a rule holds for documents that fail it.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_passages": "100 * n_repeat_words > 50 * n_words",
    "short_word_mean": "word_chars < 2 * n_words",
    "long_word_mean": "word_chars > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}

#: Versioned policies: the rules that reject a document.
POLICIES = {
    "base": ("too_few_words", "repeated_passages"),
    "v1": tuple(RULES),
}


def _repeats(ranked: Column) -> Column:
    """Positions, in order, of the windows whose hash occurs again in ``ranked``."""
    hits = F.filter(ranked, lambda x, k: F.coalesce(
        (x["h"] == F.get(ranked, k + 1)["h"]) | ((k > 0) & (x["h"] == F.get(ranked, F.greatest(k - 1, F.lit(0)))["h"])),
        (k > 0) & (x["h"] == F.get(ranked, F.greatest(k - 1, F.lit(0)))["h"]),
    ))
    return F.array_sort(F.transform(hits, lambda x: x["i"]))


def _covered(starts: Column) -> Column:
    """Words in the 3-word windows that begin at ``starts``, shared words counted once."""
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its measurements; a NULL text measures as an empty one.

    A word counts towards ``n_repeat_words`` if it lies in a 3-word window that
    occurs at least twice in the text.  Windows are hashed to 64 bits and sorted
    with their positions, so that repeats become neighbours.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    windows = F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.struct(
            F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("i")),
    )
    long = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.translate("text", BLANKS, "")),
        "n_symbols": F.length("text") - F.length(F.translate("text", SYMBOLS, "")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
    }
    return (
        docs.select("doc_id", text.alias("text"))
        .select("doc_id", "text", split_words(F.col("text")).alias("words"), lines.alias("lines"))
        .select("doc_id", *[c.cast("long").alias(n) for n, c in long.items()],
                F.when(F.size("words") > 3, F.array_sort(windows)).alias("ranked"))
        .withColumn("starts", _repeats(F.col("ranked")))
        .withColumn("n_repeat_words", F.coalesce(_covered(F.col("starts")), F.lit(0)).cast("long"))
        .drop("ranked", "starts")
    )


def mask_of(rules: Iterable[str]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def ledger(docs: DataFrame) -> DataFrame:
    """Measurements of every document and ``failed``, with one bit per rule that it fails.

    A NULL or blank text has zero of everything and fails ``too_few_words``;
    repeated rows are judged alike; an empty table gives no rows.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    return measure(docs).withColumn("failed", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long"))


def rejected(policy: str) -> Column:
    """True for ledger rows that fail a rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(mask_of(POLICIES[policy]))) != 0


def judge(entries: DataFrame, policy: str = "v1") -> DataFrame:
    """Ledger rows with ``base_failed`` and ``kept`` under ``policy`` (and never kept if the base rules fail)."""
    return entries.withColumn("base_failed", rejected("base")).withColumn("kept", ~F.col("base_failed") & ~rejected(policy))


def ablations(entries: DataFrame, policy: str = "v1") -> DataFrame:
    """What each rule of a policy does, from ledger rows alone.

    One row per rule: ``rule, n_failed`` (documents that fail it) and
    ``n_only`` (documents that would be kept without it).  Documents are first
    counted per distinct set of failed rules.
    """
    wanted = mask_of(POLICIES[policy])
    sets = entries.groupBy(F.col("failed").bitwiseAND(F.lit(wanted)).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.lit(mask_of([r])).cast("long").alias("bit")) for r in POLICIES[policy]]))
    return (
        sets.select("bits", "n", rules.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only"),
        )
    )
