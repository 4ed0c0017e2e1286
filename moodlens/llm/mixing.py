"""Mixing sources to target weights with hash-threshold histograms.

Every source gets a budget of words.  A document's place in its source is a
hash of its id, so a budget is a threshold on that hash: documents below it are
taken.  The threshold is found from histograms of words per hash range, refined
only inside the one range in which the budget ends.  No documents are sorted,
larger budgets take supersets of what smaller ones take, and reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlens.llm.words import count_words
from moodlens.plans.common import materialize

#: A place is a number of KEY_BITS bits, refined LEVEL_BITS at a time.
KEY_BITS, LEVEL_BITS = 36, 12

#: Documents over this many times their source's mean size are settled first,
#: so that the shorter ones can make up for what a long one misses.
LONG = 4


def _place(doc_id: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - KEY_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Words wanted of each source: ``source, total, n_docs, target``.

    ``sizes`` has ``source, size``.  Sources in code-point order (NULL last)
    take the ``weights`` in turn, repeating them.  A target stops at
    ``max_epochs`` times its source's words and the excess goes to the other
    sources by weight until none is above its limit, which means that every
    target is the smaller of its limit and weight times one common level.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    ratio = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before, rest = ratio.rowsBetween(Window.unboundedPreceding, -1), ratio.rowsBetween(0, Window.unboundedFollowing)
    ranked = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("total"), F.count(F.lit(1)).alias("n_docs"))
        .withColumn("turn", (F.row_number().over(every) - 1) % len(weights) + 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("turn")))
        .withColumn("most", F.col("total") * max_epochs)
        .withColumn("fills_at", F.col("most") / F.col("weight"))
    )
    # Sources fill up in the order of fills_at; the level is right where the next one would not fill up.
    levels = ranked.withColumn(
        "level",
        (F.sum("total").over(Window.partitionBy()) - F.coalesce(F.sum("most").over(before), F.lit(0)))
        / F.sum("weight").over(rest),
    )
    common = F.min(F.when(F.col("fills_at") >= F.col("level"), F.struct("fills_at", "level"))).over(Window.partitionBy())
    return levels.withColumn("common", common["level"]).select(
        "source", "total", "n_docs",
        F.least(F.col("most").cast("double"), F.col("weight") * F.col("common")).alias("target"),
    )


def _threshold(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """``source, below``: taking the places under ``below`` comes nearest to each source's ``left`` words.

    ``docs`` has ``source, place, size``; ``budgets`` has ``source, left``.
    The small table of sources is stored before each join, so that Spark knows
    its size and need not deal documents out by source.
    """
    state = materialize(budgets.select(F.col("source").alias("of"), F.lit(0).cast("long").alias("range"), "left"))
    for done in range(0, KEY_BITS, LEVEL_BITS):
        cell = F.shiftright("place", KEY_BITS - done - LEVEL_BITS)
        inside = docs.join(
            state, F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("place", KEY_BITS - done) == F.col("range"))
        )
        cells = inside.groupBy("of", "left", cell.alias("cell")).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("of").orderBy("cell"))
        ends = (
            cells.withColumn("upto", upto)
            .where("upto >= left")
            .groupBy("of", "left")
            .agg(F.min(F.struct("cell", "upto", "words")).alias("end"))
            .select("of", "end.*", "left")
        )
        state = materialize(ends.select(
            "of", F.col("cell").alias("range"), (F.col("left") - F.col("upto") + F.col("words")).alias("left"), "words"
        ))
    nearer = F.col("words") - F.col("left") < F.col("left")
    return state.select(F.col("of").alias("source"), (F.col("range") + nearer.cast("long")).alias("below"))


def plan_mix(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """What to take of each source.

    ``sized`` has ``doc_id, source, size``.  One row per source: ``source,
    total, target``, ``epochs`` (how often every document is taken), ``long_size``
    and two thresholds, ``long_below`` and ``short_below``, under which
    documents above and up to that size are taken once more.
    """
    targets = source_targets(sized, weights, max_epochs)
    plan = materialize(
        targets.withColumn("epochs", F.when(F.col("total") > 0, F.floor(F.col("target") / F.col("total"))).otherwise(0))
        .withColumn("budget", F.greatest(F.lit(0.0), F.col("target") - F.col("epochs") * F.col("total")))
        .withColumn("long_size", LONG * F.col("total") / F.col("n_docs"))
    )
    limit = plan.select(F.col("source").alias("of"), "long_size", "budget", "total")
    placed = sized.select("source", "size", _place(F.col("doc_id")).alias("place")).join(
        limit, F.col("source").eqNullSafe(F.col("of"))
    )
    long = placed.where("size > long_size").select("source", "place", "size")
    short = placed.where("size <= long_size").select("source", "place", "size")
    share = long.groupBy("source").agg(F.sum("size").alias("words"))
    budgets = share.join(limit, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", (F.col("budget") * F.col("words") / F.col("total")).alias("left")
    )
    long_below = _threshold(long, budgets).select(F.col("source").alias("long_of"), F.col("below").alias("long_below"))
    taken = (
        long.join(long_below, F.col("source").eqNullSafe(F.col("long_of")) & (F.col("place") < F.col("long_below")))
        .groupBy(F.col("source").alias("taken_of"))
        .agg(F.sum("size").alias("taken"))
    )
    left = (
        short.groupBy("source").agg(F.sum("size").alias("words"))
        .join(limit, F.col("source").eqNullSafe(F.col("of")))
        .join(taken, F.col("source").eqNullSafe(F.col("taken_of")), "left")
        .select("source", F.greatest(F.lit(0.0), F.least(
            F.col("words").cast("double"), F.col("budget") - F.coalesce("taken", F.lit(0)))).alias("left"))
    )
    short_below = _threshold(short, left).select(F.col("source").alias("short_of"), F.col("below").alias("short_below"))
    return materialize(
        plan.join(long_below, F.col("source").eqNullSafe(F.col("long_of")), "left")
        .join(short_below, F.col("source").eqNullSafe(F.col("short_of")), "left")
        .select("source", "total", "target", "epochs", "long_size",
                F.coalesce("long_below", F.lit(0)).alias("long_below"),
                F.coalesce("short_below", F.lit(0)).alias("short_below"))
    )


def _copies(doc_id: Column, size: Column) -> Column:
    below = F.when(size > F.col("mix.long_size"), F.col("mix.long_below")).otherwise(F.col("mix.short_below"))
    return (F.col("mix.epochs") + (_place(doc_id) < below).cast("long")).cast("long")


def _sized(docs: DataFrame) -> DataFrame:
    return materialize(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")))


def mix_report(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """Per document, how many of its words the mix takes.

    Returns ``doc_id, size, source_size, target, taken``.  A NULL or blank text
    has size 0 and adds nothing; a NULL source is a source of its own; rows that
    repeat a ``doc_id`` are taken or left together; an empty table gives no rows.
    """
    sized = _sized(docs)
    plan = plan_mix(sized, weights, max_epochs)
    return sized.alias("doc").join(plan.alias("mix"), F.col("doc.source").eqNullSafe(F.col("mix.source"))).select(
        "doc.doc_id", "doc.size", F.col("mix.total").alias("source_size"), "mix.target",
        (F.col("doc.size") * _copies(F.col("doc.doc_id"), F.col("doc.size"))).alias("taken"),
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """The mixed corpus: every document as many times as the mix takes it, columns unchanged."""
    plan = plan_mix(_sized(docs), weights, max_epochs)
    row = F.struct(*[F.col(f"doc.`{c}`") for c in docs.columns]).alias("row")
    copies = _copies(F.col("doc.doc_id"), count_words(F.col("doc.text")))
    return (
        docs.alias("doc")
        .join(plan.alias("mix"), F.col("doc.source").eqNullSafe(F.col("mix.source")))
        .select(row, copies.cast("int").alias("copies"))
        .where("copies > 0")
        .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
        .select("row.*")
    )
