"""Near-duplicate documents: SimHash fingerprints linked through Golay keys.

Documents whose 64-bit fingerprints differ in at most 2 bits are linked, and
linked documents form groups.  A fingerprint has three segments.  Of two that are
to be linked, one segment is equal and any other differs in at most 2 bits, so
they share that segment's value together with a Golay key of the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from moodlens.llm import golay
from moodlens.llm.bitcounts import bit_sums
from moodlens.llm.components import components
from moodlens.plans.common import materialize

MAX_DISTANCE = 2

#: Lowest bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

#: Fingerprints that may share a key and still be compared pair by pair.
CROWDED = 32


def fingerprint_of(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the word shingles of a text, signed; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[k:] for k in range(shingle)])) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.frombuffer(b"".join([xxh64_digest(s, 42) for s in shingles]), np.uint8)
    n = len(hashes) // 8
    return int(np.packbits(2 * bit_sums(hashes, np.array([n]))[0] > n).view(">i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """:func:`fingerprint_of` as a column."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return simhash(text)


def _keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = batch["print"].to_numpy().astype(np.int64).view(np.uint64)
        parts = [(prints >> np.uint64(low)) & np.uint64((1 << width) - 1) for low, width in SEGMENTS]
        for k, part in enumerate(parts):
            rows, near = golay.keys(parts[(k + 1) % len(parts)])
            key = (np.int64(k) << 34) | (part[rows].astype(np.int64) << 12) | near.astype(np.int64)
            yield pd.DataFrame({"key": key, "print": prints[rows].view(np.int64)})


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints (``print``) within ``MAX_DISTANCE`` bits.

    Fingerprints that share a key are compared in pairs.  Where many share one,
    each is filed instead under itself and its 64 neighbours: those filed under
    the same value are within 2 bits of each other, at most 65 of them, and are
    linked to the smallest.
    """
    keyed = materialize(prints.mapInPandas(_keyed, "key long, print long"))
    shared = materialize(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    few, many = shared.where(F.col("n") <= CROWDED).select("key"), shared.where(F.col("n") > CROWDED).select("key")
    close = materialize(keyed.join(few, "key"))
    pairs = close.withColumnRenamed("print", "a").join(close.withColumnRenamed("print", "b"), "key").where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE)
    )
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << k if k < 63 else -(1 << 63)).cast("long") for k in range(64)])
    filed = keyed.join(many, "key").select("print").distinct().select("print", F.explode(flips).alias("flip"))
    filed = filed.select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("under"))
    heads = filed.groupBy("under").agg(F.min("print").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    stars = filed.join(heads, "under").where("print != a").select("a", F.col("print").alias("b"))
    return pairs.select("a", "b").union(stars).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links, itself
    included.  Texts without words (NULL, empty, blank) have fingerprint zero and
    are linked like any other; rows that repeat a ``doc_id`` are linked by their
    own texts; an empty table gives no rows.
    """
    marked = materialize(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("print")))
    first = materialize(marked.groupBy("print").agg(F.min("doc_id").alias("first")))
    roots = components(link_fingerprints(first.select("print")))
    rooted = first.join(roots, first["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select(F.col("print").alias("of"), "component_id")
    return marked.join(named, F.col("print") == F.col("of")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with one document of each group, that of the smallest ``doc_id``; a NULL ``doc_id`` stays."""
    gone = near_duplicates(docs, shingle).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
