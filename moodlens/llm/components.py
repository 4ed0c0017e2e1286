"""Connected components of a graph of links, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.plans.common import discard, materialize


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node but the roots; a root is the smallest node of its component.

    ``links`` has two long columns, ``a`` and ``b``.  Alternates two steps until
    nothing changes: every node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows.  The number of steps grows with the
    logarithm of the longest chain.  Each step is stored in the shared folder.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    edges, seen = materialize(edges.distinct()), None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if now == seen or not now[0]:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
        seen = now
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        smallest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(smallest, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        old, edges = edges, materialize(small.union(smallest).distinct())
        discard(old)
