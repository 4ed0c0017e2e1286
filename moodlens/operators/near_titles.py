"""Linking titles that differ by a few characters, as a similarity join.

Each key is cut into pairs of neighbouring letters.  One edit changes two of them at
most, so two keys within a few edits share one of the rarest pairs of both: only keys
that meet there are compared.  The rarest pairs first makes these meetings few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlens.functions import drop_year_and_article, trailing_year
from moodlens.sources import materialize

#: Characters of a key for each edit that a match may have.
PER_EDIT = 5


def near_key(title: Column | str) -> Column:
    """The linkage key of a title, also without an article after a closing comma, as in ``Pier, The``."""
    plain = F.regexp_replace(drop_year_and_article(title), r",\s*(the|a|an)\s*\z", "")
    return F.regexp_replace(plain, r"[^a-z0-9]", "")


def _letter_pairs(keys: DataFrame) -> DataFrame:
    """``key, pair`` with repeated pairs of a key numbered, its ends included."""
    ends = F.concat(F.lit("^"), "key", F.lit("$"))
    pairs = F.transform(F.sequence(F.lit(1), F.length("key") + 1), lambda at: F.substring(ends, at, F.lit(2)))
    numbered = F.transform(pairs, lambda pair, k: F.concat(pair, F.size(F.filter(F.slice(pairs, F.lit(1), k + 1), lambda x: x == pair)).cast("string")))
    return keys.select("key", F.explode(numbered).alias("pair"))


def similar_keys(keys: DataFrame, others: DataFrame) -> DataFrame:
    """``key, other, edits``: keys with the same digits in order and at most one edit per PER_EDIT characters of the longer one.

    Both sides have one column, ``key``, of distinct non-empty texts.
    """
    both = materialize(_letter_pairs(keys).withColumn("side", F.lit(0)).unionByName(_letter_pairs(others).withColumn("side", F.lit(1))))
    rarity = both.groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    order = F.row_number().over(Window.partitionBy("side", "key").orderBy("n", "pair"))
    # The longer key may have a quarter more characters than this one.
    edits = F.floor(F.floor(F.length("key") * F.lit(PER_EDIT) / (PER_EDIT - 1)) / PER_EDIT)
    rare = both.join(rarity, "pair").withColumn("at", order).where(F.col("at") <= 2 * edits + 1)
    rare = materialize(rare.withColumn("digits", F.regexp_replace("key", "[^0-9]", "")).select("side", "key", "pair", "digits"))
    met = rare.where("side = 0").select("key", "pair", "digits").join(
        rare.where("side = 1").select(F.col("key").alias("other"), "pair", "digits"), ["pair", "digits"]
    )
    most = F.floor(F.greatest(F.length("key"), F.length("other")) / PER_EDIT)
    near = met.where(F.abs(F.length("key") - F.length("other")) <= most).select("key", "other").distinct()
    return near.withColumn("edits", F.levenshtein("key", "other")).where(F.col("edits") <= most)


def near_title_links(unlinked: DataFrame, movies: DataFrame) -> DataFrame:
    """The movies whose titles are nearest to each unlinked corpus B title, all of them on ties.

    ``year_gap`` tells how well the years agree; they don't decide.
    """
    b = unlinked.where("reason = 'no_namesake'").select("b_id", "b_title", "b_year", near_key("b_title").alias("key")).where("key != ''")
    a = movies.select("movie_id", "title", trailing_year("title").alias("a_year"), near_key("title").alias("other")).where("other != ''")
    b, a = materialize(b), materialize(a)
    close = similar_keys(b.select("key").distinct(), a.select(F.col("other").alias("key")).distinct())
    least = F.min("edits").over(Window.partitionBy("key"))
    best = close.withColumn("least", least).where("edits = least").drop("least")
    return b.join(best, "key").join(a, "other").select(
        "b_id", "b_title", "movie_id", "title", F.col("edits").cast("int"), (F.col("b_year") - F.col("a_year")).alias("year_gap")
    )


def near_link_counts(links: DataFrame) -> DataFrame:
    """One row: titles that gain a link, and pairs."""
    return links.agg(F.countDistinct("b_id").alias("titles"), F.count(F.lit(1)).alias("pairs"))


def one_to_one(crosswalk: DataFrame) -> DataFrame:
    """The crosswalk with each title and each movie once: the pair with the smallest year gap first, then by ids.

    A pair that comes first for both its title and its movie stays and removes all
    others of the two.  That is repeated until no pair is left; each round settles
    all titles and movies that don't wait for another one.
    """
    gap = F.abs(F.col("b_year") - F.col("a_year"))
    place = F.struct(gap.isNull().alias("unknown"), gap.alias("gap"), "b_id", "movie_id")
    left = materialize(crosswalk.where("movie_id is not null").select("b_id", "b_title", "movie_id", "title", gap.alias("year_gap"), place.alias("place")))
    kept = left.limit(0)
    while not left.isEmpty():
        first_b, first_a = (F.min("place").over(Window.partitionBy(c)) for c in ("b_id", "movie_id"))
        now = materialize(left.withColumn("first_b", first_b).withColumn("first_a", first_a).where("place = first_b and place = first_a").select(*left.columns))
        kept = kept.unionByName(now)
        left = materialize(left.join(now.select("b_id"), "b_id", "left_anti").join(now.select("movie_id"), "movie_id", "left_anti").select(*left.columns))
    return kept.drop("place")
