"""Movies liked by the same people.

The catalogue is cut into strips.  A user's list of liked movies goes once to each strip
it touches, where all users who like a movie of the strip then are together.  So a task
finds the best partners of its movies by itself, and no row is made per pair.  Movies
with very many fans are counted where the lists are instead, and these counts are added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlens.operators.joins import broadcast_if_bounded
from moodlens.operators.ranking import global_positions
from moodlens.sources import materialize

#: Liked movies in the lists that a task holds, and fans of a movie whose lists may go to one task.
CELLS, USERS = 64_000_000, 200_000


def _together(liked: np.ndarray, starts: np.ndarray, sizes: np.ndarray, movies: int) -> tuple[np.ndarray, np.ndarray]:
    """Movies in some of the lists, which lie one after the other in ``liked``, and in how many of these each is."""
    if sizes.sum() < movies:
        at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.unique(liked[at], return_counts=True)
    counts = np.zeros(movies, np.int64)
    for start, size in zip(starts.tolist(), sizes.tolist()):
        counts[liked[start : start + size]] += 1
    found = np.nonzero(counts)[0]
    return found, counts[found]


def _best_of_strip(movies: int, strips: int, most_fans: int, k: int, prior: int):
    """The ``k`` best partners of each movie of a task's strip, from the lists that touch it and all movies' fans."""

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        strip, fans, lists, sizes = None, np.zeros(movies, np.int64), [], []
        for batch in batches:
            counted = batch["fans"].notna()
            for numbers, own in batch.loc[counted, ["liked", "fans"]].itertuples(index=False):
                fans[numbers] = own
            if not counted.all():
                lists.append(np.concatenate(batch.loc[~counted, "liked"].tolist()))
                sizes.append(batch.loc[~counted, "liked"].map(len).to_numpy())
                strip = batch["strip"].iloc[0]
        if not lists:
            return
        liked, sizes = np.concatenate(lists), np.concatenate(sizes)
        ends = np.cumsum(sizes)
        places = np.nonzero((liked % strips == strip) & (fans[liked] <= most_fans))[0]
        places = places[np.argsort(liked[places], kind="stable")]
        own, holder = liked[places], np.searchsorted(ends, places, "right")
        firsts, out = np.nonzero(np.diff(own, prepend=-1))[0], []
        for number, rows in zip(own[firsts].tolist(), np.split(holder, firsts[1:])):
            other, both = _together(liked, ends[rows] - sizes[rows], sizes[rows], movies)
            strength = np.where(other == number, -1, both / (fans[number] + fans[other] - both + prior))
            good = np.nonzero(strength >= (np.partition(strength, -k)[-k] if len(other) > k else 0))[0]
            good = good[np.lexsort((other[good], -strength[good]))][:k]
            out.append((np.full(len(good), number), other[good], both[good]))
            if len(out) == 10_000 or number == own[-1]:
                yield pd.DataFrame(dict(zip(("number", "other", "users_both"), map(np.concatenate, zip(*out)))))
                out = []

    return best


def liked_together(ratings: DataFrame, k: int = 10, least: float = 4.0, prior: int = 10) -> DataFrame:
    """``movie_id, rank, other_id, users_both, strength``: for each movie the ``k`` most often liked by the same users.

    ``ratings`` has ``source, user_id, movie_id, rating``; a user of a source likes a
    movie with any rating of ``least`` or more.  ``strength`` is the share of users who
    like both among those who like either, with ``prior`` more of the latter so that a
    few users don't make a strong pair.  Ties go to the smaller id.  Rows without a user,
    movie or rating are ignored; a movie that shares no user with others has no rows.
    """
    known = ratings.dropna(subset=["user_id", "movie_id", "rating"]).where(F.col("rating") >= least)
    liked = materialize(known.select("source", "user_id", "movie_id").distinct())
    fans = liked.groupBy("movie_id").agg(F.count(F.lit(1)).alias("fans"))
    numbered = global_positions(fans, [F.col("movie_id")], "number")
    movies = materialize(numbered.select("movie_id", "fans", (F.col("number") - 1).cast("int").alias("number")))
    size = max(movies.count(), 1)

    popular = F.when(F.col("fans") > USERS, F.col("number"))
    lists = materialize(
        liked.join(broadcast_if_bounded(movies), "movie_id").groupBy("source", "user_id")
        .agg(F.collect_list("number").alias("liked"), F.collect_list(popular).alias("popular")).where(F.size("liked") > 1)
    )
    strips = _strips(lists)
    touched = F.array_distinct(F.transform("liked", lambda n: n % strips))
    dealt = lists.select(F.explode(touched).alias("strip"), "liked", F.lit(None).cast("array<long>").alias("fans"))
    part = movies.groupBy(F.floor(F.col("number") / 10_000)).agg(F.collect_list(F.struct("number", "fans")).alias("movies"))
    every = part.select(F.explode(F.sequence(F.lit(0), F.lit(strips - 1))).alias("strip"), "movies.number", "movies.fans")
    dealt = dealt.union(every).repartitionById(strips, "strip")
    best = dealt.mapInPandas(_best_of_strip(size, strips, USERS, k, prior), "number int, other int, users_both long")
    crowded = lists.select(F.explode("popular").alias("number"), "liked").select("number", F.explode("liked").alias("other"))
    pairs = best.union(crowded.where("number != other").groupBy("number", "other").agg(F.count(F.lit(1)).alias("users_both")))

    own = broadcast_if_bounded(movies)
    other = broadcast_if_bounded(movies.select(F.col("number").alias("other"), F.col("movie_id").alias("other_id"), F.col("fans").alias("other_fans")))
    either = F.col("fans") + F.col("other_fans") - F.col("users_both")
    scored = pairs.join(own, "number").join(other, "other").withColumn("strength", F.col("users_both") / (either + prior))
    order = Window.partitionBy("movie_id").orderBy(F.desc("strength"), "other_id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("movie_id", "rank", "other_id", "users_both", "strength")


def _strips(lists: DataFrame) -> int:
    """Strips of the catalogue: one per core, or more if the lists that touch one would not fit in a task."""
    options = [lists.sparkSession.sparkContext.defaultParallelism << k for k in range(16)]
    size = F.size("liked")
    held = lists.agg(*[F.sum(size * (1 - F.pow(F.lit(1 - 1 / n), size))) for n in options]).first()
    return next((n for n, x in zip(options, held) if (x or 0) <= CELLS), options[-1])
