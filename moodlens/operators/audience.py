"""Audience figures over the rating logs: subtotals, quartiles of any period, bursts of interest and charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Sides of the audience cube, from the highest bit of ``level`` to the lowest.
SIDES = ("source", "year", "genre", "mood")

#: First and last month of the periods that are reported by default.
PERIODS = (("2000-01", "2000-12"), ("2003-07", "2005-06"), ("1996-01", "2023-12"))


def audience_cube(unified: DataFrame, movies: DataFrame) -> DataFrame:
    """:func:`cube_of` the unified log, with one ``genre`` and ``mood`` per ``movie_id`` from ``movies``."""
    return cube_of(unified.join(movies, "movie_id", "left").withColumn("copies", F.lit(1)))


def cube_of(known: DataFrame) -> DataFrame:
    """Ratings, exact distinct users and mean stars for each way to keep or total source, year, genre and mood.

    ``known`` has ``source, user_id, rating, event_ts, genre, mood`` and how many ratings
    a row stands for, ``copies``.  ``level`` tells a total from an unknown value.  Of a
    user's rows one is marked for each combination of kept values, so the marks add up
    to distinct users, and only sums per year, genre and mood are left to total.  Users
    belong to one source.
    """
    own = known.groupBy("source", "user_id", F.year("event_ts").alias("year"), "genre", "mood").agg(
        F.sum("copies").alias("n"), F.sum(F.when(F.col("rating").isNotNull(), F.col("copies")).otherwise(0)).alias("starred"),
        F.sum(F.col("rating") * F.col("copies")).alias("stars"),
    )
    someone = F.col("user_id").isNotNull()
    own = own.withColumn("users_0", someone.cast("int"))
    bits = {"year": 4, "genre": 2, "mood": 1}
    for order, kept in ((("year", "genre", "mood"), (0, 1, 2)), (("genre", "mood", "year"), (1, 2)), (("mood", "year", "genre"), (1, 2))):
        for n in kept:  # marks that share an order share its sort
            first = F.row_number().over(Window.partitionBy("source", "user_id", *order[:n]).orderBy(*order[n:])) == 1
            own = own.withColumn(f"users_{sum(bits[side] for side in order[n:])}", (first & someone).cast("int"))
    figures = ["n", "starred", "stars", *(f"users_{level}" for level in range(8))]
    sums = own.groupBy(*SIDES).agg(*[F.sum(c).alias(c) for c in figures])
    totals = sums.cube(*SIDES).agg(F.grouping_id(*SIDES).cast("int").alias("level"), *[F.sum(c).alias(c) for c in figures])
    users = F.get(F.array(*figures[3:]), F.col("level") % 8)
    return totals.select("level", *SIDES, F.col("n").alias("ratings"), users.alias("users"), F.try_divide("stars", "starred").alias("mean_rating"))


def monthly_stars(unified: DataFrame) -> DataFrame:
    """``movie_id, source, month, rating, n``: how often each star value was given in a month.

    Counts of any months add up, so they answer for every period exactly.
    """
    known = unified.where("rating is not null and event_ts is not null")
    month = F.trunc("event_ts", "month").alias("month")
    return known.groupBy("movie_id", "source", month, "rating").agg(F.count(F.lit(1)).alias("n"))


def monthly_stars_by_group(logs: DataFrame, links: DataFrame, groups: DataFrame) -> DataFrame:
    """:func:`monthly_stars` from both logs before linking, the links of their keys to groups of namesakes, and the groups.

    Ratings are counted for whole groups; what they come to is then written for each movie.
    """
    known = logs.where("rating is not null and event_ts is not null")
    counts = known.groupBy("source", "key", F.trunc("event_ts", "month").alias("month"), "rating").agg(F.count(F.lit(1)).alias("n"))
    a, b = counts.where("source = 'a'").join(links, ["source", "key"]), counts.where("source = 'b'").join(links, ["source", "key"])
    by_group = b.groupBy("group", "source", "month", "rating").agg(F.sum("n").alias("n")).join(groups.select("group", "movie_id"), "group")
    by_movie = a.select(F.col("key").alias("movie_id"), "source", "month", "rating", (F.col("n") * F.col("links")).alias("n"))
    return by_movie.unionByName(by_group.drop("group"))


def quartiles_by_period(summaries: DataFrame, periods: Sequence[tuple[str, str]] = PERIODS) -> DataFrame:
    """Quartiles of the stars of each movie and source in each period, from ``monthly_stars``.

    Periods are given by their first and last month (``YYYY-MM``) and may overlap.  A
    quartile is the least star value that so many ratings do not exceed.
    """
    within = [F.when(F.col("month").between(F.lit(f"{first}-01").cast("date"), F.lit(f"{last}-01").cast("date")), k) for k, (first, last) in enumerate(periods, 1)]
    stars = summaries.withColumn("period", F.explode(F.filter(F.array(*within), lambda p: p.isNotNull())))
    stars = stars.groupBy("period", "movie_id", "source", "rating").agg(F.sum("n").alias("n"))
    movie = Window.partitionBy("period", "movie_id", "source")
    up_to = F.sum("n").over(movie.orderBy("rating").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    placed = stars.withColumn("up_to", up_to).withColumn("all", F.sum("n").over(movie))
    quartiles = [F.min(F.when(4 * F.col("up_to") >= k * F.col("all"), F.col("rating"))).alias(c) for k, c in ((1, "q1"), (2, "median"), (3, "q3"))]
    return placed.groupBy("period", "movie_id", "source").agg(F.sum("n").alias("ratings"), *quartiles)


def interest_bursts(days: DataFrame, weeks: int = 8, least: int = 5, times: float = 3.0) -> DataFrame:
    """Weeks with at least ``least`` ratings and ``times`` the weekly mean of the ``weeks`` before.

    ``days`` has a row per rating: ``source, movie_id, day``.  Weeks without ratings
    have no rows and still count as zero, since windows reach back by time.
    """
    weekly = days.dropna().groupBy("source", "movie_id", F.trunc("day", "week").alias("week")).agg(F.count(F.lit(1)).alias("ratings"))
    weekly = weekly.withColumn("no", F.expr("cast(datediff(week, date'1970-01-05') / 7 as int)"))
    movie = Window.partitionBy("source", "movie_id")
    earlier, later = (F.coalesce(F.sum("ratings").over(movie.orderBy("no").rangeBetween(a, b)), F.lit(0)) for a, b in ((-weeks, -1), (1, 1)))
    series = weekly.select(
        "*", (earlier / weeks).alias("usual"), later.alias("later"), F.min("no").over(movie).alias("first"), F.max("no").over(movie).alias("last")
    )
    burst = (F.col("no") - F.col("first") >= weeks) & (F.col("ratings") >= least) & (F.col("ratings") >= times * F.col("usual"))
    return series.where(burst).select(
        "source", "movie_id", "week", "ratings", "usual", F.when(F.col("no") < F.col("last"), F.col("later")).alias("next_week")
    )


def mood_charts(stars: DataFrame, movies: DataFrame, k: int = 100, prior: int = 50) -> DataFrame:
    """The ``k`` best liked ``movies`` of each mood by ``stars`` (``movie_id, rating``).

    Each movie gets ``prior`` ratings at the overall mean, so that a few high ones don't win.
    """
    rated = stars.where("rating is not null").groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("stars"))
    rated = rated.join(movies.select("movie_id", "title", "mood"), "movie_id")
    overall = rated.agg(F.try_divide(F.sum("stars"), F.sum("ratings"))).first()[0] or 0.0
    score = F.round((F.col("stars") + prior * overall) / (F.col("ratings") + prior), 6)
    order = Window.partitionBy("mood").orderBy(F.desc("score"), F.desc("ratings"), "movie_id")
    ranked = rated.withColumn("score", score).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("mood", "rank", "movie_id", "title", "ratings", (F.col("stars") / F.col("ratings")).alias("mean_rating"), "score")
