"""One rating log over both corpora, linked through the crosswalk, and its reports.

The crosswalk is small next to the rating logs but grows with the catalogues
and their namesakes, so it is broadcast only after its row count has been
checked (:func:`moodlens.operators.joins.broadcast_if_bounded`).  Beyond the
bound the joins shuffle, and adaptive execution splits the hot movie's
partition (one title may hold a third of all ratings).  Reports aggregate
partially before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlens.functions import date_to_ts, epoch_to_ts
from moodlens.operators.projections import distinct_keys, drop_incomplete, tag_source

#: Stands for a movie without an id among groups; no real id can take this value.
_NO_MOVIE = -(1 << 62)

UNIFIED_COLUMNS = ["user_id", "movie_id", "b_id", "rating", "source", "event_ts"]


def link_ratings_a(ratings_a: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Corpus A ratings with every linked ``b_id``; unlinked ratings drop out."""
    links = crosswalk.select("movie_id", "b_id")
    return tag_source(ratings_a.join(links, "movie_id", "inner"), "a").select(
        "user_id",
        "movie_id",
        "b_id",
        F.col("rating").cast("double").alias("rating"),
        "source",
        epoch_to_ts("epoch_s").alias("event_ts"),
    )


def link_ratings_b(ratings_b: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Corpus B ratings with every linked ``movie_id``; unlinked ratings drop out."""
    links = crosswalk.select("b_id", "movie_id")
    return tag_source(drop_incomplete(ratings_b, ["b_id"]).join(links, "b_id", "inner"), "b").select(
        "user_id",
        "movie_id",
        "b_id",
        F.col("rating").cast("double").alias("rating"),
        "source",
        date_to_ts("rated_on").alias("event_ts"),
    )


def unify_ratings(ratings_a: DataFrame, ratings_b: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Bag union of both linked logs; a rating linked n times appears n times."""
    return link_ratings_a(ratings_a, crosswalk).unionByName(link_ratings_b(ratings_b, crosswalk))


def separate_logs(ratings_a: DataFrame, ratings_b: DataFrame) -> DataFrame:
    """Both logs before linking, one row per rating: ``source, key, user_id, rating, event_ts``.

    ``key`` is the ``movie_id`` of corpus A and the ``b_id`` of corpus B.
    """
    columns = ["user_id", F.col("rating").cast("double").alias("rating")]
    a = ratings_a.select(F.lit("a").alias("source"), F.col("movie_id").alias("key"), *columns, epoch_to_ts("epoch_s").alias("event_ts"))
    b = ratings_b.select(F.lit("b").alias("source"), F.col("b_id").alias("key"), *columns, date_to_ts("rated_on").alias("event_ts"))
    return a.unionByName(b)


def link_logs(logs: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """:func:`unify_ratings` from :func:`separate_logs`."""
    links = crosswalk.select("movie_id", "b_id")
    sides = [
        logs.where(F.col("source") == source).withColumnRenamed("key", key).join(links, key).select(UNIFIED_COLUMNS)
        for source, key in (("a", "movie_id"), ("b", "b_id"))
    ]
    return sides[0].unionByName(sides[1])


def links_by_key(crosswalk: DataFrame, *columns: str) -> DataFrame:
    """For each ``source, key`` of :func:`separate_logs`, how many links (``copies``) it has to each value of ``columns``.

    Namesakes multiply with the catalogues, so a rating may have very many linked
    movies.  Reports that need only some property of these join this instead.
    """
    sides = [crosswalk.select(F.lit(source).alias("source"), F.col(key).alias("key"), *columns) for source, key in (("a", "movie_id"), ("b", "b_id"))]
    return sides[0].unionByName(sides[1]).groupBy("source", "key", *columns).agg(F.count(F.lit(1)).alias("copies"))


def namesake_groups(crosswalk: DataFrame) -> DataFrame:
    """``movie_id, titles, group``: the corpus B titles linked to each movie; movies with the very same titles are one group.

    Groups don't overlap, so the distinct movies of several titles are those of their distinct groups.
    """
    titles = crosswalk.groupBy("movie_id").agg(F.array_sort(F.collect_set("b_id")).alias("titles"))
    number = F.coalesce(F.col("movie_id").cast("long"), F.lit(_NO_MOVIE))
    return titles.withColumn("group", F.min(number).over(Window.partitionBy("titles")))


def links_to_groups(groups: DataFrame) -> DataFrame:
    """``source, key, group, movies, links``: the groups that each key of :func:`separate_logs` is linked to, their movies with an id, and the links.

    For corpus A every movie is a group of its own.
    """
    a = groups.select(
        F.lit("a").alias("source"), F.col("movie_id").alias("key"), F.col("movie_id").cast("long").alias("group"),
        F.lit(1).cast("long").alias("movies"), F.size("titles").cast("long").alias("links"),
    )
    sizes = groups.groupBy("titles", "group").agg(F.count("movie_id").alias("movies"), F.count(F.lit(1)).alias("links"))
    return a.unionByName(sizes.select(F.lit("b").alias("source"), F.explode("titles").alias("key"), "group", "movies", "links"))


def source_counts(unified: DataFrame) -> DataFrame:
    """One row: rows from each source and in total, in one pass."""
    return unified.agg(
        F.count_if(F.col("source") == "a").alias("a_rows"),
        F.count_if(F.col("source") == "b").alias("b_rows"),
        F.count(F.lit(1)).alias("total"),
    )


def unbridged_ratings(ratings_a: DataFrame, ratings_b: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per source: all ratings, ratings without a key, ratings whose key has no link, and kept."""

    def side(ratings: DataFrame, key: str, source: str) -> DataFrame:
        linked = distinct_keys(crosswalk.select(F.col(key).alias("k")), ["k"])
        flagged = ratings.select(F.col(key).alias("k")).join(
            linked.withColumn("linked", F.lit(True)), "k", "left"
        )
        return flagged.agg(
            F.count(F.lit(1)).alias("ratings"),
            F.count_if(F.col("k").isNull()).alias("null_id"),
            F.count_if(F.col("k").isNotNull() & F.col("linked").isNull()).alias("unbridged"),
        ).select(F.lit(source).alias("source"), "*")

    out = side(ratings_a, "movie_id", "a").unionByName(side(ratings_b, "b_id", "b"))
    return out.withColumn("kept", F.col("ratings") - F.col("null_id") - F.col("unbridged"))


def rating_fanout(ratings_b: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per linked B title: links, its ratings, and the unified rows they become.

    Ratings are counted per title before the join, so the hot title's
    ratings cost one aggregated row.
    """
    links = crosswalk.groupBy("b_id").agg(F.count(F.lit(1)).alias("links"))
    counts = ratings_b.where(F.col("b_id").isNotNull()).groupBy("b_id").agg(F.count(F.lit(1)).alias("ratings"))
    return links.join(counts, "b_id", "left").select(
        "b_id",
        "links",
        F.coalesce("ratings", F.lit(0)).alias("ratings"),
        (F.col("links") * F.coalesce("ratings", F.lit(0))).alias("unified_rows"),
    )


def movie_rating_stats(unified: DataFrame) -> DataFrame:
    """Per (movie, source): rows, rated rows, mean stars and first and last event time."""
    return unified.groupBy("movie_id", "source").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count("rating").alias("rated"),
        F.avg("rating").alias("mean_rating"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )


def source_agreement(unified: DataFrame) -> DataFrame:
    """Per movie rated in both corpora: rows and mean stars of each, and the gap.

    Stars are compared as written (corpus B is rated in whole stars), so the
    gap is a check on the crosswalk: a movie linked to the wrong title tends
    to show a large one.  One partial aggregation by movie.
    """
    a = F.col("source") == "a"
    b = F.col("source") == "b"
    per_movie = unified.groupBy("movie_id").agg(
        F.count_if(a).alias("a_ratings"),
        F.avg(F.when(a, F.col("rating"))).alias("a_mean"),
        F.count_if(b).alias("b_ratings"),
        F.avg(F.when(b, F.col("rating"))).alias("b_mean"),
    )
    return per_movie.where((F.col("a_ratings") > 0) & (F.col("b_ratings") > 0)).withColumn(
        "gap", F.col("b_mean") - F.col("a_mean")
    )


def user_activity(unified: DataFrame) -> DataFrame:
    """Per user of a source: rows, distinct movies and active span."""
    return unified.groupBy("source", "user_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.countDistinct("movie_id").alias("movies"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )


def user_activity_by_group(logs: DataFrame, links: DataFrame) -> DataFrame:
    """:func:`user_activity` from :func:`separate_logs` and :func:`links_to_groups`, without a row per rating and linked movie."""
    per_group = logs.join(links, ["source", "key"]).groupBy("source", "user_id", "group").agg(
        F.sum("links").alias("ratings"), F.max("movies").alias("movies"), F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")
    )
    return per_group.groupBy("source", "user_id").agg(
        F.sum("ratings").alias("ratings"), F.sum("movies").alias("movies"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )


def daily_rating_counts(unified: DataFrame) -> DataFrame:
    """Rows and mean stars per UTC event day and source."""
    return (
        unified.where(F.col("event_ts").isNotNull())
        .groupBy(F.to_date("event_ts").alias("day"), "source")
        .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"))
    )


def mood_audience_by_year(known: DataFrame) -> DataFrame:
    """Dated rows, users and mean stars per source, UTC year and mood, and the rows' share of the source's year.

    ``known`` has ``source, user_id, rating, event_ts, mood`` and how many rows of the
    unified log a row stands for, ``copies``.
    """
    starred = F.sum(F.when(F.col("rating").isNotNull(), F.col("copies")))
    counted = known.where(F.col("event_ts").isNotNull()).groupBy("source", F.year("event_ts").alias("year"), "mood").agg(
        F.sum("copies").alias("ratings"), F.count_distinct("user_id").alias("users"),
        (F.sum(F.col("rating") * F.col("copies")) / starred).alias("mean_rating"),
    )
    return counted.withColumn("share", F.col("ratings") / F.sum("ratings").over(Window.partitionBy("source", "year")))


def rating_distribution(unified: DataFrame) -> DataFrame:
    """Rows per (source, star value), NULL included, and their share of the source.

    The per-source totals are taken over the already aggregated rows, whose
    number is bounded by the distinct star values.
    """
    counts = unified.groupBy("source", "rating").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("source"))
    return counts.withColumn("share", F.col("rows") / total)


def approx_distinct_raters(ratings_a: DataFrame, ratings_b: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per source: estimated distinct users (HyperLogLog++) and exact rows.

    ``rsd`` 0.02 keeps the relative error under 5% with over 95% confidence.
    Each task folds its rows into a fixed-size sketch, so only sketches
    shuffle.
    """
    both = ratings_a.select(F.lit("a").alias("source"), "user_id").unionByName(
        ratings_b.select(F.lit("b").alias("source"), "user_id")
    )
    return both.groupBy("source").agg(
        F.approx_count_distinct("user_id", rsd).alias("users"), F.count(F.lit(1)).alias("ratings")
    )


def approx_raters_per_movie(unified: DataFrame, rsd: float = 0.02, exact_below: int = 100) -> DataFrame:
    """Per movie: estimated distinct (source, user) pairs and exact rows.

    Sketches give the estimate for every movie in one pass.  Movies whose
    estimate is within a safety margin of ``exact_below`` are recounted exactly
    (distinct triples, partially aggregated), so small counts are exact while
    popular movies never shuffle their raw users.  An estimate never exceeds
    the movie's rows with a user, which bound the true count.
    """
    rater = F.when(F.col("user_id").isNotNull(), F.concat_ws(":", "source", F.col("user_id").cast("string")))
    est = unified.groupBy("movie_id").agg(
        F.approx_count_distinct(rater, rsd).alias("estimate"),
        F.count("user_id").alias("rated_by_someone"),
        F.count(F.lit(1)).alias("ratings"),
    )
    margin = 2 * exact_below
    small = est.where(F.col("estimate") < margin).select(F.col("movie_id").alias("small_id"))
    rated = unified.where(F.col("user_id").isNotNull())
    exact = (
        rated.join(small, rated["movie_id"].eqNullSafe(small["small_id"]), "left_semi")
        .select("movie_id", "source", "user_id")
        .distinct()
        .groupBy(F.col("movie_id").alias("exact_id"))
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return est.join(exact, est["movie_id"].eqNullSafe(exact["exact_id"]), "left").select(
        "movie_id",
        F.when(F.col("estimate") < margin, F.coalesce("exact", F.lit(0)))
        .otherwise(F.least("estimate", "rated_by_someone"))
        .alias("users"),
        "ratings",
    )
