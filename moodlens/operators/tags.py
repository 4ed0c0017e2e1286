"""Tags beside ratings: what a tag's author thought of the movie, and what came after the tag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEEK = 7 * 24 * 3600


def tags_with_rating(tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every tag row with its author's latest rating of the movie up to that second.

    Of several ratings in one second the highest counts.  Only ratings of tagged
    movies by their taggers are shuffled to be put in order, each with the tags of
    one user and movie, so neither a popular movie nor a busy user is one task's work.
    """
    on = ["user_id", "movie_id"]
    whole = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("epoch_s").isNotNull()
    known = tags.where(whole)
    rated = ratings.where(F.col("rating").isNotNull() & F.col("epoch_s").isNotNull()).join(known.select(*on).distinct(), on, "left_semi")
    seconds = rated.groupBy(*on, "epoch_s").agg(F.max("rating").alias("stars"))
    log = known.withColumn("is_tag", F.lit(True)).unionByName(seconds.withColumn("is_tag", F.lit(False)), allowMissingColumns=True)
    so_far = Window.partitionBy(*on).orderBy("epoch_s", "is_tag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.last(F.when(~F.col("is_tag"), F.struct("stars", "epoch_s")), ignorenulls=True).over(so_far)
    found = log.withColumn("latest", latest).where("is_tag").select(
        *tags.columns, F.col("latest.stars").alias("rating"), F.col("latest.epoch_s").alias("rated_s")
    )
    return found.unionByName(tags.where(~whole), allowMissingColumns=True)


def tag_impact(tags: DataFrame, ratings: DataFrame, span: int = WEEK) -> DataFrame:
    """Per tag text, the ratings that its movies got in the ``span`` seconds before and after each use.

    Ratings are counted, never paired with tags.  A movie's time is cut into
    stretches of ``span`` seconds, so what lies before or after a tag is the end of
    one stretch and the start of the next; running sums within stretches give both.
    Even the most popular movie is thus dealt over its whole history.
    """
    uses = tags.where("movie_id is not null and epoch_s is not null").select(
        F.trim(F.lower("tag")).alias("label"), "movie_id", F.col("epoch_s").alias("t")
    ).where("label != ''").groupBy("label", "movie_id", "t").agg(F.count(F.lit(1)).alias("uses"))
    stars = ratings.where("movie_id is not null and epoch_s is not null").groupBy("movie_id", F.col("epoch_s").alias("at")).agg(
        F.count(F.lit(1)).alias("n"), F.count("rating").alias("starred"), F.coalesce(F.sum("rating"), F.lit(0.0)).alias("stars")
    )
    moments = uses.select("movie_id", "t").distinct()
    probes = moments.select(
        "movie_id", "t", F.explode(F.array(*[F.struct(F.lit(side).alias("side"), F.try_add("t", F.lit(side * span)).alias("at")) for side in (-1, 0, 1)])).alias("p")
    ).select("movie_id", "t", "p.*")
    figures = ("n", "starred", "stars")
    log = stars.withColumn("t", F.lit(None).cast("long")).withColumn("side", F.lit(None).cast("int")).unionByName(
        probes.select("*", *[F.lit(0).cast(stars.schema[c].dataType).alias(c) for c in figures])
    ).withColumn("stretch", F.floor(F.col("at") / span))
    stretch = Window.partitionBy("movie_id", "stretch")
    until = stretch.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    this_second = stretch.orderBy("at").rangeBetween(Window.currentRow, Window.currentRow)
    sums = log.select(
        "movie_id", "t", "side", *[F.sum(c).over(w).alias(f"{c}_{name}") for c in figures for name, w in (("all", stretch), ("until", until), ("now", this_second))]
    ).where("t is not null")

    def before(c: str) -> Column:
        """From ``span`` before the tag to the second before it."""
        earlier = F.col(f"{c}_until") - F.col(f"{c}_now")
        return F.when(F.col("side") == -1, F.col(f"{c}_all") - earlier).when(F.col("side") == 0, earlier).otherwise(0)

    def after(c: str) -> Column:
        """From the second after the tag to ``span`` after it."""
        return F.when(F.col("side") == 1, F.col(f"{c}_until")).when(F.col("side") == 0, F.col(f"{c}_all") - F.col(f"{c}_until")).otherwise(0)

    near = sums.groupBy("movie_id", "t").agg(
        F.sum(before("n")).alias("before"), F.sum(after("n")).alias("after"), F.sum(after("starred")).alias("starred"), F.sum(after("stars")).alias("stars")
    )
    weighed = {c: F.sum(F.col(c) * F.col("uses")) for c in ("before", "after", "starred", "stars")}
    return uses.join(near, ["movie_id", "t"]).groupBy("label").agg(
        F.sum("uses").alias("uses"), weighed["before"].alias("ratings_before"), weighed["after"].alias("ratings_after"),
        F.try_divide(weighed["stars"], weighed["starred"]).alias("mean_after"),
    )
