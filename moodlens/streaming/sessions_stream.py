"""Viewing sessions of corpus A users, kept up to date as ratings arrive.

A session is a run of a user's ratings without a pause longer than the gap.  Sessions
are stored with the set of their movies, which is all that is needed to extend them or
to join two when a late rating falls between; no rating is ever too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodlens.operators.curate import typed_arrivals
from moodlens.plans.common import stage
from moodlens.sources import table_path
from moodlens.sources.schemas import RATING_ARRIVALS_A
from moodlens.streaming.sources import read_landing, state_name
from moodlens.streaming.versions import merging_writer, newest_version

GAP = 30 * 24 * 3600
STORED = "user_id int, start_s bigint, end_s bigint, ratings bigint, movie_ids array<int>"


def parts_of_sessions(ratings: DataFrame, gap: int = GAP) -> DataFrame:
    """Ratings summed by user and stretch of ``gap`` seconds, each of which lies within one session.

    So what is put in order afterwards has a bounded number of rows a user,
    however many ratings they gave.
    """
    dated = ratings.where("user_id is not null and epoch_s is not null")
    return dated.groupBy("user_id", F.floor(F.col("epoch_s") / F.lit(max(gap, 1))).alias("stretch")).agg(
        F.min("epoch_s").alias("start_s"), F.max("epoch_s").alias("end_s"), F.count(F.lit(1)).alias("ratings"), F.collect_set("movie_id").alias("movie_ids")
    ).drop("stretch")


def join_sessions(parts: DataFrame, gap: int = GAP) -> DataFrame:
    """Sessions and parts of them, joined wherever no more than ``gap`` seconds lie between."""
    user = Window.partitionBy("user_id").orderBy("start_s", "end_s")
    last = F.max("end_s").over(user.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("start_s") > F.try_add(last, F.lit(gap)), 1).otherwise(0)
    numbered = parts.withColumn("begins", begins).withColumn("no", F.sum("begins").over(user.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "no").agg(
        F.min("start_s").alias("start_s"), F.max("end_s").alias("end_s"), F.sum("ratings").alias("ratings"),
        F.array_distinct(F.flatten(F.collect_list("movie_ids"))).alias("movie_ids"),
    ).drop("no")


def viewing_sessions(stored: DataFrame) -> DataFrame:
    """Sessions with the number of their distinct movies."""
    return stored.select("user_id", "start_s", "end_s", "ratings", F.size("movie_ids").cast("long").alias("movies"))


def start_viewing_sessions(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    gap: int = GAP,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the sessions under ``table`` up to date as files land; ``gap`` stays the same for a table."""
    stream = typed_arrivals(read_landing(spark, landing, RATING_ARRIVALS_A, max_files))

    def merge(batch: DataFrame, sessions: DataFrame) -> DataFrame:
        return join_sessions(parts_of_sessions(batch, gap).unionByName(sessions), gap)

    writer = stream.writeStream.foreachBatch(merging_writer(table, STORED, merge)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_viewing_sessions(spark: SparkSession, table: str) -> DataFrame:
    """The sessions as of the last complete batch."""
    return viewing_sessions(newest_version(spark, table, STORED))


def stream_viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over the landed arrivals until caught up; return the sessions."""
    table = stage(spark, data_dir, state_name("viewing_sessions", "table"))
    checkpoint = stage(spark, data_dir, state_name("viewing_sessions", "checkpoint"))
    start_viewing_sessions(spark, table_path(data_dir, "rating_arrivals_a"), table, checkpoint).awaitTermination()
    return read_viewing_sessions(spark, table)
