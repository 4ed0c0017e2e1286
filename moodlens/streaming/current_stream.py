"""Each corpus A user's current rating of each movie, kept up to date as ratings arrive.

Every micro-batch is merged into one stored table, which holds the newest rating per
user and movie.  Time decides, not the order of arrival, so a late rating never
replaces a newer one however late it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodlens.operators.curate import typed_arrivals
from moodlens.plans.common import stage
from moodlens.sources import table_path
from moodlens.sources.schemas import RATING_ARRIVALS_A
from moodlens.streaming.sources import read_landing, state_name
from moodlens.streaming.versions import merging_writer, newest_version

CURRENT_COLUMNS = ["user_id", "movie_id", "rating", "epoch_s", "arrival_no"]
CURRENT_SCHEMA = "user_id int, movie_id int, rating double, epoch_s bigint, arrival_no bigint"


def newest_ratings(arrivals: DataFrame) -> DataFrame:
    """The rating with the greatest time per user and movie; of equal times the last to arrive.

    Rows without a user, movie or rating are ignored; a missing time is older than any other.
    """
    complete = arrivals.dropna(subset=["user_id", "movie_id", "rating"])
    newest = F.max(F.struct("epoch_s", "arrival_no", "rating")).alias("newest")
    return complete.groupBy("user_id", "movie_id").agg(newest).select("user_id", "movie_id", "newest.*").select(*CURRENT_COLUMNS)


def start_current_ratings(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the current ratings under ``table`` up to date as files land."""
    stream = typed_arrivals(read_landing(spark, landing, RATING_ARRIVALS_A, max_files))

    def merge(batch: DataFrame, current: DataFrame) -> DataFrame:
        return newest_ratings(batch.select(*CURRENT_COLUMNS).unionByName(current))

    writer = stream.writeStream.foreachBatch(merging_writer(table, CURRENT_SCHEMA, merge)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current_ratings(spark: SparkSession, table: str) -> DataFrame:
    """The current ratings as of the last complete batch."""
    return newest_version(spark, table, CURRENT_SCHEMA)


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over the landed arrivals until caught up; return the current ratings."""
    table = stage(spark, data_dir, state_name("current_ratings", "table"))
    checkpoint = stage(spark, data_dir, state_name("current_ratings", "checkpoint"))
    start_current_ratings(spark, table_path(data_dir, "rating_arrivals_a"), table, checkpoint).awaitTermination()
    return read_current_ratings(spark, table)
