"""Typing corpus A ratings continuously as their files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodlens.operators.curate import typed_ratings
from moodlens.plans.common import stage
from moodlens.sources import table_path
from moodlens.sources.schemas import RATING_LOG_A
from moodlens.streaming.sources import read_landing, state_name


def start_curate_ratings(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append typed ratings of every landed file to the Parquet table ``table``.

    Typing is row-local, so there is no state and no watermark: late and
    repeated rows pass through unchanged.  The file sink commits each batch
    in its own log together with the checkpoint, so a restart resumes
    without loss or duplication.  ``available_now`` processes what has
    landed and stops; otherwise the query runs until stopped.
    """
    stream = typed_ratings(read_landing(spark, landing, RATING_LOG_A, max_files))
    writer = (
        stream.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_curate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over the landed ratings until caught up; return the table."""
    table = stage(spark, data_dir, state_name("curated_ratings", "table"))
    checkpoint = stage(spark, data_dir, state_name("curated_ratings", "checkpoint"))
    start_curate_ratings(spark, table_path(data_dir, "rating_log_a"), table, checkpoint).awaitTermination()
    return spark.read.parquet(table).select("user_id", "movie_id", "rating", "epoch_s")
