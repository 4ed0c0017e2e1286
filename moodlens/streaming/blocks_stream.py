"""Ingesting corpus B rating files continuously as they land.

Each landed file holds whole rating files, so a micro-batch always holds
every line of the files it contains and the block fill of the batch job
applies to it unchanged; a block never takes its id from another file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodlens.operators.blocks import ingest_block_ratings
from moodlens.plans.common import stage
from moodlens.sources import table_path
from moodlens.sources.schemas import RATING_LINES_B
from moodlens.streaming.sources import idempotent_batch_writer, read_batches, read_landing, state_name

RATING_COLUMNS = ["file_name", "line_no", "b_id", "user_id", "rating", "rated_on"]
RATING_SCHEMA = "file_name string, line_no bigint, b_id int, user_id int, rating int, rated_on date"


def start_ingest_ratings(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse each batch of landed rating files and append it to ``table``."""
    stream = read_landing(spark, landing, RATING_LINES_B, max_files)
    writer = stream.writeStream.foreachBatch(idempotent_batch_writer(table, ingest_block_ratings)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The ingested ratings committed so far."""
    return read_batches(spark, table, RATING_COLUMNS, RATING_SCHEMA)


def stream_ingest_prize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over the landed rating files until caught up; return the table."""
    table = stage(spark, data_dir, state_name("prize_ratings", "table"))
    checkpoint = stage(spark, data_dir, state_name("prize_ratings", "checkpoint"))
    start_ingest_ratings(spark, table_path(data_dir, "rating_lines_b"), table, checkpoint).awaitTermination()
    return read_ingested(spark, table)
