"""Keeping the unified rating log current as corpus B rating files land.

The first start stores the crosswalk and the corpus A part that it links; later
starts read both back, so readers never miss them and all batches are linked
alike.  Every batch of new corpus B lines is parsed, linked through the stored
crosswalk and appended.  The log is the union of ``table/a`` and the batches under
``table/b``.  A new crosswalk takes a new table and checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodlens.operators.blocks import ingest_block_ratings
from moodlens.operators.joins import broadcast_if_bounded
from moodlens.operators.unify import UNIFIED_COLUMNS, link_ratings_a, link_ratings_b
from moodlens.plans.common import stage
from moodlens.plans.corpus_a import typed_ratings_of
from moodlens.plans.linkage import crosswalk_of
from moodlens.sources import table_path
from moodlens.sources.schemas import RATING_LINES_B
from moodlens.streaming.sources import idempotent_batch_writer, read_batches, read_landing, state_name, write_once

UNIFIED_SCHEMA = "user_id int, movie_id int, b_id int, rating double, source string, event_ts timestamp_ntz"


def start_unify(
    spark: SparkSession,
    landing: str,
    ratings_a: DataFrame,
    crosswalk: DataFrame,
    table: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Store the A part unless an earlier start did, then link and append each batch of landed B rating files."""
    links = broadcast_if_bounded(write_once(crosswalk, f"{table.rstrip('/')}/crosswalk"))
    write_once(link_ratings_a(ratings_a, links), f"{table.rstrip('/')}/a")
    stream = read_landing(spark, landing, RATING_LINES_B, max_files)

    def link_batch(batch: DataFrame) -> DataFrame:
        return link_ratings_b(ingest_block_ratings(batch), links)

    writer = stream.writeStream.foreachBatch(idempotent_batch_writer(f"{table.rstrip('/')}/b", link_batch)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_unified(spark: SparkSession, table: str) -> DataFrame:
    """The unified log committed so far: the A part and every B batch."""
    a = spark.read.parquet(f"{table.rstrip('/')}/a").select(*UNIFIED_COLUMNS)
    b = read_batches(spark, f"{table.rstrip('/')}/b", UNIFIED_COLUMNS, UNIFIED_SCHEMA)
    return a.unionByName(b)


def stream_unify_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over the landed rating files until caught up; return the log."""
    table = stage(spark, data_dir, state_name("unified_ratings", "table"))
    checkpoint = stage(spark, data_dir, state_name("unified_ratings", "checkpoint"))
    query = start_unify(
        spark,
        table_path(data_dir, "rating_lines_b"),
        typed_ratings_of(spark, data_dir),
        crosswalk_of(spark, data_dir),
        table,
        checkpoint,
    )
    query.awaitTermination()
    return read_unified(spark, table)
