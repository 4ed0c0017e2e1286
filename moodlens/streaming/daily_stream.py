"""Daily rating counts of the unified log, kept current as corpus B files land.

Each micro-batch is reduced to partial counts per (day, source) (rows, rated
rows, sum of stars) and stored under its batch id, so a replayed batch
overwrites its own partials.  The report adds the partials of the fixed
corpus A part, which the first start stores with the crosswalk for all later
ones, and of every committed batch.  Days form a small key space, so
nothing is dropped for lateness: a late rating counts on its own event day
whenever it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodlens.operators.blocks import ingest_block_ratings
from moodlens.operators.joins import broadcast_if_bounded
from moodlens.operators.unify import link_ratings_a, link_ratings_b
from moodlens.plans.common import stage
from moodlens.plans.corpus_a import typed_ratings_of
from moodlens.plans.linkage import crosswalk_of
from moodlens.sources import table_path
from moodlens.sources.schemas import RATING_LINES_B
from moodlens.streaming.sources import idempotent_batch_writer, read_batches, read_landing, state_name, write_once

PARTIAL_COLUMNS = ["day", "source", "rows", "rated", "stars"]
PARTIAL_SCHEMA = "day date, source string, rows bigint, rated bigint, stars double"


def daily_partials(unified: DataFrame) -> DataFrame:
    """Rows, rated rows and star sums per (UTC day, source) of unified rows."""
    return (
        unified.where(F.col("event_ts").isNotNull())
        .groupBy(F.to_date("event_ts").alias("day"), "source")
        .agg(F.count(F.lit(1)).alias("rows"), F.count("rating").alias("rated"), F.sum("rating").alias("stars"))
    )


def start_daily_counts(
    spark: SparkSession,
    landing: str,
    ratings_a: DataFrame,
    crosswalk: DataFrame,
    table: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Store the corpus A partials unless an earlier start did, then the partials of each batch of landed B files."""
    links = broadcast_if_bounded(write_once(crosswalk, f"{table.rstrip('/')}/crosswalk"))
    write_once(daily_partials(link_ratings_a(ratings_a, links)), f"{table.rstrip('/')}/a")
    stream = read_landing(spark, landing, RATING_LINES_B, max_files)

    def partials(batch: DataFrame) -> DataFrame:
        return daily_partials(link_ratings_b(ingest_block_ratings(batch), links))

    writer = stream.writeStream.foreachBatch(idempotent_batch_writer(f"{table.rstrip('/')}/b", partials)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_counts(spark: SparkSession, table: str) -> DataFrame:
    """Ratings and mean stars per day and source over everything committed so far."""
    a = spark.read.parquet(f"{table.rstrip('/')}/a").select(*PARTIAL_COLUMNS)
    b = read_batches(spark, f"{table.rstrip('/')}/b", PARTIAL_COLUMNS, PARTIAL_SCHEMA)
    return (
        a.unionByName(b)
        .groupBy("day", "source")
        .agg(F.sum("rows").alias("ratings"), (F.sum("stars") / F.sum("rated")).alias("mean_rating"))
    )


def stream_daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over the landed rating files until caught up; return the report."""
    table = stage(spark, data_dir, state_name("daily_counts", "table"))
    checkpoint = stage(spark, data_dir, state_name("daily_counts", "checkpoint"))
    query = start_daily_counts(
        spark,
        table_path(data_dir, "rating_lines_b"),
        typed_ratings_of(spark, data_dir),
        crosswalk_of(spark, data_dir),
        table,
        checkpoint,
    )
    query.awaitTermination()
    return read_daily_counts(spark, table)
