"""What jobs store, what they leave alone, and inputs that are old, damaged or large."""

from __future__ import annotations

import os
import shutil
import time

from pyspark.sql import functions as F

from moodlens.operators import ranking
from moodlens.plans import clusters, moods
from moodlens.sources import materialize, release_work, stage_dir
from moodlens.streaming.sources import read_landing


def test_positions_of_a_large_table_are_complete_and_in_order(spark, scratch):
    df = spark.range(1_000_000).select("id", (F.hash("id") % 1000).alias("score"), F.repeat(F.lit("x"), 20).alias("title"))
    order = [F.col("score").asc(), F.col("id").asc()]
    ranking.global_positions(df, order, partitions=8).write.parquet(f"{scratch}/positions")
    out = spark.read.parquet(f"{scratch}/positions")
    row = out.agg(F.countDistinct("position").alias("n"), F.min("position").alias("lo"), F.max("position").alias("hi")).first()
    assert tuple(row) == (1_000_000, 1, 1_000_000)
    after = out.select((F.col("position") - 1).alias("position"), F.struct("score", "id").alias("next"))
    assert out.join(after, "position").where(F.struct("score", "id") >= F.col("next")).count() == 0


def test_streams_read_files_with_old_dates(spark, scratch):
    landing, log = f"{scratch}/landing", f"{scratch}/log"
    spark.range(5).coalesce(1).write.parquet(landing)

    def run():
        stream = read_landing(spark, landing, spark.range(1).schema)
        query = stream.writeStream.option("checkpointLocation", f"{scratch}/progress").trigger(availableNow=True)
        query.start(log, format="parquet").awaitTermination()
        return spark.read.parquet(log).count()

    assert run() == 5
    spark.range(7).coalesce(1).write.parquet(f"{scratch}/more")
    part = next(f for f in os.listdir(f"{scratch}/more") if f.startswith("part-"))
    shutil.copy(f"{scratch}/more/{part}", f"{landing}/{part}")
    old = time.time() - 30 * 86400
    os.utime(f"{landing}/{part}", (old, old))
    assert run() == 12


def test_the_stage_folder_of_a_uri_does_not_depend_on_the_working_directory(spark, scratch, monkeypatch):
    here = stage_dir(spark, "hdfs://nn/landed", "x")
    monkeypatch.chdir(scratch)
    assert stage_dir(spark, "hdfs://nn/landed/", "x") == here


def test_a_damaged_catalogue_gives_way_to_corpus_a(spark, sf001, scratch):
    for name in ("movie_list_a", "valence_lexicon"):
        os.symlink(f"{sf001}/{name}.parquet", f"{scratch}/{name}.parquet")
    with open(f"{scratch}/title_catalog.parquet", "wb") as f:
        f.write(b"PAR1 this is not a table")  # made up for this test
    source, _, key = moods.metadata_source(spark, scratch)
    assert (source, key) == ("corpus_a", "movie_id")
    assert moods.metadata_source(spark, sf001)[0] == "catalogue"


def test_reports_leave_the_saved_model_and_predictions_alone(spark, sf001):
    held = clusters.tune_clusters(spark, sf001)
    clusters.cluster_moods(spark, sf001)
    metadata = f"{clusters.model_path(spark, sf001)}/metadata"
    before = spark.read.format("binaryFile").load(metadata).select("modificationTime").collect()
    for report in (clusters.cluster_sizes, clusters.cluster_profiles, clusters.assign_saved_model):
        report(spark, sf001).collect()
    assert spark.read.format("binaryFile").load(metadata).select("modificationTime").collect() == before
    assert held.count() > 0


def test_work_folders_are_removed_on_request(spark):
    kept = materialize(spark.range(3))
    path = kept.inputFiles()[0].rsplit("/", 1)[0].removeprefix("file://")
    assert os.path.isdir(path)
    assert release_work(spark) >= 1
    assert not os.path.exists(path)
