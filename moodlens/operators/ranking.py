"""Ranked playlists: top titles per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlens.sources import materialize


def top_per_group(df: DataFrame, group_col: str, n: int, rank_col: str, id_col: str = "show_id") -> DataFrame:
    """The best ``n`` rows of each group by signed score, then year, then id.

    ``row_number() <= n`` with a literal ``n`` lets Spark keep only the top
    ``n`` per group in every task before the shuffle, so a group with a third
    of all rows sends no more than ``n`` rows per task.
    """
    order = (
        F.col("compound").desc_nulls_last(),
        F.col("release_year").desc_nulls_last(),
        F.col(id_col).asc_nulls_last(),
    )
    w = Window.partitionBy(group_col).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_per_cluster(clustered: DataFrame, n: int = 50) -> DataFrame:
    """Per cluster, the ``n`` most positive titles with ``rank_in_cluster``."""
    return top_per_group(clustered, "cluster", n, "rank_in_cluster")


def top_per_mood(clustered: DataFrame, n: int = 100) -> DataFrame:
    """Per mood, the ``n`` highest signed scores with ``rank_in_mood``.

    Signed, so the Dark list starts with its least dark titles.
    """
    return top_per_group(clustered, "mood", n, "rank_in_mood")


def global_positions(df: DataFrame, order: list, name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``name`` numbering every row in ``order``, without a single-task sort.

    Rows are range-partitioned on the order and sorted inside each partition,
    so partition ``i`` holds only rows before those of partition ``i + 1``.
    Each row's place inside its partition comes from
    ``monotonically_increasing_id`` taken right after the sort; the small
    table of per-partition row counts gives each partition's offset.  The
    partitioned rows are stored, since Spark samples new bounds whenever it
    partitions again and the offsets would not fit the rows.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_row") - F.col("_first") + 1)
        .drop("_part", "_row", "_first", "_offset")
    )
