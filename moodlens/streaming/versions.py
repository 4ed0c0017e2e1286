"""One stored table that a stream keeps up to date by merging each batch into it.

Every micro-batch writes the whole merged table as a new version, named by its batch
id.  Readers take the newest complete version, so they never see half a merge.  A
batch that is replayed after a stop starts again from the version before it and
overwrites its own, so no row is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _version(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/version={batch_id}"


def _files(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path for it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def newest_version(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest complete version of ``table``, or the newest one ``before`` a batch; empty with ``schema`` if there is none."""
    files, place = _files(spark, f"{table.rstrip('/')}/version=*/_SUCCESS")
    found = files.globStatus(place) or []
    versions = [int(f.getPath().getParent().getName().removeprefix("version=")) for f in found]
    complete = [v for v in versions if before is None or v < before]
    return spark.read.schema(schema).parquet(_version(table, max(complete))) if complete else spark.createDataFrame([], schema)


def merging_writer(table: str, schema: str, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores ``merge(batch, table so far)``.

    Versions that it wrote itself are deleted once two newer ones stand, so a
    reader of the last but one can finish.
    """
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merge(batch, newest_version(spark, table, schema, before=batch_id)).write.mode("overwrite").parquet(_version(table, batch_id))
        written.append(batch_id)
        while len(written) > 2:
            files, place = _files(spark, _version(table, written.pop(0)))
            files.delete(place, True)

    return write
