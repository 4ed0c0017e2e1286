"""Streaming sources and exactly-once batch sinks shared by the stream jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


# Version of the stream jobs' output logic.  Default state folders include it,
# so a release that changes what a stream writes starts from fresh progress
# instead of appending to rows written by the previous logic.
STREAM_VERSION = 3


def state_name(job: str, part: str) -> str:
    """Stage name of a stream job's table or checkpoint under the current version."""
    return f"streams/v{STREAM_VERSION}/{job}/{part}"


def landing_glob(path: str) -> str:
    """A glob that matches exactly ``path``, whether it is one file or a folder.

    A streaming file source needs a folder or a glob; bracketing the last
    character turns a single landed file into a glob without widening it.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_landing(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files landing at ``path`` with a declared schema.

    ``max_files`` caps the files taken per micro-batch; every file is taken
    whole and exactly once, tracked in the query's checkpoint.  Files count
    however old their dates are (copies and backfills keep them), so the
    checkpoint holds the name of every file ever read.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_glob(path))


def idempotent_batch_writer(table: str, transform: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``table/batch_id=<id>``.

    A batch replayed after a restart carries the same id and the same input
    files, so it overwrites its own folder: no row is lost or written twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, table: str, columns: list[str], schema: str) -> DataFrame:
    """Every committed batch of ``table`` (empty, with ``schema``, before the first)."""
    try:
        return spark.read.parquet(table).select(*columns)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return spark.createDataFrame([], schema)
        raise


def write_once(df: DataFrame, path: str) -> DataFrame:
    """``df`` as stored at ``path``: written now, or read back as it is if an earlier start has completed it."""
    spark = df.sparkSession
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    if not done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
