"""Writing stored stages and models, and where they go by default."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide shared folder named by ``spark.checkpoint.dir``.

    Stages, models and stream progress default to a ``moodlens`` folder under
    it, so they survive the loss of any executor.  A session without that
    setting must pass explicit paths.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; pass explicit output paths")
    return configured.rstrip("/")


def stage_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Default location of a stored stage derived from the inputs in ``data_dir``.

    Each input folder gets its own subfolder (named by a hash of its path), so
    runs over different inputs never overwrite or mix each other's stages.
    """
    place = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return "/".join([shared_dir(spark), "moodlens", tag, *parts])


def write_table(df: DataFrame, path: str) -> None:
    """Replace the stored table at ``path`` (unpartitioned Parquet)."""
    df.write.mode("overwrite").parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` and return it read back.

    Reading the written table back cuts the lineage: later stages and any
    recomputation after an executor loss start from the stored files.
    """
    write_table(df, path)
    return spark.read.parquet(path)


#: Work folders that this process made.
_WORK: list[str] = []

#: Those made since the innermost ``materialize_only`` of this thread began.
_OWN: ContextVar[list[str] | None] = ContextVar("own", default=None)

#: Spark's setting to drop the shuffle files of a query when it ends, instead of when the driver collects its garbage.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an intermediate result that several steps reuse.

    The rows are written once as Parquet to a folder of their own under the
    shared folder (``<spark.checkpoint.dir>/moodlens/work/<unique id>``) and
    read back, so later steps and recomputations after an executor loss start
    from them, concurrent jobs never share or overwrite them, and later
    filters and projections reach the scan.  What was shuffled for them is
    dropped at once.  ``release_work`` removes the folders once the results
    built on them have been read or stored, ``discard`` single ones.
    """
    spark = df.sparkSession
    path = "/".join([shared_dir(spark), "moodlens", "work", uuid.uuid4().hex])
    _WORK.append(path)
    if (own := _OWN.get()) is not None:
        own.append(path)
    if spark.conf.get(DROP_SHUFFLES, "false") == "true":
        df.write.parquet(path)
    else:
        spark.conf.set(DROP_SHUFFLES, "true")
        try:
            df.write.parquet(path)
        finally:
            spark.conf.set(DROP_SHUFFLES, "false")
    return spark.read.parquet(path)


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize_only(build: Callable[[], DataFrame]) -> DataFrame:
    """The stored result of ``build``, without the work folders that it made on its way."""
    own: list[str] = []
    outer = _OWN.set(own)
    try:
        result = build()
    finally:
        _OWN.reset(outer)
    stored = materialize(result)
    for folder in own:
        if folder in _WORK:
            _WORK.remove(folder)
            _delete(stored.sparkSession, folder)
    return stored


def discard(*tables: DataFrame) -> None:
    """Delete the work folders of tables that ``materialize`` returned and nothing will read again."""
    for table in tables:
        names = {file.split("/")[-2] for file in table.inputFiles()}
        for folder in [x for x in _WORK if x.split("/")[-1] in names]:
            _WORK.remove(folder)
            _delete(table.sparkSession, folder)


def release_work(spark: SparkSession) -> int:
    """Delete the work folders that this process made; how many there were."""
    count = len(_WORK)
    while _WORK:
        _delete(spark, _WORK.pop())
    return count


def write_tables(spark: SparkSession, tables: dict[str, tuple[DataFrame, str]], parallelism: int = 4) -> DataFrame:
    """Write each named table to its path (replacing it); one row per table with its stored rows.

    Up to ``parallelism`` tables are written at the same time, so that a small one
    does not keep the cluster waiting.  The counts are read from the written files,
    so they report what was stored.
    """
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(lambda table: write_table(*table), tables.values()))
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.lit(path).alias("path"), "rows"
        )
        for name, (_, path) in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def save_model(model, path: str) -> None:
    """Save an MLlib model, replacing any earlier one at ``path``."""
    model.write().overwrite().save(path)
