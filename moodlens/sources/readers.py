"""Readers for raw exports and landed tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodlens.functions.parsing import parse_digits_int, parse_int
from moodlens.sources.schemas import RAW_TABLES

log = logging.getLogger(__name__)

# Stands for an unquoted empty CSV field while parsing; it cannot occur in text,
# so a quoted empty field stays the empty string and only unquoted ones are NULL.
_NO_TEXT = "\u0000"


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed raw table with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(data_dir, name))


def scan_parquet(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a stored table, optionally only some columns (pruned at the scan)."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def scan_csv_header(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """Read CSV with a header row, every field as declared (normally text).

    Quotes inside quoted fields are doubled, as in RFC 4180, so a field like
    ``"say ""hi"", ok"`` stays one field.  An unquoted empty field reads as
    NULL and a quoted one (``""``) as the empty string.  ``multi_line`` allows
    quoted line breaks (catalogue descriptions); it makes each file one split.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NO_TEXT)
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def scan_csv_dialect(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Read a headerless, quoted title CSV: id, year, title.

    Only for files that quote titles holding commas; unquoted files go through
    :func:`scan_text_lines` and the title-line parser, which keeps commas.
    """
    raw = (
        spark.read.schema("id string, year string, title string")
        .option("header", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("encoding", encoding)
        .csv(path)
    )
    return raw.select(
        parse_int("id").alias("b_id"),
        parse_digits_int("year").alias("b_year"),
        F.col("title").alias("b_title_raw"),
        F.trim("title").alias("b_title"),
    ).where(F.col("b_id").isNotNull())


def scan_text_lines(spark: SparkSession, path: str, binary: bool = False) -> DataFrame:
    """Read text files as ``(file_name, line_no, line)`` with 1-based line numbers.

    ``file_name`` is the full file path, so equal names in different folders
    stay apart.

    Numbering is distributed: each split counts its lines, a window over the
    (small) per-split table turns counts into offsets, and every line adds
    its offset to its position inside the split.  Positions come from
    ``monotonically_increasing_id`` taken directly on the scan, where rows of a
    split are contiguous and in file order.  ``binary=True`` returns the raw
    bytes of each line (for non-UTF-8 files).
    """
    scan = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").cast("binary").alias("line") if binary else F.col("value").alias("line"),
    )
    splits = scan.groupBy("file_name", "split_start").agg(
        F.min("row_id").alias("first_row"), F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name",
        "split_start",
        "first_row",
        F.coalesce(F.sum("n").over(w), F.lit(0)).alias("offset"),
    )
    # One small row per split of the input, so the lines stay where they were read.
    return scan.join(F.broadcast(offsets), ["file_name", "split_start"]).select(
        "file_name",
        (F.col("offset") + F.col("row_id") - F.col("first_row") + 1).alias("line_no"),
        "line",
    )


def _is_read_failure(exc: Exception) -> bool:
    return any(name in str(exc) for name in ("FAILED_READ_FILE", "CANNOT_READ_FILE_FOOTER"))


def scan_first_available(
    candidates: Sequence[tuple[str, Callable[[], DataFrame]]],
) -> tuple[str, DataFrame]:
    """Return ``(label, frame)`` of the first candidate that can be read.

    Each candidate is a label and a zero-argument loader, whose first row is
    read.  One that fails with an analysis error (missing path, unreadable
    schema) or whose file cannot be read is skipped and its cause logged; if
    none succeeds the error lists every cause.  Other failures are raised.
    """
    causes: list[str] = []
    for label, loader in candidates:
        try:
            df = loader()
            df.first()  # a bad path or a damaged file fails here
            if causes:
                log.warning("using %s after: %s", label, "; ".join(causes))
            return label, df
        except (PySparkException, Py4JJavaError) as exc:
            if not isinstance(exc, AnalysisException) and not _is_read_failure(exc):
                raise
            causes.append(f"{label}: {exc.getMessage() if hasattr(exc, 'getMessage') else exc}")
    raise FileNotFoundError("no readable source: " + "; ".join(causes))
