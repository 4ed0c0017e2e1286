"""Block-structured corpus B rating files.

A file is a sequence of blocks: a header line ``<title id>:`` followed by
``user,stars,yyyy-MM-dd`` lines.  A line belongs to the nearest header above
it in the same file.  Lines are rows ``(file_name, line_no, line)``.

Finding that header is a forward fill in line order.  Filling a whole file in
one window task does not scale (one file can hold billions of lines), so files
are cut into fixed ranges of ``chunk_lines`` line numbers.  A window fills
inside each (file, chunk); a second window over the small one-row-per-chunk
table carries the last header of earlier chunks into chunks whose first lines
precede their first header.  Work per task is bounded by the chunk size, not
by the file, and the result does not depend on how the input is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlens.functions import parse_int, parse_iso_day

# A header is one or more ASCII digits, a colon, and nothing else.
HEADER_PATTERN = r"^[0-9]+:\z"
# Lines per fill range: bounds the rows one window partition sorts, and sets
# the parallelism of the fill (files x ranges).
DEFAULT_CHUNK_LINES = 1 << 16
# Lines that a task fills, about: more lines make more tasks, not larger ones.
TASK_LINES = 1 << 18
# Stands for "a header whose id does not fit an int" while ids are carried as
# numbers; no real id can take this value.
_NO_ID = -(1 << 62)


def tag_block_headers(lines: DataFrame) -> DataFrame:
    """Add ``is_header`` and ``header_id`` (the title id of a header line)."""
    is_header = F.coalesce(F.col("line").rlike(HEADER_PATTERN), F.lit(False))
    header_id = F.when(is_header, F.regexp_extract("line", r"^([0-9]+):", 1).try_cast("int"))
    return lines.withColumn("is_header", is_header).withColumn("header_id", header_id)


def _tasks(lines: DataFrame, chunk_lines: int) -> int:
    """Tasks that fill ``lines``: as many as their number needs, and one per core if there are so many ranges."""
    n = lines.count()
    return max(n // TASK_LINES, min(n // chunk_lines, lines.sparkSession.sparkContext.defaultParallelism)) + 1


def assign_blocks(
    lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES, keep: tuple[str, ...] = ("line",)
) -> DataFrame:
    """Attach to every line its block: ``header_line`` and ``b_id``.

    Header lines belong to their own block.  Lines before the first header of
    their file get NULL for both.  Output columns: file_name, line_no, those to
    ``keep``, is_header, header_line, b_id; nothing else is shuffled.  Only numeric values are carried, so every
    aggregate is a hash aggregate.
    """
    tagged = (
        tag_block_headers(lines)
        .withColumn("chunk", F.floor(F.col("line_no") / F.lit(chunk_lines)))
        .withColumn("h_line", F.when(F.col("is_header"), F.col("line_no")))
        .withColumn(
            "h_code", F.when(F.col("is_header"), F.coalesce(F.col("header_id").cast("long"), F.lit(_NO_ID)))
        )
    )
    in_chunk = Window.partitionBy("file_name", "chunk").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    dealt = tagged.select("file_name", "chunk", "line_no", *keep, "is_header", "h_line", "h_code")
    filled = dealt.repartition(_tasks(lines, chunk_lines), "file_name", "chunk").select(
        "file_name",
        "chunk",
        "line_no",
        *keep,
        "is_header",
        F.last("h_line", ignorenulls=True).over(in_chunk).alias("f_line"),
        F.last("h_code", ignorenulls=True).over(in_chunk).alias("f_code"),
    )

    # One row per range holding any line: its last header, carried forward
    # into the following ranges of the same file.
    chunk_last = tagged.groupBy("file_name", "chunk").agg(
        F.max("h_line").alias("last_line"), F.max_by("h_code", "h_line").alias("last_code")
    )
    earlier = Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_last.select(
        "file_name",
        "chunk",
        F.last("last_line", ignorenulls=True).over(earlier).alias("c_line"),
        F.last("last_code", ignorenulls=True).over(earlier).alias("c_code"),
    )

    own = F.col("f_line").isNotNull()
    code = F.when(own, F.col("f_code")).otherwise(F.col("c_code"))
    return filled.join(carry, ["file_name", "chunk"], "left").select(
        "file_name",
        "line_no",
        *keep,
        "is_header",
        F.when(own, F.col("f_line")).otherwise(F.col("c_line")).alias("header_line"),
        F.when(code != F.lit(_NO_ID), code).cast("int").alias("b_id"),
    )


def _rating_fields() -> dict[str, Column]:
    parts = F.split(F.col("line"), ",")
    return {
        "user_id": parse_int(F.get(parts, 0)),
        "rating": parse_int(F.get(parts, 1)),
        "rated_on": parse_iso_day(F.get(parts, 2)),
    }


def parse_rating_fields(blocked: DataFrame) -> DataFrame:
    """Non-header lines with ``user_id``, ``rating`` and ``rated_on`` parsed.

    Fields are the first three pieces of the line split on commas, each
    trimmed; a missing or unreadable piece is NULL and the row stays.
    """
    fields = [value.alias(name) for name, value in _rating_fields().items()]
    return blocked.where(~F.col("is_header")).select("file_name", "line_no", "line", "b_id", *fields)


def ingest_block_ratings(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """One typed rating row per non-header line, carrying its block's title id.

    Fields are parsed before lines meet their headers, so no text is shuffled.
    """
    fields = _rating_fields()
    blocked = assign_blocks(lines.withColumns(fields), chunk_lines, keep=tuple(fields))
    return blocked.where(~F.col("is_header")).select("file_name", "line_no", "b_id", *fields)


def malformed_rating_lines(parsed: DataFrame) -> DataFrame:
    """Parsed non-header lines with any of user, stars or day missing."""
    bad = F.col("user_id").isNull() | F.col("rating").isNull() | F.col("rated_on").isNull()
    return parsed.where(bad).select("file_name", "line_no", "line", "b_id")


def orphan_rating_lines(blocked: DataFrame) -> DataFrame:
    """Non-header lines above the first header of their file."""
    return blocked.where(~F.col("is_header") & F.col("header_line").isNull()).select(
        "file_name", "line_no", "line"
    )


def block_summary(blocked: DataFrame) -> DataFrame:
    """Per header: its id, its non-header line count, fully parsed lines and day range.

    Empty blocks appear with zero lines.  Long blocks are partially
    aggregated before the shuffle, so a hot title's blocks cost no more than
    any other rows.
    """
    parts = F.split(F.col("line"), ",")
    body = ~F.col("is_header")
    day = F.when(body, parse_iso_day(F.get(parts, 2)))
    ok = (
        body
        & parse_int(F.get(parts, 0)).isNotNull()
        & parse_int(F.get(parts, 1)).isNotNull()
        & day.isNotNull()
    )
    return (
        blocked.where(F.col("header_line").isNotNull())
        .groupBy("file_name", "header_line")
        .agg(
            F.max(F.when(F.col("is_header"), F.col("b_id"))).alias("b_id"),
            F.count_if(body).alias("lines"),
            F.count_if(ok).alias("parsed"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )
