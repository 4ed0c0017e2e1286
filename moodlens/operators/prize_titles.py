"""The corpus B title file: ``id,year,title`` lines in ISO-8859-1.

Titles keep unquoted commas, so a line is split on its first two commas only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.functions import parse_digits_int, parse_int, trim_spaces


def decoded_title_lines(lines: DataFrame, encoding: str = "ISO-8859-1") -> DataFrame:
    """``(line_no, text, parts)``: the decoded line and its first-two-comma split."""
    text = F.decode(F.col("line"), encoding)
    return lines.select("line_no", text.alias("text")).withColumn("parts", F.split("text", ",", 3))


def parse_title_lines(lines: DataFrame, encoding: str = "ISO-8859-1") -> DataFrame:
    """Typed titles from raw line bytes.

    A line needs three parts and an integer first part (after trimming);
    other lines are dropped (see :func:`rejected_title_lines`).  The year is
    read only when it is all digits; ``NULL``, empty or padded years are NULL.
    """
    d = decoded_title_lines(lines, encoding)
    b_id = parse_int(F.get("parts", 0))
    return d.where((F.size("parts") >= 3) & b_id.isNotNull()).select(
        b_id.alias("b_id"),
        parse_digits_int(F.get("parts", 1)).alias("b_year"),
        F.get("parts", 2).alias("b_title_raw"),
        trim_spaces(F.get("parts", 2)).alias("b_title"),
    )


def rejected_title_lines(lines: DataFrame, encoding: str = "ISO-8859-1") -> DataFrame:
    """Lines the title parser drops, with ``reason`` 'fields' or 'id'."""
    d = decoded_title_lines(lines, encoding)
    few = F.size("parts") < 3
    bad_id = parse_int(F.get("parts", 0)).isNull()
    return d.where(few | bad_id).select(
        "line_no",
        F.col("text").alias("line"),
        F.when(few, F.lit("fields")).otherwise(F.lit("id")).alias("reason"),
    )
