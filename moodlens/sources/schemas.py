"""Declared schemas of the raw inputs.

Raw exports are read as text and typed by the curation operators, so every
CSV column is a string here.  Nothing is ever inferred.
"""

from __future__ import annotations

from pyspark.sql.types import BinaryType, DoubleType, LongType, StringType, StructField, StructType


def _strings(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


# Corpus A: rating site exports (CSV with a header row).
RATING_LOG_A = _strings("userId", "movieId", "rating", "timestamp")
MOVIE_LIST_A = _strings("movieId", "title", "genres")
RATING_ARRIVALS_A = StructType([StructField("arrival_no", LongType(), True), *RATING_LOG_A.fields])
TAG_LOG_A = _strings("userId", "movieId", "tag", "timestamp")

# Optional streaming-service catalogue with descriptions (CSV with a header row).
TITLE_CATALOG = _strings(
    "show_id",
    "type",
    "title",
    "director",
    "country",
    "date_added",
    "release_year",
    "rating",
    "duration",
    "listed_in",
    "description",
)

# Corpus B: one row per line of the title file (raw ISO-8859-1 bytes) and of
# the block-structured rating files.
TITLE_LINES_B = StructType(
    [StructField("line_no", LongType(), True), StructField("line", BinaryType(), True)]
)
RATING_LINES_B = StructType(
    [
        StructField("file_name", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("line", StringType(), True),
    ]
)

# Sentiment word list: lower-case token and its non-zero valence.
VALENCE_LEXICON = StructType(
    [StructField("token", StringType(), True), StructField("valence", DoubleType(), True)]
)

RAW_TABLES: dict[str, StructType] = {
    "rating_log_a": RATING_LOG_A,
    "movie_list_a": MOVIE_LIST_A,
    "rating_arrivals_a": RATING_ARRIVALS_A,
    "tag_log_a": TAG_LOG_A,
    "title_catalog": TITLE_CATALOG,
    "title_lines_b": TITLE_LINES_B,
    "rating_lines_b": RATING_LINES_B,
    "valence_lexicon": VALENCE_LEXICON,
}
