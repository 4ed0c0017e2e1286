"""Corpus B ingest: the title file and the block-structured rating files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodlens.operators import blocks, prize_titles
from moodlens.plans.common import raw, stage, store
from moodlens.sources import load_table, scan_csv_dialect, scan_first_available, scan_text_lines, write_tables


def typed_titles_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed corpus B titles as a lazy plan (input of linkage)."""
    return prize_titles.parse_title_lines(raw(spark, data_dir, "title_lines_b"))


def blocked_lines_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating line with its block (header line and title id), as a lazy plan."""
    return blocks.assign_blocks(raw(spark, data_dir, "rating_lines_b"))


def typed_ratings_b_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed corpus B ratings as a lazy plan (input of the rating jobs)."""
    return blocks.ingest_block_ratings(raw(spark, data_dir, "rating_lines_b"))


def ingest_prize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed corpus B titles, stored as the corpus B title table."""
    return store(spark, data_dir, "raw_b/titles", typed_titles_of(spark, data_dir))


def ingest_prize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed rating per non-header line with its block's title id, stored."""
    return store(spark, data_dir, "raw_b/ratings", typed_ratings_b_of(spark, data_dir))


def rejected_title_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title lines the parser drops, stored as a quarantine table."""
    return store(
        spark, data_dir, "raw_b/rejected_title_lines", prize_titles.rejected_title_lines(raw(spark, data_dir, "title_lines_b"))
    )


def malformed_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines that did not parse completely, stored as a quarantine table."""
    parsed = blocks.parse_rating_fields(blocked_lines_of(spark, data_dir))
    return store(spark, data_dir, "raw_b/malformed_rating_lines", blocks.malformed_rating_lines(parsed))


def orphan_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines above the first header of their file."""
    return blocks.orphan_rating_lines(blocked_lines_of(spark, data_dir))


def block_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per block: title id, extent, line counts and day range."""
    return blocks.block_summary(blocked_lines_of(spark, data_dir)).select(
        "file_name", "header_line", "b_id", "lines", "parsed", "first_day", "last_day"
    )


def ingest_corpus(spark: SparkSession, data_dir: str, dst: str) -> DataFrame:
    """Parse the title file and the rating files into ``dst``/titles and ``dst``/ratings.

    Returns one row per table with its stored row count.
    """
    dst = dst.rstrip("/")
    return write_tables(
        spark,
        {
            "titles": (prize_titles.parse_title_lines(load_table(spark, data_dir, "title_lines_b")), f"{dst}/titles"),
            "ratings": (blocks.ingest_block_ratings(load_table(spark, data_dir, "rating_lines_b")), f"{dst}/ratings"),
        },
    )


def ingest_prize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole corpus B ingest job into the default stage folder."""
    return ingest_corpus(spark, data_dir, stage(spark, data_dir, "ingested_corpus_b"))


def titles_from_files(spark: SparkSession, csv_path: str | None = None, text_path: str | None = None) -> DataFrame:
    """Typed corpus B titles from raw files: a quoted CSV if one is readable, else text.

    The text route reads raw bytes and splits each line on its first two
    commas, so unquoted titles keep their commas.
    """
    candidates = []
    if csv_path:
        candidates.append(("csv", lambda: scan_csv_dialect(spark, csv_path)))
    if text_path:
        candidates.append(
            ("text", lambda: prize_titles.parse_title_lines(scan_text_lines(spark, text_path, binary=True)))
        )
    _, titles = scan_first_available(candidates)
    return titles


def ratings_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed corpus B ratings straight from block-structured text files (a folder or glob)."""
    return blocks.ingest_block_ratings(scan_text_lines(spark, path))
